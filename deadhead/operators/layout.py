"""Output columns and sort order of the report's detail and summary tables."""

from pyspark.sql import DataFrame

from deadhead.functions.calendar import format_report_time
from deadhead.operators.lookups import (
    with_fleet_manager,
    with_known_order,
    with_city_labels,
    with_miles,
    with_order,
)
from deadhead.sources.tables import DispatchTables

# Detail columns, in the order delivered to the operations team.
DESCRIPTIVE_COLUMNS = (
    "tractor_branch",
    "tractor",
    "driver_name",
    "trailer",
    "bill_to",
    "order_number",
    "leg_number",
    "move_number",
    "stop_count",
    "start_date",
    "start_location",
    "start_city_state",
    "pickup_date",
    "shipper",
    "shipper_city_state",
    "delivery_date",
    "consignee",
    "delivery_city_state",
    "end_date",
    "end_location",
    "end_city_state",
    "leg_miles",
    "ref_number",
    "update_user",
    "last_update",
    "fleet_manager",
)
GAP_COLUMNS = ("missing_order", "missing_start", "missing_end")
DETAIL_COLUMNS = (*DESCRIPTIVE_COLUMNS, *GAP_COLUMNS)

# Summary columns and sort order. Sort by the raw timestamp; the formatted one doesn't sort correctly across years.
SUMMARY_COLUMNS = (
    "tractor_branch",
    "fleet_manager",
    "tractor",
    "driver_name",
    "order_number",
    "missing_order",
    "start_date",
    "missing_start",
    "missing_end",
    "miles",
)
SUMMARY_ORDER = ("tractor_branch", "driver_name", "start_time", "leg_number")

# Report column headers used by the operations team.
DISPLAY_HEADERS = {
    "tractor_branch": "Tractor Branch",
    "tractor": "Tractor",
    "driver_name": "Driver Name",
    "trailer": "Trailer",
    "bill_to": "Bill To",
    "order_number": "OrderNumber",
    "leg_number": "Leg Number",
    "move_number": "Move Number",
    "stop_count": "Stop Count",
    "start_date": "Start Date",
    "start_location": "Start Location",
    "start_city_state": "Start City State",
    "pickup_date": "P/U Date",
    "shipper": "Shipper",
    "shipper_city_state": "Shipper City State",
    "delivery_date": "Delivery Date",
    "consignee": "Consignee",
    "delivery_city_state": "Delivery City State",
    "end_date": "End Date",
    "end_location": "End Location",
    "end_city_state": "End City State",
    "leg_miles": "Leg Miles",
    "ref_number": "Ref#",
    "update_user": "Update User",
    "last_update": "Last Update",
    "fleet_manager": "Fleet Manager",
    "missing_order": "MissingOrder",
    "missing_start": "MissingStart",
    "missing_end": "MissingEnd",
    "miles": "Miles",
}

_FORMATTED_TIME_COLUMNS = {
    "start_date": "start_time",
    "pickup_date": "pickup_time",
    "delivery_date": "delivery_time",
    "end_date": "end_time",
}


def with_formatted_times(legs: DataFrame) -> DataFrame:
    """Add each leg's four timestamps in the report's display format."""
    return legs.withColumns(
        {
            name: format_report_time(time_col)
            for name, time_col in _FORMATTED_TIME_COLUMNS.items()
        }
    )


def with_descriptive_columns(
    legs: DataFrame, tables: DispatchTables, normalize_ids: bool = False
) -> DataFrame:
    """Enrich audited legs with the remaining `DESCRIPTIVE_COLUMNS`.

    The shipper and consignee sites come from the leg, but their cities come from the order.
    ``normalize_ids`` makes the driver profile lookup ignore case and trailing spaces.
    """
    legs = with_order(legs, tables["orderheader"])
    legs = with_city_labels(
        legs, tables["city"], "start_city", "end_city", "shipper_city", "delivery_city"
    )
    legs = with_fleet_manager(legs, tables["manpowerprofile"], normalize_ids)
    return with_formatted_times(legs).fillna({"stop_count": 0})


def with_summary_columns(gaps: DataFrame, tables: DispatchTables) -> DataFrame:
    """Enrich reported gaps with the remaining `SUMMARY_COLUMNS`. This needs fewer lookups than the detail table."""
    gaps = with_known_order(gaps, tables["orderheader"], "leg_order", "order_number")
    gaps = with_fleet_manager(gaps, tables["manpowerprofile"])
    return with_miles(gaps, tables["lane_miles"]).withColumn(
        "start_date", format_report_time("start_time")
    )
