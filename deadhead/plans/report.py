"""The weekly report of unrecorded drives and its intermediate stages.

Without a ``scope`` or a run date, these jobs default to the reporting week for today's date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import day_key, day_number, week_of, week_reported
from deadhead.operators.audit import Audit
from deadhead.operators.gaps import DRIVING_ORDER, with_missing_order, with_report_flags
from deadhead.operators.layout import (
    DESCRIPTIVE_COLUMNS,
    DETAIL_COLUMNS,
    GAP_COLUMNS,
    SUMMARY_COLUMNS,
    SUMMARY_ORDER,
    with_descriptive_columns,
    with_summary_columns,
    with_formatted_times,
)
from deadhead.operators.lookups import (
    NO_ORDER,
    with_known_order,
    with_city_labels,
    with_miles,
    with_order,
)
from deadhead.operators.numbering import number_rows
from deadhead.operators.scope import BRANCHES, COMPLETED, Scope
from deadhead.sources.tables import LEG_COLUMN_MAPPING, Source, resolve_tables


def reporting_week(spark: SparkSession, source: Source) -> DataFrame:
    """For each leg start date, return the week covered by a run on that date and that week's leg count."""
    start_dates = resolve_tables(spark, source).legs.select(
        F.to_date("start_time").alias("as_of")
    )
    daily_counts = start_dates.dropna().groupBy("as_of").count()
    weekly_counts = daily_counts.groupBy(week_of("as_of").alias("week_start")).agg(
        F.sum("count").alias("week_legs")
    )
    runs = daily_counts.withColumn("week_start", week_reported("as_of")).join(
        weekly_counts, "week_start", "left"
    )
    return runs.select(
        "as_of",
        F.dayofweek("as_of").alias("weekday"),
        "week_start",
        F.date_add("week_start", 6).alias("week_end"),
        day_key("as_of").alias("day_key"),
        day_number("as_of").alias("day_number"),
        F.zeroifnull("week_legs").alias("week_legs"),
    )


def scope_legs(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    branches: Sequence[str] = BRANCHES,
    status: str = COMPLETED,
    drivers: Sequence[str] | None = None,
) -> DataFrame:
    """Return the legs audited by a run on ``as_of``, with their branch, using legheader's column names."""
    scope = Scope.of_run(as_of, branches=branches, status=status, drivers=drivers)
    column_mapping = {**LEG_COLUMN_MAPPING, "trc_branch": "tractor_branch"}
    return (
        Audit.of(spark, source, scope)
        .legs.select(*column_mapping.values())
        .toDF(*column_mapping)
    )


def enrich_legs(
    spark: SparkSession, source: Source, scope: Scope | None = None
) -> DataFrame:
    """Enrich each audited leg with its order, four cities, branch and fleet manager."""
    audit = Audit.of(spark, source, scope)
    return with_descriptive_columns(audit.legs, audit.lookups).select(
        *DESCRIPTIVE_COLUMNS
    )


def flag_gaps(
    spark: SparkSession, source: Source, scope: Scope | None = None
) -> DataFrame:
    """Pair each audited leg with the driver's next leg and flag it if its end city differs from the next start city."""
    audit = Audit.of(spark, source, scope)
    gap_endpoints = {
        "missing_start": F.col("end_city_state"),
        "missing_end": F.col("next_start_city_state"),
    }
    legs = with_missing_order(audit.compared, audit.lookups["orderheader"]).withColumns(
        gap_endpoints
    )
    return with_report_flags(legs, F.col("is_gap")).select(
        "leg_number",
        "driver_name",
        "end_city_state",
        "next_leg_number",
        "next_start_city_state",
        *GAP_COLUMNS
    )


def gap_detail(
    spark: SparkSession, source: Source, scope: Scope | None = None
) -> DataFrame:
    """Build the leg-level report: each reported gap, plus all audited legs of the orders to correct."""
    audit = Audit.of(spark, source, scope)
    return with_descriptive_columns(audit.detail_legs, audit.lookups).select(
        *DETAIL_COLUMNS
    )


def gap_detail_sorted(
    spark: SparkSession, source: Source, scope: Scope | None = None
) -> DataFrame:
    """Build the leg-level report with ``row_no`` assigned by driver and driving order."""
    audit = Audit.of(spark, source, scope)
    detail = with_descriptive_columns(audit.detail_legs, audit.lookups).select(
        *DETAIL_COLUMNS, "start_time"
    )
    return number_rows(detail, ["driver_name", *DRIVING_ORDER]).select(
        "row_no", *DETAIL_COLUMNS
    )


def gap_summary(
    spark: SparkSession, source: Source, scope: Scope | None = None
) -> DataFrame:
    """List the unrecorded drives by branch and driver, each with its road distance and the order to correct."""
    audit = Audit.of(spark, source, scope)
    gaps = with_summary_columns(audit.reported_gaps, audit.lookups).select(
        *SUMMARY_COLUMNS, *DRIVING_ORDER
    )
    return number_rows(gaps, SUMMARY_ORDER).select("row_no", *SUMMARY_COLUMNS)


def gap_miles(
    spark: SparkSession, source: Source, scope: Scope | None = None
) -> DataFrame:
    """Return the road distance of each reported gap, or null if the lane is missing from the mileage table."""
    audit = Audit.of(spark, source, scope)
    gaps = with_miles(audit.reported_gaps, audit.tables["lane_miles"])
    return gaps.select("leg_number", "missing_start", "missing_end", "miles")


def gap_count(
    spark: SparkSession, source: Source, scope: Scope | None = None
) -> DataFrame:
    """Count the rows in the summary report. The goal is zero."""
    return Audit.of(spark, source, scope).reported_gaps.agg(
        F.count("*").alias("gap_count")
    )


def flagged_orders(
    spark: SparkSession, source: Source, scope: Scope | None = None
) -> DataFrame:
    """Return the orders that need an empty segment, with counts of their preceding gaps and audited legs."""
    audit = Audit.of(spark, source, scope)
    order_keys = audit.compared.select(
        "leg_order", F.when(F.col("is_gap"), F.col("next_leg_order")).alias("after_gap")
    )
    is_after_gap = F.col("role") == "after_gap"
    orders = (
        order_keys.unpivot([], None, "role", "leg_order")
        .dropna()
        .groupBy("leg_order")
        .agg(
            F.count_if(is_after_gap).alias("gap_count"),
            F.count_if(~is_after_gap).alias("leg_count"),
        )
    )
    orders = with_order(orders.filter("gap_count > 0"), audit.lookups["orderheader"])
    return orders.filter(F.col("order_number") != NO_ORDER).select(
        F.col("order_number").alias("missing_order"),
        "bill_to",
        "ref_number",
        "gap_count",
        "leg_count",
    )


def driver_gap_trace(
    spark: SparkSession,
    source: Source,
    drivers: Sequence[str],
    scope: Scope | None = None,
) -> DataFrame:
    """Return the detail rows for the given drivers in driving order, for manual review.

    The filter is applied to the full detail report, so it keeps these drivers' legs on orders flagged by
    another driver's gap. `Scope.drivers`, in contrast, excludes all other drivers from the audit.
    """
    audit = Audit.of(spark, source, scope)
    legs = audit.detail_legs.filter(F.col("driver_name").isin(list(drivers)))
    legs = with_known_order(
        legs, audit.lookups["orderheader"], "leg_order", "order_number"
    )
    legs = with_formatted_times(
        with_city_labels(legs, audit.tables["city"], "start_city", "end_city")
    )
    columns = [
        "driver_name",
        "leg_number",
        "order_number",
        "start_date",
        "start_city_state",
        "end_city_state",
    ]
    trace = number_rows(
        legs.select(*columns, *GAP_COLUMNS, "start_time"),
        ["driver_name", *DRIVING_ORDER],
    )
    return trace.select("row_no", *columns, *GAP_COLUMNS)


def gaps_ignoring_case(
    spark: SparkSession, source: Source, scope: Scope | None = None
) -> DataFrame:
    """Return the reported gaps that remain when city labels are compared ignoring case and trailing spaces."""
    gaps = Audit.of(spark, source, scope, ignore_case=True).reported_gaps
    return gaps.select("leg_number", "driver_name", *GAP_COLUMNS)
