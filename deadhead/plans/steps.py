"""Individual audit steps run over all legs, for debugging why the report includes or excludes a leg."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import day_from_number, day_key, day_number
from deadhead.functions.text import format_city_label
from deadhead.operators.audit import Audit
from deadhead.operators.layout import with_formatted_times
from deadhead.operators.lookups import (
    with_branch,
    with_fleet_manager,
    with_known_order,
    with_city_labels,
    with_order,
)
from deadhead.operators.scope import ALL_WEEKS, BRANCHES, COMPLETED, Scope
from deadhead.sources.tables import Source, resolve_tables


def scan_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw legheader table, validated against its declared schema."""
    return resolve_tables(spark, source)["legheader"]


def filter_week(
    spark: SparkSession, source: Source, scope: Scope | None = None
) -> DataFrame:
    """Return legs that start in the run's week (default: the current week), regardless of status or branch."""
    scope = scope or Scope.of_run()
    return (
        resolve_tables(spark, source)
        .legs.filter(scope.in_weeks())
        .select("leg_number", "start_time")
    )


def filter_branch(
    spark: SparkSession, source: Source, branches: Sequence[str] = BRANCHES
) -> DataFrame:
    """Return legs whose tractor belongs to one of ``branches``, regardless of status or week."""
    return join_tractor(spark, source).filter(Scope(branches=branches).in_branches())


def filter_status(
    spark: SparkSession, source: Source, status: str = COMPLETED
) -> DataFrame:
    """Return legs that match ``status`` exactly, regardless of branch or week."""
    legs = resolve_tables(spark, source).legs
    return legs.filter(Scope(status=status).has_status()).select("leg_number", "status")


def filter_driver(
    spark: SparkSession, source: Source, drivers: Sequence[str]
) -> DataFrame:
    """Return legs driven by one of ``drivers``, regardless of status, branch or week."""
    legs = resolve_tables(spark, source).legs
    return legs.filter(Scope(drivers=drivers).of_drivers()).select(
        "leg_number", "driver_name"
    )


def join_tractor(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each leg with its tractor's branch."""
    tables = resolve_tables(spark, source)
    legs = with_branch(tables.legs, tables["tractorprofile"])
    return legs.select("leg_number", "tractor", "tractor_branch")


def join_driver(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each leg with its driver's fleet manager."""
    tables = resolve_tables(spark, source)
    legs = with_fleet_manager(tables.legs, tables["manpowerprofile"])
    return legs.select("leg_number", "driver_name", "fleet_manager")


def join_order(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each leg with its order's customer, stop count (0 if there is no order) and customer reference number."""
    tables = resolve_tables(spark, source)
    legs = with_order(tables.legs, tables["orderheader"]).fillna({"stop_count": 0})
    return legs.select(
        "leg_number", "leg_order", "order_number", "bill_to", "stop_count", "ref_number"
    )


def join_leg_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each leg with its start and end city labels."""
    tables = resolve_tables(spark, source)
    legs = with_city_labels(tables.legs, tables["city"], "start_city", "end_city")
    return legs.select("leg_number", "start_city_state", "end_city_state")


def join_order_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each leg with its order's origin and destination city labels."""
    tables = resolve_tables(spark, source)
    legs = with_order(tables.legs, tables["orderheader"])
    legs = with_city_labels(legs, tables["city"], "shipper_city", "delivery_city")
    return legs.select(
        "leg_number", "order_number", "shipper_city_state", "delivery_city_state"
    )


def city_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return each city record's label and inbound leg count. Gaps go undetected where the label is null."""
    tables = resolve_tables(spark, source)
    arrival_counts = tables.legs.groupBy(F.col("end_city").alias("cty_code")).count()
    cities = tables["city"].join(arrival_counts, "cty_code", "left")
    return cities.select(
        "cty_code",
        format_city_label().alias("city_state"),
        F.zeroifnull("count").alias("legs_in"),
    )


def next_leg(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Return each audited leg with the number, start city and order of the driver's next leg in the same week."""
    audit = Audit.of(spark, source, scope)
    pairs = with_city_labels(audit.pairs, audit.tables["city"], "next_start_city")
    pairs = with_known_order(
        pairs, audit.lookups["orderheader"], "next_leg_order", "next_order_number"
    )
    next_leg_cols = ("next_leg_number", "next_start_city_state", "next_order_number")
    return pairs.select("week_start", "leg_number", "driver_name", *next_leg_cols)


def format_times(spark: SparkSession, source: Source) -> DataFrame:
    """Format each leg's four timestamps for the report, and its start date as a sortable string."""
    legs = with_formatted_times(resolve_tables(spark, source).legs).withColumn(
        "day_key", day_key("start_time")
    )
    return legs.select(
        "leg_number",
        "start_date",
        "pickup_date",
        "delivery_date",
        "end_date",
        "day_key",
    )


def date_arithmetic(spark: SparkSession, source: Source) -> DataFrame:
    """Derive calendar columns for each leg: its start day, its week, and the previous and next weeks."""
    return resolve_tables(spark, source).legs.select(
        "leg_number",
        F.dayofweek("start_time").alias("weekday"),
        day_number("start_time").alias("day_number"),
        day_from_number(day_number("start_time")).alias("start_day"),
        "week_start",
        F.date_add("week_start", 6).alias("week_end"),
        F.date_sub("week_start", 7).alias("previous_week_start"),
        F.date_add("week_start", 7).alias("next_week_start"),
    )
