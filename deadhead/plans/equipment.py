"""Continuity checks keyed by tractor, trailer or relayed move instead of by driver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.text import UNKNOWN
from deadhead.operators.audit import Audit
from deadhead.operators.gaps import compare_cities, find_gaps, pair_legs
from deadhead.operators.lookups import with_miles
from deadhead.operators.scope import ALL_WEEKS, Scope, filter_completed_legs
from deadhead.sources.tables import Source, resolve_tables


def tractor_gaps(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Return gaps per tractor and week, regardless of driver, to identify unrecorded vehicle miles."""
    audit = Audit.of(spark, source, scope, keys=("tractor", "week_start"))
    return with_miles(audit.gaps, audit.tables["lane_miles"]).select(
        "week_start",
        "tractor",
        "leg_number",
        "driver_name",
        "next_leg_number",
        "next_driver_name",
        "missing_start",
        "missing_end",
        "miles",
    )


def trailer_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find trailers dropped in one city and next picked up in another, across all branches and weeks."""
    tables = resolve_tables(spark, source)
    legs = filter_completed_legs(tables.legs, having=["start_time"]).filter(
        F.col("trailer") != UNKNOWN
    )
    return find_gaps(pair_legs(legs, ["trailer"]), tables["city"]).select(
        "trailer",
        "leg_number",
        "next_leg_number",
        "missing_start",
        "missing_end",
        F.col("end_time").alias("dropped_at"),
        F.col("next_start_time").alias("picked_up_at"),
    )


def move_handoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Find driver handoffs within each move and check whether both drivers were in the same city."""
    tables = resolve_tables(spark, source)
    pairs = pair_legs(
        filter_completed_legs(tables.legs, having=["start_time", "move_number"]),
        ["move_number"],
    )
    handoffs = compare_cities(
        pairs.filter(F.col("driver_name") != F.col("next_driver_name")), tables["city"]
    )
    handoff_status = (
        F.when(F.col("is_gap"), "broken")
        .when(~F.col("is_gap"), "met")
        .otherwise("unknown")
    )
    return handoffs.select(
        "move_number",
        "leg_number",
        "driver_name",
        "end_city_state",
        "next_leg_number",
        "next_driver_name",
        "next_start_city_state",
        handoff_status.alias("verdict"),
    )
