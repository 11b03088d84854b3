"""Coverage checks for legs and gaps that the weekly report misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import RUN_DAYS
from deadhead.functions.text import UNKNOWN
from deadhead.operators.audit import Audit
from deadhead.operators.gaps import with_missing_order
from deadhead.operators.lookups import NO_ORDER, with_miles
from deadhead.operators.scope import ALL_WEEKS, Scope
from deadhead.sources.tables import Source

_DRIVE_COLUMNS = ("missing_start", "missing_end", "miles")


def audit_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count all legs by week and outcome: the audit result, or the reason the leg could not be checked."""
    audit = Audit.of(spark, source)
    tractors = audit.tables["tractorprofile"].withColumnRenamed(
        "trc_branch", "tractor_branch"
    )
    exclusion_reason = (
        F.when(F.isnull("start_time"), "no_start_time")
        .when(~audit.scope.has_status().eqNullSafe(True), "not_completed")
        .when(F.isnull("trc_number"), "unknown_tractor")
        .when(~audit.scope.in_branches().eqNullSafe(True), "other_branch")
    )
    audit_outcome = (
        F.when(F.isnull("driver_name"), "no_driver")
        .when(F.isnull("next_leg_number"), "last_of_week")
        .when(F.isnull("is_gap"), "no_label")
        .when(F.col("is_gap"), "gap")
        .otherwise("continuous")
    )
    legs = audit.tables.legs.join(
        tractors, F.col("tractor") == F.col("trc_number"), "left"
    )
    excluded_legs = legs.select("week_start", exclusion_reason.alias("outcome")).dropna(
        subset="outcome"
    )
    outcomes = excluded_legs.unionByName(
        audit.compared.select("week_start", audit_outcome.alias("outcome"))
    )
    return outcomes.groupBy("week_start", "outcome").agg(
        F.count("*").alias("leg_count")
    )


def unreported_gaps(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Return gaps excluded from the summary because the next leg has no valid order. These gaps go unpaid."""
    audit = Audit.of(spark, source, scope)
    reason = (
        F.when(F.isnull("next_leg_order"), "no_order")
        .when(F.col("next_leg_order") == NO_ORDER, "order_zero")
        .when(F.isnull("missing_order"), "unknown_order")
    )
    gaps = with_missing_order(audit.gaps, audit.lookups["orderheader"]).withColumn(
        "reason", reason
    )
    gaps = with_miles(gaps.dropna(subset="reason"), audit.tables["lane_miles"])
    return gaps.select(
        "week_start",
        "leg_number",
        "driver_name",
        "next_leg_number",
        "reason",
        *_DRIVE_COLUMNS,
    )


def cross_week_gaps(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Return gaps between a driver's last leg of one week and first leg of a later week.

    ``scope`` filters on the week in which a gap starts; the next leg may be in any week.
    """
    audit = Audit.of(spark, source, scope.over_all_weeks(), keys=("driver_name",))
    gaps = audit.gaps.filter(
        scope.in_weeks() & (F.col("next_week_start") > F.col("week_start"))
    )
    gaps = with_miles(gaps, audit.tables["lane_miles"])
    return gaps.select(
        "week_start",
        "leg_number",
        "driver_name",
        "next_week_start",
        "next_leg_number",
        *_DRIVE_COLUMNS,
    )


def site_moves(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Count unrecorded moves between sites in the same city, which the city-level comparison misses."""
    column_map = {
        "end_city_state": "city_state",
        "end_location": "from_site",
        "next_start_location": "to_site",
    }
    same_city_pairs = (
        Audit.of(spark, source, scope)
        .compared.filter(~F.col("is_gap"))
        .withColumnsRenamed(column_map)
    )
    from_site = F.col("from_site")
    to_site = F.col("to_site")
    moves = same_city_pairs.filter(
        (from_site != to_site) & (from_site != UNKNOWN) & (to_site != UNKNOWN)
    )
    return moves.groupBy(*column_map.values()).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("driver_name").alias("driver_count"),
    )


def late_legs(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Return legs inserted or updated after their week's last report, flagging those adjacent to a gap."""
    pairs = Audit.of(spark, source, scope).compared
    # Explode each pair into its two legs, so a leg gets the gap flags of both the preceding pair and its own.
    update_cols = ("leg_number", "update_user", "last_update")
    leg_structs = F.array(
        F.struct(*update_cols),
        F.struct(*(F.col(f"next_{c}").alias(c) for c in update_cols)),
    )
    legs = pairs.select("week_start", "driver_name", "is_gap", F.inline(leg_structs))
    days_late = F.datediff(F.to_date("last_update"), "week_start") - RUN_DAYS[-1]
    late_updates = legs.withColumn("days_late", days_late).filter(
        F.col("days_late") > 0
    )
    return late_updates.groupBy(
        "week_start", "leg_number", "driver_name", "update_user", "days_late"
    ).agg((F.count_if("is_gap") > 0).alias("touches_gap"))
