"""Find recorded legs that fall within a gap and may explain it.

A time-range join between gaps and legs would be quadratic for a shared driver ID or tractor, so both
searches use a single pass over a sorted timeline instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deadhead.operators.gaps import DRIVING_ORDER, find_gaps, sequence_legs
from deadhead.operators.lookups import with_branch, with_city_labels
from deadhead.operators.scope import Scope
from deadhead.operators.sequences import RunningAggregate, Sequences
from deadhead.sources.tables import DispatchTables

# Event types on a tractor's timeline. The order breaks timestamp ties so that both gap boundaries are exclusive.
_GAP_CLOSES, _LEG_STARTS, _GAP_OPENS = range(3)


def find_gaps_with_out_of_scope_legs(tables: DispatchTables, scope: Scope) -> DataFrame:
    """Return gaps during which the driver has legs outside ``scope``, with the leg count and the first such leg.

    ``bridged`` is true if these legs start and end in the same cities as the gap. Audited and out-of-scope legs
    are sequenced together, and consecutive out-of-scope legs are grouped by the preceding audited leg.
    """
    legs = tables.legs.filter(
        scope.in_weeks() & scope.of_drivers() & F.isnotnull("driver_name")
    )
    is_audited = (scope.has_status() & scope.in_branches()).eqNullSafe(True)
    legs = with_branch(legs, tables["tractorprofile"]).withColumn(
        "is_audited", is_audited
    )
    audited_leg = F.when(F.col("is_audited"), F.struct(*DRIVING_ORDER, "end_city"))
    sequences = sequence_legs(legs).with_next("is_audited", "start_city")
    out_of_scope_legs = sequences.with_earlier(
        before=RunningAggregate.max(audited_leg)
    ).rows.filter(~F.col("is_audited"))

    leg_groups = out_of_scope_legs.groupBy(
        "before.leg_number", "before.end_city", "driver_name"
    ).agg(
        F.count("*").alias("hidden_legs"),
        F.min(F.struct(*DRIVING_ORDER, "start_city")).alias("first"),
        F.max_by("end_city", F.struct(*DRIVING_ORDER)).alias("hidden_end_city"),
        F.max(F.when(F.col("next_is_audited"), F.col("next_start_city"))).alias(
            "next_start_city"
        ),
    )
    gaps = find_gaps(leg_groups, tables["city"]).withColumn(
        "hidden_start_city", F.col("first.start_city")
    )
    gaps = with_city_labels(
        gaps, tables["city"], "hidden_start_city", "hidden_end_city"
    )
    origin_matches = F.col("hidden_start_city_state").eqNullSafe(F.col("missing_start"))
    destination_matches = F.col("hidden_end_city_state").eqNullSafe(
        F.col("missing_end")
    )
    return gaps.select(
        "leg_number",
        "driver_name",
        "hidden_legs",
        F.col("first.leg_number").alias("first_hidden_leg"),
        (origin_matches & destination_matches).alias("bridged"),
    )


def find_gaps_with_other_driver_legs(
    gaps: DataFrame, audited_legs: DataFrame
) -> DataFrame:
    """Return gaps during which the tractor started ``audited_legs``, with the leg count and the first such leg.

    A driver's own legs never start within their gap, so these all belong to other drivers. Both gap boundaries
    are added to the tractor's timeline, and the count is the number of legs after the start minus the number
    after the end. ``gaps`` is read several times, so it should be materialized.
    """
    partition_keys = ("tractor", "week_start")
    columns = (*partition_keys, *DRIVING_ORDER, "driver_name")
    gap_ends = gaps.withColumn("start_time", F.col("next_start_time"))
    timeline = (
        audited_legs.select(*columns, F.lit(_LEG_STARTS).alias("event"))
        .union(gaps.select(*columns, F.lit(_GAP_OPENS)))
        .union(gap_ends.select(*columns, F.lit(_GAP_CLOSES)))
    )
    is_leg = F.col("event") == _LEG_STARTS
    is_gap_start = F.col("event") == _GAP_OPENS
    sequences = Sequences.of(
        timeline, partition_keys, ["start_time", "event", "leg_number"]
    ).with_later(
        legs_after=RunningAggregate.count(is_leg),
        leg_after=RunningAggregate.min(
            F.when(is_leg, F.struct(*DRIVING_ORDER, "driver_name"))
        ),
    )
    gap_boundaries = sequences.rows.filter(~is_leg)
    first_other_leg = F.min(F.when(is_gap_start, F.col("leg_after")))
    gap_stats = gap_boundaries.groupBy("leg_number", "driver_name", "tractor").agg(
        F.sum(F.when(is_gap_start, 1).otherwise(-1) * F.col("legs_after")).alias(
            "other_legs"
        ),
        first_other_leg["leg_number"].alias("first_other_leg"),
        first_other_leg["driver_name"].alias("first_other_driver"),
    )
    return gap_stats.filter(F.col("other_legs") > 0)
