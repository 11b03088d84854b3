"""Gap statistics over long periods, computed in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import Day, is_in_dates
from deadhead.functions.numbers import is_finite
from deadhead.operators.audit import Audit
from deadhead.operators.gaps import LANE_KEYS, count_gaps_per_lane
from deadhead.operators.lookups import with_miles
from deadhead.operators.scope import ALL_WEEKS, Scope
from deadhead.sources.stamps import bind_output_scope
from deadhead.sources.tables import Source
from deadhead.sources.weekly import WeeklyPartitionedTable
from deadhead.workspace import materialize, new_scratch_path

# A HyperLogLog sketch of 2^14 buckets takes 8 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_SCHEMA = "week_start date, tractor_branch string, gap_count bigint, drivers binary, lanes binary"
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (50, 90, 99)


def approx_gap_reach(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = ALL_WEEKS,
) -> DataFrame:
    """Estimate distinct counts of drivers and lanes with gaps, using HyperLogLog sketches stored per week and branch.

    Each run overwrites and reports on only the weeks in ``scope``. Sketches for other weeks are preserved.
    """
    output = output or new_scratch_path(spark, "gap-reach")
    bind_output_scope(spark, output, scope)
    gaps = Audit.of(spark, source, scope).gaps
    # Hash the values first, because a sketch accepts a single column and ignores empty strings.
    sketches = gaps.groupBy("week_start", "tractor_branch").agg(
        F.count("*").alias("gap_count"),
        F.hll_sketch_agg(F.xxhash64("driver_name"), _SKETCH_BITS).alias("drivers"),
        F.hll_sketch_agg(
            F.xxhash64("missing_start", "missing_end"), _SKETCH_BITS
        ).alias("lanes"),
    )
    sketch_table = WeeklyPartitionedTable(spark, f"{output}/sketches", _SKETCH_SCHEMA)
    sketch_table.replace_weeks(sketches, scope.weeks)
    return combine_sketches(sketch_table.read(), scope.weeks)


def combine_sketches(
    sketches: DataFrame, weeks: Sequence[Day] | None = None
) -> DataFrame:
    """Merge the sketches for ``weeks`` into gap totals and distinct count estimates, per branch and for ``ALL``."""
    if weeks is not None:
        sketches = sketches.filter(is_in_dates("week_start", weeks))
    estimates = sketches.rollup("tractor_branch").agg(
        F.sum("gap_count").alias("gap_count"),
        F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("driver_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("lanes")).alias("lane_estimate"),
    )
    return estimates.fillna({"tractor_branch": "ALL"})


def approx_gap_quantiles(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Estimate the median and upper percentiles of gap mileage per branch."""
    audit = Audit.of(spark, source, scope)
    gaps = with_miles(audit.gaps, audit.tables["lane_miles"]).filter(is_finite("miles"))
    quantiles = F.percentile_approx(
        "miles", [percentile / 100 for percentile in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return gaps.groupBy("tractor_branch").agg(
        F.count("*").alias("gap_count"),
        *(
            quantiles[index].alias(f"miles_p{percentile}")
            for index, percentile in enumerate(_PERCENTILES)
        ),
    )


def approx_frequent_lanes(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_WEEKS,
    min_share: float = 0.005,
) -> DataFrame:
    """Return lanes with more than ``min_share`` of all gaps, as candidates for a recurring empty segment.

    Lane counts are partially aggregated before the shuffle, which is cheap relative to the audit. No sketch is
    needed, so ``gap_estimate`` is exact.
    """
    lanes = materialize(count_gaps_per_lane(Audit.of(spark, source, scope).gaps))
    lanes_with_total = lanes.select(
        *LANE_KEYS,
        F.col("gap_count").alias("gap_estimate"),
        lanes.select(F.sum("gap_count")).scalar().alias("total_gaps"),
    )
    return lanes_with_total.filter(
        F.col("gap_estimate") > min_share * F.col("total_gaps")
    )
