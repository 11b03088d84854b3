"""Continuity check: each leg should end in the city where the next leg starts.

Legs are paired before city codes are resolved. Labels and orders are joined afterwards; when only gaps
are needed, those lookups are limited to pairs whose codes differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deadhead.functions.text import loosely
from deadhead.operators.lookups import NO_ORDER, with_known_order, with_city_labels
from deadhead.operators.sequences import Sequences

DRIVER_WEEK_KEYS = ("driver_name", "week_start")
LANE_KEYS = ("origin", "destination")

# Ties on start time are broken by entry order.
DRIVING_ORDER = ("start_time", "leg_number")

# Legs that match on these columns (null-safe) are duplicate entries of the same drive.
DUPLICATE_LEG_KEYS = (
    "driver_name",
    "start_time",
    "tractor",
    "leg_order",
    "start_city",
    "end_city",
)

# Column on landed legs that identifies their slice of the driver's week, regardless of driver ID spelling.
WEEK_SLICE = "week_slice"
_SLICED_SEQUENCE_KEYS = (DRIVER_WEEK_KEYS, ("loose_driver_name", "week_start"))

# Columns copied from the next leg. Spark prunes any that a job doesn't use.
_SUCCESSOR_COLUMNS = (
    "leg_number",
    "leg_order",
    "move_number",
    "driver_name",
    "tractor",
    "week_start",
    "start_time",
    "start_city",
    "end_city",
    "start_location",
    "leg_miles",
    "update_user",
    "last_update",
)


def sequence_legs(legs: DataFrame, keys: Sequence[str] = DRIVER_WEEK_KEYS) -> Sequences:
    """Partition legs by ``keys`` into sequences in driving order."""
    if WEEK_SLICE in legs.columns and tuple(keys) in _SLICED_SEQUENCE_KEYS:
        return Sequences.of_stored(legs, keys, DRIVING_ORDER, WEEK_SLICE)
    return Sequences.of(legs, keys, DRIVING_ORDER)


def pair_legs(legs: DataFrame, keys: Sequence[str] = DRIVER_WEEK_KEYS) -> DataFrame:
    """Add ``next_...`` columns from the next leg with the same non-null ``keys``."""
    columns = [column for column in _SUCCESSOR_COLUMNS if column in legs.columns]
    return sequence_legs(legs, keys).with_next(*columns).rows


def compare_cities(
    pairs: DataFrame, cities: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Add ``end_city_state``, ``next_start_city_state`` and ``is_gap``.

    ``is_gap`` is null if there is no next leg or either label is missing. Codes that share a label
    are treated as the same city.
    """
    comparison_key = loosely if ignore_case else F.col
    labeled_pairs = with_city_labels(pairs, cities, "end_city", "next_start_city")
    return labeled_pairs.withColumn(
        "is_gap",
        comparison_key("end_city_state") != comparison_key("next_start_city_state"),
    )


def find_gaps(
    pairs: DataFrame, cities: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return the leg pairs with a gap. The unrecorded drive runs from ``missing_start`` to ``missing_end``."""
    candidate_pairs = pairs.filter(F.col("end_city") != F.col("next_start_city"))
    gaps = (
        compare_cities(candidate_pairs, cities, ignore_case)
        .filter("is_gap")
        .drop("is_gap")
    )
    return gaps.withColumnsRenamed(
        {"end_city_state": "missing_start", "next_start_city_state": "missing_end"}
    )


def with_missing_order(gaps: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``missing_order``: the next leg's order, to which the drive must be added, or null if unknown."""
    return with_known_order(gaps, orders, "next_leg_order", "missing_order")


def is_reported() -> Column:
    """Return the predicate for gaps reported to staff: those with a real order to correct."""
    return F.col("missing_order") != NO_ORDER


def filter_reported_gaps(gaps: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``missing_order`` and keep the gaps that satisfy `is_reported` and have a match in ``orders``."""
    gaps_with_order = gaps.withColumn("missing_order", F.col("next_leg_order")).filter(
        is_reported()
    )
    return gaps_with_order.join(
        orders, F.col("missing_order") == F.col("ord_hdrnumber"), "semi"
    )


def with_report_flags(legs: DataFrame, is_gap: Column) -> DataFrame:
    """For non-gap legs, set ``missing_order`` to 0 and ``missing_start`` and ``missing_end`` to ``''``."""
    defaults = {"missing_order": NO_ORDER, "missing_start": "", "missing_end": ""}
    return legs.withColumns(
        {
            name: F.when(is_gap, F.col(name)).otherwise(default)
            for name, default in defaults.items()
        }
    )


def rename_to_lane_keys(gaps: DataFrame) -> DataFrame:
    """Rename the gap endpoint columns to match the mileage table's join keys."""
    return gaps.withColumnsRenamed(
        {"missing_start": "origin", "missing_end": "destination"}
    )


def count_gaps_per_lane(gaps: DataFrame) -> DataFrame:
    """Return ``gap_count`` for each lane with at least one gap."""
    return (
        rename_to_lane_keys(gaps)
        .groupBy(*LANE_KEYS)
        .agg(F.count("*").alias("gap_count"))
    )


def gap_and_driver_counts() -> tuple[Column, Column]:
    """Return aggregate expressions that count gaps (``gap_count``) and distinct drivers (``driver_count``)."""
    return F.count("*").alias("gap_count"), F.count_distinct("driver_name").alias(
        "driver_count"
    )
