"""Helpers for joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the broadcast threshold, so a join needs no shuffle."""
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        size_bytes
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a DataFrame whose keys may be skewed.

    Adaptive query execution splits a skewed join key only if both sides of the join come directly from a
    shuffle. A plain ``groupBy`` would share its shuffle with the join, preventing that optimization. Grouping
    by a struct of the keys gives the join a separate shuffle over just the aggregated rows.
    """
    keyed_df = df.withColumn("_key", F.struct(*keys))
    aggregated_df = (
        keyed_df.groupBy("_key").agg(*aggregates)
        if aggregates
        else keyed_df.select("_key").distinct()
    )
    return aggregated_df.select("_key.*", *aggregated_df.columns[1:])
