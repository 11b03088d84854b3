"""Skew-resistant lookup join, per-key minimum and running total."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deadhead.llm.documents import unique_column_name
from deadhead.workspace import materialize

_SHARES_PER_TASK = 4
_MIN_SHARE_ROWS = 32
_SAMPLED_PER_SHARE = 64


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, output_col: str, salt_by: Column
) -> DataFrame:
    """Left join ``lookup`` on ``key``, adding the matching row as the struct ``output_col`` (null if unmatched).

    ``lookup`` is a materialized table with one row per ``key`` and ``n_rows``, that key's row count in ``df``. Hot
    keys, those above `_max_rows_per_key`, are salted using ``salt_by``. Only hot keys are broadcast, and there are
    fewer than four of them per shuffle partition.
    """
    total_rows = lookup.agg(F.sum("n_rows")).first()[0] or 0
    n_salts = F.ceil(F.col("n_rows") / _max_rows_per_key(df.sparkSession, total_rows))
    hot_col = unique_column_name(df, "hot")
    salt_col = unique_column_name(df, "slot")
    hot_keys = lookup.filter(n_salts > 1).select(
        F.struct("key", n_salts.alias("salts")).alias(hot_col)
    )
    replicated_lookup = lookup.select(
        F.struct("*").alias(output_col),
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias(salt_col),
    )
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce(F.col(hot_col).salts, F.lit(1)))
    salted = df.join(F.broadcast(hot_keys), key == F.col(hot_col).key, "left")
    return salted.join(
        replicated_lookup,
        (key == F.col(output_col).key) & (salt == F.col(salt_col)),
        "left",
    ).drop(hot_col, salt_col)


def with_min_by_key(df: DataFrame, key: str, value: str, output_col: str) -> DataFrame:
    """Add the minimum ``value`` per ``key`` as ``output_col``, shuffling each row at most once.

    ``df`` must be materialized and ``key`` must be non-null. Hot keys, those near or above `_max_rows_per_key`, are
    aggregated map-side and broadcast; there are at most about eight per shuffle partition. Other keys use a window.
    Hot keys are detected by sampling, which affects only a key's execution path and never its result.
    """
    max_rows = _max_rows_per_key(df.sparkSession, df.count())
    expected_samples = min(_SAMPLED_PER_SHARE, max_rows)
    sample_counts = df.sample(expected_samples / max_rows, seed=0).groupBy(key).count()
    hot_keys = sample_counts.filter(F.col("count") >= expected_samples / 2).select(key)
    hot_key_mins = materialize(
        df.join(F.broadcast(hot_keys), key, "semi")
        .groupBy(key)
        .agg(F.min(value).alias(output_col))
    )
    non_hot_rows = df.join(F.broadcast(hot_key_mins), key, "anti").withColumn(
        output_col, F.min(value).over(Window.partitionBy(key))
    )
    return non_hot_rows.unionByName(df.join(F.broadcast(hot_key_mins), key)).select(
        *df.columns, output_col
    )


def with_offsets(
    df: DataFrame, order_by: Sequence[str | Column], size_col: str
) -> tuple[DataFrame, int]:
    """Add ``offset``, the exclusive running total of ``size_col`` in ``order_by`` order, and also return the grand total.

    Each range partition is summed independently, so the driver collects only one value per shuffle partition.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_totals = dict(sorted_df.groupBy("_range").sum(size_col).collect())
    partition_offsets = list(
        accumulate(
            (
                partition_totals.get(index, 0)
                for index in range(max(partition_totals, default=0) + 1)
            ),
            initial=0,
        )
    )
    local_offset = F.sum(size_col).over(
        Window.partitionBy("_range").orderBy("_place")
    ) - F.col(size_col)
    return (
        sorted_df.withColumn(
            "offset", F.get(F.lit(partition_offsets), F.col("_range")) + local_offset
        ).drop(*position_cols),
        partition_offsets[-1],
    )


def _max_rows_per_key(spark: SparkSession, n_rows: int) -> int:
    """Return the skew threshold: the maximum rows per key in a single task, given ``n_rows`` in total."""
    return max(
        n_rows // (_SHARES_PER_TASK * shuffle_partitions(spark)), _MIN_SHARE_ROWS
    )
