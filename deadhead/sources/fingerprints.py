"""Compare tables by summing row hashes. Only the sums are shuffled, and row order and file layout have no effect."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of ``columns``."""
    # xxhash64 skips nulls, so include a null flag per column to capture their positions.
    return F.expr(
        f"xxhash64({', '.join(f'`{column}`, isnull(`{column}`)' for column in columns)})"
    )


def hash_sum(hash_col: Column) -> Column:
    """Sum ``hash_col``. The signed 32-bit halves are summed separately as longs, which is far cheaper than decimals."""
    high = F.shiftright(hash_col, 32)
    low = F.shiftright(F.shiftleft(hash_col, 32), 32)
    return F.sum(high).cast("decimal(19, 0)") * 2**32 + F.sum(low)


def compute_fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return a content fingerprint for each non-empty table, reading all ``tables`` in a single job."""
    hash_dfs = (
        df.select(F.lit(name), row_hash(*df.columns)) for name, df in tables.items()
    )
    sums_df = (
        reduce(DataFrame.union, hash_dfs)
        .toDF("name", "hash")
        .groupBy("name")
        .agg(hash_sum(F.col("hash")))
    )
    return {name: int(total) for name, total in sums_df.collect()}


def find_differing_weeks(left_df: DataFrame, right_df: DataFrame) -> list[str]:
    """Return the ``week_start`` values whose rows differ between two DataFrames with the same columns."""
    week = F.col("week_start").cast("string")
    hash_col = row_hash(*left_df.columns)
    null = F.lit(None)
    hashes_df = (
        left_df.select(week, hash_col, null)
        .union(right_df.select(week, null, hash_col))
        .toDF("week", "own", "other")
    )
    sums_df = hashes_df.groupBy("week").agg(
        hash_sum(F.col("own")), hash_sum(F.col("other"))
    )
    return sorted(
        week for week, left_sum, right_sum in sums_df.collect() if left_sum != right_sum
    )
