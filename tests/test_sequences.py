"""Tests for sliced window functions and row numbering against pure Python reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from deadhead.operators.numbering import number_rows
from deadhead.operators.sequences import (
    MAX_SLICES_SETTING,
    MIN_SLICE_ROWS_SETTING,
    RunningAggregate,
    Sequences,
)


def generate_random_rows():
    choice = random.Random(3).choice
    keys = ["hot"] * 8 + [None] * 3 + list("abcdefgh")
    times = [None, 1, 2, 2, 2, 2, 3]
    return [
        (choice(keys), choice(times), number, choice([None, -4, 0, 7, number]))
        for number in range(900)
    ]


def reference_window_results(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1] or 0, row[2]))
    for key, partition in groupby(sorted_rows, key=lambda row: row[0]):
        partition = list(partition)
        for index, (_, _, number, _) in enumerate(partition):
            earlier = [row[3] for row in partition[:index] if row[3] is not None]
            later = [row[3] for row in partition[index + 1 :] if row[3] is not None]
            next_number = (
                partition[index + 1][2]
                if key is not None and index + 1 < len(partition)
                else None
            )
            yield number, next_number, sum(earlier), max(earlier, default=None), len(
                later
            ), min(later, default=None)


@pytest.mark.parametrize(
    ("min_rows", "max_slices"),
    [(1, 10_000), (5, 10_000), (64, 10_000), (2, 12), (4096, 32)],
    ids=[
        "every row a slice",
        "short slices",
        "sampled cuts",
        "thinned sample",
        "no cuts",
    ],
)
def test_window_results_are_independent_of_slice_size(
    spark, configure, min_rows, max_slices
):
    configure({MIN_SLICE_ROWS_SETTING: min_rows, MAX_SLICES_SETTING: max_slices})
    rows = generate_random_rows()
    df = spark.createDataFrame(rows, "key string, time int, number long, amount int")
    result_df = (
        Sequences.of(df, ["key"], ["time", "number"])
        .with_next("number")
        .with_earlier(
            total=RunningAggregate.sum("amount"), most=RunningAggregate.max("amount")
        )
        .with_later(
            filled=RunningAggregate.count(F.isnotnull("amount")),
            least=RunningAggregate.min("amount"),
        )
        .rows
    )
    assert set(result_df.columns) == {
        *df.columns,
        "next_number",
        "total",
        "most",
        "filled",
        "least",
    }
    actual = result_df.select(
        "number", "next_number", "total", "most", "filled", "least"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(reference_window_results(rows))


@pytest.mark.parametrize("already_shuffled_by_key", [False, True])
def test_skewed_key_with_tied_timestamps_is_spread_across_partitions(
    spark, configure, already_shuffled_by_key
):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    row_count = 600_000
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(row_count).select("id", key.alias("key"), F.lit(0).alias("time"))
    df = df.repartition("key") if already_shuffled_by_key else df
    paired_df = Sequences.of(df, ["key"], ["time", "id"]).with_next("id").rows
    hot_key_pairs = F.count_if(
        (F.col("key") == -1) & (F.col("next_id") == F.col("id") + 2)
    )
    partition_stats = (
        paired_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("size"), hot_key_pairs.alias("pairs"))
        .collect()
    )
    assert sum(stats.pairs for stats in partition_stats) == row_count // 2 - 1
    assert max(stats.size for stats in partition_stats) < row_count / 8


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_row_numbers_are_consecutive_across_partitions(spark, configure, count):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(count).withColumn("group", F.col("id") * 7919 % 13)
    actual = number_rows(df, ["group", "id"]).select("row_no", "id").collect()
    expected = sorted(range(count), key=lambda row_id: (row_id * 7919 % 13, row_id))
    assert list(map(tuple, actual)) == list(enumerate(expected, 1))
