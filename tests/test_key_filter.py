"""Tests that KeyFilter has no false negatives and a low false positive rate."""

import pytest
from pyspark.sql import functions as F

from deadhead.operators.key_filter import KeyFilter
from tests.builders import values

INT64_BOUNDARY_VALUES = [-(2**63), -(2**63) + 1, -1, 0, 1, 2**53 + 1, 2**63 - 1]


@pytest.mark.parametrize(
    "limits", [{}, {"max_words": 4, "max_ranges": 2}, {"max_words": 1, "max_ranges": 1}]
)
def test_no_false_negatives_at_any_size_limit(spark, limits):
    edge_cases_df = spark.createDataFrame(
        [(key,) for key in (*INT64_BOUNDARY_VALUES, *INT64_BOUNDARY_VALUES, None)],
        "id long",
    )
    keys_df = spark.range(500).select(F.xxhash64("id").alias("id")).union(edge_cases_df)
    key_filter = KeyFilter.of(keys_df, **limits)
    assert values(keys_df.filter(~key_filter.admits(F.col("id")))) == [(None,)]
    assert key_filter.n_words <= limits.get("max_words", 512) and len(
        key_filter.ranges
    ) <= limits.get("max_ranges", 16)


def test_false_positive_rate_is_below_two_percent_for_sparse_keys(spark):
    key_filter = KeyFilter.of(spark.range(0, 200_000, 20))
    assert (
        10_000
        <= spark.range(200_000).filter(key_filter.admits(F.col("id"))).count()
        < 10_000 + 0.02 * 190_000
    )


def test_falls_back_to_ranges_when_keys_exceed_bloom_filter_capacity(spark):
    keys_df = (
        spark.range(5000, 9000).union(spark.range(70_000, 71_000)).union(spark.range(1))
    )
    key_filter = KeyFilter.of(keys_df, max_words=2, max_ranges=3)
    assert (key_filter.n_words, key_filter.ranges) == (
        0,
        ((0, 0), (5000, 8999), (70_000, 70_999)),
    )
    assert (
        spark.range(100_000).filter(key_filter.admits(F.col("id").cast("int"))).count()
        == 5001
    )


def test_empty_filter_rejects_all_rows(spark):
    assert (
        spark.range(5)
        .filter(KeyFilter.of(spark.range(0)).admits(F.col("id")))
        .isEmpty()
    )
