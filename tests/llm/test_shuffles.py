from itertools import accumulate

from pyspark.sql import functions as F

from deadhead.llm.shuffles import join_lookup, with_min_by_key, with_offsets
from tests.builders import values


def test_join_lookup_spreads_skewed_key_across_partitions_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    configure({"spark.sql.shuffle.partitions": 12})
    skewed_df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    lookup_df = (
        skewed_df.groupBy("key").agg(F.count("*").alias("n_rows")).filter("key != 1")
    )
    joined_df = join_lookup(skewed_df, F.col("key"), lookup_df, "group", F.col("id"))
    partition_counts = values(
        joined_df.groupBy(F.spark_partition_id().alias("task")).agg(
            F.count("*"), F.count("group")
        )
    )
    assert (
        sum(row[1] for row in partition_counts),
        sum(row[2] for row in partition_counts),
    ) == (30_000, 29_999)
    assert max(row[1] for row in partition_counts) < 2 * 30_000 / 12


def test_offsets_are_cumulative_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sizes = [i % 7 * 2**30 for i in range(200)]
    offsets_df, total = with_offsets(
        spark.range(200).withColumn("size", F.col("id") % 7 * 2**30), ["id"], "size"
    )
    assert [offset for _, offset in values(offsets_df, "id", "offset")] + [
        total
    ] == list(accumulate(sizes, initial=0))


def test_with_min_by_key_adds_minimum_to_each_row_and_broadcasts_only_hot_keys(spark):
    rows = [
        ("hot" if i % 3 == 0 else f"key {i % 1000}", i * 7919 % 10_007)
        for i in range(6000)
    ]
    min_by_key = dict(sorted(rows, reverse=True))
    df = spark.createDataFrame(rows, "key string, value long")
    result_df = with_min_by_key(df, "key", "value", "least")
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (key, value, min_by_key[key]) for key, value in rows
    )
    assert [
        row.key for row in spark.read.parquet(*result_df.inputFiles()).collect()
    ] == ["hot"]
    assert with_min_by_key(df.limit(0), "key", "value", "least").isEmpty()
