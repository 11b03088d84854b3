"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from deadhead import Audit, sample_runs
from deadhead.operators.joins import aggregate_per_key
from deadhead.plans import history, scorecards
from deadhead.workspace import get_hadoop_fs_and_path, get_shared_dir


def test_audit_pushes_down_filters_prunes_columns_and_shuffles_legs_once(
    spark, sample_tables, plan_of
):
    plan = plan_of(sample_runs.gap_miles(spark, sample_tables / "sf0.001"))
    (scan,) = (
        line for line in plan.splitlines() if "FileScan" in line and "legheader" in line
    )
    assert "GreaterThanOrEqual(lgh_startdate,2024-01-14T00:00)" in scan
    assert "LessThan(lgh_startdate,2024-01-21T00:00)" in scan
    assert "EqualTo(lgh_outstatus,CMP)" in scan
    assert "cmp_id_start" not in scan and "lgh_updatedby" not in scan
    assert re.findall(r"- Exchange (\w+\(\w+)", plan) == [
        "hashpartitioning(driver_name"
    ]
    assert plan.count("- Window ") == 1
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_daily_run_on_landed_legs_prunes_other_week_partitions(
    spark, awkward_tables, tmp_path
):
    history.land_legs_by_week(spark, awkward_tables, str(tmp_path))
    shutil.copy(awkward_tables / "tractorprofile.parquet", tmp_path)
    legs = sample_runs.scope_legs(spark, tmp_path)
    for path in (tmp_path / "legheader.parquet").rglob("part-*"):
        if path.parent.name != "week_start=2024-01-14":
            path.write_text("deliberately unreadable, made up for the test")
    assert legs.count() == sample_runs.scope_legs(spark, awkward_tables).count() > 0


def test_top_lanes_apply_partial_window_limit_before_shuffle(
    spark, sample_tables, plan_of
):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(scorecards.top_gap_lanes(spark, sample_tables / "sf0.001")),
    )


def test_gap_detail_does_not_force_broadcast_joins(
    spark, sample_tables, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "Broadcast" not in plan_of(
        sample_runs.gap_detail(spark, sample_tables / "sf0.001")
    )


def test_detail_filters_legs_before_shuffling_all_columns(
    spark, sample_tables, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.debug.maxToStringFields": 100,
        }
    )
    plan = plan_of(Audit.of(spark, sample_tables / "sf0.001").detail_legs, "formatted")
    full_row_shuffle_keys = re.findall(
        r"Exchange\nInput .*update_user.*\nArguments: hashpartitioning\((\w+)", plan
    )
    assert full_row_shuffle_keys == ["tractor", "leg_number"]


@pytest.mark.parametrize(
    "job", [scorecards.branch_scorecard, sample_runs.flagged_orders]
)
def test_legs_and_gaps_are_counted_from_one_scan(
    spark, sample_tables, configure, plan_of, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        len(
            re.findall(
                "FileScan.*legheader", plan_of(job(spark, sample_tables / "sf0.001"))
            )
        )
        == 1
    )


def test_row_numbering_uses_reliable_checkpoint_instead_of_executor_cache(
    spark, awkward_tables, tiny_slices
):
    def count_checkpoints():
        fs, pattern = get_hadoop_fs_and_path(
            spark, f"{spark.sparkContext.getCheckpointDir()}/rdd-*"
        )
        return len(fs.globStatus(pattern))

    get_shared_dir(spark)
    initial_count = count_checkpoints()
    persisted_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    sample_runs.gap_summary(spark, awkward_tables)
    assert count_checkpoints() == initial_count + 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_rdd_ids


def test_aqe_splits_skewed_partition_in_join_to_per_key_aggregates(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 4 = 0, id, -1)")
    )
    joined_df = df.join(
        aggregate_per_key(df, ["key"], F.count("*").alias("rows")), "key"
    )
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)
