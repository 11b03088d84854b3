"""Tests for non-broadcast order joins: a weekly audit shuffles few unrelated orders, and order 0 causes no skew."""

import re

import pytest
from pyspark.sql import functions as F

from deadhead import Audit, Scope, sample_runs
from deadhead.catalog import JOBS
from deadhead.operators.lookups import with_order
from deadhead.schemas import TABLES
from tests.builders import values
from tests.comparison import assert_matches_sql, run_job

WEEK_SCOPE = Scope.of_run(sample_runs.MID_JANUARY)


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_weekly_prefilter_keeps_all_referenced_orders_with_few_false_positives(
    spark, sample_tables, no_broadcasts
):
    audit = Audit.of(spark, sample_tables / "sf0.01", WEEK_SCOPE)
    all_keys, filtered_keys = (
        set(values(tables["orderheader"], "ord_hdrnumber"))
        for tables in (audit.tables, audit.lookups)
    )
    referenced_keys = all_keys.intersection(
        values(WEEK_SCOPE.candidates(audit.tables.legs), "leg_order")
    )
    assert (
        referenced_keys <= filtered_keys
        and len(filtered_keys) < 1.02 * len(referenced_keys) < len(all_keys) / 10
    )


def test_broadcastable_orders_are_not_prefiltered(spark, sample_tables):
    audit = Audit.of(spark, sample_tables / "sf0.01", WEEK_SCOPE)
    assert audit.lookups["orderheader"] is audit.tables["orderheader"]


@pytest.mark.parametrize("job", [sample_runs.gap_miles, sample_runs.gap_detail])
def test_order_filters_are_pushed_down_before_shuffle(
    spark, sample_tables, no_broadcasts, plan_of, job
):
    plan = plan_of(job(spark, sample_tables / "sf0.001"))
    scans = [
        scan
        for scan in re.findall("FileScan.*orderheader.*", plan)
        if "EqualTo(ord_hdrnumber,0)]" not in scan
    ]
    assert scans and all(
        re.search("PushedFilters: .*LessThanOrEqual.ord_hdrnumber", scan)
        for scan in scans
    )
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\((?:ord_hdrnumber|_order)#.*\n(?:.*Project.*\n)?(.*)",
        plan,
    )
    assert shuffle_inputs and all(
        re.search("Filter .*xxhash64.ord_hdrnumber", child) for child in shuffle_inputs
    )


def test_zero_and_null_order_keys_cause_no_skew_without_aqe(
    spark, no_broadcasts, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    orders_df = spark.range(9000).selectExpr(
        "id AS ord_hdrnumber", "concat('C', id) AS ord_billto"
    )
    legs_df = spark.range(9000).selectExpr(
        "id AS leg_number", "CASE id % 3 WHEN 1 THEN 0 WHEN 2 THEN id END AS leg_order"
    )
    joined_df = with_order(legs_df, orders_df.to(TABLES["orderheader"])).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        joined_df.filter(
            "order_number <=> leg_order AND bill_to <=> concat('C', leg_order)"
        ).count()
        == 9000
    )
    assert max(
        values(
            joined_df.groupBy("task").agg(F.count(F.struct("bill_to")).alias("legs")),
            "legs",
        )
    ) < (1400,)


@pytest.mark.together
@pytest.mark.parametrize(
    "name",
    ["gap_summary", "gap_detail", "flag_gaps", "operations_report", "branch_scorecard"],
)
def test_jobs_match_reference_sql_without_broadcast_joins(
    spark, awkward_tables, no_broadcasts, name
):
    assert_matches_sql(run_job(name, spark, awkward_tables), JOBS[name], awkward_tables)
