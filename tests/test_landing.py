"""Tests that landed legs are paired without sampling or shuffling and give the same job results as legheader."""

import shutil
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deadhead import Audit, DispatchTables, Scope
from deadhead.operators.sequences import MIN_SLICE_ROWS_SETTING
from deadhead.plans.history import gaps_of_landed_legs, land_legs_by_week
from tests.builders import (
    ALTON,
    BEXLEY,
    THREE_WEEK_LEGS,
    WEEKS,
    list_data_files,
    leg,
    get_rewritten_weeks,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def landed_tables(spark, awkward_tables, tmp_path_factory):
    """Edge-case tables with legs landed in slices small enough that the audit filters leave many of them empty."""
    landed_dir = tmp_path_factory.mktemp("landed") / "the driver's tables"
    shutil.copytree(
        awkward_tables, landed_dir, ignore=shutil.ignore_patterns("legheader.*")
    )
    spark.conf.set(MIN_SLICE_ROWS_SETTING, 2)
    try:
        land_legs_by_week(spark, awkward_tables, str(landed_dir), buckets=8)
    finally:
        spark.conf.unset(MIN_SLICE_ROWS_SETTING)
    assert (
        DispatchTables.from_folder(spark, landed_dir)
        .legs.agg(F.max("week_slice"))
        .first()[0]
        > 10
    )
    return landed_dir


@pytest.mark.parametrize("scope", [Scope(), Scope([WEEKS[1]])])
def test_audit_does_not_sample_or_shuffle_landed_legs(
    spark, landed_tables, plan_of, scope
):
    audit = Audit.of(spark, landed_tables, scope)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    for name in ("legheader", "tractorprofile", "city", "orderheader"):
        audit.tables[name]
    last_job_id = max(get_job_ids())
    plan_lines = plan_of(audit.reported_gaps).splitlines()
    assert max(get_job_ids()) == last_job_id
    shuffle_inputs = [
        child for line, child in zip(plan_lines, plan_lines[1:]) if "- Exchange" in line
    ]
    assert (
        len(shuffle_inputs) == 1 and "Aggregate(key=[driver_name" in shuffle_inputs[0]
    )


def test_skewed_driver_is_distributed_across_sorted_buckets(spark, tmp_path, configure):
    configure({MIN_SLICE_ROWS_SETTING: 32})
    start_times = [
        datetime(2024, 1, 15) + timedelta(minutes=number * 7919 % 5000)
        for number in range(8000)
    ]
    drivers = ["POOL" if number % 2 else f"D{number % 500}" for number in range(8000)]
    legs = [
        leg(n, drivers[n], str(start_times[n]), ALTON, BEXLEY, ord_hdrnumber=101)
        for n in range(8000)
    ]
    gaps_df = gaps_of_landed_legs(
        spark, write_tables(tmp_path / "in", legheader=legs), str(tmp_path / "out")
    )
    assert gaps_df.count() == len(legs) - len(set(drivers))

    buckets = [
        pq.ParquetFile(path).read()
        for path in list_data_files(tmp_path / "out" / "legheader.parquet")
    ]
    assert len(buckets) == 8 and max(map(len, buckets)) < len(legs) / 3
    sort_keys = [
        (column, "ascending")
        for column in ("week_slice", "lgh_driver1", "lgh_startdate", "lgh_number")
    ]
    assert all(
        bucket == bucket.sort_by(sort_keys, null_placement="at_start")
        for bucket in buckets
    )


def test_only_changed_weeks_are_rewritten_and_open_reader_keeps_its_snapshot(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    land_legs_by_week(
        spark,
        write_tables(tmp_path / "in", legheader=THREE_WEEK_LEGS[:5]),
        str(output_dir),
    )
    snapshot_df = DispatchTables.from_folder(spark, output_dir)["legheader"]
    totals_df = land_legs_by_week(
        spark,
        write_tables(tmp_path / "in", legheader=THREE_WEEK_LEGS[2:]),
        str(output_dir),
    )
    assert values(totals_df, "week_start", "leg_count") == [
        (WEEKS[1], 2),
        (WEEKS[2], 2),
    ]
    assert get_rewritten_weeks(spark, output_dir / "legheader.parquet", "legs") == [
        WEEKS[0],
        WEEKS[2],
    ]
    assert (
        snapshot_df.count(),
        DispatchTables.from_folder(spark, output_dir)["legheader"].count(),
    ) == (5, 4)
