"""Test that streaming results match batch results regardless of arrival order or failures."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from deadhead import DispatchTables
from deadhead.sources.incremental import KeyedTable
from deadhead.streaming import alerts, feeds, monitors
from deadhead.streaming.inputs import (
    SourceChangedError,
    read_stream,
    replay_table_as_stream,
)
from tests.builders import (
    ALTON,
    BEXLEY,
    CORBY,
    change_event,
    list_data_files,
    leg,
    read_table,
    unreadable,
    values,
    write_table,
    write_tables,
)
from tests.comparison import assert_matches_sql

STREAMS = {
    feeds.LegReplicaStream: feeds.stream_leg_replica,
    feeds.ExtractLoadStream: feeds.stream_extract_load,
    alerts.GapAlertsStream: alerts.stream_gap_alerts,
    alerts.OpenGapsStream: alerts.stream_open_gaps,
    monitors.BranchActivityStream: monitors.stream_branch_activity,
    monitors.DriverPositionStream: monitors.stream_driver_position,
    monitors.ChangeCountsStream: monitors.stream_change_counts,
}


def land_and_process_files(job, landing_dir, *batches):
    """Write each batch of rows to a landing file, then run the job with one file per micro-batch."""
    for rows in batches:
        write_table(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            job.streamed_table,
            rows,
        )
    return job.catch_up(
        read_stream(job.spark, str(landing_dir), job.streamed_table, files_per_batch=1)
    )


@pytest.mark.together
@pytest.mark.parametrize("kind", STREAMS, ids=lambda kind: kind.__name__)
def test_failure_between_batch_write_and_commit_creates_no_duplicates(
    spark, awkward_tables, tmp_path, kind
):
    class FailingStream(kind):
        def store(self, df, batch_id):
            super().store(df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped on purpose")

    rows = read_table(awkward_tables, kind.streamed_table)
    random.Random(2).shuffle(rows)
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        land_and_process_files(
            FailingStream(spark, awkward_tables, output_dir),
            landing_dir,
            rows[0::3],
            rows[1::3],
        )
    result_df = land_and_process_files(
        kind(spark, awkward_tables, output_dir), landing_dir, rows[2::3]
    )
    assert_matches_sql(result_df, STREAMS[kind], awkward_tables)


@pytest.mark.together
@pytest.mark.parametrize(
    "kind",
    [alerts.GapAlertsStream, alerts.OpenGapsStream],
    ids=lambda kind: kind.__name__,
)
def test_batches_updating_most_drivers_across_buckets_match_sql(
    spark, awkward_tables, tmp_path, kind
):
    class SmallBucketStream(kind):
        tractors_per_bucket = 2

    assert_matches_sql(
        SmallBucketStream(spark, awkward_tables, str(tmp_path)).catch_up(),
        STREAMS[kind],
        awkward_tables,
    )


def test_alert_is_raised_amended_and_withdrawn_as_late_legs_fill_gap(spark, tmp_path):
    job = alerts.GapAlertsStream(
        spark, write_tables(tmp_path / "in"), str(tmp_path / "out")
    )

    def process_legs(*legs):
        land_and_process_files(job, tmp_path / "landing", list(legs))
        return values(job.alerts.read(), "leg_number", "event", "missing_end")

    first_leg = leg(1, "A", "2024-01-15 08:00", CORBY, ALTON)
    last_leg = leg(4, "A", "2024-01-18 08:00", CORBY, ALTON)
    assert process_legs(first_leg, last_leg) == [(1, "raised", "Corby, NC")]
    assert process_legs(leg(3, "A", "2024-01-17 08:00", BEXLEY, CORBY)) == [
        (1, "amended", "Bexley, SC")
    ]
    assert process_legs(leg(2, "A", "2024-01-16 08:00", ALTON, BEXLEY)) == [
        (1, "withdrawn", "Bexley, SC")
    ]
    assert job.result().isEmpty()


def test_reassigned_leg_moves_open_gap_to_new_week_and_branch(spark, tmp_path):
    legs = [
        leg(1, "A", "2024-01-15 08:00", ALTON, BEXLEY),
        leg(2, "A", "2024-01-16 08:00", CORBY, ALTON),
        leg(3, "B", "2024-01-23 08:00", CORBY, ALTON),
    ]
    job = alerts.OpenGapsStream(
        spark, write_tables(tmp_path / "in", legheader=legs), str(tmp_path / "out")
    )

    def process_changes(*changes):
        return [
            (str(week), *rest)
            for week, *rest in values(
                land_and_process_files(job, tmp_path / "landing", list(changes))
            )
        ]

    assert process_changes() == [("2024-01-14", "570", 1, 1)]
    reassigned_leg = leg(1, "B", "2024-01-22 08:00", ALTON, BEXLEY, lgh_tractor="T2")
    assert process_changes(change_event(7, "U", "2024-01-24", reassigned_leg)) == [
        ("2024-01-21", "581", 1, 1)
    ]


def test_multi_batch_replay_loads_or_quarantines_each_line_exactly_once(
    spark, awkward_tables, tmp_path
):
    job = feeds.ExtractLoadStream(spark, awkward_tables, str(tmp_path))
    header_count = sum(count for (count,) in values(job.catch_up(), "header_lines"))
    assert job.leg_log.batches() == [0, 1, 2]
    line_ids = values(job.leg_log.read(), "line_id") + values(
        job.quarantine.read(), "line_id"
    )
    assert (
        len(line_ids)
        == len(set(line_ids))
        == len(read_table(awkward_tables, "leg_extract")) - header_count
    )

    files_before = list_data_files(tmp_path)
    job.catch_up(
        replay_table_as_stream(job.tables, "leg_extract", f"{job.output}/replay")
    )
    assert list_data_files(tmp_path) == files_before


@pytest.mark.together
@pytest.mark.parametrize("kind", STREAMS, ids=lambda kind: kind.__name__)
def test_rerun_processes_new_source_rows(spark, awkward_tables, tmp_path, kind):
    table_name = kind.streamed_table
    output_dir = str(tmp_path / "out")
    write_table(
        tmp_path / "early.parquet",
        table_name,
        read_table(awkward_tables, table_name)[::2],
    )
    initial_tables = {table_name: spark.read.parquet(str(tmp_path / "early.parquet"))}
    job = kind(
        spark,
        DispatchTables.from_folder(spark, awkward_tables).replacing(**initial_tables),
        output_dir,
    )
    job.catch_up(
        replay_table_as_stream(
            job.tables, table_name, f"{output_dir}/replay", batches=1
        )
    )
    assert_matches_sql(
        STREAMS[kind](spark, awkward_tables, output_dir), STREAMS[kind], awkward_tables
    )


def test_rejects_table_missing_streamed_rows_but_accepts_landing_directory(
    spark, tmp_path
):
    first_leg = leg(1, "A", "2024-01-15 08:00", ALTON, BEXLEY)
    second_leg = leg(2, "A", "2024-01-15 09:00", ALTON, BEXLEY)
    monitors.stream_branch_activity(
        spark,
        write_tables(tmp_path / "before", legheader=[first_leg]),
        str(tmp_path / "out"),
    )
    tables = write_tables(tmp_path / "after", legheader=[second_leg])
    with pytest.raises(SourceChangedError, match="1 streamed rows"):
        monitors.stream_branch_activity(spark, tables, str(tmp_path / "out"))
    for count, row in enumerate([first_leg, second_leg], 1):
        write_table(tmp_path / "landing" / f"{count}.parquet", "legheader", [row])
        counts_df = monitors.stream_branch_activity(
            spark, tables, str(tmp_path / "live"), str(tmp_path / "landing")
        )
        assert values(counts_df, "leg_count") == [(count,)]


LEG_NUMBER_OFFSET = 10**6
OLD_LEGS = [
    leg(LEG_NUMBER_OFFSET + day, "B", f"2023-06-0{day} 08:00", ALTON, ALTON)
    for day in (5, 6)
]
RECENT_LEGS = [leg(day, "A", f"2024-01-{day} 08:00", ALTON, BEXLEY) for day in (15, 16)]
OLD_CHANGE = change_event(1, "U", "2023-06-07", OLD_LEGS[0])
RECENT_CHANGE = change_event(2, "I", "2024-01-17", RECENT_LEGS[1])
# Per stream: (initial rows, single new row, expected result row count).
ONE_ROW_BATCHES = {
    alerts.GapAlertsStream: ([*OLD_LEGS, RECENT_LEGS[0]], RECENT_LEGS[1], 1),
    alerts.OpenGapsStream: ([OLD_CHANGE], RECENT_CHANGE, 1),
    feeds.LegReplicaStream: ([OLD_CHANGE], RECENT_CHANGE, 4),
    monitors.ChangeCountsStream: ([OLD_CHANGE], RECENT_CHANGE, 2),
}


@pytest.mark.parametrize("kind", ONE_ROW_BATCHES, ids=lambda kind: kind.__name__)
def test_micro_batch_prunes_unrelated_week_day_and_leg_range_partitions(
    spark, tmp_path, monkeypatch, kind
):
    initial_rows, new_row, expected_count = ONE_ROW_BATCHES[kind]
    job = kind(
        spark,
        write_tables(tmp_path, legheader=[*OLD_LEGS, RECENT_LEGS[0]]),
        str(tmp_path / "out"),
    )
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_is_snapshot_due", lambda *_: True)
        land_and_process_files(job, tmp_path / "landing", initial_rows)
    partition_prefixes = (
        "week_start=2023",
        "day=2023",
        f"leg_range={LEG_NUMBER_OFFSET >> 16}",
    )
    unrelated_files = {
        path: path.read_bytes()
        for path in list_data_files(tmp_path)
        if any(prefix in str(path) for prefix in partition_prefixes)
    }
    for path in unrelated_files:
        path.write_text("deliberately unreadable, made up for the test")
    land_and_process_files(job, tmp_path / "landing", [new_row])
    for path, content in unrelated_files.items():
        path.write_bytes(content)
    assert unrelated_files and job.result().count() == expected_count


@pytest.mark.parametrize(
    "kind",
    [alerts.GapAlertsStream, alerts.OpenGapsStream],
    ids=lambda kind: kind.__name__,
)
def test_micro_batch_prunes_unrelated_driver_buckets_for_large_fleet(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(kind, "tractors_per_bucket", 2)
    legs = [
        RECENT_LEGS[0],
        *(
            leg(20 + number, f"D{number}", "2024-01-15 08:00", ALTON, ALTON)
            for number in range(12)
        ),
    ]
    tables = write_tables(
        tmp_path,
        legheader=legs,
        tractorprofile=[(f"T{number}", "570") for number in range(200)],
    )
    job, (_, new_row, _) = (
        kind(spark, tables, str(tmp_path / "out")),
        ONE_ROW_BATCHES[kind],
    )
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_is_snapshot_due", lambda *_: True)
        land_and_process_files(
            job,
            tmp_path / "landing",
            legs if kind is alerts.GapAlertsStream else [OLD_CHANGE],
        )
    bucket_files = [
        path for path in list_data_files(tmp_path) if "driver_bucket=" in str(path)
    ]
    target_partition = (
        f"driver_bucket={spark.sql("SELECT pmod(hash('A'), 100)").first()[0]}"
    )
    assert job.n_buckets == 100 and len(bucket_files) > 10
    with unreadable(
        path for path in bucket_files if path.parent.name != target_partition
    ):
        assert values(
            land_and_process_files(job, tmp_path / "landing", [new_row]),
            "tractor_branch",
        ) == [("570",)]
