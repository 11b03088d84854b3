"""Tests for persisted job output, focusing on idempotent reruns and failure recovery."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deadhead import Edition, Scope
from deadhead.plans import corrections, history, ingest
from deadhead.sources import files
from deadhead.sources.editions import StagedEdition
from deadhead.sources.incremental import KeyedTable
from deadhead.sources.tables import DispatchTables
from tests.builders import (
    ALTON,
    BEXLEY,
    CORBY,
    THREE_WEEK_LEGS,
    WEEKS,
    change_event,
    list_data_files,
    leg,
    get_rewritten_weeks,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows


def read_in_file_order(folder):
    return pa.concat_tables(
        pq.ParquetFile(path).read() for path in sorted(list_data_files(folder))
    )


def test_backfill_handles_min_and_max_dates(spark, tmp_path):
    days = ["0001-01-01", "0001-01-02", "9999-12-30", "9999-12-31"]
    tables = write_tables(
        tmp_path,
        legheader=[leg(n, "A", day, ALTON, BEXLEY) for n, day in enumerate(days, 1)],
    )
    assert values(history.report_backfill(spark, tables), "leg_number") == [(1,), (3,)]


def test_backfill_resumes_after_failure_and_can_reprocess_one_week(
    spark, tmp_path, monkeypatch
):
    tables = write_tables(tmp_path / "in", legheader=THREE_WEEK_LEGS)
    output = tmp_path / "out"
    write_weeks = StagedEdition.write_weeks

    def fail_before_writing_last_summary(staged_edition, table, df, weeks):
        if str(WEEKS[2]) in weeks and table == "summary":
            raise InterruptedError
        write_weeks(staged_edition, table, df, weeks)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedEdition, "write_weeks", fail_before_writing_last_summary)
        history.report_backfill(spark, tables, str(output), weeks_per_pass=2)
    last_committed = Edition.open(spark, output)
    assert (
        last_committed.parts("summary")
        == last_committed.parts("detail")
        == [str(week) for week in WEEKS[:2]]
    )
    assert values(
        history.report_backfill(spark, tables, str(output)), "leg_number"
    ) == [(1,), (3,), (5,)]
    assert (
        get_rewritten_weeks(spark, output, "summary")
        == get_rewritten_weeks(spark, output, "detail")
        == [WEEKS[2]]
    )

    corrected_tables = write_tables(
        tmp_path / "corrected", legheader=THREE_WEEK_LEGS[2:3]
    )
    reprocessed_df = history.report_backfill(
        spark, corrected_tables, str(output), Scope([WEEKS[1]])
    )
    assert values(reprocessed_df, "leg_number") == [(1,), (5,)]
    assert values(Edition.open(spark, output).read("detail"), "leg_number") == [
        (1,),
        (2,),
        (5,),
        (6,),
    ]
    assert (
        get_rewritten_weeks(spark, output, "summary")
        == get_rewritten_weeks(spark, output, "detail")
        == [WEEKS[1]]
    )


def test_backfill_rebuilds_weeks_with_changed_legs_lookups_or_branches(spark, tmp_path):
    def backfill(name, scope=Scope(), **tables):
        df = history.report_backfill(
            spark, write_tables(tmp_path / name, **tables), str(tmp_path / "out"), scope
        )
        return values(df, "leg_number", "fleet_manager")

    assert (
        backfill("one branch", Scope(branches=["581"]), legheader=THREE_WEEK_LEGS[:5])
        == []
    )
    assert backfill("all branches", legheader=THREE_WEEK_LEGS[:5]) == [
        (1, "M1"),
        (3, "M1"),
    ]
    assert backfill("one week grows, one goes", legheader=THREE_WEEK_LEGS[2:]) == [
        (3, "M1"),
        (5, "M2"),
    ]
    assert get_rewritten_weeks(spark, tmp_path / "out", "summary") == [
        WEEKS[0],
        WEEKS[2],
    ]
    assert backfill(
        "new manager", legheader=THREE_WEEK_LEGS[2:], manpowerprofile=[("A", "M9")]
    ) == [(3, "M9"), (5, None)]


def test_refresh_interrupted_between_writes_loses_no_changes(
    spark, tmp_path, monkeypatch
):
    changes = [change_event(1, "D", "2024-01-17", {"lgh_number": 4})]
    tables = write_tables(tmp_path, legheader=THREE_WEEK_LEGS, leg_changes=changes)
    output = str(tmp_path / "out")
    write_weeks = StagedEdition.write_weeks

    def fail_after_writing_change(staged_edition, *args):
        write_weeks(staged_edition, *args)
        if staged_edition.edition.number == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedEdition, "write_weeks", fail_after_writing_change)
        history.refresh_changed_weeks(spark, tables, output)
    assert values(Edition.open(spark, output).read("gaps"), "leg_number") == [
        (1,),
        (3,),
        (5,),
    ]
    assert values(
        history.refresh_changed_weeks(spark, tables, output), "leg_number"
    ) == [(1,), (5,)]


def test_refresh_rewrites_only_old_and_new_weeks_of_a_moved_leg(spark, tmp_path):
    changes = [
        change_event(
            1, "U", "2024-01-23 12:00", leg(4, "B", "2024-01-21 08:00", CORBY, CORBY)
        ),
        change_event(2, "U", "2024-01-24 00:00", THREE_WEEK_LEGS[3]),
    ]
    tables = write_tables(
        tmp_path / "in", legheader=THREE_WEEK_LEGS, leg_changes=changes
    )
    output = tmp_path / "out"

    def refresh(**date_bounds):
        gaps = history.refresh_changed_weeks(spark, tables, str(output), **date_bounds)
        return [leg_number for (leg_number,) in values(gaps, "leg_number")]

    assert refresh(until=date(2024, 1, 1)) == [1, 3, 5]
    assert refresh(until=date(2024, 1, 24)) == [1, 4, 5]
    assert refresh(until=date(2024, 1, 24)) == [1, 4, 5]
    assert get_rewritten_weeks(spark, output, "gaps") == WEEKS[1:]
    assert refresh(until=date(2024, 1, 25)) == [1, 3, 5]
    assert get_rewritten_weeks(spark, output, "gaps") == WEEKS[1:]


def test_landing_is_idempotent_and_incomplete_copy_fails_reconciliation(
    spark, awkward_tables, tmp_path, monkeypatch
):
    for _ in range(2):
        history.land_legs_by_week(spark, awkward_tables, str(tmp_path))
    landed, source = (
        DispatchTables.from_folder(spark, folder)
        for folder in (tmp_path, awkward_tables)
    )
    assert_same_rows(landed["legheader"], source["legheader"])

    original_paths = set(tmp_path.rglob("*"))
    write = history.write_landed
    monkeypatch.setattr(
        history,
        "write_landed",
        lambda staging, legs, *args: write(staging, legs.limit(9), *args),
    )
    with pytest.raises(history.ReconciliationError):
        history.land_legs_by_week(spark, awkward_tables, str(tmp_path), buckets=2)
    assert set(tmp_path.rglob("*")) == original_paths


def test_landing_rejects_output_paths_that_resolve_to_the_source(spark, tmp_path):
    tables = write_tables(tmp_path / "dispatch tables", legheader=THREE_WEEK_LEGS)
    (tmp_path / "link").symlink_to(tables)
    for output in (tables, f"file://{tables}/", tmp_path / "link"):
        with pytest.raises(files.PathOverlapError):
            history.land_legs_by_week(spark, tables, str(output))
    assert pq.read_table(tables / "legheader.parquet").num_rows == len(THREE_WEEK_LEGS)


def test_replica_ignores_duplicate_and_stale_changes(spark, tmp_path):
    def merge(name, *changes):
        tables = write_tables(
            tmp_path / name, legheader=THREE_WEEK_LEGS[:3], leg_changes=list(changes)
        )
        return values(
            ingest.merge_leg_changes(spark, tables, str(tmp_path / "out")),
            "lgh_number",
            "last_change_id",
        )

    delete = change_event(5, "D", "2024-01-20", {"lgh_number": 1})
    update = change_event(6, "U", "2024-01-20", THREE_WEEK_LEGS[1])
    assert merge("first", delete, update) == [(2, 6), (3, None)]
    late_changes = [
        change_event(3, "U", "2024-01-30", THREE_WEEK_LEGS[0]),
        change_event(4, "D", "2024-01-30", {"lgh_number": 2}),
    ]
    assert merge("second", update, *late_changes) == [(2, 6), (3, None)]


def test_gap_ledger_merge_is_idempotent(spark, tmp_path):
    changes = [
        change_event(
            1, "I", "2024-01-25", leg(7, "A", "2024-01-08 20:00", BEXLEY, CORBY)
        ),
        change_event(
            2, "U", "2024-01-25", leg(4, "A", "2024-01-16 08:00", ALTON, ALTON)
        ),
        change_event(
            3, "I", "2024-01-25", leg(8, "B", "2024-01-24 08:00", CORBY, ALTON)
        ),
    ]
    tables = write_tables(
        tmp_path / "in", legheader=THREE_WEEK_LEGS, leg_changes=changes
    )
    for _ in range(2):
        ledger = corrections.gap_ledger_merge(spark, tables, str(tmp_path / "out"))
        assert values(ledger, "leg_number", "state", "missing_end") == [
            (1, "closed", "Corby, NC"),
            (3, "changed", "Alton, GA"),
            (5, "open", "Corby, NC"),
            (6, "new", "Corby, NC"),
        ]


def test_keyed_table_reads_are_consistent_across_snapshots_retries_and_uncommitted_batches(
    spark, tmp_path
):
    def make_df(*pairs):
        return spark.createDataFrame(
            pa.table(list(zip(*pairs)), names=["key", "amount"])
        )

    initial_df = make_df(("a", 0), ("b", 0), (None, 0))
    table = KeyedTable(
        spark, str(tmp_path), initial_df.schema, ["key"], initial_df, snapshot_after=3
    )
    table.upsert(make_df(("a", 1)), 0)
    table.upsert(make_df(("c", 2), (None, 2)), 1)
    table.upsert(make_df(("c", 3)), 2)
    table.upsert(make_df(("first attempt", 4)), 3)
    table.upsert(make_df(("b", 4)), 3)
    table.upsert(make_df(("unfinished", 5)), 4)
    (tmp_path / "changes" / "batch=4" / "_SUCCESS").unlink()

    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch=0",
        "batch=3",
    ]
    assert values(table.read()) == [(None, 2), ("a", 1), ("b", 4), ("c", 3)]
    assert values(table.read(before=3)) == [(None, 2), ("a", 1), ("b", 0), ("c", 3)]
    assert values(table.read(before=0)) == values(initial_df)


def test_large_backlog_immediately_triggers_a_partitioned_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("deadhead.sources.incremental._BACKLOG_BYTES", 20_000)
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, half bigint", ["id"], folders_by=["half"]
    )
    for row_count in (5, 20_000):
        table.upsert(
            spark.range(row_count, numPartitions=1).selectExpr("id", "id % 2 AS half")
        )
    assert sorted(
        path.relative_to(tmp_path).parts[1:]
        for path in tmp_path.glob("snapshots/*/half=*")
    ) == [
        ("batch=1", "half=0"),
        ("batch=1", "half=1"),
    ]


def test_keyed_table_cleans_up_old_batches_from_the_current_run_only(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "id bigint, amount bigint", ["id"], snapshot_after=2
        )

    open_table().upsert(spark.range(9).selectExpr("id", "0L AS amount"))
    table = open_table()
    for batch_id in range(1, 8):
        table.upsert(
            spark.range(batch_id, batch_id + 1).selectExpr("id", "id AS amount")
        )
    assert values(table.read()) == [(row_id, row_id % 8) for row_id in range(9)]
    assert values(table.read(before=7))[7] == (7, 0)
    assert sorted(str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")) == [
        *("changes/batch=0", "changes/batch=6", "changes/batch=7"),
        *("snapshots/batch=5", "snapshots/batch=7"),
    ]
