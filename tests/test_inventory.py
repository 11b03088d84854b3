"""Tests that incremental runs read only new files and the weeks they may affect, without missing any changes."""

import random
from datetime import date

import pytest

from deadhead import Audit, DispatchTables, Edition
from deadhead.operators.versions import apply_changes
from deadhead.plans import history, ingest
from deadhead.sources.editions import StagedEdition
from deadhead.streaming import monitors
from tests.builders import (
    ALTON,
    BEXLEY,
    CORBY,
    WEEKS,
    change_event,
    list_data_files,
    leg,
    get_rewritten_weeks,
    unreadable,
    values,
    write_table,
    write_tables,
)
from tests.comparison import assert_same_rows

INCREMENTAL_TABLES = ("legheader", "orderheader", "leg_changes")


class IncrementalDispatchTables:
    """Test dataset that stores incremental tables as directories, with one leg file and one order file per week."""

    def __init__(self, folder):
        self.folder = write_tables(folder)
        for name in INCREMENTAL_TABLES:
            (folder / f"{name}.parquet").unlink()
        self.put("leg_changes", "empty", [])
        for index, week in enumerate(WEEKS):
            base_id = 1000 * (index + 1)
            legs = [
                leg(base_id, "A", f"{week} 08:00", ALTON, BEXLEY),
                leg(base_id + 1, "A", f"{week} 20:00", CORBY, ALTON),
            ]
            self.put("legheader", index, legs)
            self.put(
                "orderheader", index, [(row["ord_hdrnumber"], "ACME") for row in legs]
            )

    def put(self, table, name, rows):
        write_table(self.file(table, name), table, rows)

    def file(self, table, name):
        return self.folder / f"{table}.parquet" / f"file [{name}].parquet"

    def files(self):
        return [
            path
            for table in INCREMENTAL_TABLES
            for path in (self.folder / f"{table}.parquet").iterdir()
        ]

    def files_of_weeks(self, *indexes):
        return [
            self.file(table, index)
            for table in INCREMENTAL_TABLES[:2]
            for index in indexes
        ]


@pytest.fixture
def dispatch(tmp_path):
    return IncrementalDispatchTables(tmp_path / "dispatch tables")


def test_refresh_skips_unchanged_input_and_reads_one_week_for_late_change(
    spark, dispatch, tmp_path
):
    output_dir = tmp_path / "out"

    def refresh(day):
        gaps_df = history.refresh_changed_weeks(
            spark, dispatch.folder, str(output_dir), date(2024, 2, day)
        )
        return [number for (number,) in values(gaps_df, "leg_number")]

    dispatch.put(
        "leg_changes",
        "new",
        [change_event(50, "D", "2024-01-25", {"lgh_number": 3001})],
    )
    dispatch.put(
        "legheader", "entered late", [leg(2002, "B", "2024-01-08 08:00", ALTON, ALTON)]
    )
    assert refresh(1) == [1000, 2000]
    initial_files = list_data_files(output_dir)
    with unreadable(dispatch.files()):
        assert refresh(1) == refresh(2) == [1000, 2000]
    assert list_data_files(output_dir) == initial_files

    dispatch.put(
        "leg_changes",
        "late",
        [change_event(7, "D", "2024-01-16", {"lgh_number": 2001})],
    )
    with unreadable(
        [*dispatch.files_of_weeks(0, 2), dispatch.file("leg_changes", "new")]
    ):
        assert refresh(2) == [1000]
    assert get_rewritten_weeks(spark, output_dir, "gaps") == [WEEKS[1]]


def test_backfill_tracks_changes_only_to_referenced_orders(spark, dispatch, tmp_path):
    output_dir = tmp_path / "out"

    def backfill():
        history.report_backfill(spark, dispatch.folder, str(output_dir))
        return Edition.open(spark, output_dir)

    initial_edition = backfill()
    with unreadable(dispatch.files()):
        assert backfill() == initial_edition
        dispatch.put("orderheader", "unrelated", [(9000, "ACME")])
        assert backfill() == initial_edition

    with unreadable(dispatch.files_of_weeks(0, 1)):
        dispatch.put("orderheader", "next to a used one", [(3102, "ACME")])
        assert backfill().tables == initial_edition.tables
        dispatch.put("orderheader", 2, [(3100, "ACME"), (3101, "OTHER")])
        assert values(backfill().read("detail", [WEEKS[2]]), "bill_to") == [
            ("ACME",),
            ("OTHER",),
        ]
    assert (
        get_rewritten_weeks(spark, output_dir, "detail") == [WEEKS[2]]
        and get_rewritten_weeks(spark, output_dir, "summary") == []
    )


def test_compaction_triggers_no_reprocessing_and_file_deletion_clears_its_week(
    spark, dispatch, tmp_path
):
    output_dir = str(tmp_path / "out")
    history.report_backfill(spark, dispatch.folder, output_dir)
    legs_df = DispatchTables.from_folder(spark, dispatch.folder)["legheader"].filter(
        "lgh_number < 3000"
    )
    dispatch.put("legheader", "compacted", legs_df.toArrow().to_pylist()[::-1])
    for index in (0, 1):
        dispatch.file("legheader", index).unlink()
    assert history.report_backfill(spark, dispatch.folder, output_dir).count() == 3
    assert Edition.open(spark, output_dir).number == 1

    dispatch.file("legheader", 2).unlink()
    assert values(
        history.report_backfill(spark, dispatch.folder, output_dir), "leg_number"
    ) == [(1000,), (2000,)]


def test_change_detection_compares_rows_for_derived_tables(spark, dispatch, tmp_path):
    tables = DispatchTables.from_folder(spark, dispatch.folder)
    for upper_bound, expected_gaps in ((2000, 1), (3000, 2)):
        filtered_tables = tables.replacing(
            legheader=tables["legheader"].filter(f"lgh_number < {upper_bound}")
        )
        assert (
            history.refresh_changed_weeks(
                spark, filtered_tables, str(tmp_path / "out")
            ).count()
            == expected_gaps
        )


def test_incremental_refresh_matches_full_audit_after_random_changes(
    spark, dispatch, tmp_path
):
    rng = random.Random(5)
    change_ids = random.Random(6).sample(range(100), 100)

    def random_leg(number):
        start = f"2024-{rng.randint(1, 3):02}-{rng.randint(1, 28):02} 08:00"
        cities = rng.choices([ALTON, BEXLEY, CORBY], k=2)
        return leg(
            number,
            "A",
            rng.choice([start] * 9 + [None]),
            *cities,
            ord_hdrnumber=10_000 * rng.randrange(40),
        )

    def random_change():
        return change_event(
            change_ids.pop(),
            rng.choice("UUD"),
            "2024-04-01",
            random_leg(10_000 * rng.randrange(70)),
        )

    for step in range(4):
        numbers = range(60) if step == 0 else [60 + step]
        dispatch.put(
            "legheader",
            f"step {step}",
            [random_leg(10_000 * number) for number in numbers],
        )
        dispatch.put("leg_changes", step % 3, [random_change() for _ in range(3)])
        dispatch.put(
            "orderheader",
            "most",
            [(10_000 * number,) for number in range(40) if number != 7 * step],
        )
        refreshed_df = history.refresh_changed_weeks(
            spark, dispatch.folder, str(tmp_path / "out")
        )
        tables = DispatchTables.from_folder(spark, dispatch.folder)
        audit = Audit(
            tables.replacing(
                legheader=apply_changes(tables["legheader"], tables["leg_changes"])
            )
        )
        assert_same_rows(
            refreshed_df, audit.reported_gaps.select(*refreshed_df.columns)
        )


def test_cdc_merge_reads_only_new_files_and_applies_late_changes(
    spark, dispatch, tmp_path
):
    def merge_and_count():
        return ingest.merge_leg_changes(
            spark, dispatch.folder, str(tmp_path / "out")
        ).count()

    dispatch.put(
        "leg_changes",
        "new",
        [change_event(50, "D", "2024-01-25", {"lgh_number": 3001})],
    )
    assert merge_and_count() == 5
    initial_files = list_data_files(tmp_path / "out")
    with unreadable(dispatch.files()):
        assert (
            merge_and_count() == 5
            and list_data_files(tmp_path / "out") == initial_files
        )
        dispatch.put(
            "leg_changes",
            "late",
            [change_event(7, "D", "2024-01-16", {"lgh_number": 2001})],
        )
        assert merge_and_count() == 4


def test_stream_reads_only_new_files_and_does_not_double_count_after_failure_before_commit(
    spark, dispatch, tmp_path, monkeypatch
):
    def run_and_count_legs():
        daily_activity_df = monitors.stream_branch_activity(
            spark, dispatch.folder, str(tmp_path / "out")
        )
        return sum(count for (count,) in values(daily_activity_df, "leg_count"))

    def raise_interrupted(*_, **__):
        raise InterruptedError

    assert run_and_count_legs() == 6
    with unreadable(dispatch.files()):
        assert run_and_count_legs() == 6
        dispatch.put(
            "legheader", "late", [leg(7, "A", "2024-01-08 08:00", ALTON, BEXLEY)]
        )
        assert run_and_count_legs() == 7

    dispatch.put("legheader", "later", [leg(8, "A", "2024-01-08 09:00", ALTON, BEXLEY)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedEdition, "note", raise_interrupted)
        run_and_count_legs()
    assert run_and_count_legs() == 8
