"""Tests that single-week runs read the history they need and preserve other weeks' results."""

from datetime import date, datetime

import pytest

from deadhead import Scope
from deadhead.models.forecast import branch_gap_forecast
from deadhead.plans.blind_spots import cross_week_gaps
from deadhead.plans.corrections import gap_ledger_merge
from deadhead.plans.estimates import approx_gap_reach, combine_sketches
from deadhead.plans.quality import overlapping_legs
from deadhead.sources.stamps import ScopeMismatchError
from tests.builders import (
    ALTON,
    BEXLEY,
    CORBY,
    THREE_WEEK_LEGS,
    WEEKS,
    change_event,
    leg,
    values,
    write_tables,
)


def test_single_week_merge_closes_only_in_scope_gaps_and_reports_their_original_values(
    spark, tmp_path
):
    def merge(week, *changes):
        tables = write_tables(
            tmp_path / f"in-{len(changes)}",
            legheader=THREE_WEEK_LEGS,
            leg_changes=list(changes),
        )
        ledger = gap_ledger_merge(spark, tables, str(tmp_path / "out"), Scope([week]))
        return values(ledger, "leg_number", "state", "missing_end")

    unchanged_gaps = (1, "open", "Corby, NC"), (5, "open", "Corby, NC")
    edit = change_event(
        1, "U", "2024-01-25", leg(4, "A", "2024-01-16 08:00", ALTON, ALTON)
    )
    assert merge(WEEKS[1], edit) == [
        unchanged_gaps[0],
        (3, "changed", "Alton, GA"),
        unchanged_gaps[1],
    ]
    repair = change_event(
        2, "U", "2024-01-26", leg(4, "A", "2024-01-16 08:00", BEXLEY, ALTON)
    )
    assert merge(WEEKS[1], edit, repair) == [
        unchanged_gaps[0],
        (3, "closed", "Corby, NC"),
        unchanged_gaps[1],
    ]
    move = change_event(
        3, "U", "2024-01-27", leg(1, "A", "2024-01-14 08:00", ALTON, BEXLEY)
    )
    assert merge(WEEKS[0], edit, repair, move)[0] == unchanged_gaps[0]
    with pytest.raises(ScopeMismatchError):
        gap_ledger_merge(
            spark, tmp_path / "in-1", str(tmp_path / "out"), Scope(branches=["570"])
        )


def test_single_week_run_preserves_other_weeks_sketches(spark, tmp_path):
    tables = write_tables(tmp_path, legheader=THREE_WEEK_LEGS)
    output = str(tmp_path / "out")
    approx_gap_reach(spark, tables, output)
    assert values(approx_gap_reach(spark, tables, output, Scope([WEEKS[2]]))) == [
        ("581", 1, 1, 1),
        ("ALL", 1, 1, 1),
    ]
    assert values(combine_sketches(spark.read.parquet(f"{output}/sketches")))[-1] == (
        "ALL",
        3,
        2,
        1,
    )


def test_detects_gaps_and_overlaps_across_week_boundaries(spark, tmp_path):
    legs = [
        leg(
            1,
            "A",
            "2024-01-13 20:00",
            ALTON,
            BEXLEY,
            lgh_enddate=datetime(2024, 1, 14, 9),
        ),
        leg(
            2,
            "A",
            "2024-01-14 08:00",
            CORBY,
            BEXLEY,
            lgh_enddate=datetime(2024, 1, 22, 9),
        ),
        leg(3, "A", "2024-01-22 08:00", CORBY, ALTON),
    ]
    tables = write_tables(tmp_path, legheader=legs)
    scope = Scope([WEEKS[1]])
    assert values(
        cross_week_gaps(spark, tables, scope), "leg_number", "next_leg_number"
    ) == [(2, 3)]
    assert values(
        overlapping_legs(spark, tables, scope), "leg_number", "blocking_leg"
    ) == [(2, 1)]


def test_single_week_forecast_trains_on_prior_weeks(spark, tmp_path):
    forecast = branch_gap_forecast(
        spark, write_tables(tmp_path, legheader=THREE_WEEK_LEGS), Scope([WEEKS[2]])
    )
    assert [row for row in values(forecast) if any(row[2:])] == [
        ("570", date(2024, 1, 22), 0, pytest.approx(1.0)),
        ("581", date(2024, 1, 22), 1, 0.0),
    ]
