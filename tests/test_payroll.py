"""Tests for back pay: payments, holds and idempotent reruns."""

from datetime import date, datetime, timedelta

import pytest

from deadhead import Edition, Scope
from deadhead.plans.payroll import back_pay_adjustments, driver_back_pay, with_rate
from deadhead.sources.editions import StagedEdition
from deadhead.sources.pay_ledger import PayLedger
from deadhead.sources.stamps import ScopeMismatchError
from tests.builders import (
    ALTON,
    BEXLEY,
    CORBY,
    change_event,
    list_data_files,
    leg,
    get_rewritten_weeks,
    values,
    write_tables,
)

WEEKS = [date(2024, 1, 7), date(2024, 1, 14), date(2024, 1, 21)]
NOON = datetime(2024, 1, 16, 12)
RATES = [
    (1, "A", None, None, 0.5),
    (2, "A", NOON, datetime(2024, 1, 17, 12), 1.0),
    (3, "a", None, None, 9.0),
    (4, "B", None, None, 0.5),
    (5, "B", None, NOON, None),
]
LEGS = [
    leg(1, "A", "2024-01-08 08:00", ALTON, CORBY),
    leg(2, "A", "2024-01-09 08:00", ALTON, CORBY),
    # Leg 4 starts at rate 2's valid_from and leg 5 at its valid_to. The Corby to Bexley lane has no mileage.
    leg(3, "A", "2024-01-15 08:00", ALTON, CORBY),
    leg(4, "A", "2024-01-16 12:00", ALTON, CORBY),
    leg(5, "A", "2024-01-17 12:00", ALTON, CORBY),
    leg(6, "A", "2024-01-18 12:00", BEXLEY, CORBY),
    # Leg 7 overlaps leg 8, and the latest rate for the gap after leg 8 is null.
    leg(7, "B", "2024-01-14 08:00", ALTON, CORBY, lgh_enddate=NOON),
    leg(8, "B", "2024-01-14 09:00", ALTON, CORBY),
    leg(9, "B", "2024-01-14 20:00", ALTON, CORBY),
]


def test_gaps_are_paid_or_held_once_when_legs_change_week(spark, tmp_path):
    output = tmp_path / "out"

    def read_output(table, *columns):
        return values(Edition.open(spark, output).read(table), "leg_number", *columns)

    middle_week = [
        (WEEKS[1], "A", "M1", 3, 0, 1, 0, 2, 480.0, 360.0),
        (WEEKS[1], "B", "M2", 2, 1, 0, 1, 0, 0.0, 0.0),
    ]
    tables = write_tables(tmp_path / "in", legheader=LEGS, pay_rates=RATES)
    statements = driver_back_pay(spark, tables, str(output))
    assert values(statements) == [
        (WEEKS[0], "A", "M1", 1, 0, 0, 0, 1, 240.0, 120.0),
        *middle_week,
    ]
    assert read_output("payments", "rate_id", "amount") == [
        (1, 1, 120.0),
        (3, 2, 240.0),
        (4, 1, 120.0),
    ]
    assert read_output("holds", "reason") == [
        (5, "unmeasured"),
        (7, "doubtful"),
        (8, "unrated"),
    ]

    moved_legs = [
        leg(1, "A", "2024-01-22 08:00", ALTON, CORBY),
        leg(2, "A", "2024-01-23 08:00", ALTON, CORBY),
    ]
    tables = write_tables(
        tmp_path / "moved", legheader=moved_legs + LEGS[2:], pay_rates=RATES
    )
    statements = driver_back_pay(spark, tables, str(output), Scope([WEEKS[2]]))
    assert values(statements) == [
        *middle_week,
        (WEEKS[2], "A", "M1", 1, 0, 0, 0, 1, 240.0, 120.0),
    ]
    assert read_output("payments", "week_start") == [
        (1, WEEKS[2]),
        (3, WEEKS[1]),
        (4, WEEKS[1]),
    ]
    assert (
        get_rewritten_weeks(spark, output, "payments")
        == get_rewritten_weeks(spark, output, "statements")
        == WEEKS[::2]
    )
    assert get_rewritten_weeks(spark, output, "holds") == []
    with pytest.raises(ScopeMismatchError):
        driver_back_pay(spark, tables, str(output), Scope(drivers=["A"]))


def test_rate_join_salts_a_skewed_driver_id_within_one_day(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    gap_rows = [
        (leg_number, "POOL", NOON + timedelta(minutes=leg_number - 300))
        for leg_number in range(600)
    ]
    gap_rows += [(600, "POOL", None), (601, "nobody", NOON)]
    gaps = spark.createDataFrame(
        gap_rows, "leg_number long, driver_name string, next_start_time timestamp_ntz"
    )
    rates = spark.createDataFrame(
        [
            (1, "POOL", None, None, 0.5),
            (2, "POOL", NOON, NOON + timedelta(hours=1), 1.0),
        ],
        "rate_id long, mpp_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, rate_per_mile double",
    )
    rated_gaps = with_rate(gaps, rates)
    expected = [
        (leg_number, 2 if 300 <= leg_number < 360 else 1) for leg_number in range(600)
    ]
    assert values(rated_gaps, "leg_number", "rate_id") == [
        *expected,
        (600, None),
        (601, None),
    ]
    assert any(
        "SortMergeJoin" in line and "salt" in line
        for line in plan_of(rated_gaps).splitlines()
    )


def gap(leg_number, driver, day):
    """Build two legs on consecutive January days, separated by a 240-mile gap from Corby to Alton."""
    return [
        leg(
            leg_number + offset,
            driver,
            f"2024-01-{day + offset:02} 08:00",
            ALTON,
            CORBY,
        )
        for offset in (0, 1)
    ]


FLAT_RATES = [(1, "A", None, None, 0.5), (2, "B", None, None, 0.5)]


def test_interrupted_run_does_not_double_pay_and_moved_gap_does_not_reprice_others(
    spark, tmp_path, monkeypatch
):
    output = str(tmp_path / "out")
    write_weeks = StagedEdition.write_weeks

    def read_reconciled_statements():
        edition = Edition.open(spark, output)
        statements = values(
            edition.read("statements"), "week_start", "driver_name", "back_pay"
        )
        assert (
            values(edition.read("payments"), "week_start", "driver_name", "amount")
            == statements
        )
        return statements

    def fail_before_writing_statements(staged_edition, table, *args):
        if table == "statements":
            raise InterruptedError
        write_weeks(staged_edition, table, *args)

    before = write_tables(
        tmp_path / "before",
        legheader=gap(1, "A", 8) + gap(3, "B", 11),
        pay_rates=FLAT_RATES,
    )
    driver_back_pay(spark, before, output)
    rates = [*FLAT_RATES, (3, "B", None, None, 0.1)]
    after = write_tables(
        tmp_path / "after", legheader=gap(1, "A", 22) + gap(3, "B", 11), pay_rates=rates
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedEdition, "write_weeks", fail_before_writing_statements)
        driver_back_pay(spark, after, output, Scope([WEEKS[2]]))
    assert read_reconciled_statements() == [
        (WEEKS[0], "A", 120.0),
        (WEEKS[0], "B", 120.0),
    ]
    driver_back_pay(spark, after, output, Scope([WEEKS[2]]))
    assert read_reconciled_statements() == [
        (WEEKS[0], "B", 120.0),
        (WEEKS[2], "A", 120.0),
    ]


def test_ledger_is_append_only_and_records_each_adjustment_once(
    spark, tmp_path, monkeypatch
):
    output = tmp_path / "out"
    write = StagedEdition.write
    legs = (
        gap(1, "A", 8)
        + gap(3, "B", 11)
        + gap(5, "A", 15)
        + gap(7, "B", 18)
        + gap(9001, "A", 1)
    )
    rates = [*FLAT_RATES, (3, "B", datetime(2024, 1, 13), datetime(2024, 1, 14), 1.0)]
    # The first gap closes, the second ends under a higher rate, the third changes week and the fourth changes driver.
    updates = [
        leg(2, "A", "2024-01-09 08:00", CORBY, CORBY),
        gap(3, "B", 12)[1],
        *gap(5, "A", 22),
        *gap(7, "A", 18),
    ]
    changes = [
        change_event(change_id, "U", "2024-02-01", row)
        for change_id, row in enumerate(updates, 10)
    ]
    expected = [
        ("A", 1, "reversed", WEEKS[0], None, 120.0, 0.0, -120.0),
        ("A", 7, "new", None, WEEKS[1], 0.0, 120.0, 120.0),
        ("B", 3, "repriced", WEEKS[0], WEEKS[0], 120.0, 240.0, 120.0),
        ("B", 7, "reversed", WEEKS[1], None, 120.0, 0.0, -120.0),
    ]

    def get_balances():
        return values(
            PayLedger(Edition.open(spark, output))
            .lines()
            .groupBy("driver_name")
            .sum("adjustment")
        )

    def fail_after_writing_adjustments(staged_edition, *args, **kwargs):
        write(staged_edition, *args, **kwargs)
        if staged_edition.edition.number == 2:
            raise InterruptedError

    tables = write_tables(
        tmp_path / "in", legheader=legs, leg_changes=changes, pay_rates=rates
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedEdition, "write", fail_after_writing_adjustments)
        back_pay_adjustments(spark, tables, str(output))
    assert get_balances() == [("A", 360.0), ("B", 240.0)]
    assert values(back_pay_adjustments(spark, tables, str(output))) == expected
    committed_files = {path: path.read_bytes() for path in list_data_files(output)}
    assert values(back_pay_adjustments(spark, tables, str(output))) == expected
    assert list_data_files(output) == committed_files.keys()

    changes_with_revert = [*changes, change_event(20, "U", "2024-02-02", legs[1])]
    tables = write_tables(
        tmp_path / "later",
        legheader=legs,
        leg_changes=changes_with_revert,
        pay_rates=rates,
    )
    assert values(back_pay_adjustments(spark, tables, str(output))) == expected[1:]
    assert get_balances() == [("A", 480.0), ("B", 240.0)]
    assert all(
        path.read_bytes() == content for path, content in committed_files.items()
    )
