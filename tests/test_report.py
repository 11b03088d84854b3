"""Tests for the report's business rules, using hand-written legs and manually calculated results."""

from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deadhead import Audit, DispatchTables, Scope, sample_runs
from deadhead.operators.layout import DETAIL_COLUMNS, GAP_COLUMNS
from deadhead.plans import report
from tests.builders import (
    ALTON,
    BEXLEY,
    CORBY,
    LOOKUP_TABLES,
    leg,
    values,
    write_tables,
)

ALTON_AGAIN = 4
ALTON_TEXAS = 5
NO_STATE = 6
ALTON_IN_CAPITALS = 7
NO_CITY = 99
WEEK_SCOPE = Scope.of_run(date(2024, 1, 17))


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    legs = [
        # Legs at the first and last second of the week are included; those just outside are filtered out.
        leg(1, "A", "2024-01-13 23:59:59", ALTON, CORBY, lgh_tractor="T2"),
        leg(2, "A", "2024-01-14 00:00:00", BEXLEY, CORBY, lgh_tractor="T2"),
        leg(3, "A", "2024-01-20 23:59:59", ALTON, BEXLEY, lgh_tractor="T2"),
        leg(4, "A", "2024-01-21 00:00:00", CORBY, ALTON, lgh_tractor="T2"),
        # Cities are compared by label, and leg 8 references an order that doesn't exist.
        leg(5, "B", "2024-01-15 08:00", CORBY, ALTON),
        leg(6, "B", "2024-01-16 08:00", ALTON_AGAIN, ALTON),
        leg(7, "B", "2024-01-17 08:00", ALTON_TEXAS, BEXLEY),
        leg(8, "B", "2024-01-18 08:00", CORBY, ALTON, ord_hdrnumber=999),
        leg(9, "B", "2024-01-19 08:00", BEXLEY, CORBY),
        # A null label produces no gap, and a gap before order 0 isn't reported.
        leg(10, "C", "2024-01-15 08:00", ALTON, NO_STATE),
        leg(11, "C", "2024-01-16 08:00", BEXLEY, CORBY),
        leg(12, "C", "2024-01-17 08:00", NO_CITY, ALTON),
        leg(13, "C", "2024-01-18 08:00", BEXLEY, CORBY, ord_hdrnumber=0),
        # Legs with a null driver are never paired.
        leg(14, None, "2024-01-15 08:00", ALTON, BEXLEY),
        leg(15, None, "2024-01-16 08:00", CORBY, ALTON),
        # A continuous route shows a gap when the scope filters out its intermediate legs.
        leg(16, "D", "2024-01-15 08:00", ALTON, BEXLEY),
        leg(17, "D", "2024-01-16 08:00", BEXLEY, CORBY, lgh_outstatus="STD"),
        leg(18, "D", "2024-01-17 08:00", CORBY, ALTON_TEXAS, lgh_tractor="T9"),
        leg(19, "D", "2024-01-18 08:00", ALTON_TEXAS, ALTON, lgh_tractor="T0"),
        leg(20, "D", "2024-01-19 08:00", ALTON, BEXLEY),
        # This leg belongs to an order flagged by another driver's gap.
        leg(21, "E", "2024-01-16 08:00", BEXLEY, CORBY, ord_hdrnumber=103),
        # The leg number breaks ties on start time.
        leg(23, "F", "2024-01-15 08:00", BEXLEY, CORBY),
        leg(22, "F", "2024-01-15 08:00", ALTON, BEXLEY),
        # Labels that differ only in case.
        leg(24, "G", "2024-01-15 08:00", BEXLEY, ALTON),
        leg(25, "G", "2024-01-16 08:00", ALTON_IN_CAPITALS, BEXLEY),
    ]
    cities = [
        *LOOKUP_TABLES["city"],
        (ALTON_AGAIN, "Alton", "GA"),
        (ALTON_TEXAS, "Alton", "TX"),
        (NO_STATE, "Dover", None),
        (ALTON_IN_CAPITALS, "ALTON", "ga"),
    ]
    lanes = [*LOOKUP_TABLES["lane_miles"], ("Alton, GA", "Alton, TX", 900.0)]
    return write_tables(
        tmp_path_factory.mktemp("rules"), legheader=legs, city=cities, lane_miles=lanes
    )


def test_detail_includes_gaps_and_all_legs_of_their_orders(spark, tables):
    detail = sample_runs.gap_detail(spark, tables)
    assert tuple(detail.columns) == DETAIL_COLUMNS
    assert values(detail, "leg_number", "order_number", *GAP_COLUMNS) == [
        (2, 102, 103, "Corby, NC", "Alton, GA"),
        (3, 103, 0, "", ""),
        (6, 106, 107, "Alton, GA", "Alton, TX"),
        (7, 107, None, "Bexley, SC", "Corby, NC"),
        (8, None, 109, "Alton, GA", "Bexley, SC"),
        (9, 109, 0, "", ""),
        (16, 116, 120, "Bexley, SC", "Alton, GA"),
        (20, 120, 0, "", ""),
        (21, 103, 0, "", ""),
        (24, 124, 125, "Alton, GA", "ALTON, ga"),
        (25, 125, 0, "", ""),
    ]


def test_summary_is_sorted_by_branch_driver_and_time(spark, tables):
    assert [tuple(row) for row in sample_runs.gap_summary(spark, tables).collect()] == [
        (
            1,
            "570",
            "M2",
            "T1",
            "B",
            106,
            107,
            "01/16/2024 08:00",
            "Alton, GA",
            "Alton, TX",
            900.0,
        ),
        (
            2,
            "570",
            "M2",
            "T1",
            "B",
            None,
            109,
            "01/18/2024 08:00",
            "Alton, GA",
            "Bexley, SC",
            150.0,
        ),
        (
            3,
            "570",
            None,
            "T1",
            "D",
            116,
            120,
            "01/15/2024 08:00",
            "Bexley, SC",
            "Alton, GA",
            None,
        ),
        (
            4,
            "570",
            None,
            "T1",
            "G",
            124,
            125,
            "01/15/2024 08:00",
            "Alton, GA",
            "ALTON, ga",
            None,
        ),
        (
            5,
            "581",
            "M1",
            "T2",
            "A",
            102,
            103,
            "01/14/2024 00:00",
            "Corby, NC",
            "Alton, GA",
            240.0,
        ),
    ]


def test_gaps_without_a_valid_order_are_flagged_but_not_reported(spark, tables):
    flags = sample_runs.flag_gaps(spark, tables).filter("leg_number IN (7, 12, 14)")
    assert values(flags, "leg_number", "next_leg_number", *GAP_COLUMNS) == [
        (7, 8, None, "Bexley, SC", "Corby, NC"),
        (12, 13, 0, "Alton, GA", "Bexley, SC"),
        (14, None, 0, "", ""),
    ]


def test_case_insensitive_comparison_drops_only_gaps_caused_by_case(spark, tables):
    assert values(sample_runs.gaps_ignoring_case(spark, tables), "leg_number") == [
        (2,),
        (6,),
        (8,),
        (16,),
    ]


def test_legs_flagged_by_another_drivers_gap_appear_in_trace_but_not_driver_scoped_detail(
    spark, tables
):
    assert values(
        report.driver_gap_trace(spark, tables, ["E"], WEEK_SCOPE),
        "row_no",
        "leg_number",
    ) == [(1, 21)]
    assert report.gap_detail(
        spark, tables, Scope.of_run(date(2024, 1, 17), drivers=["E"])
    ).isEmpty()


@pytest.mark.parametrize(
    ("parameters", "expected"),
    [
        ({"as_of": date(2024, 1, 16)}, [1]),
        ({"branches": ["999"]}, [18]),
        ({"branches": []}, []),
        ({"status": "STD"}, [17]),
        ({"drivers": ["A", "E"]}, [2, 3, 21]),
    ],
)
def test_scope_parameters(spark, tables, parameters, expected):
    legs = report.scope_legs(
        spark, tables, **{"as_of": date(2024, 1, 17), **parameters}
    )
    assert values(legs, "lgh_number") == [(leg_number,) for leg_number in expected]


def test_week_must_start_on_sunday():
    with pytest.raises(ValueError, match="Sunday"):
        Scope(weeks=[date(2024, 1, 15)])


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    data=st.data(),
    stops=st.lists(st.sampled_from([ALTON, BEXLEY, CORBY]), min_size=12, max_size=24),
)
def test_removing_a_leg_from_a_continuous_route_creates_only_the_matching_gap(
    spark, tmp_path_factory, tiny_slices, data, stops
):
    route = [
        leg(n, "A", f"2024-01-15 {n:02}:00", stops[n - 1], stops[n])
        for n in range(1, len(stops))
    ]
    removed = data.draw(st.integers(2, len(route) - 1))
    remaining_legs = data.draw(
        st.permutations([row for row in route if row["lgh_number"] != removed])
    )
    input_dir = write_tables(tmp_path_factory.mktemp("chain"), legheader=remaining_legs)
    expected = (
        [(removed - 1, stops[removed - 1], stops[removed])]
        if stops[removed - 1] != stops[removed]
        else []
    )
    gaps = Audit(DispatchTables.from_folder(spark, input_dir)).gaps
    assert values(gaps, "leg_number", "end_city", "next_start_city") == expected
