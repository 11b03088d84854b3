"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from deadhead.operators.audit_sql import audit
from deadhead.plans import estimates
from tests.builders import values
from tests.comparison import run_sql


@pytest.fixture(params=["sample", "awkward"])
def tables(request, sample_tables, awkward_tables):
    return sample_tables / "sf0.1" if request.param == "sample" else awkward_tables


def assert_reach_close_to_exact(reach_df, input_dir, condition):
    exact_counts = run_sql(
        f"""WITH {audit()}
        SELECT coalesce(tractor_branch, 'ALL') AS branch, count(*), count(DISTINCT driver_name),
            count(DISTINCT (missing_start, missing_end))
        FROM gaps WHERE {condition} GROUP BY ROLLUP (tractor_branch) ORDER BY branch""",
        input_dir,
    )
    for actual, expected in zip(
        values(reach_df),
        (tuple(row.values()) for row in exact_counts.to_pylist()),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_approx_reach_is_close_to_exact_counts_for_any_period(spark, tables, tmp_path):
    assert_reach_close_to_exact(
        estimates.approx_gap_reach(spark, tables, str(tmp_path)), tables, "true"
    )
    two_weeks = [date(2024, 1, 7), date(2024, 1, 14)]
    reach_df = estimates.combine_sketches(
        spark.read.parquet(str(tmp_path / "sketches")), two_weeks
    )
    assert_reach_close_to_exact(
        reach_df, tables, "week_start IN ('2024-01-07', '2024-01-14')"
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    sorted_miles_sql = f"""WITH {audit()}
        SELECT tractor_branch, list(miles ORDER BY miles) FROM gaps WHERE isfinite(miles) GROUP BY 1 ORDER BY 1"""
    exact_rows = (row.values() for row in run_sql(sorted_miles_sql, tables).to_pylist())
    for actual, (branch, miles) in zip(
        values(estimates.approx_gap_quantiles(spark, tables)), exact_rows, strict=True
    ):
        assert actual[:2] == (branch, len(miles))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[2:], strict=True):
            tolerance = 0.002 * len(miles) + 1
            min_rank = bisect_left(miles, estimate) + 1
            max_rank = bisect_right(miles, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(miles)
                <= max_rank + tolerance
            )
