"""Tests comparing each job with its reference SQL on sample, edge-case and empty tables."""

import pytest

from deadhead.catalog import JOBS
from deadhead.schemas import TABLES
from tests.builders import write_tables
from tests.comparison import (
    JOBS_WITH_SQL,
    assert_matches_sql,
    run_job,
    get_reference_sql,
)


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLES}
    )


@pytest.mark.together
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sample_tables(spark, sample_tables, name):
    input_dir = sample_tables / "sf0.001"
    assert_matches_sql(run_job(name, spark, input_dir), JOBS[name], input_dir)


@pytest.mark.together
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_edge_case_tables_with_all_keys_treated_as_skewed(
    spark, awkward_tables, tiny_slices, name
):
    result = run_job(name, spark, awkward_tables).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, JOBS[name], awkward_tables)


@pytest.mark.together
@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty_tables, name):
    result_df = run_job(name, spark, empty_tables)
    if get_reference_sql(JOBS[name]):
        assert_matches_sql(result_df, JOBS[name], empty_tables)
    else:
        assert result_df.count() == (49 if name == "branch_gap_forecast" else 0)
