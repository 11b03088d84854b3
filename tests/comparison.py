"""Helpers for comparing job results against reference SQL run in DuckDB."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deadhead import sample_runs
from deadhead.catalog import JOBS, Job
from deadhead.schemas import TABLES


def get_reference_sql(job: Job) -> str | None:
    """Return the reference SQL from the job's sibling ``_sql`` module, or None if there is none."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


def run_job(name: str, spark: SparkSession, folder: Path) -> DataFrame:
    """Run the named job. Jobs that default to today use their sample date, to match the reference SQL."""
    return getattr(sample_runs, name, JOBS[name])(spark, folder)


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(
    result: DataFrame | pa.Table, job: Job, folder: Path | str
) -> None:
    """Assert that ``result`` matches the job's reference SQL run against the tables in ``folder``."""
    assert_same_rows(result, run_sql(get_reference_sql(job), folder))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in floats_last])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
