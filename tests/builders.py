"""Small dispatch tables for tests. All places, people and customers in them are made up."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from deadhead import Edition
from deadhead.schemas import LEG_COLUMNS, TABLES

ALTON, BEXLEY, CORBY = 1, 2, 3

LOOKUP_TABLES = {
    "city": [
        (ALTON, "Alton", "GA", 33.0, -84.0),
        (BEXLEY, "Bexley", "SC", 34.0, -81.0),
        (CORBY, "Corby", "NC"),
    ],
    "tractorprofile": [("T1", "570"), ("T2", "581"), ("T9", "999")],
    "manpowerprofile": [("A", "M1"), ("B", "M2")],
    "orderheader": [
        (number, "ACME", 2, None, ALTON, BEXLEY) for number in (0, *range(101, 200))
    ],
    "lane_miles": [
        ("Corby, NC", "Alton, GA", 240.0),
        ("Alton, GA", "Bexley, SC", 150.0),
    ],
}


def leg(
    number: int,
    driver: str | None,
    start: str | None,
    start_city: int,
    end_city: int,
    **overrides,
) -> dict:
    """Build a row for a completed leg on an audited tractor, with its own order number."""
    return {
        "lgh_number": number,
        "lgh_driver1": driver,
        "lgh_startdate": start and datetime.fromisoformat(start),
        "lgh_startcity": start_city,
        "lgh_endcity": end_city,
        "lgh_tractor": "T1",
        "ord_hdrnumber": 100 + number,
        "lgh_outstatus": "CMP",
        **overrides,
    }


WEEKS = [date(2024, 1, 7), date(2024, 1, 14), date(2024, 1, 21)]

# One gap in each of the three weeks, after legs 1, 3 and 5.
THREE_WEEK_LEGS = [
    leg(1, "A", "2024-01-08 08:00", ALTON, BEXLEY),
    leg(2, "A", "2024-01-09 08:00", CORBY, ALTON),
    leg(3, "A", "2024-01-15 08:00", ALTON, BEXLEY),
    leg(4, "A", "2024-01-16 08:00", CORBY, ALTON),
    leg(5, "B", "2024-01-22 08:00", ALTON, BEXLEY, lgh_tractor="T2"),
    leg(6, "B", "2024-01-23 08:00", CORBY, ALTON, lgh_tractor="T2"),
]


def change_event(change_id: int, operation: str, changed_at: str, row: dict) -> dict:
    """Build a change data capture (CDC) event for the replication feed."""
    return {
        "change_id": change_id,
        "change_op": operation,
        "changed_at": datetime.fromisoformat(changed_at),
        **row,
    }


def format_export_line(row: dict) -> str:
    """Format a leg as a pipe-delimited line of the nightly export."""

    def format_field(value: object) -> str:
        if isinstance(value, datetime):
            return value.isoformat(" ", "milliseconds")
        return "" if value is None else str(value)

    return "|".join(format_field(row.get(column)) for column in LEG_COLUMNS)


def write_table(path: Path, name: str, rows: list[dict | tuple]) -> None:
    """Write ``rows`` to a Parquet file with the schema of table ``name``. Missing columns are null."""
    schema = to_arrow_schema(TABLES[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list[dict | tuple]) -> Path:
    """All dispatch tables: those given, else the standard `LOOKUPS`, else empty."""
    for name in TABLES:
        write_table(
            folder / f"{name}.parquet",
            name,
            tables.get(name, LOOKUP_TABLES.get(name, [])),
        )
    return folder


def read_table(folder: Path, name: str) -> list[dict]:
    """Read a dispatch table from Parquet as a list of dicts."""
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    collected = (tuple(row) for row in df.select(*(columns or df.columns)).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def list_data_files(folder: Path) -> set[Path]:
    """List the Parquet part files under ``folder``. Each Spark write uses new file names, which reveals rewrites."""
    return set(folder.rglob("part-*.parquet"))


def get_published_dir(spark: SparkSession, output: Path, table: str) -> Path:
    """Return the data directory of an unpartitioned ``table`` in the latest edition under ``output``."""
    return Path(Edition.open(spark, output).folder(table))


def get_rewritten_weeks(spark: SparkSession, output: Path, table: str) -> list[date]:
    """Return the week partitions of ``table`` that the latest edition wrote or emptied."""
    latest = Edition.open(spark, output)
    current = latest.tables[table].parts
    previous = Edition.open(spark, output, latest.number - 1).tables[table].parts
    return sorted(
        {date.fromisoformat(week) for week, _ in current.items() ^ previous.items()}
    )


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the row data of Parquet ``files`` so that any job that scans them fails.

    File sizes and timestamps are preserved, as are the footers, which jobs read for schema validation.
    """
    originals = {path: (path.read_bytes(), path.stat()) for path in files}
    assert originals

    def rewrite_files(corrupt: bool) -> None:
        for path, (content, file_stat) in originals.items():
            footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
            path.write_bytes(footer.rjust(len(content), b"?") if corrupt else content)
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    rewrite_files(corrupt=True)
    try:
        yield
    finally:
        rewrite_files(corrupt=False)
