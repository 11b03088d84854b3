"""Read and write results as Parquet or CSV datasets. Each run overwrites the previous output."""

import os
import uuid
from collections.abc import Mapping
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from deadhead.schemas import as_struct
from deadhead.workspace import get_hadoop_fs_and_path

# Use RFC 4180 quoting, which spreadsheets expect. An explicit line separator preserves carriage returns in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class PathOverlapError(ValueError):
    """Raised when writing an output would overwrite or modify an input."""


def check_no_path_overlap(rows: DataFrame, path: str) -> None:
    """Raise `PathOverlapError` if ``path`` is, or contains, an input file of ``rows``."""
    fs, hadoop_path = get_hadoop_fs_and_path(rows.sparkSession, path)
    if fs.exists(hadoop_path):
        output_uri = _normalize_uri(fs.makeQualified(hadoop_path).toUri().toString())
        if any(
            _normalize_uri(file).startswith(output_uri) for file in rows.inputFiles()
        ):
            raise PathOverlapError(
                f"{path} holds input of this job; choose another output"
            )


def _normalize_uri(uri: str) -> str:
    scheme, host, path, *_ = urlsplit(uri)
    return f"{scheme}://{host}{os.path.realpath(unquote(path)) if scheme == 'file' else unquote(path)}/"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with ``schema``, representing a table that has not been written yet."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(as_struct(schema)).alias("row"))
        .select("row.*")
        .filter("false")
    )


def replace_table(rows: DataFrame, path: str, *folders_by: str) -> DataFrame:
    """Overwrite the entire Parquet dataset at ``path`` with ``rows`` and return the data read back."""
    check_no_path_overlap(rows, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "STATIC")
    writer.partitionBy(*folders_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_csv(
    rows: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Overwrite ``path`` as CSV, renaming columns by ``headers``. Nulls are empty fields; empty strings are ``""``."""
    check_no_path_overlap(rows, path)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    renamed_df = rows.toDF(
        *((headers or {}).get(column, column) for column in rows.columns)
    )
    renamed_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, **whitespace_options
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV dataset written by `replace_csv`, preserving every value exactly."""
    # The reader maps an unquoted empty field to nullValue. With a sentinel that matches no real value,
    # those fields become null while "" and literals such as NULL remain strings.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    struct = as_struct(schema)
    csv_schema = StructType(
        [
            StructField((headers or {}).get(field.name, field.name), field.dataType)
            for field in struct
        ]
    )
    return (
        spark.read.schema(csv_schema)
        .options(**_CSV_OPTIONS, **options)
        .csv(path)
        .toDF(*struct.names)
    )
