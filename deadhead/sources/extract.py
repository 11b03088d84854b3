"""Parsing and validation of the nightly text exports of legs.

Each line holds the legheader columns in order, delimited by ``|``, unquoted and untrimmed, with null as an
empty field. Spark's CSV reader is too permissive for this format (it accepts ``+5`` and several timestamp
formats) and can't report which field is invalid, so the fields are validated here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from deadhead.operators.versions import latest
from deadhead.schemas import BIGINT, INT, LEG_COLUMNS, LEGHEADER, TABLES, TEXT, TIME

HEADER, LOADED = "header", "loaded"
LOADED_SCHEMA = (
    StructType(list(LEGHEADER)).add("line_id", BIGINT).add("file_name", TEXT)
)
REJECTED_SCHEMA = (
    StructType(list(TABLES["leg_extract"])).add("reason", TEXT).add("bad_column", TEXT)
)

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding the typed legheader columns, ``verdict`` and ``bad_column``.

    ``verdict`` is `HEADER`, `LOADED` or the first matching rejection reason: ``blank``,
    ``field_count``, ``no_key``, ``bad_number`` or ``bad_time``. For the last two, ``bad_column`` names
    the leftmost invalid field. Malformed lines never fail the job.
    """
    line = F.col("raw_line")
    raw_fields = {
        name: F.get("_fields", index) for index, name in enumerate(LEG_COLUMNS)
    }
    typed_df = lines.withColumn("_fields", F.split(line, r"\|")).withColumns(
        {
            field.name: _parse_field(raw_fields[field.name], field.dataType)
            for field in LEGHEADER
        }
    )

    verdict = (
        F.when(line.startswith(f"{LEG_COLUMNS[0]}|"), _parse_result(HEADER))
        .when(line.isNull() | (F.trim(line) == ""), _parse_result("blank"))
        .when(F.size("_fields") != len(LEG_COLUMNS), _parse_result("field_count"))
        .when(raw_fields["lgh_number"] == "", _parse_result("no_key"))
    )
    for reason, data_types in (("bad_number", (BIGINT, INT)), ("bad_time", (TIME,))):
        for name in (field.name for field in LEGHEADER if field.dataType in data_types):
            verdict = verdict.when(
                F.col(name).isNull() & (raw_fields[name] != ""),
                _parse_result(reason, name),
            )
    # Predicate pushdown copies a projection's expressions into the filter, which would split each line
    # dozens of times. Spark does not push down filters on the output of a generator such as ``inline``.
    return typed_df.select(
        "*", F.inline(F.array(verdict.otherwise(_parse_result(LOADED))))
    ).drop("_fields")


def loaded_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as legs, each with its source line ID and file name."""
    return parsed_df.filter(F.col("verdict") == LOADED).select(*LOADED_SCHEMA.names)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their rejection reason, excluding headers."""
    rejected_df = parsed_df.filter(~F.col("verdict").isin(HEADER, LOADED))
    return rejected_df.withColumnRenamed("verdict", "reason").select(
        *REJECTED_SCHEMA.names
    )


def get_latest_legs(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines to the most recently updated record per leg, keeping the last exported on ties."""
    return latest(
        loaded_lines(parsed_df).drop("file_name"),
        ["lgh_number"],
        "lgh_updatedon",
        "line_id",
    )


def _parse_field(raw: Column, data_type: DataType) -> Column:
    """Cast a raw field to ``data_type``, returning null if it is empty or malformed."""
    if data_type == TEXT:
        return F.when(raw != "", raw)
    return F.when(
        raw.rlike(_TIMESTAMP_PATTERN if data_type == TIME else _INTEGER_PATTERN),
        raw.try_cast(data_type),
    )


def _parse_result(verdict: str, bad_column: str | None = None) -> Column:
    return F.struct(
        F.lit(verdict).alias("verdict"),
        F.lit(bad_column).cast(TEXT).alias("bad_column"),
    )
