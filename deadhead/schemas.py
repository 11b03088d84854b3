"""The declared schemas of the dispatch tables. All times are wall clock, without a zone."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LEGHEADER = _schema(
    lgh_number=BIGINT,
    mov_number=BIGINT,
    ord_hdrnumber=BIGINT,
    lgh_driver1=TEXT,
    lgh_tractor=TEXT,
    lgh_primary_trailer=TEXT,
    lgh_startdate=TIME,
    lgh_rstartdate=TIME,
    lgh_renddate=TIME,
    lgh_enddate=TIME,
    lgh_startcity=BIGINT,
    lgh_endcity=BIGINT,
    cmp_id_start=TEXT,
    cmp_id_rstart=TEXT,
    cmp_id_rend=TEXT,
    cmp_id_end=TEXT,
    lgh_miles=INT,
    lgh_outstatus=TEXT,
    lgh_updatedby=TEXT,
    lgh_updatedon=TIME,
)
LEG_COLUMNS = tuple(LEGHEADER.names)

TABLES = {
    "legheader": LEGHEADER,
    "orderheader": _schema(
        ord_hdrnumber=BIGINT,
        ord_billto=TEXT,
        ord_stopcount=INT,
        ord_refnum=TEXT,
        ord_origincity=BIGINT,
        ord_destcity=BIGINT,
    ),
    "tractorprofile": _schema(trc_number=TEXT, trc_branch=TEXT),
    "manpowerprofile": _schema(mpp_id=TEXT, mpp_teamleader=TEXT),
    "city": _schema(
        cty_code=BIGINT,
        cty_name=TEXT,
        cty_state=TEXT,
        cty_latitude=DOUBLE,
        cty_longitude=DOUBLE,
    ),
    "lane_miles": _schema(origin=TEXT, destination=TEXT, miles=DOUBLE),
    "leg_changes": StructType(
        [*_schema(change_id=BIGINT, change_op=TEXT, changed_at=TIME), *LEGHEADER]
    ),
    "leg_extract": _schema(line_id=BIGINT, file_name=TEXT, raw_line=TEXT),
    "pay_rates": _schema(
        rate_id=BIGINT,
        mpp_id=TEXT,
        valid_from=TIME,
        valid_to=TIME,
        rate_per_mile=DOUBLE,
    ),
    "payroll_reviews": _schema(
        review_id=BIGINT, mpp_id=TEXT, week_start=DateType(), verdict=TEXT
    ),
}

KEYS = {
    "legheader": ("lgh_number",),
    "orderheader": ("ord_hdrnumber",),
    "tractorprofile": ("trc_number",),
    "manpowerprofile": ("mpp_id",),
    "city": ("cty_code",),
    "lane_miles": ("origin", "destination"),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Return the declared columns of ``table`` in their declared order, or raise `SchemaError`.

    Passing a schema to the Parquet reader is not enough: it fills missing columns with nulls, and an
    audit over null cities would silently report no gaps.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in TABLES[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df if df.columns == TABLES[table].names else df.select(*TABLES[table].names)
