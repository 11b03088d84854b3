"""Store legheader in a layout optimized for the audit, so pairing legs needs no sampling or shuffle.

Legs are partitioned by week, bucketed by driver and sorted in driving order. A skewed driver ID's week is split into
slices once, at write time. Each leg stores its slice number, which also acts as a salt to spread legs across buckets.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deadhead.functions.calendar import NULL_WEEK_PARTITION
from deadhead.functions.text import loosely
from deadhead.operators.gaps import WEEK_SLICE
from deadhead.operators.sequences import with_slices
from deadhead.schemas import LEG_COLUMNS
from deadhead.sources.editions import StagedEdition, Edition
from deadhead.workspace import get_hadoop_fs_and_path

LEGS = "legs"

_BUCKET_KEYS = ("lgh_driver1", WEEK_SLICE)
_DRIVING_ORDER = ("lgh_startdate", "lgh_number")
# Cluster sliced legs together so the scan for each slice's first leg can skip unsliced legs.
_FILE_ORDER = (WEEK_SLICE, "lgh_driver1", *_DRIVING_ORDER)
_LEGS_PER_BUCKET = 1_000_000
_BUCKET_LIMITS = (8, 100_000)
_SLICES_PER_BUCKET = 4
_MAX_SLICES = 500_000


def compute_bucket_count(legs: DataFrame) -> int:
    """Return a bucket count that targets about one million ``legs`` per bucket in the largest week."""
    max_weekly_legs = (
        legs.groupBy("week_start").count().agg(F.max("count")).first()[0] or 0
    )
    min_buckets, max_buckets = _BUCKET_LIMITS
    return min(max(-(-max_weekly_legs // _LEGS_PER_BUCKET), min_buckets), max_buckets)


def write_landed(
    draft: StagedEdition, legs: DataFrame, weeks: Collection[str], buckets: int
) -> None:
    """Replace ``weeks`` with ``legs``, which must include ``week_start``, writing one file per week and bucket."""
    spark = legs.sparkSession
    n_files = max(len(weeks), 1) * buckets
    # Slice on the normalized driver ID so the slices also work for case-insensitive audits.
    normalized_df = legs.withColumn("owner", loosely("lgh_driver1"))
    max_slices = min(_SLICES_PER_BUCKET * n_files, _MAX_SLICES)
    sliced_df = with_slices(
        normalized_df, ["owner", "week_start"], _DRIVING_ORDER, WEEK_SLICE, max_slices
    )
    sliced_df = sliced_df.select(*LEG_COLUMNS, WEEK_SLICE, "week_start")
    repartitioned_df = sliced_df.repartition(
        "week_start", F.pmod(F.hash(*_BUCKET_KEYS), F.lit(buckets))
    )
    writer = (
        repartitioned_df.write.partitionBy("week_start")
        .bucketBy(buckets, *_BUCKET_KEYS)
        .sortBy(*_FILE_ORDER)
    )
    # Bucketed writes require a catalog table. The table is external, so dropping it keeps the files.
    temp_table = f"landing_{uuid.uuid4().hex}"
    try:
        writer.saveAsTable(
            temp_table,
            format="parquet",
            path=_qualify_path(draft.edition, draft.folder(LEGS)),
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
    draft.enter_weeks(LEGS, sliced_df, weeks)
    draft.note(buckets=buckets)


def read_landed_legs(edition: Edition) -> DataFrame:
    """Read the legs in ``edition`` through an external table in the session catalog, so Spark knows their bucketing."""
    spark = edition.spark
    table = (
        f"landed_legs_{uuid.uuid5(uuid.NAMESPACE_URL, edition.path + edition.run).hex}"
    )
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} ({edition.tables[LEGS].schema}) USING parquet PARTITIONED BY (week_start)
        CLUSTERED BY ({", ".join(_BUCKET_KEYS)}) SORTED BY ({", ".join(_FILE_ORDER)})
        INTO {edition.notes["buckets"]} BUCKETS {_location_clause(edition, f"{edition.path}/{edition.run}")}
    """)
    partitions = [
        f"PARTITION (week_start = {'NULL' if week == NULL_WEEK_PARTITION else repr(week)}) "
        + _location_clause(edition, edition.folder(LEGS, week))
        for week in edition.parts(LEGS)
    ]
    if partitions:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}")
    return spark.table(table)


def _qualify_path(edition: Edition, path: str) -> str:
    """Fully qualify ``path``, since the catalog resolves relative paths against the warehouse directory."""
    fs, hadoop_path = get_hadoop_fs_and_path(edition.spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _location_clause(edition: Edition, path: str) -> str:
    return (
        "LOCATION '"
        + _qualify_path(edition, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
