"""Jobs that keep a stored leg table up to date from nightly text exports or the replication feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.operators.sequences import RunningAggregate, Sequences
from deadhead.operators.versions import DELETE
from deadhead.sources.extract import get_latest_legs, parse_lines, rejected_lines
from deadhead.sources.feed import process_new_files
from deadhead.sources.files import replace_table
from deadhead.sources.incremental import KeyedTable
from deadhead.sources.replica import LegReplicaTable
from deadhead.sources.tables import Source, resolve_tables
from deadhead.workspace import cached, new_scratch_path

_TRACED_COLUMNS = (
    "lgh_driver1",
    "lgh_tractor",
    "lgh_startdate",
    "lgh_startcity",
    "lgh_endcity",
    "lgh_miles",
    "lgh_outstatus",
)


def leg_extract_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine invalid export lines with their rejection reason so the sender can fix them."""
    output = output or new_scratch_path(spark, "extract-rejects")
    return _quarantine_rejected_lines(
        parse_lines(resolve_tables(spark, source)["leg_extract"]), output
    )


def load_leg_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the latest version of each exported leg into a typed table and quarantine invalid lines."""
    output = output or new_scratch_path(spark, "extract-load")
    with cached(parse_lines(resolve_tables(spark, source)["leg_extract"])) as parsed:
        _quarantine_rejected_lines(parsed, output)
        return replace_table(get_latest_legs(parsed), f"{output}/legs")


def upsert_leg_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the exports into a leg table seeded from legheader, updating a leg only with a newer version.

    ``action`` records the last operation on each leg: ``inserted``, ``updated``, or ``kept`` if it never changed.
    """
    output = output or new_scratch_path(spark, "extract-upsert")
    tables = resolve_tables(spark, source)
    initial = tables["legheader"].withColumn("action", F.lit("kept"))
    target = KeyedTable(
        spark, f"{output}/legs", initial.schema, ["lgh_number"], initial
    )
    existing = target.read().select(
        "lgh_number", F.col("lgh_updatedon").alias("held_edit"), "action"
    )
    # Wrap the timestamps in structs so that null compares as less than any timestamp.
    is_newer = F.struct(F.col("lgh_updatedon").alias("edit")) > F.struct(
        F.col("held_edit").alias("edit")
    )
    action = F.when(F.col("action").isNull(), "inserted").when(is_newer, "updated")
    with cached(parse_lines(tables["leg_extract"])) as parsed:
        _quarantine_rejected_lines(parsed, output)
        incoming = get_latest_legs(parsed).join(existing, "lgh_number", "left")
        target.upsert(incoming.withColumn("action", action).dropna(subset="action"))
    return target.read()


def merge_leg_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes to the stored replica of legheader.

    Reruns are incremental: they read only the feed files that have not been applied yet.
    """
    output = output or new_scratch_path(spark, "leg-replica")
    tables = resolve_tables(spark, source)
    replica = LegReplicaTable(tables["legheader"], f"{output}/legs")
    process_new_files(tables, "leg_changes", f"{output}/legs/position", replica.apply)
    return replica.read()


def leg_version_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every leg version with its validity period (SCD Type 2), for tracing past reports and disputes.

    A leg's row in legheader comes first, followed by its changes in commit order. A delete closes the
    current version without creating a new one.
    """
    output = output or new_scratch_path(spark, "leg-history")
    tables = resolve_tables(spark, source)
    snapshot = tables["legheader"].withColumnRenamed("lgh_updatedon", "valid_from")
    changes = tables["leg_changes"].withColumnRenamed("changed_at", "valid_from")
    common_columns = ("lgh_number", "valid_from", *_TRACED_COLUMNS)
    events = snapshot.select(*common_columns).unionByName(
        changes.select(*common_columns, "change_id", "change_op").distinct(),
        allowMissingColumns=True,
    )
    is_version = ~F.col("change_op").eqNullSafe(DELETE)
    ordered = Sequences.of(events, ["lgh_number"], ["change_id"])
    events = (
        ordered.with_next("valid_from")
        .with_earlier(versions=RunningAggregate.count(is_version))
        .rows
    )
    history = events.filter(is_version).select(
        "lgh_number",
        (F.col("versions") + 1).cast("int").alias("version"),
        "change_id",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        *_TRACED_COLUMNS,
    )
    return replace_table(history, f"{output}/history")


def _quarantine_rejected_lines(parsed: DataFrame, output: str) -> DataFrame:
    return replace_table(rejected_lines(parsed), f"{output}/quarantine")
