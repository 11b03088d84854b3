"""Streaming sources for the dispatch tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from deadhead.schemas import TABLES
from deadhead.sources.editions import Edition
from deadhead.sources.incremental import BatchLog
from deadhead.sources.tables import DispatchTables


class SourceChangedError(RuntimeError):
    """Raised when rows that a stream has already processed were updated or deleted in its source."""


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table_as_stream(
    tables: DispatchTables, table: str, folder: str, batches: int = 3
) -> DataFrame:
    """Stream a stored table, splitting the rows added since the last call into about ``batches`` micro-batches.

    A file stream requires complete, immutable files, so new rows are staged unchanged as additional files in
    ``folder``. A manifest tracks which source files have been staged, so only new files are read. If a staged
    source file was deleted or rewritten, new rows are found with a row-level diff instead. The table's files may
    therefore be rewritten freely as long as its rows are append-only; otherwise this raises `SourceChangedError`.
    """
    spark = tables[table].sparkSession
    staging_log = BatchLog(spark, folder, TABLES[table])
    state = Edition.open(spark, f"{folder}/position")
    n_staged_batches = len(staging_log.batches())
    manifest = tables.manifests([table]).get(table)
    # If the job stopped between staging a batch and saving its manifest, the saved manifest is stale.
    saved_manifest = (
        state.notes["manifest"]
        if state.notes.get("copies") == n_staged_batches
        else None
    )
    if manifest is None or manifest != saved_manifest:
        if (
            None not in (manifest, saved_manifest)
            and saved_manifest.items() <= manifest.items()
        ):
            new_rows = tables.narrowed({table: manifest.keys() - saved_manifest})[table]
            n_new = new_rows.count()
        else:
            new_rows, n_new = _find_new_rows(tables[table], staging_log, table)
        if n_new or not n_staged_batches:
            staging_log.write(
                new_rows, n_staged_batches, rows_per_file=math.ceil(n_new / batches)
            )
        if manifest is not None:
            with state.revise() as draft:
                draft.note(manifest=manifest, copies=len(staging_log.batches()))
    n_files = len(staging_log.read(staging_log.batches()[-1:]).inputFiles())
    return read_stream(
        spark, f"{folder}/batch=*", table, max(1, math.ceil(n_files / batches))
    )


def _find_new_rows(
    source_df: DataFrame, staging_log: BatchLog, table: str
) -> tuple[DataFrame, int]:
    if not staging_log.batches():
        return source_df, source_df.count()
    new_rows = source_df.exceptAll(staging_log.read())
    n_new = new_rows.count()
    if n_missing := staging_log.read().count() + n_new - source_df.count():
        raise SourceChangedError(
            f"{n_missing} streamed rows of {table} have since changed or gone; use a new output"
        )
    return new_rows, n_new
