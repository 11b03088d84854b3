"""Incremental Parquet tables with idempotent batch writes.

Each batch is written to a numbered directory and becomes visible only once Spark marks it complete. Earlier
batches are never rewritten, so a job can be stopped at any point and restarted. A run deletes its own
directories once they are superseded, but never those written by another run.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deadhead.operators.joins import join_null_safe
from deadhead.operators.versions import latest
from deadhead.schemas import as_struct
from deadhead.sources.files import empty_table
from deadhead.workspace import list_complete_partitions, get_hadoop_fs_and_path

_BACKLOG_BYTES = 256 << 20


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch and, optionally, by the ``folders_by`` columns."""

    spark: SparkSession
    path: str
    schema: StructType
    folders_by: Sequence[str] = ()
    _written: set[int] = field(default_factory=set, init=False, compare=False)

    def write(
        self, df: DataFrame, batch_id: int, rows_per_file: int | None = None
    ) -> None:
        """Write ``df`` as batch ``batch_id``, overwriting any previous attempt at that batch."""
        options = {
            "partitionOverwriteMode": "STATIC",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        if rows_per_file:
            options["maxRecordsPerFile"] = rows_per_file
        writer = (
            df.select(*self.schema.names).write.mode("overwrite").options(**options)
        )
        writer.partitionBy(*self.folders_by).parquet(self.folder(batch_id))
        self._written.add(batch_id)

    def expire(self, before: int) -> None:
        """Delete the batches written by this instance whose IDs are less than ``before``."""
        for batch_id in sorted(
            written_id for written_id in self._written if written_id < before
        ):
            fs, batch_path = get_hadoop_fs_and_path(self.spark, self.folder(batch_id))
            fs.delete(batch_path, True)
            self._written.remove(batch_id)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of completed batches, optionally only those less than ``before``."""
        batch_ids = map(int, list_complete_partitions(self.spark, self.path, "batch"))
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        paths = [
            self.folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.folders_by:
            return (
                reader.option("basePath", self.path)
                .parquet(*paths)
                .select(*self.schema.names)
            )
        return reader.parquet(*paths)

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        locations = (
            get_hadoop_fs_and_path(self.spark, self.folder(batch_id))
            for batch_id in batch_ids
        )
        return sum(
            fs.getContentSummary(batch_path).getLength() for fs, batch_path in locations
        )

    def folder(self, batch_id: int) -> str:
        """Return the directory path of batch ``batch_id``."""
        return f"{self.path}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads merge pending changes into the latest full snapshot. Changes are compacted into a new snapshot after
    at least ``snapshot_after`` batches, and only once rereading them costs as much as the rewrite, so very
    large tables are rarely rewritten. ``initial`` provides the starting rows, which are merged with the first
    batch and written as the first snapshot. Snapshots are partitioned by ``folders_by``, so filters on those
    columns prune partitions. Changes are not, so a large backlog can trigger compaction without waiting for
    ``snapshot_after`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        initial: DataFrame | None = None,
        folders_by: Sequence[str] = (),
        snapshot_after: int = 16,
    ):
        schema = as_struct(schema)
        self._snapshots = BatchLog(spark, f"{path}/snapshots", schema, folders_by)
        self._changes = BatchLog(
            spark, f"{path}/changes", StructType(list(schema)).add("_batch", "long")
        )
        self._keys = list(keys)
        self._initial = initial
        self._snapshot_after = snapshot_after

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not self._changes.batches()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state prior to batch ID ``before``."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return self._merge(snapshot_ids, self._batches_after(snapshot_ids, before))

    def plus(self, counts_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return ``counts_df`` (one row per key) with the stored values for matching keys and columns added to it."""
        aliases = {
            column: f"_held_{column}"
            for column in counts_df.columns
            if column not in self._keys
        }
        stored_df = (
            self.read(before).select(*counts_df.columns).withColumnsRenamed(aliases)
        )
        sums = {
            column: F.col(column) + F.zeroifnull(stored_col)
            for column, stored_col in aliases.items()
        }
        return (
            join_null_safe(counts_df, stored_df, self._keys, "left")
            .withColumns(sums)
            .select(*counts_df.columns)
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``df``, whose keys must be unique, and return the written rows read back from storage.

        Streaming callers pass their own ``batch_id`` so that a replayed batch overwrites its previous attempt.
        """
        if batch_id is None:
            batch_id = max(self._changes.batches(), default=-1) + 1
        self._changes.write(
            df.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id
        )
        snapshot_ids = self._snapshots.batches(before=batch_id)[-1:]
        pending_ids = self._batches_after(snapshot_ids, before=batch_id + 1)
        if self._is_snapshot_due(snapshot_ids, pending_ids):
            merged_df = self._merge(snapshot_ids, pending_ids)
            # Rebalance to coalesce a small partition into one file and split a large one across many tasks.
            partition_cols = self._snapshots.folders_by
            self._snapshots.write(
                (
                    merged_df.hint("rebalance", *partition_cols)
                    if partition_cols
                    else merged_df
                ),
                batch_id,
            )
            # Retain the previous snapshot and its changes for active readers and for a replay of this batch.
            for previous_id in snapshot_ids:
                self._snapshots.expire(before=previous_id)
                self._changes.expire(before=previous_id + 1)
        return self._changes.read([batch_id]).drop("_batch")

    def _batches_after(self, snapshot_ids: list[int], before: int | None) -> list[int]:
        return [
            batch_id
            for batch_id in self._changes.batches(before)
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]

    def _is_snapshot_due(self, snapshot_ids: list[int], pending_ids: list[int]) -> bool:
        if not snapshot_ids and self._initial is not None:
            return True
        pending_bytes = self._changes.size(pending_ids)
        has_backlog = (
            bool(self._snapshots.folders_by) and pending_bytes >= _BACKLOG_BYTES
        )
        if len(pending_ids) < self._snapshot_after and not has_backlog:
            return False
        return len(pending_ids) * pending_bytes >= self._snapshots.size(snapshot_ids)

    def _merge(self, snapshot_ids: list[int], pending_ids: list[int]) -> DataFrame:
        base_df = self._snapshots.read(snapshot_ids) if snapshot_ids else self._initial
        if base_df is not None and not pending_ids:
            return base_df
        changes_df = self._changes.read(pending_ids)
        latest_df = (
            latest(changes_df, self._keys, "_batch")
            if len(pending_ids) > 1
            else changes_df
        ).drop("_batch")
        if base_df is None:
            return latest_df
        return join_null_safe(
            base_df, changes_df.select(*self._keys), self._keys, "anti"
        ).unionByName(latest_df)
