"""Streaming ingestion of the replication feed and the text exports."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.sources.extract import (
    HEADER,
    LOADED,
    LOADED_SCHEMA,
    REJECTED_SCHEMA,
    loaded_lines,
    parse_lines,
    rejected_lines,
)
from deadhead.sources.incremental import BatchLog, KeyedTable
from deadhead.sources.replica import IndexedLegReplicaTable
from deadhead.sources.tables import Source
from deadhead.streaming.job import StreamJob
from deadhead.workspace import cached


class LegReplicaStream(StreamJob):
    """Applies each micro-batch of the change feed to the stored replica of legheader."""

    streamed_table = "leg_changes"

    @cached_property
    def replica(self) -> IndexedLegReplicaTable:
        return IndexedLegReplicaTable(self.tables["legheader"], f"{self.output}/legs")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.replica.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.replica.read()


class ExtractLoadStream(StreamJob):
    """Routes each export line exactly once to the leg log or quarantine, and tracks load statistics per file."""

    streamed_table = "leg_extract"

    @cached_property
    def leg_log(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.output}/leg_log", LOADED_SCHEMA)

    @cached_property
    def quarantine(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.output}/quarantine", REJECTED_SCHEMA)

    @cached_property
    def tally(self) -> KeyedTable:
        schema = (
            "file_name string, line_count bigint, header_lines bigint, loaded_lines bigint, "
            "rejected_lines bigint, leg_count bigint, newest_update timestamp_ntz, first_batch bigint"
        )
        return KeyedTable(self.spark, f"{self.output}/tally", schema, ["file_name"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.leg_log.write(loaded_lines(batch_df), batch_id)
            self.quarantine.write(rejected_lines(batch_df), batch_id)
            self.tally.upsert(self._tally_files(batch_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.tally.read().drop("first_batch")

    def _tally_files(self, parsed_lines: DataFrame, batch_id: int) -> DataFrame:
        """Return cumulative load statistics for the files in this micro-batch.

        A file may span micro-batches. Line counts are additive, but distinct legs are recounted from its first batch.
        """
        verdict = F.col("verdict")
        count_exprs = {
            "line_count": F.count("*"),
            "header_lines": F.count_if(verdict == HEADER),
            "loaded_lines": F.count_if(verdict == LOADED),
            "rejected_lines": F.count_if(~verdict.isin(HEADER, LOADED)),
        }
        batch_counts = parsed_lines.groupBy("file_name").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        seen_files = self.tally.read(before=batch_id).select("file_name", "first_batch")
        file_stats = (
            self.tally.plus(batch_counts, before=batch_id)
            .join(seen_files, "file_name", "left")
            .fillna({"first_batch": batch_id})
        )
        (min_batch_id,) = file_stats.select(
            F.coalesce(F.min("first_batch"), F.lit(batch_id))
        ).first()
        leg_stats = (
            self.leg_log.read(range(min_batch_id, batch_id + 1))
            .groupBy("file_name")
            .agg(
                F.count_distinct("lgh_number").alias("leg_count"),
                F.max("lgh_updatedon").alias("newest_update"),
            )
        )
        return file_stats.join(leg_stats, "file_name", "left").fillna({"leg_count": 0})


def stream_leg_replica(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Apply all available changes from the replication feed to the leg replica, and return the replica."""
    return LegReplicaStream(spark, source, output).catch_up(landing)


def stream_extract_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load the export lines as a stream, and return the final load statistics per file."""
    return ExtractLoadStream(spark, source, output).catch_up(landing)
