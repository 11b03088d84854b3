"""Base class for the streaming jobs.

Each ``stream_...`` function processes the rows not yet reflected in its ``output``. It reads from the stored table
or, if ``landing`` is given, from the Parquet files in that directory.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deadhead.sources.tables import Source, resolve_tables
from deadhead.streaming.inputs import read_stream, replay_table_as_stream
from deadhead.workspace import new_scratch_path

_LANDED_FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """A job that streams one dispatch table and incrementally updates a stored result.

    The checkpoint and the result tables are both stored under ``output``. Writes are idempotent: each is tagged
    with its batch id and depends only on what earlier batches stored, so a micro-batch that Spark retries after a
    restart overwrites its first attempt. No job sets a watermark, since late data must never be dropped.
    """

    streamed_table: str

    def __init__(self, spark: SparkSession, source: Source, output: str | None = None):
        self.spark = spark
        self.tables = resolve_tables(spark, source)
        self.output = output or new_scratch_path(spark, f"{self.streamed_table}-stream")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, in update mode."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of output from `prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``; without one, process available data and stop."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.output}/checkpoint").start()

    def catch_up(self, stream: DataFrame | str | None = None) -> DataFrame:
        """Process all new data in ``stream`` and return the result.

        ``stream`` may be the path of a landing directory for Parquet files. By default, the stored table is
        replayed with `replay_table_as_stream`.
        """
        if stream is None:
            stream = replay_table_as_stream(
                self.tables, self.streamed_table, f"{self.output}/replay"
            )
        elif isinstance(stream, str):
            stream = read_stream(
                self.spark, stream, self.streamed_table, _LANDED_FILES_PER_BATCH
            )
        self.start(stream).awaitTermination()
        return self.result()
