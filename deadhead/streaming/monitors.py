"""Live dispatch metrics: branch activity, driver positions and the rate of corrections."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import truncate_to_hour, is_in_dates
from deadhead.functions.numbers import total
from deadhead.operators.gaps import DRIVING_ORDER
from deadhead.operators.joins import join_null_safe
from deadhead.operators.lookups import with_branch, with_city_labels
from deadhead.operators.scope import COMPLETED, filter_completed_legs
from deadhead.sources.incremental import KeyedTable
from deadhead.sources.tables import Source, rename_leg_columns
from deadhead.sources.weekly import collect_distinct_dates
from deadhead.streaming.job import StreamJob


class BranchActivityStream(StreamJob):
    """Counts started and completed legs per branch and day."""

    streamed_table = "legheader"

    @cached_property
    def counts(self) -> KeyedTable:
        schema = (
            "start_day date, tractor_branch string, "
            "leg_count bigint, completed_count bigint, completed_miles bigint"
        )
        return KeyedTable(
            self.spark, f"{self.output}/counts", schema, ["start_day", "tractor_branch"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_completed = F.col("status") == COMPLETED
        measures = {
            "leg_count": F.count("*"),
            "completed_count": F.count_if(is_completed),
            "completed_miles": total(F.when(is_completed, F.col("leg_miles"))),
        }
        legs = (
            rename_leg_columns(batch_df)
            .withColumn("start_day", F.to_date("start_time"))
            .dropna(subset="start_day")
        )
        # Pre-aggregate per tractor so that a placeholder tractor doesn't skew the branch lookup.
        tractor_counts = legs.groupBy("start_day", "tractor").agg(
            *(measures[name].alias(name) for name in measures)
        )
        by_branch = with_branch(tractor_counts, self.tables["tractorprofile"]).groupBy(
            "start_day", "tractor_branch"
        )
        batch_counts = by_branch.agg(*(F.sum(name).alias(name) for name in measures))
        self.counts.upsert(self.counts.plus(batch_counts, before=batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class DriverPositionStream(StreamJob):
    """Tracks each driver's latest completed leg in driving order, which may differ from arrival order."""

    streamed_table = "legheader"

    @cached_property
    def positions(self) -> KeyedTable:
        schema = (
            "driver_name string, leg_number bigint, tractor string, start_time timestamp_ntz, "
            "end_time timestamp_ntz, end_city_state string, leg_count bigint"
        )
        return KeyedTable(
            self.spark, f"{self.output}/positions", schema, ["driver_name"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        legs = filter_completed_legs(
            rename_leg_columns(stream), having=["driver_name", "start_time"]
        )
        latest_leg = F.max(F.struct(*DRIVING_ORDER, "tractor", "end_time", "end_city"))
        drivers = legs.groupBy("driver_name").agg(
            latest_leg.alias("last"), F.count("*").alias("leg_count")
        )
        return drivers.select("driver_name", "last.*", "leg_count")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.positions.upsert(
            with_city_labels(batch_df, self.tables["city"], "end_city"), batch_id
        )

    def result(self) -> DataFrame:
        return self.positions.read()


class ChangeCountsStream(StreamJob):
    """Counts the change feed's deliveries, distinct changes and distinct legs per hour and operation."""

    streamed_table = "leg_changes"
    _keys = ("hour_start", "change_op")
    _sighting = ("day", *_keys, "kind", "id")

    @cached_property
    def counts(self) -> KeyedTable:
        schema = (
            "hour_start timestamp_ntz, change_op string, "
            "change_count bigint, delivery_count bigint, leg_count bigint"
        )
        return KeyedTable(self.spark, f"{self.output}/counts", schema, self._keys)

    @cached_property
    def seen(self) -> KeyedTable:
        """Deduplication state: the change ids and leg numbers counted so far.

        Duplicates share their event time, so a batch only reads the partitions for its own days.
        """
        schema = "day date, hour_start timestamp_ntz, change_op string, kind string, id bigint, first_batch bigint"
        return KeyedTable(
            self.spark,
            f"{self.output}/seen",
            schema,
            self._sighting,
            folders_by=["day"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        time_columns = {
            "day": F.to_date("changed_at"),
            "hour_start": truncate_to_hour("changed_at"),
        }
        return stream.withColumns(time_columns).select(
            "day", *self._keys, "change_id", "lgh_number"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = self.seen.read(before=batch_id).filter(
            is_in_dates("day", collect_distinct_dates(batch_df, "day"))
            | F.isnull("day")
        )
        incoming_ids = batch_df.unpivot(
            ["day", *self._keys], None, "kind", "id"
        ).distinct()
        new_ids = join_null_safe(incoming_ids, seen_ids, self._sighting, "anti")
        new_ids = self.seen.upsert(
            new_ids.withColumn("first_batch", F.lit(batch_id).cast("long")), batch_id
        )
        events = new_ids.select(*self._keys, "kind").union(
            batch_df.select(*self._keys, F.lit("delivery"))
        )
        batch_counts = events.groupBy(*self._keys).agg(
            F.count_if(F.col("kind") == "change_id").alias("change_count"),
            F.count_if(F.col("kind") == "delivery").alias("delivery_count"),
            F.count_if(F.col("kind") == "lgh_number").alias("leg_count"),
        )
        self.counts.upsert(self.counts.plus(batch_counts, before=batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def stream_branch_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Count legs per branch and day as they arrive, to see how much of the week is ready for audit."""
    return BranchActivityStream(spark, source, output).catch_up(landing)


def stream_driver_position(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Track each driver's last known city, so that dispatch can start the next leg from it."""
    return DriverPositionStream(spark, source, output).catch_up(landing)


def stream_change_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Count staff inserts, updates and deletes per hour, deduplicating redelivered changes."""
    return ChangeCountsStream(spark, source, output).catch_up(landing)
