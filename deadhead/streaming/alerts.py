"""Streaming gap audit: alerts are raised as legs arrive and withdrawn when their gaps are filled.

A leg can only affect the gap before it and its own, so each micro-batch reruns the batch pairing operators on
just the affected range of each driver's week. Legs are stored in tables rather than per-key state, which would
send all legs of a shared driver id to one task. The tables are partitioned by week and driver *bucket*. Buckets
have a fixed size, so the data a micro-batch reads doesn't grow with the fleet.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deadhead.functions.calendar import Day, is_in_dates
from deadhead.operators.gaps import (
    DRIVER_WEEK_KEYS,
    DRIVING_ORDER,
    find_gaps,
    gap_and_driver_counts,
    pair_legs,
    filter_reported_gaps,
)
from deadhead.operators.joins import aggregate_per_key
from deadhead.operators.lookups import prefilter_orders
from deadhead.operators.scope import ALL_WEEKS, Scope
from deadhead.sources.incremental import KeyedTable
from deadhead.sources.replica import IndexedLegReplicaTable, driver_bucket
from deadhead.sources.tables import Source, rename_leg_columns
from deadhead.streaming.job import StreamJob
from deadhead.workspace import read_text_file, scratch_tables, write_text_file

WITHDRAWN = "withdrawn"

# Spark's micro-batch ids start at 0, so -1 is free for the initial snapshot written before them.
_SNAPSHOT_CHANGE_ID = -1
_PARTITION_COLUMNS = ("week_start", "driver_bucket")
_MAX_BROADCAST_POSITIONS = 100_000

_ALERT_SCHEMA = (
    "week_start date, leg_number bigint, driver_name string, tractor_branch string, next_leg_number bigint, "
    "missing_order bigint, missing_start string, missing_end string, event string, driver_bucket int"
)
_LEG_SCHEMA = (
    "week_start date, driver_name string, start_time timestamp_ntz, leg_number bigint, "
    "tractor_branch string, leg_order bigint, start_city bigint, end_city bigint"
)


class _BatchScope(NamedTuple):
    """The partitions a micro-batch affects. The lists are bounded by the number of calendar weeks and buckets."""

    weeks: Sequence[Day]
    buckets: Sequence[int]
    n_places: int

    def covers(self) -> Column:
        return is_in_dates("week_start", self.weeks) & F.col("driver_bucket").isin(
            self.buckets
        )


class _AuditStream(StreamJob):
    """Base stream that maintains an alerts table: per leg, whether its alert was raised, amended or withdrawn."""

    tractors_per_bucket = 2048

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        scope: Scope = ALL_WEEKS,
    ):
        super().__init__(spark, source, output)
        self.scope = scope
        path = f"{self.output}/alerts"
        self.alerts = KeyedTable(
            spark, path, _ALERT_SCHEMA, ["leg_number"], folders_by=_PARTITION_COLUMNS
        )

    @cached_property
    def n_buckets(self) -> int:
        """The number of driver buckets, derived from the fleet size for a new output and then persisted."""
        path = f"{self.output}/_driver_buckets"
        if not read_text_file(self.spark, path):
            if not self.alerts.is_new():
                raise FileNotFoundError(
                    f"The stored legs can't be found without {path}; use a new output"
                )
            bucket_count = math.ceil(
                self.tables["tractorprofile"].count() / self.tractors_per_bucket
            )
            write_text_file(self.spark, path, str(max(bucket_count, 1)))
        return int(read_text_file(self.spark, path))

    def standing_alerts(
        self, batch_scope: _BatchScope | None = None, before: int | None = None
    ) -> DataFrame:
        """Return active (not withdrawn) alerts, optionally within ``batch_scope`` or prior to batch ``before``."""
        active_alerts = self.alerts.read(before).filter(F.col("event") != WITHDRAWN)
        return (
            active_alerts.filter(batch_scope.covers()) if batch_scope else active_alerts
        ).drop("event", "driver_bucket")

    def _audited(self, legheader: DataFrame) -> DataFrame:
        legs = self.scope.select(
            rename_leg_columns(legheader), self.tables["tractorprofile"]
        )
        return legs.dropna(subset="driver_name").select(
            *StructType.fromDDL(_LEG_SCHEMA).names
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "driver_bucket", driver_bucket("driver_name", self.n_buckets)
        )

    def _reach_of(self, positions: DataFrame) -> _BatchScope:
        weeks = F.collect_set(F.col("week_start").cast("string"))
        return _BatchScope(
            *self._with_bucket(positions)
            .agg(weeks, F.collect_set("driver_bucket"), F.count("*"))
            .first()
        )

    def _audit_around(
        self,
        positions: DataFrame,
        legs: DataFrame,
        batch_scope: _BatchScope,
        batch_id: int,
    ) -> None:
        """Update the alerts around the ``positions`` where legs were added or removed.

        ``legs`` holds all legs within ``batch_scope``.
        """
        active_alerts = self.standing_alerts(batch_scope, before=batch_id)
        if batch_scope.n_places > min(
            self.tractors_per_bucket * len(batch_scope.buckets),
            _MAX_BROADCAST_POSITIONS,
        ):
            # Re-audit whole partitions: the positions affect most of their drivers, or are too many to broadcast.
            self._audit_again(legs, active_alerts, batch_id)
            return
        with scratch_tables() as materialize_temp:
            leg_ranges = materialize_temp(_select_affected_leg_ranges(legs, positions))
            affected_keys = (
                leg_ranges.filter("NOT closes_stretch")
                .select("leg_number")
                .union(positions.select("leg_number"))
            )
            self._audit_again(
                leg_ranges,
                active_alerts.join(affected_keys, "leg_number", "semi"),
                batch_id,
            )

    def _audit_again(
        self, legs: DataFrame, active_alerts: DataFrame, batch_id: int
    ) -> DataFrame:
        """Diff the gaps between consecutive ``legs`` against ``active_alerts``, then upsert and return the changes."""
        gaps = filter_reported_gaps(
            find_gaps(pair_legs(legs), self.tables["city"]),
            prefilter_orders(legs, self.tables["orderheader"]),
        )
        alert_struct = F.struct(*active_alerts.columns)
        joined = active_alerts.select("leg_number", alert_struct.alias("old")).join(
            gaps.select("leg_number", alert_struct.alias("new")), "leg_number", "full"
        )
        event = (
            F.when(F.isnull("new"), WITHDRAWN)
            .when(F.isnull("old"), "raised")
            .otherwise("amended")
        )
        changed_alerts = joined.filter(~F.col("old").eqNullSafe(F.col("new")))
        events = changed_alerts.select(
            F.coalesce("new", "old").alias("alert"), event.alias("event")
        )
        return self.alerts.upsert(
            self._with_bucket(events.select("alert.*", "event")), batch_id
        )


class GapAlertsStream(_AuditStream):
    """Raises an alert for each reported gap as completed legs arrive, in any order."""

    streamed_table = "legheader"

    @cached_property
    def legs(self) -> KeyedTable:
        """The legs audited so far. Snapshots compact them into partitions by week and driver hash bucket."""
        schema = f"{_LEG_SCHEMA}, driver_bucket int"
        return KeyedTable(
            self.spark,
            f"{self.output}/legs",
            schema,
            [*_PARTITION_COLUMNS, "leg_number"],
            folders_by=_PARTITION_COLUMNS,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_legs = self.legs.upsert(
            self._with_bucket(self._audited(batch_df)), batch_id
        )
        if batch_id == 0:
            # The first micro-batch, often a large backlog, has no previously stored neighbours to look up.
            self._audit_again(new_legs, self.standing_alerts(before=batch_id), batch_id)
            return
        batch_scope = self._reach_of(new_legs)
        if batch_scope.weeks:
            self._audit_around(
                new_legs,
                self.legs.read().filter(batch_scope.covers()),
                batch_scope,
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.standing_alerts()


class OpenGapsStream(_AuditStream):
    """Counts the reported gaps per week and branch as the change feed inserts, updates and deletes legs."""

    streamed_table = "leg_changes"
    _keys = ("week_start", "tractor_branch", "driver_bucket")

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        scope: Scope = ALL_WEEKS,
    ):
        super().__init__(spark, source, output, scope)
        self.replica = IndexedLegReplicaTable(
            self.tables["legheader"], f"{self.output}/legs", self.n_buckets
        )

    @cached_property
    def counts(self) -> KeyedTable:
        """Per-bucket counts. They are additive, as no driver spans buckets, so a batch recounts only its buckets."""
        schema = "week_start date, tractor_branch string, driver_bucket int, gap_count bigint, driver_count bigint"
        return KeyedTable(self.spark, f"{self.output}/counts", schema, self._keys)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. On the first run, initialize the alerts and counts from the legheader snapshot."""
        if self.counts.is_new():
            empty_alerts = self.standing_alerts(before=_SNAPSHOT_CHANGE_ID)
            alerts = self._audit_again(
                self._audited(self.tables["legheader"]),
                empty_alerts,
                _SNAPSHOT_CHANGE_ID,
            )
            self.counts.upsert(self._count(alerts), _SNAPSHOT_CHANGE_ID)
        return super().start(stream, trigger_interval)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_legs = self.replica.apply(batch_df, batch_id)
        # A leg that moved affects both its old and its new position.
        old_positions = self.replica.places(changed_legs, before=batch_id)
        with scratch_tables() as materialize_temp:
            positions = materialize_temp(
                rename_leg_columns(
                    old_positions.union(changed_legs.select(*old_positions.columns))
                )
            )
            batch_scope = self._reach_of(positions)
            legs = self.replica.read(
                weeks=batch_scope.weeks, buckets=batch_scope.buckets
            )
            self._audit_around(positions, self._audited(legs), batch_scope, batch_id)
        # The full join with the previous keys resets the counts to zero for a branch with no gaps left.
        previous_keys = (
            self.counts.read(before=batch_id)
            .filter(batch_scope.covers())
            .select(*self._keys)
        )
        counts = self._count(self.standing_alerts(batch_scope))
        self.counts.upsert(
            counts.join(previous_keys, list(self._keys), "full").fillna(0), batch_id
        )

    def result(self) -> DataFrame:
        sums = (F.sum(column).alias(column) for column in ("gap_count", "driver_count"))
        return (
            self.counts.read()
            .filter(F.col("gap_count") > 0)
            .groupBy("week_start", "tractor_branch")
            .agg(*sums)
        )

    def _count(self, alerts: DataFrame) -> DataFrame:
        return (
            self._with_bucket(alerts).groupBy(*self._keys).agg(*gap_and_driver_counts())
        )


def _select_affected_leg_ranges(legs: DataFrame, positions: DataFrame) -> DataFrame:
    """Per driver and week, return the ``legs`` spanning the changed ``positions``, plus one neighbour on each side.

    The trailing neighbour is flagged ``closes_stretch``: it serves as a successor, but its own successor is not
    included. At most one row per position is broadcast, so a hot driver's legs are never shuffled into one task.
    """
    position = F.struct(*DRIVING_ORDER)
    bounds = aggregate_per_key(
        positions,
        DRIVER_WEEK_KEYS,
        F.min(position).alias("first"),
        F.max(position).alias("last"),
    )
    neighbours = aggregate_per_key(
        legs.join(F.broadcast(bounds), list(DRIVER_WEEK_KEYS)),
        DRIVER_WEEK_KEYS,
        F.max(F.when(position < F.col("first"), position)).alias("before"),
        F.min(F.when(position > F.col("last"), position)).alias("after"),
    )
    in_range = position.between(
        F.coalesce("before", position), F.coalesce("after", position)
    )
    is_range_end = position.eqNullSafe(F.col("after")).alias("closes_stretch")
    return (
        legs.join(F.broadcast(neighbours), list(DRIVER_WEEK_KEYS))
        .filter(in_range)
        .select(*legs.columns, is_range_end)
    )


def stream_gap_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = ALL_WEEKS,
    landing: str | None = None,
) -> DataFrame:
    """Raise gap alerts as legs arrive instead of the next morning, and return those still active at the end."""
    return GapAlertsStream(spark, source, output, scope).catch_up(landing)


def stream_open_gaps(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = ALL_WEEKS,
    landing: str | None = None,
) -> DataFrame:
    """Maintain live counts of open gaps per week and branch as staff edit legs, and return the final counts."""
    return OpenGapsStream(spark, source, output, scope).catch_up(landing)
