"""A persisted replica of legheader, kept up to date from the change data capture (CDC) feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deadhead.functions.calendar import Day, is_in_dates, week_of
from deadhead.operators.versions import DELETE, get_latest_changes
from deadhead.schemas import LEG_COLUMNS
from deadhead.sources.incremental import KeyedTable

_COLUMNS = (*LEG_COLUMNS, "last_change_id")

# Ranges of 2^16 leg numbers are assigned round-robin to a fixed number of partitions, regardless of key distribution.
_RANGE_BITS = 16
_NUM_INDEX_PARTITIONS = 4096


class LegReplicaTable:
    """A table of legs with ``last_change_id``, the last change applied to each leg (null if never changed).

    Deleted legs are kept as tombstones so that an older, late-arriving update cannot restore them.
    Legs are partitioned by week and, if ``n_buckets`` is greater than 1, by `driver_bucket`.
    """

    def __init__(self, legheader: DataFrame, path: str, n_buckets: int = 1):
        self._folders = {"week_start": week_of("lgh_startdate")}
        if n_buckets > 1:
            self._folders["driver_bucket"] = driver_bucket("lgh_driver1", n_buckets)
        initial_df = self._as_stored(
            legheader, change_id=F.lit(None).cast("long"), deleted=F.lit(False)
        )
        self._table = KeyedTable(
            legheader.sparkSession,
            path,
            initial_df.schema,
            ["lgh_number"],
            initial_df,
            list(self._folders),
        )

    def apply(self, changes_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert the changes that are newer than the stored versions and return the updated legs.

        Deleted legs retain only their leg number and ``last_change_id``.
        """
        return self._table.upsert(
            self._newer(changes_df, self._table.read(before=batch_id)), batch_id
        ).select(*_COLUMNS)

    def read(
        self,
        before: int | None = None,
        weeks: Sequence[Day] | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read non-deleted legs, as of now or prior to batch ``before``, optionally for some ``weeks`` or ``buckets``."""
        legs_df = self._table.read(before).filter(~F.col("deleted"))
        if buckets is not None and "driver_bucket" in self._folders:
            legs_df = legs_df.filter(F.col("driver_bucket").isin(buckets))
        return (
            legs_df
            if weeks is None
            else legs_df.filter(is_in_dates("week_start", weeks))
        ).select(*_COLUMNS)

    def _newer(self, changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        incoming_df = self._as_stored(
            get_latest_changes(changes_df),
            F.col("change_id"),
            F.col("change_op") == DELETE,
        )
        stored_df = stored_df.select(
            "lgh_number", F.col("last_change_id").alias("held")
        ).dropna()
        return incoming_df.join(stored_df, "lgh_number", "left").filter(
            "held IS NULL OR last_change_id > held"
        )

    def _as_stored(
        self, legs_df: DataFrame, change_id: Column, deleted: Column
    ) -> DataFrame:
        return legs_df.withColumns(
            {"last_change_id": change_id, "deleted": deleted, **self._folders}
        )


class IndexedLegReplicaTable(LegReplicaTable):
    """An indexed replica for streaming, so micro-batches that change a few legs avoid a full table scan.

    Legs are partitioned by week but updated by leg number. A narrow index of each leg's last change, driver and
    start time is therefore partitioned by leg number range, and a batch reads only the partitions for its own legs.
    """

    def __init__(self, legheader: DataFrame, path: str, n_buckets: int = 1):
        super().__init__(legheader, path, n_buckets)
        initial_df = _build_index_entries(
            legheader.withColumn("last_change_id", F.lit(None).cast("long"))
        )
        keys = ["leg_range", "lgh_number"]
        self._index = KeyedTable(
            legheader.sparkSession,
            f"{path}/index",
            initial_df.schema,
            keys,
            initial_df,
            ["leg_range"],
        )

    def apply(self, changes_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        upserted_df = self._table.upsert(
            self._newer(changes_df, self.places(changes_df, before=batch_id)), batch_id
        )
        self._index.upsert(_build_index_entries(upserted_df), batch_id)
        return upserted_df.select(*_COLUMNS)

    def places(self, legs_df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up each leg's driver, start time and last change prior to batch ``before``, omitting unknown legs."""
        leg_ranges = [
            leg_range
            for (leg_range,) in legs_df.select(_leg_range_partition())
            .distinct()
            .collect()
        ]
        index_df = self._index.read(before).filter(F.col("leg_range").isin(leg_ranges))
        return index_df.join(
            legs_df.select("lgh_number").distinct(), "lgh_number", "semi"
        ).drop("leg_range")


def driver_bucket(driver_col: str, n_buckets: int) -> Column:
    """Hash ``driver_col`` into one of ``n_buckets`` partitions."""
    return F.pmod(F.hash(driver_col), n_buckets)


def _leg_range_partition() -> Column:
    return F.pmod(F.shiftright("lgh_number", _RANGE_BITS), _NUM_INDEX_PARTITIONS).alias(
        "leg_range"
    )


def _build_index_entries(legs_df: DataFrame) -> DataFrame:
    return legs_df.select(
        _leg_range_partition(),
        "lgh_number",
        "last_change_id",
        "lgh_driver1",
        "lgh_startdate",
    )
