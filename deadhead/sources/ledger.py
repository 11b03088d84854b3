"""A persistent ledger of gaps that retains them after they are corrected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import Day, is_in_dates
from deadhead.sources.incremental import KeyedTable

_GAP_COLUMNS = ("week_start", "driver_name", "missing_start", "missing_end")
_GAP_TYPE = "struct<week_start: date, driver_name: string, missing_start: string, missing_end: string>"
_SCHEMA = f"leg_number bigint, opening {_GAP_TYPE}, latest {_GAP_TYPE}"


class GapLedger:
    """A table of each leg's gap in the ``opening`` and ``latest`` audits, either of which may be null.

    Gap state is derived from these two columns alone, so merging an audit is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, ["leg_number"])

    def is_new(self) -> bool:
        """Return True if the ledger has not been initialized."""
        return self._table.is_new()

    def open(self, gaps_df: DataFrame) -> None:
        """Initialize the ledger with the first audit's gaps, all in the ``open`` state."""
        self._table.upsert(
            gaps_df.withColumns(
                {"opening": F.struct(*_GAP_COLUMNS), "latest": F.struct(*_GAP_COLUMNS)}
            )
        )

    def merge(
        self,
        gaps_df: DataFrame,
        weeks: Sequence[Day] | None = None,
        moved_df: DataFrame | None = None,
    ) -> None:
        """Upsert the gaps from a later audit of ``weeks`` (all by default), writing only changed entries.

        Gaps outside the audit's scope are never closed: those in other weeks, and those whose ``leg_number``
        is in ``moved_df`` because the leg moved to another week.
        """
        detected_df = gaps_df.select(
            "leg_number", F.struct(*_GAP_COLUMNS).alias("found")
        )
        changed_df = (
            self._table.read()
            .join(detected_df, "leg_number", "full")
            .filter("found IS DISTINCT FROM latest")
        )
        if weeks is not None:
            changed_df = changed_df.filter(
                F.isnotnull("found") | is_in_dates("latest.week_start", weeks)
            )
        if moved_df is not None:
            changed_df = changed_df.join(moved_df, "leg_number", "anti")
        self._table.upsert(changed_df.withColumn("latest", F.col("found")))

    def read(self) -> DataFrame:
        """Return the legs with a gap in either audit, with their ``state``. Closed gaps show their opening values."""
        state = (
            F.when(F.isnull("latest"), "closed")
            .when(F.isnull("opening"), "new")
            .when(
                F.col("latest.missing_start") != F.col("opening.missing_start"),
                "changed",
            )
            .when(
                F.col("latest.missing_end") != F.col("opening.missing_end"), "changed"
            )
            .otherwise("open")
        )
        entries_df = (
            self._table.read()
            .withColumn("gap", F.coalesce("latest", "opening"))
            .dropna(subset="gap")
        )
        return entries_df.select("leg_number", state.alias("state"), "gap.*")
