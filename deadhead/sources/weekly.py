"""Parquet tables partitioned by week, so that individual weeks can be read or overwritten."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import Day
from deadhead.schemas import as_struct
from deadhead.sources.files import empty_table, replace_table
from deadhead.workspace import get_hadoop_fs_and_path


def collect_distinct_dates(df: DataFrame, column: str) -> list[str]:
    """Return the distinct non-null dates in ``column``, sorted. Dates have low cardinality, so collecting is safe."""
    dates_df = (
        df.select(column).dropna().distinct().select(F.col(column).cast("string"))
    )
    return sorted(day for (day,) in dates_df.collect())


def collect_distinct_weeks(df: DataFrame) -> list[str]:
    """Return the distinct non-null values of ``week_start``, sorted."""
    return collect_distinct_dates(df, "week_start")


@dataclass(frozen=True)
class WeeklyPartitionedTable:
    """A Parquet table partitioned by ``week_start``."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read all weeks. Filtering the result on ``week_start`` prunes partitions."""
        if not self.weeks():
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*as_struct(self.schema).names)
        )

    def weeks(self) -> set[str]:
        """Return the weeks that have a partition directory."""
        fs, partition_glob = get_hadoop_fs_and_path(self.spark, self._folder("*"))
        return {
            status.getPath().getName().partition("=")[2]
            for status in fs.globStatus(partition_glob) or ()
        }

    def replace_weeks(self, df: DataFrame, weeks: Collection[Day] | None) -> None:
        """Overwrite ``weeks`` (all weeks if None) with ``df``.

        Any of those weeks with no rows in ``df`` is emptied. Other weeks absent from ``df`` are unchanged.
        """
        existing_weeks = self.weeks()
        written_weeks = self._overwrite_folders(df)
        for week in existing_weeks | written_weeks if weeks is None else weeks:
            if str(week) in existing_weeks - written_weeks:
                replace_table(
                    empty_table(self.spark, self.schema).drop("week_start"),
                    self._folder(week),
                )

    def _overwrite_folders(self, df: DataFrame) -> set[str]:
        # Rebalancing coalesces a small week into one file and splits a large one across many tasks.
        rebalanced_df = df.select(*as_struct(self.schema).names).hint(
            "rebalance", "week_start"
        )
        metrics = Observation()
        writer = rebalanced_df.observe(
            metrics, F.collect_set("week_start").cast("array<string>").alias("weeks")
        ).write
        writer.option("partitionOverwriteMode", "DYNAMIC").parquet(
            self.path, "overwrite", partitionBy="week_start"
        )
        return set(metrics.get["weeks"])

    def _folder(self, week: Day) -> str:
        return f"{self.path}/week_start={week}"
