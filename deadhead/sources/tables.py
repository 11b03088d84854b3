"""The dispatch tables, wherever they are stored."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import week_of
from deadhead.operators.gaps import WEEK_SLICE
from deadhead.schemas import LEG_COLUMNS, TABLES, enforce_schema
from deadhead.sources.editions import Edition
from deadhead.sources.landing import read_landed_legs
from deadhead.sources.manifest import FILE_ID, Manifest, in_files, list_files

# Maps legheader columns to the library's column names. ``leg_order`` is the order referenced by the leg;
# the report's ``order_number`` is populated only if that order exists.
LEG_COLUMN_MAPPING = {
    "lgh_number": "leg_number",
    "mov_number": "move_number",
    "ord_hdrnumber": "leg_order",
    "lgh_driver1": "driver_name",
    "lgh_tractor": "tractor",
    "lgh_primary_trailer": "trailer",
    "lgh_startdate": "start_time",
    "lgh_rstartdate": "pickup_time",
    "lgh_renddate": "delivery_time",
    "lgh_enddate": "end_time",
    "lgh_startcity": "start_city",
    "lgh_endcity": "end_city",
    "cmp_id_start": "start_location",
    "cmp_id_rstart": "shipper",
    "cmp_id_rend": "consignee",
    "cmp_id_end": "end_location",
    "lgh_miles": "leg_miles",
    "lgh_outstatus": "status",
    "lgh_updatedby": "update_user",
    "lgh_updatedon": "last_update",
}


def rename_leg_columns(legheader: DataFrame) -> DataFrame:
    """Rename legheader columns using `LEG_COLUMN_MAPPING` and add ``week_start`` if it is missing."""
    if "week_start" not in legheader.columns:
        legheader = legheader.withColumn("week_start", week_of("lgh_startdate"))
    return legheader.withColumnsRenamed(LEG_COLUMN_MAPPING)


class DispatchTables:
    """The tables of a dispatch system, accessed by name, e.g. ``tables["city"]``.

    Each table is loaded lazily and validated against its declared schema, so a job requires only the
    tables it reads. Tables listed in ``plain`` are file scans with no transformations, so
    unchanged files imply unchanged rows.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], plain: Iterable[str] = ()
    ):
        self._plain = frozenset(plain)
        self._stored = cache(load_table)
        self._declared = cache(lambda name: enforce_schema(self._stored(name), name))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str | os.PathLike
    ) -> DispatchTables:
        """Load tables from ``<folder>/<name>.parquet``, which may be a file, a directory or a landed legs table."""

        def load_table(name: str) -> DataFrame:
            path = f"{os.fspath(folder)}/{name}.parquet"
            if name == "legheader" and (edition := Edition.open(spark, path)).number:
                return read_landed_legs(edition)
            return spark.read.parquet(path)

        return cls(load_table, plain=TABLES)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> DispatchTables:
        """Load tables registered in the session catalog as ``<database>.<name>``."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def from_frames(cls, **dfs: DataFrame) -> DispatchTables:
        """Wrap existing DataFrames, keyed by table name."""
        return cls(dfs.__getitem__)

    def replacing(self, **overrides: DataFrame) -> DispatchTables:
        """Return a copy with the given tables replaced."""
        plain = self._plain.difference(overrides)
        return DispatchTables(
            lambda name: overrides[name] if name in overrides else self._stored(name),
            plain,
        )

    def manifests(self, names: Iterable[str]) -> dict[str, Manifest]:
        """Return the manifest of each table in ``names`` that is a plain file scan."""
        return list_files({name: self[name] for name in names if name in self._plain})

    def narrowed(self, files_by_table: Mapping[str, Collection[str]]) -> DispatchTables:
        """Return a copy in which each plain file scan in ``files_by_table`` is pruned to the given file IDs."""
        return self.replacing(
            **{
                name: self._stored(name).filter(in_files(ids))
                for name, ids in files_by_table.items()
            }
        )

    def by_file(self, name: str, file_ids: Collection[str] | None = None) -> DataFrame:
        """Read a table with each row's source file ID in ``file``, which is null unless it is a plain file scan.

        A plain file scan can optionally be restricted to ``file_ids``.
        """
        file_id = F.expr(FILE_ID) if name in self._plain else F.lit(None).cast("long")
        df = (
            self._stored(name)
            if file_ids is None
            else self._stored(name).filter(in_files(file_ids))
        )
        return df.select(*self[name].columns, file_id.alias("file"))

    def __getitem__(self, name: str) -> DataFrame:
        return self._declared(name)

    @property
    def legs(self) -> DataFrame:
        """Legheader with `rename_leg_columns` applied. If it is partitioned by week, week filters prune partitions."""
        validated_df = self["legheader"]
        raw_df = self._stored("legheader")
        if ("week_start", "date") in raw_df.dtypes:
            return rename_leg_columns(
                raw_df.select(
                    *LEG_COLUMNS,
                    "week_start",
                    *{WEEK_SLICE}.intersection(raw_df.columns),
                )
            )
        return rename_leg_columns(validated_df)


Source = str | os.PathLike | DispatchTables


def resolve_tables(spark: SparkSession, source: Source) -> DispatchTables:
    """Return the tables for a job's ``source``, which is a directory of Parquet tables or a `DispatchTables`."""
    return (
        source
        if isinstance(source, DispatchTables)
        else DispatchTables.from_folder(spark, source)
    )
