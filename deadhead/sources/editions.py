"""Atomic multi-table commits. Readers see the complete snapshot (*edition*) of one run, never a mix of two.

Each run writes its tables to its own directory, then commits a *marker* that records every table's current location::

    report/_editions/000001/edition.json
    report/_editions/000002/edition.json
    report/run-000001-6f1c.../summary/, detail/
    report/run-000002-09ab.../summary/, detail/

A table may have partitions (*parts*), such as weeks. For partitions that a run did not change, its marker references
earlier runs' directories. Committed data is immutable, so a run can safely fail at any point, long-running readers are
isolated from writes, and past editions stay readable until their directories are expired.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deadhead.functions.calendar import Day, is_in_dates
from deadhead.schemas import as_struct
from deadhead.sources.files import empty_table, read_csv, replace_csv
from deadhead.sources.fingerprints import find_differing_weeks
from deadhead.workspace import (
    get_hadoop_fs_and_path,
    list_paths,
    read_text_file,
    scratch_tables,
    write_text_file,
)

# Name of the single partition of an unpartitioned table.
UNPARTITIONED = ""

_COMMIT_MARKER = "edition.json"


class CommitConflictError(RuntimeError):
    """Raised when a concurrent run committed first. This run published nothing and can be retried."""


class StoredTable(NamedTuple):
    """A table's schema and partition directories. The format is Parquet if ``headers`` is None, otherwise CSV."""

    schema: str
    parts: Mapping[str, str]
    headers: Mapping[str, str] | None = None


@dataclass(frozen=True)
class Edition:
    """A snapshot of the tables in ``path`` after a run, with metadata in ``notes``. Edition 0 is the initial state."""

    spark: SparkSession
    path: str
    number: int = 0
    run: str = ""
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str, number: int | None = None) -> Edition:
        """Load edition ``number`` from ``path``, defaulting to the latest."""
        number = (
            max(_list_committed_editions(spark, path), default=0)
            if number is None
            else number
        )
        if number == 0:
            return cls(spark, str(path))
        marker_json = read_text_file(
            spark, f"{_marker_dir(path, number)}/{_COMMIT_MARKER}"
        )
        if marker_json is None:
            raise FileNotFoundError(f"{path} has no edition {number}")
        marker = json.loads(marker_json)
        tables = {
            name: StoredTable(**table) for name, table in marker["tables"].items()
        }
        return cls(spark, str(path), number, marker["run"], tables, marker["notes"])

    def parts(self, table: str) -> list[str]:
        """Return the sorted partition names of ``table``. Empty weeks have no partition."""
        return sorted(self.tables[table].parts) if table in self.tables else []

    def folder(self, table: str, part: Day = UNPARTITIONED) -> str:
        """Return the data directory of ``table`` or one of its partitions."""
        return f"{self.path}/{self.tables[table].parts[str(part)]}"

    def read(self, table: str, parts: Collection[Day] | None = None) -> DataFrame:
        """Read ``table``, optionally limited to the partitions in ``parts``."""
        schema, part_dirs, headers = self.tables[table]
        paths = [
            self.folder(table, part)
            for part in (part_dirs if parts is None else parts)
            if str(part) in part_dirs
        ]
        if not paths:
            return empty_table(self.spark, schema)
        if headers is not None:
            return read_csv(self.spark, self.folder(table), schema, headers)
        # ignoreInvalidPartitionPaths allows week partitions to be spread across different run directories.
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*paths).to(as_struct(schema))

    @contextmanager
    def revise(self) -> Iterator[StagedEdition]:
        """Stage the next edition and commit it on exit. Delete its files if the block raises or the commit conflicts."""
        staged = StagedEdition(
            replace(
                self,
                number=self.number + 1,
                run=f"run-{self.number + 1:06}-{uuid.uuid4().hex[:12]}",
            )
        )
        try:
            yield staged
        except BaseException:
            _discard(staged.edition)
            raise
        if not _commit(staged.edition):
            _discard(staged.edition)
            raise CommitConflictError(
                f"Another run has committed edition {staged.edition.number} of {self.path}"
            )

    def expirable(self, keep: int = 2) -> list[str]:
        """List the run directories not referenced by the last ``keep`` editions, for the caller to clean up.

        Includes directories orphaned by killed runs, but excludes those of runs that may still commit.
        """
        numbers = range(max(self.number - keep, 0) + 1, self.number)
        retained = [
            self,
            *(Edition.open(self.spark, self.path, number) for number in numbers),
        ]
        part_dirs = (
            path
            for edition in retained
            for table in edition.tables.values()
            for path in table.parts.values()
        )
        referenced = {part_dir.partition("/")[0] for part_dir in part_dirs}
        runs = (
            path.rpartition("/")[2]
            for path in list_paths(self.spark, f"{self.path}/run-*")
        )
        return [
            f"{self.path}/{run}"
            for run in runs
            if run not in referenced and int(run.split("-")[1]) <= self.number
        ]


@dataclass
class StagedEdition:
    """An uncommitted edition. Staged writes are readable through ``edition`` but invisible to other readers."""

    edition: Edition

    def write(self, table: str, df: DataFrame, part: str = UNPARTITIONED) -> None:
        """Overwrite ``table``, or only its partition ``part``, with ``df`` as Parquet."""
        df.write.parquet(self.folder(table))
        self._enter(
            table,
            df,
            {part: table},
            replacing=None if part == UNPARTITIONED else [part],
        )

    def write_csv(
        self, table: str, df: DataFrame, headers: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite ``table`` with ``df`` as CSV, using ``headers`` in place of the column names if given."""
        replace_csv(df, self.folder(table), headers)
        self._enter(
            table,
            df,
            {UNPARTITIONED: table},
            replacing=None,
            headers=dict(headers or {}),
        )

    def write_weeks(
        self, table: str, df: DataFrame, weeks: Collection[Day] | None = None
    ) -> None:
        """Overwrite only the partitions for ``weeks`` (default: all), dropping any that have no rows in ``df``."""
        # Rebalancing coalesces a small week into one file and splits a large one across tasks.
        df.hint("rebalance", "week_start").write.partitionBy("week_start").parquet(
            self.folder(table)
        )
        self.enter_weeks(table, df, weeks)

    def update_weeks(self, table: str, df: DataFrame, weeks: Collection[Day]) -> None:
        """Like `write_weeks`, but skip rewriting partitions whose rows are unchanged."""
        if not set(map(str, weeks)).intersection(self.edition.parts(table)):
            self.write_weeks(table, df, weeks)
            return
        with scratch_tables() as materialize:
            df = materialize(df)
            if changed_weeks := find_differing_weeks(
                df, self.edition.read(table, weeks)
            ):
                self.write_weeks(
                    table,
                    df.filter(is_in_dates("week_start", changed_weeks)),
                    changed_weeks,
                )

    def enter_weeks(
        self, table: str, df: DataFrame, weeks: Collection[Day] | None
    ) -> None:
        """Like `write_weeks`, but register ``week_start`` partitions the caller has already written to `folder`."""
        part_dirs = list_paths(df.sparkSession, f"{self.folder(table)}/week_start=*")
        dir_names = (part_dir.rpartition("/")[2] for part_dir in part_dirs)
        self._enter(
            table,
            df,
            {name.partition("=")[2]: f"{table}/{name}" for name in dir_names},
            weeks,
        )

    def note(self, **metadata: Any) -> None:
        """Add JSON-serializable metadata to the commit. Keys from earlier editions carry over unless overwritten."""
        self.edition = replace(self.edition, notes={**self.edition.notes, **metadata})

    def folder(self, table: str) -> str:
        """Return this run's output directory for ``table``. Each table can be written only once per run."""
        return f"{self.edition.path}/{self.edition.run}/{table}"

    def _enter(
        self,
        table: str,
        df: DataFrame,
        written_parts: Mapping[str, str],
        replacing: Collection[Day] | None,
        headers: Mapping[str, str] | None = None,
    ) -> None:
        edition = self.edition
        retained_parts = (
            ()
            if replacing is None
            else set(edition.parts(table)).difference(map(str, replacing))
        )
        parts = {part: edition.tables[table].parts[part] for part in retained_parts}
        parts |= {
            part: f"{edition.run}/{part_dir}"
            for part, part_dir in written_parts.items()
        }
        stored_table = StoredTable(
            df.schema.toNullable().toDDL(), dict(sorted(parts.items())), headers
        )
        self.edition = replace(edition, tables={**edition.tables, table: stored_table})


def _marker_dir(path: str, number: int) -> str:
    return f"{path}/_editions/{number:06}"


def _list_committed_editions(spark: SparkSession, path: str) -> list[int]:
    # Check for a directory first: HDFS raises an error when globbing under a file.
    fs, hadoop_path = get_hadoop_fs_and_path(spark, str(path))
    markers = (
        list_paths(spark, f"{path}/_editions/*/{_COMMIT_MARKER}")
        if fs.isDirectory(hadoop_path)
        else []
    )
    return [int(marker.split("/")[-2]) for marker in markers]


def _commit(edition: Edition) -> bool:
    """Commit by renaming the staged marker directory into place. Return False if another run committed first.

    On some file systems a file rename would overwrite a concurrent run's marker; a directory rename never does.
    """
    spark = edition.spark
    target_dir = _marker_dir(edition.path, edition.number)
    tables = {name: table._asdict() for name, table in edition.tables.items()}
    marker_json = json.dumps(
        {"run": edition.run, "tables": tables, "notes": edition.notes}, indent=1
    )
    staging_dir = f"{edition.path}/{edition.run}/_marker"
    write_text_file(spark, f"{staging_dir}/{_COMMIT_MARKER}", marker_json)
    fs, hadoop_path = get_hadoop_fs_and_path(spark, target_dir)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.exists(hadoop_path):
        fs.rename(get_hadoop_fs_and_path(spark, staging_dir)[1], hadoop_path)
    committed_json = read_text_file(spark, f"{target_dir}/{_COMMIT_MARKER}")
    if committed_json is None:
        raise OSError(f"Could not commit {target_dir}")
    return committed_json == marker_json


def _discard(edition: Edition) -> None:
    fs, run_dir = get_hadoop_fs_and_path(edition.spark, f"{edition.path}/{edition.run}")
    fs.delete(run_dir, True)
