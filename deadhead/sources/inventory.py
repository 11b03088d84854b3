"""Track which inputs each week depends on. Entries are stored per file, so updates read only new files.

Adjacent keys are grouped into key ranges called *cells*: 256 order or leg numbers, or IDs that differ only in their
last two characters. The inventory holds four kinds of entry for each file:

* *Week and hash*: the hash sum of that week's legheader rows.
* *Week and cell*: a leg in that week, either stored or in the change feed, references a key in that cell.
* *Cell and hash*: the hash sum of a lookup table's rows, or of the feed's changes, in that cell.
* *Hash* only: the hash sum of a table that affects all weeks, such as the city table.

A week's *stamp* is a fingerprint: its own hash sum plus those of the cells it references. It changes with any input
that could affect the week's results, but not on file compaction or when later orders, drivers or legs arrive.
With sequential keys there is roughly one entry per hundred legs.

Progress through the change feed is tracked as the set of processed files rather than a change ID, so late-arriving
changes are always detected. Feed entries record their change date, so stamps can be computed as of any day. They also
set one bit of a 64-bit mask (*bits*) by leg number, so changes to keys near a late-entered leg don't invalidate
an old week.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deadhead.functions.calendar import (
    NULL_WEEK_PARTITION,
    Day,
    week_partition_value,
    week_of,
)
from deadhead.schemas import LEGHEADER, TEXT
from deadhead.sources.editions import Edition
from deadhead.sources.fingerprints import hash_sum, row_hash
from deadhead.sources.manifest import in_files, find_unchanged_files
from deadhead.sources.tables import DispatchTables

# Sentinel date later than any representable change timestamp.
END_OF_FEED = "+300000-01-01"

# Maps each table that is split into cells to its key column and the leg column that references it.
_FOREIGN_KEYS = {
    "orderheader": ("ord_hdrnumber", "ord_hdrnumber"),
    "tractorprofile": ("trc_number", "lgh_tractor"),
    "manpowerprofile": ("mpp_id", "lgh_driver1"),
    "pay_rates": ("mpp_id", "lgh_driver1"),
    "leg_changes": ("lgh_number", "lgh_number"),
}
_CELL_BITS = 8
_CELL_CHARACTERS = 2
_ENTRIES = "entries"
# Entries for new files are appended as a separate part. At this limit, all parts are compacted into one.
_MAX_PARTS = 32


@dataclass(frozen=True)
class Inventory:
    """The persisted inventory of ``tables``, reflecting their files at the time they were opened."""

    tables: DispatchTables
    _stored: Edition

    @classmethod
    def take(
        cls, tables: DispatchTables, path: str, watched: Mapping[str, Sequence[str]]
    ) -> Inventory:
        """Update the inventory at ``path`` for each table's ``watched`` columns, reading only new or changed files.

        Tables that are not plain file scans, such as database tables, are read in full every time.
        """
        edition = Edition.open(tables["legheader"].sparkSession, path)
        watched, manifests = {
            name: list(columns) for name, columns in watched.items()
        }, tables.manifests(watched)
        prev_manifests = (
            edition.notes["manifests"]
            if edition.notes.get("watched") == watched
            else {}
        )
        if prev_manifests == manifests and manifests.keys() == watched.keys():
            return cls(tables, edition)
        new_entry_dfs, is_stale = [], F.isnull("file")
        for name in watched:
            unchanged_files = find_unchanged_files(
                prev_manifests.get(name, {}), manifests.get(name, {})
            )
            df = tables.by_file(
                name,
                manifests[name].keys() - unchanged_files if unchanged_files else None,
            )
            new_entry_dfs.append(_entries(df, name, watched))
            is_stale |= in_files(
                prev_manifests.get(name, {}).keys() - unchanged_files, "file"
            )
        is_append_only = (
            prev_manifests.keys() == manifests.keys() == watched.keys()
            and all(
                prev_manifests[name].items() <= manifests[name].items()
                for name in watched
            )
        )
        with edition.revise() as draft:
            if is_append_only and len(edition.parts(_ENTRIES)) < _MAX_PARTS:
                draft.write(
                    _ENTRIES, _aggregate_entries(new_entry_dfs), part=draft.edition.run
                )
            else:
                retained_dfs = (
                    [edition.read(_ENTRIES).filter(~is_stale)] if prev_manifests else []
                )
                draft.write(
                    _ENTRIES,
                    reduce(
                        DataFrame.union, retained_dfs, _aggregate_entries(new_entry_dfs)
                    ),
                )
            draft.note(watched=watched, manifests=manifests, stamps=None)
            # Without a change feed, stamps don't vary by date. Cache them so a no-op run can skip reading the entries.
            if "leg_changes" not in watched:
                draft.note(stamps=cls(tables, draft.edition).stamps())
        return cls(tables, draft.edition)

    @property
    def version(self) -> str:
        """A version identifier that is stable as long as no watched file changes."""
        return self._stored.run

    def stamps(self, until: Day | None = None) -> dict[str, str]:
        """Return the fingerprint of each week with legs, including changes before ``until``. None excludes all changes."""
        if self._stored.notes["stamps"] is not None:
            return self._stored.notes["stamps"]
        entries_df = self._entries(until)
        cells_df = (
            entries_df.dropna(subset=["cell", "hash"])
            .groupBy("cell", "bits")
            .agg(F.sum("hash").alias("hash"))
        )
        refs_df = (
            entries_df.dropna(subset=["week", "cell"])
            .groupBy("week", "cell")
            .agg(F.bit_or("bits").alias("used"))
        )
        matched_df = refs_df.join(cells_df, "cell").filter("(used & bits) != 0")
        hashes_df = (
            entries_df.filter(F.isnull("cell"))
            .select("week", "hash")
            .union(matched_df.select("week", "hash"))
        )
        sums_by_week = {
            week: int(total)
            for week, total in hashes_df.groupBy("week").sum("hash").collect()
        }
        shared_sum = sums_by_week.pop(None, 0)
        return {
            week: f"{(total + shared_sum) % 2**64:016x}"
            for week, total in sorted(sums_by_week.items())
        }

    def tables_for(
        self, weeks: Collection[Day], until: Day | None = None
    ) -> DispatchTables:
        """Return the tables pruned to the files relevant to ``weeks``, with the same ``until`` cutoff as `stamps`."""
        multi_file_manifests = {
            name: files
            for name, files in self._stored.notes["manifests"].items()
            if len(files) > 1
        }
        if not multi_file_manifests:
            return self.tables
        entries_df = self._entries(until)
        direct_df = entries_df.filter(
            F.col("week").isin(list(map(str, weeks)))
            | (F.isnull("week") & F.isnull("cell"))
        )
        referenced_df = entries_df.filter(F.isnull("week")).join(
            direct_df.select("cell").distinct(), "cell", "semi"
        )
        file_ids = {
            str(file)
            for (file,) in direct_df.unionByName(referenced_df)
            .select("file")
            .distinct()
            .collect()
        }
        return self.tables.narrowed(
            {
                name: files.keys() & file_ids
                for name, files in multi_file_manifests.items()
            }
        )

    def _entries(self, until: Day | None) -> DataFrame:
        is_before_cutoff = (
            F.col("day") < F.to_date(F.lit(str(until))) if until else F.lit(False)
        )
        return self._stored.read(_ENTRIES).filter(
            (F.col("source") != "leg_changes") | is_before_cutoff
        )


def find_stale_weeks(
    stored_stamps: Mapping[str, str], current_stamps: Mapping[str, str]
) -> list[str]:
    """Return the weeks whose stored and current fingerprints differ, including new weeks and those with no legs left."""
    return sorted({week for week, _ in stored_stamps.items() ^ current_stamps.items()})


def drop_undated_week(weeks: Sequence[str]) -> list[str]:
    """Return ``weeks`` without the null partition, whose legs have no start date and are never audited."""
    return [week for week in weeks if week != NULL_WEEK_PARTITION]


def _cell(table: str, key_col: str) -> Column:
    is_string_key = LEGHEADER[_FOREIGN_KEYS[table][1]].dataType == TEXT
    prefix = (
        F.left(key_col, F.length(key_col) - _CELL_CHARACTERS)
        if is_string_key
        else F.shiftright(key_col, _CELL_BITS)
    )
    return F.xxhash64(F.lit(table), prefix)


def _bits(table: str) -> Column:
    return F.expr(
        "shiftleft(1L, int(lgh_number & 63))" if table == "leg_changes" else "-1L"
    )


def _entries(
    df: DataFrame, name: str, watched: Mapping[str, Sequence[str]]
) -> DataFrame:
    def build_entry(
        week: Column | None,
        table: str,
        key_col: str | None,
        hash_col: Column | None = None,
    ) -> Column:
        fields = map(
            F.lit, (week, key_col and _cell(table, key_col), _bits(table), hash_col)
        )
        return F.struct(*fields).cast(
            "struct<week: date, cell: long, bits: long, hash: long>"
        )

    week = week_of("lgh_startdate")
    table_key = _FOREIGN_KEYS[name][0] if name in _FOREIGN_KEYS else None
    entries = [
        build_entry(
            week if name == "legheader" else None,
            name,
            table_key,
            row_hash(*watched[name]),
        )
    ]
    if name in ("legheader", "leg_changes"):
        entries += [
            build_entry(week, table, _FOREIGN_KEYS[table][1])
            for table in watched
            if table in _FOREIGN_KEYS
        ]
    change_date = (
        F.to_date("changed_at") if name == "leg_changes" else F.lit(None).cast("date")
    )
    return df.select(
        F.lit(name).alias("source"),
        "file",
        change_date.alias("day"),
        F.inline(F.array(*entries)),
    )


def _aggregate_entries(entry_dfs: Sequence[DataFrame]) -> DataFrame:
    hash_bitmask = F.when(F.isnotnull("hash"), F.col("bits")).alias("own_bit")
    grouped = reduce(DataFrame.union, entry_dfs).groupBy(
        "source", "file", "day", "week", "cell", hash_bitmask
    )
    sums_df = grouped.agg(
        F.bit_or("bits").alias("bits"), hash_sum(F.col("hash")).alias("hash")
    ).drop("own_bit")
    is_week_entry = F.isnull("hash") | (F.col("source") == "legheader")
    return sums_df.withColumn(
        "week", F.when(is_week_entry, week_partition_value("week"))
    )
