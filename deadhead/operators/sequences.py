"""Skew-tolerant window functions over ordered sequences, where one key may hold a large share of all rows.

A plain window processes each key in one task. A hot key, such as a driver id shared by a whole shuttle fleet or a
placeholder tractor, would make that task a straggler. `Sequences` therefore splits long sequences into
slices of consecutive rows, runs the window per slice, and corrects for slice boundaries so results stay exact:

* For a lead, the first row of each slice is also copied to the end of the previous slice.
* For a running aggregate, each slice is combined with the total of the preceding slices.

Slice boundaries use the full sort key, so even many rows with the same start time can be split. The
boundaries come from a sample, but they only affect partitioning, never results. If no sequence
is long, the plan is a single ordinary window.

Slice IDs can also be stored using `with_slices`, so later jobs skip the sampling. Such a job may have filtered
out a slice's original first row, so a lead instead uses the first remaining row of the next slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deadhead.operators.joins import join_null_safe, aggregate_per_key
from deadhead.workspace import cached

MIN_SLICE_ROWS_SETTING = "spark.deadhead.slices.minRows"
MAX_SLICES_SETTING = "spark.deadhead.slices.max"

_MIN_SLICE_ROWS = 4096
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two row ranges can be merged, even if either is null."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str

    @classmethod
    def sum(cls, value: Column | str) -> RunningAggregate:
        """Create a running sum, which is 0 for an empty frame."""
        return cls(
            F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right), value
        )

    @classmethod
    def count(cls, condition: Column) -> RunningAggregate:
        """Create a running count of the rows that satisfy ``condition``."""
        return cls.sum(condition.cast("int"))

    @classmethod
    def min(cls, value: Column | str) -> RunningAggregate:
        """Create a running minimum that ignores nulls."""
        return cls(F.min, F.least, value)

    @classmethod
    def max(cls, value: Column | str) -> RunningAggregate:
        """Create a running maximum that ignores nulls."""
        return cls(F.max, F.greatest, value)


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted by ``order``. Create with `of`, chain steps, then read `rows`."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _sliced: bool
    _stored: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Sequences:
        """Create sequences from ``df``. The ``order`` columns must uniquely identify a row within a key.

        This runs one job over the key and order columns. ``df`` must be deterministic across
        evaluations, as stored tables are.
        """
        boundaries = _choose_slice_boundaries(df, keys, order)
        if boundaries:
            df = _assign_slices(df, boundaries, keys, order)
        return cls(df, tuple(keys), tuple(order), boundaries is not None)

    @classmethod
    def of_stored(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_col: str
    ) -> Sequences:
        """Create sequences from any subset of stored `with_slices` output, without running a job.

        If the rows were bucketed by ``slice_col`` and some of the ``keys``, no shuffle is needed either.
        """
        sliced_df = df.withColumns(
            {"_is_cut": F.isnotnull(slice_col), "_slice": F.col(slice_col)}
        )
        return cls(sliced_df, tuple(keys), tuple(order), _sliced=True, _stored=True)

    @property
    def rows(self) -> DataFrame:
        """The resulting DataFrame, including the columns added by each step."""
        return self._rows.drop("_is_cut", "_slice", "_opens_slice")

    def transform(self, add_columns: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Add columns between two steps, e.g. from lookups. ``add_columns`` must preserve every row and column."""
        return replace(self, _rows=add_columns(self._rows))

    def with_next(self, *columns: str) -> Sequences:
        """Add the following row's ``columns`` as ``next_<column>``.

        They are null on the last row of a sequence, and on rows with a null key, which are never paired.
        """
        if self._stored:
            return self._with_next_across_slices(columns)
        df = self._rows
        if self._sliced:
            slice_offsets = F.when(
                F.col("_opens_slice"), F.array(F.lit(0), F.lit(1))
            ).otherwise(F.array(F.lit(0)))
            df = df.withColumn("_lent", F.explode(slice_offsets))
            df = df.withColumn("_slice", F.col("_slice") - F.col("_lent"))
        window = self._window(F.asc)
        df = self._by_slice(df).withColumns(
            {
                f"next_{column}": F.when(self._has_key, F.lead(column).over(window))
                for column in columns
            }
        )
        if self._sliced:
            df = df.filter(F.col("_lent") == 0).drop("_lent")
        return replace(self, _rows=df)

    def with_earlier(self, **aggregates: RunningAggregate) -> Sequences:
        """Add aggregates over all strictly preceding rows in the sequence. Null is treated as a regular key."""
        return self._with_running(aggregates, F.asc)

    def with_later(self, **aggregates: RunningAggregate) -> Sequences:
        """Add aggregates over all strictly following rows in the sequence. Null is treated as a regular key."""
        return self._with_running(aggregates, F.desc)

    def _with_next_across_slices(self, columns: Sequence[str]) -> Sequences:
        aliases = {column: f"_ahead_{column}" for column in columns}
        slice_keys = [*self._keys, "_slice"]
        first_values = (
            F.min_by(column, F.struct(*self._order)).alias(name)
            for column, name in aliases.items()
        )
        by_slice = Window.partitionBy(*self._keys).orderBy("_slice")
        # Safe to broadcast: one row per stored slice, and `with_slices` caps the slice count.
        first_rows = (
            self._rows.filter("_is_cut").groupBy(*slice_keys).agg(*first_values)
        )
        first_rows = F.broadcast(
            first_rows.withColumns(
                {name: F.lead(name).over(by_slice) for name in aliases.values()}
            )
        )
        window = self._window(F.asc)
        local_leads = {
            f"next_{column}": F.lead(column).over(window)
            for column in (*columns, "_is_cut")
        }
        df = self._rows.withColumns(local_leads).join(first_rows, slice_keys, "left")
        is_last_in_slice = F.isnull("next__is_cut")
        next_values = {
            f"next_{column}": F.when(is_last_in_slice, F.col(name)).when(
                self._has_key, F.col(f"next_{column}")
            )
            for column, name in aliases.items()
        }
        return replace(
            self,
            _rows=df.withColumns(next_values).drop("next__is_cut", *aliases.values()),
        )

    @property
    def _has_key(self) -> Column:
        return reduce(and_, map(F.isnotnull, self._keys))

    @property
    def _slice_keys(self) -> tuple[str, ...]:
        # Including ``_is_cut`` lets Spark push that filter below any window when computing slice totals.
        return (*self._keys, "_is_cut", "_slice") if self._sliced else self._keys

    def _by_slice(self, df: DataFrame) -> DataFrame:
        # Without this, Spark would reuse an earlier shuffle on one of the keys, leaving all its slices in one task.
        return df if self._stored else df.repartition(*self._slice_keys)

    def _window(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(
            *map(direction, self._order)
        )

    def _with_running(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> Sequences:
        window = self._window(direction).rowsBetween(Window.unboundedPreceding, -1)
        df = self._by_slice(self._rows).withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        carry_cols = {name: f"_carried_{name}" for name in aggregates}
        if self._sliced:
            # Safe to broadcast: one row per slice of a split sequence, so at most twice the number of boundaries.
            totals = F.broadcast(
                self._passed_slices(aggregates, direction).withColumnsRenamed(
                    carry_cols
                )
            )
            df = join_null_safe(df, totals, [*self._keys, "_slice"], "left")
        else:
            df = df.withColumns(dict.fromkeys(carry_cols.values(), F.lit(None)))
        df = df.withColumns(
            {
                name: agg.combine(F.col(name), F.col(carry_cols[name]))
                for name, agg in aggregates.items()
            }
        )
        return replace(self, _rows=df.drop(*carry_cols.values()))

    def _passed_slices(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        totals = aggregate_per_key(
            self._rows.filter("_is_cut"),
            [*self._keys, "_slice"],
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()),
        )
        window = (
            Window.partitionBy(*self._keys)
            .orderBy(direction("_slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return totals.withColumns(
            {name: agg.aggregate(name).over(window) for name, agg in aggregates.items()}
        )


def with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_col: str,
    max_slices: int,
) -> DataFrame:
    """Add each row's slice ID as ``slice_col`` (null for short sequences), using at most ``max_slices`` boundaries."""
    boundaries = _choose_slice_boundaries(df, keys, order, max_slices)
    if boundaries is None:
        return df.withColumn(slice_col, F.lit(None).cast("int"))
    slice_id = F.when(F.col("_is_cut"), F.col("_slice"))
    return _assign_slices(df, boundaries, keys, order).select(
        *df.columns, slice_id.alias(slice_col)
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """One row per long sequence, with its key and ``_cuts``: the ordered sort keys at which a new slice starts."""

    table: DataFrame
    most_per_key: int


def _choose_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_slices: int | None = None,
) -> _SliceBoundaries | None:
    """Sample evenly spaced boundaries for sequences spanning at least two slices, or return ``None`` if none do."""
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_slices = max_slices or int(
        spark.conf.get(MAX_SLICES_SETTING, None) or _SLICES_PER_PARTITION * n_partitions
    )
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, None) or _MIN_SLICE_ROWS)
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_rows)
    sample_interval = min_rows // samples_per_slice

    def is_sampled(interval: int) -> Column:
        # Unlike DataFrame.sample, a hash filter is pushed down below joins, which then shuffle only the sample.
        return F.pmod(F.xxhash64(*keys, *order), F.lit(interval)) == 0

    with cached(df.filter(is_sampled(sample_interval)).select(*keys, *order)) as sample:
        sample_size, max_key_count = (
            sample.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        # Downsampling bounds the sample by the number of slices, regardless of input size.
        downsample_factor = math.ceil(
            (sample_size or 0) / (samples_per_slice * max_slices)
        )
        if not sample_size or max_key_count < 2 * samples_per_slice * downsample_factor:
            return None
        by_key = Window.partitionBy(*keys)
        index = F.row_number().over(by_key.orderBy(*order)) - 1
        length = F.count("*").over(by_key)
        # The limit puts a hard cap on the broadcast size. Dropping a boundary only makes a slice longer.
        boundaries = (
            sample.filter(is_sampled(sample_interval * downsample_factor))
            .withColumn(
                "_opens",
                (index > 0)
                & (index % samples_per_slice == 0)
                & (length >= 2 * samples_per_slice),
            )
            .filter("_opens")
            .limit(max_slices)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        )
        arrow_table = boundaries.toArrow()
    if arrow_table.num_rows == 0:
        return None
    return _SliceBoundaries(
        spark.createDataFrame(arrow_table, boundaries.schema),
        max(map(len, arrow_table["_cuts"])),
    )


def _assign_slices(
    df: DataFrame,
    boundaries: _SliceBoundaries,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Assign each row its ``_slice``: the number of boundaries at or before it, found by binary search."""
    sort_key = F.struct(*order)
    df = join_null_safe(df, F.broadcast(boundaries.table), keys, "left").withColumn(
        "_slice", F.lit(0)
    )
    for power in reversed(range(boundaries.most_per_key.bit_length())):
        step = 2**power
        reached_boundary = F.get("_cuts", F.col("_slice") + (step - 1)) <= sort_key
        df = df.withColumn(
            "_slice", F.col("_slice") + F.when(reached_boundary, step).otherwise(0)
        )
    flags = {
        "_is_cut": F.col("_cuts").isNotNull(),
        "_opens_slice": F.get("_cuts", F.col("_slice") - 1) == sort_key,
    }
    return df.withColumns(flags).drop("_cuts")
