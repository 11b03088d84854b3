"""Prefilter a large table to approximately the keys a join needs, before any shuffle.

The join keys are summarized in two structures, both of bounded size:

* A few **ranges** cover all keys. They are literal predicates, so the scan skips files and row groups outside them.
  They work for any number of clustered keys, such as one week's order numbers.
* A **Bloom filter** drops nearly all other keys within the ranges. Each key sets three bits of one 64-bit word
  (Putze, Sanders and Singler, 2007). It works for scattered keys, up to tens of millions.

Neither has false negatives, so the join returns the same rows with or without the filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 21
MAX_RANGES = 16

# Offsets of the three bit positions within a key's hash. The low bits of the hash select the word.
_HASH_BIT_OFFSETS = (40, 46, 52)
# Target ratio of total bits to set bits, which gives a false positive rate of about 1%.
_SPARSITY_FACTOR = 6
_MAX_FILL_RATIO = 0.9
# Keys are binned into log-scale cells this many times narrower than their magnitude: under 360,000 cells for all longs.
_CELL_RESOLUTION = 4096
# Sentinel word indices, used to collect each cell's min and max key along with the Bloom filter words.
_LOW, _HIGH = -1, -2


@dataclass(frozen=True)
class KeyFilter:
    """An approximate membership filter for integer keys, with no false negatives."""

    ranges: tuple[tuple[int, int], ...]
    n_words: int
    _words: DataFrame | None

    @classmethod
    def of(
        cls, keys: DataFrame, max_words: int = MAX_WORDS, max_ranges: int = MAX_RANGES
    ) -> KeyFilter:
        """Build a filter from single-column ``keys`` in one job, ignoring nulls. ``max_words`` must be a power of 2."""
        key = F.col("key")
        cell = F.floor(
            F.signum(key) * F.log1p(F.abs(key.cast("double"))) * _CELL_RESOLUTION
        )
        binned = (
            keys.toDF("key")
            .dropna()
            .withColumns({"word": _word_index(key, max_words), "cell": cell})
        )
        bits = F.create_map("word", F.bit_or(_bits(key)))
        bounds = F.create_map(
            F.lit(_LOW), F.min(key).cast("long"), F.lit(_HIGH), F.max(key).cast("long")
        )
        entries = F.when(F.isnull("word"), bounds).otherwise(bits).alias("entries")
        summary = (
            binned.groupingSets([["word"], ["cell"]], "word", "cell")
            .agg(entries)
            .select(F.explode("entries"))
        )
        indices, values = (column.to_numpy() for column in summary.toArrow().columns)
        ranges = _merge_cells(
            values[indices == _LOW], values[indices == _HIGH], max_ranges
        )
        words = _fold_words(
            indices[indices >= 0], values[indices >= 0].view(np.uint64), max_words
        )
        if not ranges or np.bitwise_count(words).mean() > 64 * _MAX_FILL_RATIO:
            return cls(ranges, 0, None)
        words_table = pa.table(
            {"words": pa.ListArray.from_arrays([0, len(words)], words.view(np.int64))}
        )
        return cls(ranges, len(words), keys.sparkSession.createDataFrame(words_table))

    def admits(self, key: Column) -> Column:
        """Return whether ``key`` might be in the key set. Always false for a null key."""
        in_ranges = reduce(
            or_, (key.between(low, high) for low, high in self.ranges), F.lit(False)
        )
        if self._words is None:
            return key.isNotNull() & in_ranges
        word = F.get(self._words.scalar(), _word_index(key, self.n_words))
        return key.isNotNull() & in_ranges & (word.bitwiseAND(_bits(key)) == _bits(key))


def _hash(key: Column) -> Column:
    return F.xxhash64(key.cast("long"))


def _word_index(key: Column, n_words: int) -> Column:
    return _hash(key).bitwiseAND(n_words - 1).cast("int")


def _bits(key: Column) -> Column:
    bit_positions = (
        F.shiftright(_hash(key), offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )


def _merge_cells(
    lows: np.ndarray, highs: np.ndarray, max_ranges: int
) -> tuple[tuple[int, int], ...]:
    """Merge cells into at most ``max_ranges`` key ranges, splitting at the widest gaps between cells."""
    bounds = list(zip(sorted(lows.tolist()), sorted(highs.tolist())))
    if not bounds:
        return ()
    by_gap_desc = sorted(
        range(1, len(bounds)), key=lambda index: bounds[index - 1][1] - bounds[index][0]
    )
    splits = sorted(by_gap_desc[: max_ranges - 1])
    return tuple(
        (bounds[start][0], bounds[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(bounds)])
    )


def _fold_words(
    word_indices: np.ndarray, bits: np.ndarray, max_words: int
) -> np.ndarray:
    """Shrink the Bloom filter to its target sparsity by OR-ing words whose indices share the same low bits."""
    target_words = int(np.bitwise_count(bits).sum()) * _SPARSITY_FACTOR // 64
    words = np.zeros(min(1 << target_words.bit_length(), max_words), np.uint64)
    np.bitwise_or.at(words, word_indices & (len(words) - 1), bits)
    return words
