"""An inverted index from 64-bit hashes to numeric values, with vectorised lookups."""

from collections.abc import Iterator

import numpy as np

from deadhead.llm.batches import positions_within_runs
from deadhead.llm.words import HASH_MULTIPLIER

_HITS_PER_STEP = 1 << 16
_SLOTS_PER_KEY = 16


def hash_word_pairs(word_hashes: np.ndarray, distance: int) -> np.ndarray:
    """Hash each pair of words that are ``distance`` positions apart. The distance is not part of the hash."""
    return (
        word_hashes[: max(len(word_hashes) - distance, 0)] << 32
        | word_hashes[distance:]
    ) * HASH_MULTIPLIER


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` words. The hash ignores word order within the n-gram."""
    prefix_sums = np.append(0, np.cumsum(word_hashes))
    return (prefix_sums[length:] - prefix_sums[:-length]) * HASH_MULTIPLIER


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray, groups: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the ranges ``[start, start + count)``, yielding (range indices, values) in batches to limit memory use.

    A range is never split across batches, nor are the ranges of one group. ``groups`` must be sorted ascending.
    """
    split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _HITS_PER_STEP)) + 1
    if groups is not None:
        split_points = np.unique(np.searchsorted(groups, groups[split_points]))
    for idx in np.split(np.arange(len(counts)), split_points):
        yield np.repeat(idx, counts[idx]), np.repeat(
            starts[idx], counts[idx]
        ) + positions_within_runs(counts[idx])


class Postings:
    """Key-value pairs sorted by key. A bitmap over the keys' top bits rejects most misses before the binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self._bits = (len(keys) * _SLOTS_PER_KEY + 1).bit_length()
        self._keys = keys[order]
        self._values = values[order]
        bitmap = np.zeros(1 << self._bits, bool)
        bitmap[self._slots(keys)] = True
        self._taken = np.packbits(bitmap, bitorder="little")

    def find(
        self, keys: np.ndarray, groups: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches as (indices into ``keys``, values), in batches of bounded size.

        If the keys' ``groups`` are given, sorted ascending, all matches for a group are yielded in the same batch.
        """
        slots = self._slots(keys)
        candidates = np.flatnonzero(
            self._taken[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
        )
        starts = np.searchsorted(self._keys, keys[candidates])
        counts = np.searchsorted(self._keys, keys[candidates], side="right") - starts
        for candidate_idx, posting_idx in expand_ranges(
            starts, counts, None if groups is None else groups[candidates]
        ):
            yield candidates[candidate_idx], self._values[posting_idx]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys >> (64 - self._bits) & (1 << self._bits) - 1
