"""Exact inner products between two blocks of integer vectors, computed in chunks to bound memory use."""

from collections.abc import Callable, Iterator
from math import sumprod
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

MAX_SCORE = 2**63 - 1

_SCORES_PER_STEP = 1 << 20
# Candidate dtypes for the multiplication, fastest first, each paired with half the limit of its exact integer range.
_EXACT_DTYPE_LIMITS = (
    (np.float32, 2.0**23),
    (np.float64, 2.0**52),
    (np.int64, 2.0**62),
)


class Vectors(NamedTuple):
    """A matrix of zero-padded row vectors and their L2 norms."""

    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, list_array: pa.ListArray) -> Self:
        """Build vectors from ``list_array``, which must not contain nulls."""
        lengths = list_array.value_lengths().to_numpy()
        value_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
        matrix = np.zeros(value_mask.shape, np.int64)
        matrix[value_mask] = list_array.flatten().to_numpy()
        return cls(
            matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))
        )

    def take(self, indexer: np.ndarray) -> Self:
        """Select vectors by index array or boolean mask."""
        return type(self)(self.matrix[indexer], self.norms[indexer])


class Pairs(NamedTuple):
    """Scored (query, row) pairs, grouped by query and sorted by descending score."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray

    def take(self, indexer: np.ndarray) -> Self:
        """Select pairs by index array or boolean mask."""
        return type(self)(*(column[indexer] for column in self))

    def is_among_first(self, limit: int) -> np.ndarray:
        """Return a boolean mask selecting the first ``limit`` pairs of each query."""
        return np.append(
            np.ones(limit, bool), self.queries[limit:] != self.queries[:-limit]
        )[: len(self.queries)]


def find_pairs_above_threshold(
    queries: Vectors,
    rows: Vectors,
    threshold_fn: Callable[[slice, np.ndarray], np.ndarray],
) -> Iterator[Pairs]:
    """Yield the pairs that score at or above their query's threshold, breaking ties by position in ``rows``.

    ``threshold_fn`` takes a slice of the queries and their scores, and returns one threshold per query. The product
    of two norms bounds every partial sum, so it is used to select the fastest dtype that loses no precision.
    """
    score_bound = queries.norms.max(initial=0) * rows.norms.max(initial=0)
    dtype, limit = next(
        (entry for entry in _EXACT_DTYPE_LIMITS if score_bound < entry[1]),
        _EXACT_DTYPE_LIMITS[-1],
    )
    n_dims = min(queries.matrix.shape[1], rows.matrix.shape[1])
    left, right = (
        vectors.matrix[:, :n_dims].astype(dtype, copy=False)
        for vectors in (queries, rows)
    )
    chunk_size = max(_SCORES_PER_STEP // max(len(right), 1), 1)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = left[chunk] @ right.T
        if score_bound >= limit:
            for query, row in np.argwhere(
                np.outer(queries.norms[chunk], rows.norms) >= limit
            ):
                exact_score = sumprod(left[start + query].tolist(), right[row].tolist())
                scores[query, row] = max(-MAX_SCORE, min(exact_score, MAX_SCORE))
        hits = np.flatnonzero(
            scores >= threshold_fn(chunk, scores).astype(dtype)[:, None]
        )
        pairs = Pairs(
            start + hits // len(right),
            hits % len(right),
            scores.ravel()[hits].astype(np.int64),
        )
        yield pairs.take(np.lexsort((-pairs.scores, pairs.queries)))
