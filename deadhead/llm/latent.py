"""Latent semantic analysis of passages: TF-IDF weighting followed by a distributed randomized SVD.

The SVD follows Halko, Martinsson and Tropp (SIAM Review, 2011). Given the TF-IDF matrix A of all passages and a
random basis W, each task computes a partial sum of A'AW over its rows. The decomposition is derived from that
fixed-size aggregate, so A itself is never materialized or shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from deadhead.llm.batches import Batches, sum_over_partitions, slice_text_batches
from deadhead.llm.documents import text_or_empty
from deadhead.llm.words import hash_normalized_words

PASSAGE_WORDS = 16
# Pads the last passage of a text and has zero weight.
_PAD_TERM = 0
_OVERSAMPLING = 8
_PASSAGES_PER_STEP = 1024


def to_passages(word_hashes: np.ndarray, n_terms: int) -> np.ndarray:
    """Map ``word_hashes`` to term ids and reshape them into rows of `PASSAGE_WORDS`, padding the last row."""
    terms = np.full(-(-len(word_hashes) // PASSAGE_WORDS) * PASSAGE_WORDS, _PAD_TERM)
    terms[: len(word_hashes)] = (word_hashes * (n_terms - 1) >> 32) + 1
    return terms.reshape(-1, PASSAGE_WORDS)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-30)[:, None]
    )


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings and the leading singular values of the TF-IDF matrix they were derived from."""

    term_vectors: np.ndarray
    singular_values: np.ndarray

    @property
    def n_terms(self) -> int:
        """The number of terms (hash buckets) that words are hashed to."""
        return len(self.term_vectors)

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Embed each row of ``terms`` as the sum of its term vectors."""
        return _row_sums(self.term_vectors, terms)


def fit_latent_space(
    docs: DataFrame,
    rank: int = 64,
    n_terms: int = 1 << 15,
    power_iterations: int = 0,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space to all passages in ``docs``, using two scans plus one per power iteration.

    Each term vector is the term's row of the right singular vectors, rescaled so its norm equals the passage-level
    IDF. Without rescaling, truncation would suppress the rare words that best distinguish passages.
    Terms absent from the corpus get the zero vector.
    """
    texts = docs.select(text_or_empty())
    frequencies = sum_over_partitions(
        texts, partial(_count_passages, n_terms=n_terms), np.zeros(n_terms)
    )
    idf = np.where(
        frequencies > 0,
        np.log1p(frequencies[_PAD_TERM] / np.maximum(frequencies, 1)),
        0,
    ).astype(np.float32)
    idf[_PAD_TERM] = 0

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        return sum_over_partitions(
            texts, partial(_gram_product, idf=idf, basis=basis), np.zeros_like(basis)
        )

    basis = np.random.default_rng(seed).standard_normal(
        (n_terms, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(power_iterations):
        basis = np.linalg.qr(multiply_by_gram(basis)).Q
    singular_vectors, singular_values = _right_singular_vectors(
        basis, multiply_by_gram(basis)
    )
    return LatentSpace(
        l2_normalize(singular_vectors[:, :rank]) * idf[:, None], singular_values[:rank]
    )


def _right_singular_vectors(
    basis: np.ndarray, gram_product: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the SVD of Q'A, where Q is an orthonormal basis of AW, using only W and A'AW."""
    sketch_eigenvalues, eigenvectors = _leading_eigenpairs(basis.T @ gram_product)
    projected = gram_product @ (eigenvectors / np.sqrt(sketch_eigenvalues))
    eigenvalues, eigenvectors = _leading_eigenpairs(projected.T @ projected)
    return projected @ (eigenvectors / np.sqrt(eigenvalues)), np.sqrt(eigenvalues)


def _leading_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs above the numerical noise threshold, in descending order of eigenvalue."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    significant_idx = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[
        ::-1
    ]
    return eigenvalues[significant_idx], eigenvectors[:, significant_idx]


def _iter_passages(batches: Batches, n_terms: int) -> Iterator[np.ndarray]:
    for batch in slice_text_batches(batches):
        yield np.concatenate(
            [
                to_passages(hashes, n_terms)
                for hashes in hash_normalized_words(batch["text"].to_pylist())
            ]
        )


def _count_passages(batches: Batches, n_terms: int) -> np.ndarray:
    """Count the passages containing each term. The total passage count is stored at index `_PAD_TERM`."""
    counts, n_passages = np.zeros(n_terms), 0
    for terms in _iter_passages(batches, n_terms):
        terms.sort(axis=1)
        counts += np.bincount(terms[np.diff(terms, prepend=-1) > 0], minlength=n_terms)
        n_passages += len(terms)
    counts[_PAD_TERM] = n_passages
    return counts


def _gram_product(batches: Batches, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute A'AW for ``batches``, where each row of A is a passage's L2-normalized TF-IDF vector."""
    weighted_basis = basis * idf[:, None]
    total = np.zeros(basis.shape[::-1], np.float32)
    for terms in _iter_passages(batches, len(idf)):
        terms.sort(axis=1)
        # A term's n-th occurrence (0-based) adds 2n + 1 to its squared count.
        positions = np.arange(PASSAGE_WORDS)
        occurrence = positions - np.maximum.accumulate(
            positions * (np.diff(terms, prepend=-1) > 0), axis=1
        )
        squared_norms = ((2 * occurrence + 1) * idf[terms] ** 2).sum(
            axis=1, keepdims=True
        )
        for sums, projections in zip(
            total, (_row_sums(weighted_basis, terms) / squared_norms).T
        ):
            sums += np.bincount(
                terms.ravel(), np.repeat(projections, PASSAGE_WORDS), len(idf)
            )
    return total.T * idf[:, None]


def _row_sums(vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(terms), vectors.shape[1]), np.float32)
    for start in range(0, len(terms), _PASSAGES_PER_STEP):
        chunk = slice(start, start + _PASSAGES_PER_STEP)
        for column in terms[chunk].T:
            sums[chunk] += vectors.take(column, axis=0)
    return sums
