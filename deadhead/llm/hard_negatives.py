"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Each scored pair is encoded as a composite key that sorts by anchor, descending score and id. After a secondary sort,
an iterator scans each anchor's keys, opens a score window for each positive and assigns subsequent negatives to the
open windows. Only those windows are held in memory, regardless of how many keys an anchor has.

The search is exact, but only candidate keys are shuffled. Each task loads a block of rows and streams all anchors in
two passes: the first finds the block's top positives, and the second uses the global top positives to find the block's
top negatives per window. Vectors are never collected to the driver, and no label has to fit in a single task.
"""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deadhead.functions.numbers import is_finite
from deadhead.llm.batches import Batches, Columns, group_batches, map_arrow_partitions
from deadhead.llm.inner_products import (
    MAX_SCORE,
    Pairs,
    Vectors,
    find_pairs_above_threshold,
)
from deadhead.llm.shuffles import shuffle_partitions
from deadhead.llm.storage import read_stored_batches
from deadhead.workspace import materialize, scratch_tables

POSITIVE, NEGATIVE = 0, 1

_TRIPLETS_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
# Big-endian and unsigned so keys sort bytewise. On tied scores, positives sort first so their windows open in time.
_KEY_DTYPE = np.dtype(
    [("anchor", ">u8"), ("shortfall", ">u8"), ("kind", "u1"), ("id", ">u8")]
)
_KEY_FORMAT = ">QQBQ"
_SIGN_BIT = 2**63
_ANCHORS_PER_BATCH = 4096

ResultBatches = Iterator[Columns]


@dataclass(frozen=True)
class MiningRules:
    """Mining configuration. Each component x is quantized to floor(``scale`` * x), so all scores are integers.

    An anchor's positives are the top ``n_positives`` other rows with the same label. Each positive is paired with the
    top ``n_negatives`` rows with a different label that score between ``min_percent`` and ``max_percent`` of its
    score, inclusive. A positive that scores below zero therefore has no negatives.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: float = 256

    def __post_init__(self) -> None:
        if (
            not 0 <= self.min_percent < self.max_percent <= 100
            or min(self.n_positives, self.n_negatives) < 1
        ):
            raise ValueError(
                "Mining needs 0 <= min_percent < max_percent <= 100, a positive and a negative"
            )

    def window[Score: (int, np.ndarray)](self, score: Score) -> tuple[Score, Score]:
        """Return the inclusive score bounds for negatives given a positive's ``score``, avoiding overflow."""
        quotient, remainder = divmod(score, 100)
        lower_bound = (
            self.min_percent * quotient + (self.min_percent * remainder + 99) // 100
        )
        return (
            lower_bound,
            self.max_percent * quotient + self.max_percent * remainder // 100,
        )


@dataclass
class _Window:
    positive_id: int
    score: int
    floor: int
    ceiling: int
    n_taken: int = 0


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rules: MiningRules = MiningRules(),
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per (anchor, positive, negative) triplet, with both scores and the negative's 1-based ``rank``.

    ``vectors`` must have ``vec_id``, ``embedding`` and ``label``; other columns are only used by ``is_anchor``. Scores
    are inner products, with ties broken by ascending id. Rows with a null id, label or vector, or with a null or
    non-finite component, are dropped. Rows are deduplicated by id, keeping the minimum by label and vector.
    Shorter vectors are zero-padded, and values are clamped to the 64-bit range. The result is empty if the input is
    empty or has no anchors.
    """
    spark = vectors.sparkSession
    with scratch_tables() as persist:
        rows = persist(_prepare_vectors(vectors, is_anchor, rules.scale))

        def search(
            find: Callable[..., ResultBatches], anchors: DataFrame, schema: str
        ) -> DataFrame:
            kwargs = {
                "find": partial(find, rules=rules),
                "files": anchors.inputFiles(),
                "block_bytes": block_bytes,
            }
            return map_arrow_partitions(
                rows.drop("is_anchor"), partial(_compare_with_anchors, **kwargs), schema
            )

        anchors = persist(rows.filter("is_anchor").hint("rebalance"))
        positives = persist(
            search(_find_top_positives, anchors, "id long, score long, key binary")
        )
        anchors = persist(
            anchors.join(_collect_top_scores(positives, rules.n_positives), "id")
        )
        keys = positives.select("key").union(
            search(_find_top_negatives, anchors, "key binary")
        )
        sorted_rdd = keys.rdd.map(
            lambda row: (bytes(row.key), None)
        ).repartitionAndSortWithinPartitions(
            shuffle_partitions(spark),
            lambda key: zlib.crc32(key[: _KEY_DTYPE["anchor"].itemsize]),
        )
        triplets = sorted_rdd.keys().mapPartitions(partial(fill_windows, rules=rules))
        return materialize(
            spark.createDataFrame(triplets, _TRIPLETS_SCHEMA, verifySchema=False)
        )


def pack_keys(
    anchor_ids: np.ndarray, scores: np.ndarray, kind: int, ids: np.ndarray
) -> pa.Array:
    """Encode each pair as a binary key that sorts by anchor, descending score, ``kind`` and id."""
    keys = np.empty(len(ids), _KEY_DTYPE)
    sign_bit = np.uint64(_SIGN_BIT)
    keys["anchor"], keys["id"] = (
        anchor_ids.view(np.uint64) ^ sign_bit,
        ids.view(np.uint64) ^ sign_bit,
    )
    keys["shortfall"], keys["kind"] = (~scores).view(np.uint64) ^ sign_bit, kind
    return pa.array(keys.view(f"V{_KEY_DTYPE.itemsize}").tolist(), pa.binary())


def fill_windows(
    keys: Iterable[bytes], rules: MiningRules
) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Yield triplet rows from sorted ``keys`` in a single pass."""
    current_anchor, n_opened, windows = None, 0, []
    for key in keys:
        anchor, inverted_score, kind, candidate_id = struct.unpack(_KEY_FORMAT, key)
        anchor, score, candidate_id = (
            anchor - _SIGN_BIT,
            MAX_SCORE - inverted_score,
            candidate_id - _SIGN_BIT,
        )
        if anchor != current_anchor:
            current_anchor, n_opened, windows = anchor, 0, []
        if kind == NEGATIVE:
            windows = [
                window
                for window in windows
                if score >= window.floor and window.n_taken < rules.n_negatives
            ]
            for window in windows:
                if score <= window.ceiling:
                    window.n_taken += 1
                    yield anchor, window.positive_id, window.n_taken, candidate_id, window.score, score
        elif n_opened < rules.n_positives:
            n_opened += 1
            windows.append(_Window(candidate_id, score, *rules.window(score)))


def _prepare_vectors(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    rows = rows.dropna(subset=["id", "label"]).filter(F.forall("vector", is_finite))
    quantized = F.transform("vector", lambda value: F.floor(value * scale)).alias(
        "vector"
    )
    return (
        rows.groupBy("id")
        .agg(F.min(F.struct("label", quantized, "is_anchor")).alias("row"))
        .select("id", "row.*")
    )


def _collect_top_scores(positives: DataFrame, limit: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score")))
    top_positives = positives.select("id", "score", rank.alias("rank")).filter(
        F.col("rank") <= limit
    )
    return top_positives.groupBy("id").agg(F.collect_list("score").alias("scores"))


def _compare_with_anchors(
    batches: Batches,
    find: Callable[..., ResultBatches],
    files: Sequence[str],
    block_bytes: int,
) -> ResultBatches:
    """Sort each block of rows by id and call ``find`` on it with every batch of anchors in ``files``."""
    for block in group_batches(batches, block_bytes):
        (rows,) = (
            pa.Table.from_batches(block).sort_by("id").combine_chunks().to_batches()
        )
        vectors = Vectors.of(rows["vector"])
        for anchors in read_stored_batches(files, _ANCHORS_PER_BATCH):
            yield from find(anchors, rows, vectors)


def _find_top_positives(
    anchors: pa.RecordBatch, rows: pa.RecordBatch, vectors: Vectors, rules: MiningRules
) -> ResultBatches:
    anchor_ids = anchors["id"].to_numpy()
    ids = rows["id"].to_numpy()
    (anchor_labels, labels), queries = _encode_labels(anchors, rows), Vectors.of(
        anchors["vector"]
    )
    top_per_chunk = []
    for label in np.unique(anchor_labels[anchor_labels >= 0]):
        anchor_idx = np.flatnonzero(anchor_labels == label)
        row_idx = np.flatnonzero(labels == label)
        # Keep one extra candidate, since the anchor may match itself.
        kth = max(len(row_idx) - rules.n_positives - 1, 0)
        for pairs in find_pairs_above_threshold(
            queries.take(anchor_idx),
            vectors.take(row_idx),
            partial(_kth_smallest_score, place=kth),
        ):
            pairs = Pairs(
                anchor_ids[anchor_idx[pairs.queries]],
                ids[row_idx[pairs.rows]],
                pairs.scores,
            )
            pairs = pairs.take(pairs.queries != pairs.rows)
            top_per_chunk.append(pairs.take(pairs.is_among_first(rules.n_positives)))
    if top_per_chunk:
        top_pairs = Pairs(*map(np.concatenate, zip(*top_per_chunk)))
        keys = pack_keys(top_pairs.queries, top_pairs.scores, POSITIVE, top_pairs.rows)
        yield {"id": top_pairs.queries, "score": top_pairs.scores, "key": keys}


def _kth_smallest_score(_: slice, scores: np.ndarray, place: int) -> np.ndarray:
    return np.partition(scores, place, axis=1)[:, place]


def _find_top_negatives(
    anchors: pa.RecordBatch, rows: pa.RecordBatch, vectors: Vectors, rules: MiningRules
) -> ResultBatches:
    anchor_ids = anchors["id"].to_numpy()
    ids = rows["id"].to_numpy()
    anchor_labels, labels = _encode_labels(anchors, rows)
    # Pad short score lists to n_positives by repetition. Duplicate scores add no new windows.
    scores = np.array(
        [
            (values * rules.n_positives)[: rules.n_positives]
            for values in anchors["scores"].to_pylist()
        ]
    )
    lower_bounds, upper_bounds = rules.window(scores)
    thresholds = np.where(lower_bounds <= upper_bounds, lower_bounds, MAX_SCORE).min(
        axis=1
    )
    for pairs in find_pairs_above_threshold(
        Vectors.of(anchors["vector"]), vectors, lambda chunk, _: thresholds[chunk]
    ):
        pairs = pairs.take(anchor_labels[pairs.queries] != labels[pairs.rows])
        keep_mask = np.zeros(len(pairs.scores), bool)
        for lower, upper in zip(lower_bounds.T, upper_bounds.T):
            in_window = np.flatnonzero(
                (pairs.scores >= lower[pairs.queries])
                & (pairs.scores <= upper[pairs.queries])
            )
            keep_mask[
                in_window[pairs.take(in_window).is_among_first(rules.n_negatives)]
            ] = True
        pairs = pairs.take(keep_mask)
        yield {
            "key": pack_keys(
                anchor_ids[pairs.queries], pairs.scores, NEGATIVE, ids[pairs.rows]
            )
        }


def _encode_labels(
    anchors: pa.RecordBatch, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Encode anchor and row labels with a shared dictionary. Anchor labels missing from ``rows`` map to -1."""
    encoded = rows["label"].dictionary_encode()
    return (
        pc.index_in(anchors["label"], encoded.dictionary).fill_null(-1).to_numpy(),
        encoded.indices.to_numpy(),
    )
