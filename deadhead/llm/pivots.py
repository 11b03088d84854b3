"""Exact search for 64-bit fingerprints within a Hamming radius, using a table of distances to pivots.

By the triangle inequality, if two fingerprints are within the radius, their distances to any pivot differ by at most
the radius. A pair is pruned as soon as its distances to one pivot differ by more, and the exact Hamming distance is
computed only for the remaining candidates.

The same table provides blocking keys, which avoid a quadratic all-pairs comparison. Pivots are grouped into families,
each differing from the first pivot only within its own bit range. There are ``radius + 2`` families, so a pair within
the radius is identical in the bit ranges of at least two. For those two families, the pair's pivot distances are equal
after subtracting the distance to the first pivot. These relative distances define a cell, and only fingerprints in
the same cell are compared.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deadhead.llm.batches import Batches, Columns, map_arrow_partitions
from deadhead.llm.shuffles import join_lookup, shuffle_partitions
from deadhead.operators.components import connected_components

_PIVOTS_PER_FAMILY = 16
_COORDINATES_PER_TEST = 8


class PivotTable:
    """Random pivots for a given search ``radius``. The ``seed`` affects performance but never the result."""

    def __init__(self, radius: int, seed: int = 0):
        if not 0 <= radius <= 62:
            raise ValueError("The radius must be from 0 to 62 bits")
        self.radius = radius
        self._families = radius + 2
        random_uint64 = partial(
            np.random.default_rng(seed).integers, 0, 2**64, dtype=np.uint64
        )
        bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
        family_masks = np.array(
            [bit_range.sum() for bit_range in np.array_split(bits, self._families)]
        )
        bit_flips = random_uint64((_PIVOTS_PER_FAMILY, self._families)) & family_masks
        self._pivots = random_uint64() ^ np.insert(bit_flips.ravel(), 0, 0)
        self._mixers = random_uint64(bit_flips.shape).view(np.int64)

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance matrix, with one row per fingerprint and one column per pivot."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ self._pivots
        ).astype(np.int8)

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the hashed cell keys, with one row per fingerprint and one column per pair of families."""
        dists = self.distances(fingerprints).astype(np.int64)
        relative_dists = (dists[:, 1:] - dists[:, :1] + 65).reshape(
            -1, *self._mixers.shape
        )
        family_hashes = (relative_dists * self._mixers).sum(axis=1)
        return family_hashes[:, list(combinations(range(self._families), 2))].sum(
            axis=2
        )

    def close_pairs(self, groups: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the fingerprint pairs that share a group and are within the radius, as a ``(2, n)`` array."""
        dists = self.distances(fingerprints)
        order = np.lexsort((dists[:, 0], groups))
        dists = dists[order]
        groups = groups[order]
        fingerprints = fingerprints[order]
        pairs = [np.empty((2, 0), np.int64)]
        rows = np.arange(len(groups))
        step = 1
        # Compare each row with later rows until the group changes or the first pivot distances differ by over `radius`.
        while len(rows := rows[rows + step < len(groups)]):
            rows = rows[
                (groups[rows] == groups[rows + step])
                & (dists[rows + step, 0] - dists[rows, 0] <= self.radius)
            ]
            left = rows
            for start in range(1, dists.shape[1], _COORDINATES_PER_TEST):
                chunk = dists[:, start : start + _COORDINATES_PER_TEST]
                left = left[
                    np.abs(chunk[left] - chunk[left + step]).max(axis=1) <= self.radius
                ]
            pair = fingerprints[[left, left + step]]
            pairs.append(
                pair[
                    :,
                    np.bitwise_count((pair[0] ^ pair[1]).view(np.uint64))
                    <= self.radius,
                ]
            )
            step += 1
        return np.concatenate(pairs, axis=1)


def link_fingerprints(
    fingerprints: DataFrame,
    table: PivotTable,
    tile_rows: int,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return edges (``one``, ``other``) between the distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within the radius. To handle skew, a cell with
    more than ``tile_rows`` rows is hash-partitioned into tiles and each pair of tiles forms a group, so the cell is
    searched exhaustively across many tasks. Each task emits a spanning forest instead of all its pairs. Pivot
    distances are recomputed after the shuffle, which is cheaper than shuffling them. ``persist`` stores an
    intermediate DataFrame.
    """

    def compute_cell_keys(values: pa.Array) -> pa.Array:
        cells = table.cells(values.to_numpy())
        return pa.ListArray.from_arrays(
            np.arange(0, cells.size + 1, cells.shape[1]), cells.ravel()
        )

    cell_key = F.explode(F.arrow_udf(compute_cell_keys, "array<long>")("fingerprint"))
    entries = fingerprints.select("fingerprint", cell_key.alias("key"))
    cell_counts = persist(
        entries.groupBy("key").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    entries = join_lookup(
        entries, F.col("key"), cell_counts, "cell", F.col("fingerprint")
    ).filter(F.isnotnull("cell"))
    n_tiles = F.ceil(F.col("cell.n_rows") / tile_rows)
    tile = F.pmod(F.hash("fingerprint"), n_tiles)
    tiled = entries.withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    group_key = F.xxhash64("key", F.least(tile, "partner"), F.greatest(tile, "partner"))
    grouped = tiled.select(group_key.alias("group"), "fingerprint")
    grouped = grouped.repartition(
        shuffle_partitions(fingerprints.sparkSession), "group"
    ).sortWithinPartitions("group")
    return map_arrow_partitions(
        grouped, partial(_link_groups, table=table), "one long, other long"
    )


def find_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Run `connected_components`, contracting to at most ``edges_per_task`` edges and finishing in a single task."""

    def label_components(batches: Batches) -> Iterator[Columns]:
        pairs = np.concatenate(
            [[batch["one"], batch["other"]] for batch in batches], axis=1
        )
        yield dict(zip(("node", "component"), _find_component_roots(pairs)))

    def finish_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        return map_arrow_partitions(
            remaining_edges.repartition(1),
            label_components,
            "node long, component long",
        )

    return connected_components(edges, finish_in_single_task, edges_per_task)


def _link_groups(batches: Batches, table: PivotTable) -> Iterator[Columns]:
    for groups, fingerprints in _iter_complete_groups(batches):
        nodes, roots = _find_component_roots(table.close_pairs(groups, fingerprints))
        yield {"one": nodes[nodes != roots], "other": roots[nodes != roots]}


def _iter_complete_groups(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by group so that no group spans multiple batches."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [buffered, [batch["group"], batch["fingerprint"]]], axis=1
        )
        complete, buffered = np.split(
            rows, [np.searchsorted(rows[0], rows[0, -1])], axis=1
        )
        yield complete
    yield buffered


def _find_component_roots(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes in ``pairs`` and the smallest node in each one's connected component."""
    nodes, edges = np.unique_inverse(pairs)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    return nodes, nodes[roots]
