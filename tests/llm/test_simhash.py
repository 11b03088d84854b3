import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from deadhead.llm.pivots import PivotTable
from deadhead.llm.simhash import SimHash, cluster_near_duplicates, drop_near_duplicates
from tests.builders import values
from tests.llm.corpus import (
    in_order,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def edited(text, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(seed % 3):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


ROWS = (
    [(n, edited(generate_text(n % 2, 300), n)) for n in range(150)]
    + [(n, generate_text(n)) for n in range(150, 170)]
    + make_edge_case_rows()
)


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_simhash(text) for _, text, *_ in ROWS]
    clusters = [{i} for i in range(len(ROWS))]
    for i, j in combinations(range(len(ROWS)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    assert (
        max(
            (fingerprints[i] ^ fingerprints[j]).bit_count()
            for i in clusters[0]
            for j in clusters[0]
        )
        > 2
    )
    component_ids = [
        in_order(ROWS[member][:1] for member in cluster)[0][0] for cluster in clusters
    ]
    return in_order(zip((row[0] for row in ROWS), fingerprints, component_ids)), len(
        set(map(frozenset, clusters))
    )


@pytest.mark.together
@pytest.mark.parametrize(
    "settings",
    [SimHash(), SimHash(tile_rows=3, links_per_task=12)],
    ids=["whole", "tiled"],
)
def test_clusters_match_brute_force_reference(spark, expected, settings):
    clusters = values(cluster_near_duplicates(table(spark, ROWS), settings))
    assert (
        in_order(
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in clusters
        )
        == expected[0]
    )


def test_keeps_one_row_per_cluster_and_shuffles_text_once(
    spark, configure, capsys, expected
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs = add_conflicting_columns(
        table(spark, ROWS), "document", "fingerprint", "leader"
    )
    deduplicated_df, (clusters, n_clusters) = drop_near_duplicates(docs), expected
    rows = values(deduplicated_df, "doc_id", "document")
    assert deduplicated_df.columns == docs.columns
    assert len(rows) == n_clusters and set(rows) == {
        (component_id, "document") for *_, component_id in clusters
    }
    deduplicated_df.explain("formatted")
    # Also match valueSet: aggregations shuffle the text in buffers that each have a flag with that name.
    assert (
        len(
            re.findall(r"Exchange\nInput .*(?:text|valueSet)#", capsys.readouterr().out)
        )
        == 1
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_neighbour_within_radius_shares_a_cell_and_passes_pivot_filter(radius):
    pivots = PivotTable(radius)
    centre = 0x9E3779B97F4A7C15
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius + 1)
        for bits in combinations(range(64), n_bits)
    ]
    fingerprints = np.array([centre ^ mask for mask in flip_masks], np.uint64).view(
        np.int64
    )
    cells = pivots.cells(fingerprints)
    assert (cells == cells[0]).any(axis=1).all()
    paired_with_centre = np.concatenate(
        [fingerprints, np.full_like(fingerprints, fingerprints[0])]
    )
    assert pivots.close_pairs(
        np.tile(np.arange(len(fingerprints)), 2), paired_with_centre
    ).shape[1] == len(fingerprints)


def test_random_fingerprints_have_few_cell_collisions():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 50_000)
    cells = PivotTable(2).cells(fingerprints)
    assert cells.size - len(np.unique(cells)) < 30


def test_fingerprint_matches_reference_across_multiple_shingle_batches():
    text = generate_text(3, 34_000)
    assert SimHash().fingerprint(text) % 2**64 == reference_simhash(text)
