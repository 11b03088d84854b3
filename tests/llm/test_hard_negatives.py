import math
import random
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deadhead.llm.hard_negatives import (
    NEGATIVE,
    POSITIVE,
    MiningRules,
    fill_windows,
    mine_hard_negatives,
    pack_keys,
)
from deadhead.llm.inner_products import MAX_SCORE
from tests.builders import values
from tests.llm.corpus import table, add_conflicting_columns

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.string()}
)


def reference_hard_negatives(rows, anchor_stride, rules):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = label, [math.floor(rules.scale * x) for x in vector]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    for anchor, (label, query) in sorted(
        item for item in valid_rows.items() if item[0] % anchor_stride == 0
    ):
        inner_products = {
            candidate: sum(x * y for x, y in zip(query, row[1]))
            for candidate, row in valid_rows.items()
            if candidate != anchor
        }
        scores = {
            candidate: max(-MAX_SCORE, min(product, MAX_SCORE))
            for candidate, product in inner_products.items()
        }
        ranked = sorted(scores, key=lambda candidate: (-scores[candidate], candidate))
        for positive in [
            candidate for candidate in ranked if valid_rows[candidate][0] == label
        ][: rules.n_positives]:
            low, high = (
                rules.min_percent * scores[positive],
                rules.max_percent * scores[positive],
            )
            negatives = [
                candidate
                for candidate in ranked
                if valid_rows[candidate][0] != label
                and low <= 100 * scores[candidate] <= high
            ]
            for rank, negative in enumerate(negatives[: rules.n_negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def random_rows(count, magnitude, labels):
    rng = random.Random(count)
    return [
        (n, [rng.uniform(-1, 1) * magnitude for _ in range(4)], rng.choice(labels))
        for n in range(-30, count)
    ]


EDGE_CASE_ROWS = [
    (1000, None, "a"),
    (1010, [1.0, None, 1.0, 1.0], "a"),
    (1020, [1.0, math.nan, 1.0, 1.0], "b"),
    (1030, [1.0, -math.inf, 1.0, 1.0], "b"),
    (1040, [1.0] * 4, None),
    (None, [1.0] * 4, "b"),
    (1050, [], "a"),
    (1060, [0.0] * 4, "b"),
    (1070, [0.5, 0.5], "a"),
    (1080, [0.5] * 9, "b"),
    (1090, [0.3] * 4, "alone"),
    (1100, [0.3] * 4, "opposed"),
    (1110, [-0.3] * 4, "opposed"),
    *[(1120, [0.9] * 4, "b")] * 2,
    (1120, [0.8] * 4, "c"),
]


@pytest.mark.together
@pytest.mark.parametrize(
    "rules",
    [
        MiningRules(),
        MiningRules(
            n_positives=2, n_negatives=9, min_percent=33, max_percent=97, scale=3
        ),
    ],
)
def test_mining_matches_brute_force_with_ties_skew_and_edge_cases(spark, rules):
    skewed_rows = [(n, [0.6, -0.6, 0.6, 0.6], "abc"[n % 3]) for n in range(300, 450)]
    rows = random_rows(300, 1, "aaabc") + skewed_rows + EDGE_CASE_ROWS
    vectors = add_conflicting_columns(
        table(spark, rows, VECTOR_SCHEMA),
        "id",
        "vector",
        "is_anchor",
        "row",
        "score",
        "key",
    )
    triplets = mine_hard_negatives(
        vectors, F.col("vec_id") % 10 == 0, rules, block_bytes=3000
    )
    assert values(triplets) == sorted(reference_hard_negatives(rows, 10, rules))
    assert triplets.count() > 500


def test_scores_stay_exact_beyond_single_and_double_precision(spark):
    unscaled_rows = random_rows(150, 1, "ab")
    rows = [
        (n, [x * (100, 3e6, 1e9)[(n + 30) // 60] for x in vector], label)
        for n, vector, label in unscaled_rows
    ]
    for subset in (rows[:60], rows[60:120], rows):
        triplets = mine_hard_negatives(
            table(spark, subset, VECTOR_SCHEMA), F.col("vec_id") % 10 == 0
        )
        assert (
            values(triplets)
            == sorted(reference_hard_negatives(subset, 10, MiningRules()))
            != []
        )


@pytest.mark.together
@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a"), (2, [1.0], "a")], [(0, [1.0], "a"), (1, [1.0], "b")]]
)
def test_result_is_empty_without_rows_anchors_or_positives(spark, rows):
    triplets = mine_hard_negatives(
        table(spark, rows, VECTOR_SCHEMA), F.col("vec_id") == 0
    )
    assert triplets.isEmpty() and [dtype for _, dtype in triplets.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]


LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-2, 2)


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.tuples(LONGS, LONGS, st.sampled_from([POSITIVE, NEGATIVE]), LONGS)))
def test_keys_sort_by_anchor_descending_score_kind_and_id(pairs):
    assert sorted(pairs, key=lambda pair: pack_single_key(*pair)) == sorted(
        pairs, key=lambda p: (p[0], -p[1], p[2], p[3])
    )


def pack_single_key(anchor, score, kind, candidate):
    return pack_keys(
        np.array([anchor]), np.array([score]), kind, np.array([candidate])
    )[0].as_py()


def test_fill_windows_streams_negatives_from_unbounded_input():
    keys = chain(
        [pack_single_key(7, 101, NEGATIVE, 1), pack_single_key(7, 100, POSITIVE, 2)],
        repeat(pack_single_key(7, 80, NEGATIVE, 3)),
    )
    assert list(islice(fill_windows(keys, MiningRules()), 2)) == [
        (7, 2, 1, 3, 100, 80),
        (7, 2, 2, 3, 100, 80),
    ]


def test_rejects_max_percent_above_100():
    with pytest.raises(ValueError, match="max_percent"):
        MiningRules(max_percent=120)
