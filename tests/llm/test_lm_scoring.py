import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deadhead.llm.lm_scoring import score_documents
from deadhead.llm.log_bilinear import END, LogBilinear, ModelShape
from tests.builders import values
from tests.llm.corpus import (
    in_order,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

SMALL_SHAPE = ModelShape(units=40, far_units=12, dimension=8)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_base_scores_are_exact_for_head_and_tail_words(spark):
    def is_held_out(doc_id):
        return doc_id is not None and doc_id % 4 == 1

    rows = [(n, generate_text(n)) for n in range(40)] + make_edge_case_rows()
    counts = Counter(
        token
        for doc_id, text, *_ in rows
        if not is_held_out(doc_id)
        for token in tokens(text)
    )
    total = counts.total()
    expected = []
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
            )
        )

    docs = add_conflicting_columns(
        table(spark, rows), "row", "units", "score", "held_out"
    )
    scored = values(
        score_documents(
            docs, F.col("doc_id") % 4 == 1, SMALL_SHAPE, head_words=60, syncs=1
        )
    )
    for actual_row, expected_row in zip(scored, in_order(expected), strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5] == pytest.approx(expected_row[5], rel=1e-9)
        assert -math.inf < actual_row[6] < 0


def test_scores_are_independent_of_partitioning(spark):
    docs = table(spark, [(n, generate_text(n, 300)) for n in range(100)], partitions=1)
    single_partition, repartitioned = (
        values(score_documents(df, F.col("doc_id") < 9, SMALL_SHAPE))
        for df in (docs, docs.repartition(7))
    )
    assert np.array(single_partition, float) == pytest.approx(
        np.array(repartitioned, float), rel=1e-6
    )


def test_probabilities_match_reference_softmax():
    rng = np.random.default_rng(1)
    shape = ModelShape(units=30, far_units=30, dimension=4)
    unigram = rng.dirichlet(np.ones(30))
    weights = rng.normal(0, 0.5, 2 * 30 * 4 + 2 * 4 * 4 + 30)
    context, target, near, far = (
        part.reshape(-1, 4) for part in np.split(weights[:-30], [120, 240, 256])
    )
    unit_ids = [*rng.integers(1, 30, 50), END]
    expected = []
    for prev2, prev1, unit in zip([END, END, *unit_ids], [END, *unit_ids], unit_ids):
        unnormalized = unigram * np.exp(
            target @ (context[prev1] @ near + context[prev2] @ far) + weights[-30:]
        )
        expected.append(math.log(unnormalized[unit] / unnormalized.sum()))
    model = LogBilinear(unigram, shape, weights)
    actual = model.log_ratios(np.array(unit_ids), model.log_normalisers()) + np.log(
        unigram[unit_ids]
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_frequent_long_word_scores_the_same_as_short_word(spark):
    def score_with_word(word):
        rows = [(n, f"{word} follows {generate_text(n, 10)} " * 20) for n in range(30)]
        return values(
            score_documents(
                table(spark, rows), F.col("doc_id") == 0, SMALL_SHAPE, syncs=1
            )
        )

    assert np.array(score_with_word("=" * 80), float) == pytest.approx(
        np.array(score_with_word("="), float)
    )


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    def generate_markov_chain(seed):
        steps = random.Random(seed).choices([1, 2], k=1500)
        return [f"w{position % 20}" for position in np.cumsum(steps)]

    rows = [(n, " ".join(generate_markov_chain(n))) for n in range(1, 200)] + [
        (0, " ".join(random.Random(0).sample(generate_markov_chain(1), 1500)))
    ]
    scored_df = score_documents(table(spark, rows), F.col("doc_id") < 2, SMALL_SHAPE)
    shuffled, ordered = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert shuffled.score < ordered.base_score < 2 * ordered.score
    assert ordered.score < 1500 * math.log10(0.5)


@pytest.mark.parametrize("head_words", [0, 100])
def test_model_learns_order_of_out_of_vocabulary_words(spark, head_words):
    words = [f"wört{position % 20}" for position in range(1500)]
    rows = [(n, " ".join(words)) for n in range(1, 200)] + [
        (0, " ".join(random.Random(0).sample(words, 1500)))
    ]
    shape = ModelShape(units=2, far_units=2, dimension=8)
    scored_df = score_documents(
        table(spark, rows), F.col("doc_id") < 2, shape, head_words
    )
    shuffled, ordered = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert shuffled.score < ordered.base_score < 2 * ordered.score < 0


def test_classes_in_far_context_give_distinct_normalized_distributions():
    rng = np.random.default_rng(0)
    n_units = SMALL_SHAPE.units + 10
    unigram = rng.dirichlet(np.ones(n_units))
    model = LogBilinear(unigram, SMALL_SHAPE._replace(classes=10))
    model.train(np.append(2 + np.arange(30_001) % (n_units - 2), END), rng)
    normalisers = model.log_normalisers()
    distinct_ratios = set()
    for far_unit in (5, 30, 31, 45, 46):
        ratios = [
            model.log_ratios(np.array([far_unit, 47, unit]), normalisers)[-1]
            for unit in range(n_units)
        ]
        assert unigram @ np.exp(ratios) == pytest.approx(1, abs=1e-4)
        distinct_ratios.add(tuple(ratios))
    assert len(distinct_ratios) == 5


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_documents(
        table(spark, [(1, "some words"), (2, None)]), F.lit(True), syncs=1
    )
    assert values(scored_df) == [
        (n, True, n_tokens, 0, 0, 0.0, pytest.approx(0, abs=1e-6))
        for n, n_tokens in ((1, 3), (2, 1))
    ]


def test_trained_probabilities_sum_to_one_for_each_context():
    rng = np.random.default_rng(0)
    unigram = rng.dirichlet(np.ones(SMALL_SHAPE.units))
    model = LogBilinear(unigram, SMALL_SHAPE)
    model.train(np.append(np.arange(30_001) % 37, END), rng)
    normalisers = model.log_normalisers()
    for context in ([], [5], [3, 4], [30, 31], [7, END]):
        ratios = [
            model.log_ratios(np.array([*context, unit]), normalisers)[-1]
            for unit in range(SMALL_SHAPE.units)
        ]
        assert np.ptp(ratios) > 0.5
        assert unigram @ np.exp(ratios) == pytest.approx(1, abs=1e-4)
