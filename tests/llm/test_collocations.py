import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deadhead.llm import collocations, queries, queries_sql
from deadhead.llm.collocations import (
    CollocationRules,
    find_collocations,
    top_collocations,
)
from deadhead.llm.occurrences import merge_adjacent, split_pieces
from deadhead.llm.tallies import encode_varints, decode_varints
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

COLUMNS = ("lang", "phrase", "a", "l", "r", "n", "score")


def reference_collocations(rows, rules):
    ngram_counts, word_totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", piece))
            word_totals[lang] += len(words)
            for size in range(1, rules.max_words + 1):
                ngram_counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    candidates = {
        key: count
        for key, count in ngram_counts.items()
        if len(key[1]) > 1 and count >= rules.min_count
    }
    fragments = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 1, len(words) + (start > 0))
        if 100 * count >= rules.fragment_percent * ngram_counts[lang, words[start:end]]
    }
    for (lang, words), count in candidates.items():
        splits = [
            (ngram_counts[lang, words[:k]], ngram_counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
        )
        if (lang, words) not in fragments:
            yield lang, " ".join(words), count, left, right, word_totals[
                lang
            ], 10**6 * count * count // (left * right)


def generate_repetitive_text(seed):
    """Generate synthetic text from a small vocabulary so that phrases of every length recur."""
    words = ["the"] * 6 + [
        "New York",
        "new YORK city",
        "É",
        "é",
        "a\tb",
        "😀",
        "�",
        "\xa0",
        *".,;:!?\n\v\f\r",
    ]
    return " ".join(random.Random(seed).choices(words, k=80))


ROWS = [
    *(
        (n, generate_repetitive_text(n), [None, "und", "en", "en GB", ""][n % 5])
        for n in range(100)
    ),
    *((200 + n, generate_text(n, 200, "de"), "de") for n in range(30)),
    *((300, text, "odd") for text in EDGE_CASE_TEXTS * 10),
    (400, "no phrase recurs here", "rare"),
    *make_edge_case_rows(),
]


@pytest.mark.together
@pytest.mark.parametrize(
    ("rules", "run_bytes"),
    [(CollocationRules(), 1), (CollocationRules(4, 3, fragment_percent=80), 1 << 20)],
)
def test_collocations_and_ranks_match_brute_force_for_any_run_size(
    spark, rules, run_bytes
):
    docs = add_conflicting_columns(table(spark, ROWS), "phrase", "n", "a", "run", "id")
    actual = find_collocations(docs, rules, run_bytes)
    expected = sorted(reference_collocations(ROWS, rules))
    assert values(actual, *COLUMNS) == expected
    assert {len(phrase.split(" ")) for _, phrase, *_ in expected} == set(
        range(2, rules.max_words + 1)
    )

    ranked, rank_by_lang = [], Counter()
    for lang, phrase, *_ in sorted(
        expected, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        rank_by_lang[lang] += 1
        ranked.append((lang, rank_by_lang[lang], phrase))
    assert values(top_collocations(actual, 7), "lang", "rank", "phrase") == sorted(
        row for row in ranked if row[1] <= 7
    )


@pytest.mark.together
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "..."), (3, "too rare")]])
def test_result_is_empty_without_frequent_phrases(spark, rows):
    actual = find_collocations(table(spark, rows))
    assert actual.isEmpty() and tuple(actual.columns) == COLUMNS


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark):
    count = 3 * 10**14
    rows = [
        (count, [count + 1, count], [count, count]),
        (count, [2 * count, count], [count, 2 * count]),
        (count, [count + 1, count + 2, count], [count, count, count]),
    ]
    counts = spark.createDataFrame(rows, "a long, starts array<long>, ends array<long>")
    splits = counts.select(collocations._min_split_score().alias("cut")).select(
        "cut.score", "cut.l"
    )
    assert [tuple(row) for row in splits.collect()] == [
        (999_999, count + 1),
        (250_000, 2 * count),
        (999_999, count + 1),
    ]


def test_merge_joins_only_adjacent_words_in_same_piece():
    words, _, _ = split_pieces(
        pa.array(["a b c d. e f g h i", "j"]), pa.array(["x", "x"]), 0
    )
    occurrences = words.drop_columns("word").append_column("id", [range(10)])
    joined = merge_adjacent(occurrences.take([0, 2, 3, 8, 9]))
    assert joined.to_pylist() == [{"piece": 0, "position": 2, "head": 2, "tail": 3}]


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(126, 129), max_size=5),
        max_size=5,
    )
)
def test_varint_encoding_round_trips_per_group(groups):
    numbers = [number for group in groups for number in group]
    encoded = encode_varints(
        np.array(numbers, np.int64), np.array(list(map(len, groups)), np.int64)
    )
    assert decode_varints(pa.chunked_array([encoded])).tolist() == numbers
    assert [
        decode_varints(pa.chunked_array([encoded[n : n + 1]])).tolist()
        for n in range(len(groups))
    ] == groups


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    folder = sample_tables / "sf0.001"
    assert_same_rows(
        queries.top_phrases(spark, folder),
        run_corpus_sql(queries_sql.TOP_PHRASES, folder),
    )
