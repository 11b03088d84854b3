import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deadhead.llm.decontamination import (
    LeakRules,
    lcs_length,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from deadhead.llm.documents import read_table
from deadhead.llm.latent import to_passages, fit_latent_space, l2_normalize
from deadhead.llm.queries import benchmark_leaks
from deadhead.llm.words import hash_normalized_words, split_normalized_words
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
)
BENCHMARK_ITEMS = [(n, generate_text(5000 + n, 15 + n)) for n in range(45)]
CLEAN_ROWS = [
    (1000 + n, generate_text(n, 200)) for n in range(100)
] + make_edge_case_rows()


def make_contaminated_text(passage, seed):
    words = generate_text(2000 + seed, 80).split()
    return " ".join([*words[: seed % 81], passage, *words[seed % 81 :]])


def perturb_text(text, seed, stride=7):
    """Randomly replace, delete or insert a word at every ``stride``-th word of ``text``."""
    rng, words = random.Random(seed), text.split()
    for index in range(rng.randrange(stride), len(words), stride):
        words[index] = rng.choice(["other", "", f"{words[index]} also"])
    return " ".join(words)


def test_detects_exact_and_near_duplicates_across_blocks_and_keeps_clean_documents(
    spark,
):
    copies = [
        (n, make_contaminated_text(text.upper() if n % 2 else text, 2 * n))
        for n, text in BENCHMARK_ITEMS
    ] + [(None, BENCHMARK_ITEMS[0][1])]
    near_duplicates = [
        (100 + n, make_contaminated_text(perturb_text(text, n), 3 * n))
        for n, text in BENCHMARK_ITEMS
    ]
    docs = add_conflicting_columns(
        table(spark, copies + copies[:1] + near_duplicates + CLEAN_ROWS),
        "document",
        "overlap",
        "item_id",
    )
    benchmark = table(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[0],
            (None, None),
            (98, ""),
            (99, "of the"),
            (97, "?!"),
        ],
        BENCHMARK_SCHEMA,
    )
    leaks = find_leaks(docs, benchmark, block_bytes=6000)

    matches = values(leaks, "document.doc_id", "item_id", "overlap")
    assert matches[:46] == [(None, 0, 1.0)] + [(n, n, 1.0) for n, _ in BENCHMARK_ITEMS]
    assert all(doc_id == 100 + item_id for doc_id, item_id, _ in matches[46:])
    assert len(matches[46:]) >= 0.95 * len(near_duplicates)

    flags = values(flag_leaks(docs, leaks), "contaminated", "doc_id")
    retained_rows = values(drop_leaks(docs, leaks), "doc_id", "document")
    assert len(flags) == docs.count() == len(retained_rows) + len(matches) + 1
    assert retained_rows == [
        (doc_id, "document") for contaminated, doc_id in flags if not contaminated
    ]


def test_low_overlap_match_requires_answer(spark):
    question = generate_text(7000, 40).split()
    answer = "forty two exactly"
    perturbed = " ".join(
        question[:22]
        + [
            word if index % 6 == 0 else "other"
            for index, word in enumerate(question[22:])
        ]
    )
    rows = [
        (1, make_contaminated_text(f"{perturbed} Forty-two, exactly.", 9)),
        (2, make_contaminated_text(perturbed, 9)),
        (3, make_contaminated_text(answer, 9)),
    ]
    leaks = find_leaks(
        table(spark, rows + CLEAN_ROWS),
        table(spark, [(7, " ".join(question), answer)], BENCHMARK_SCHEMA),
    )
    assert values(leaks, "document.doc_id", "answered") == [(1, True)]


def test_flags_long_quotations_but_not_short_ones(spark):
    def make_quote_rows(first_id, n_words):
        return [
            (
                first_id + n,
                make_contaminated_text(" ".join(text.split()[n % 9 :][:n_words]), n),
            )
            for n, text in BENCHMARK_ITEMS[25:]
        ]

    docs = table(spark, make_quote_rows(0, 24) + make_quote_rows(100, 10) + CLEAN_ROWS)
    leaks = find_leaks(
        docs,
        table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        LeakRules(min_quoted_words=13),
    )
    assert values(leaks, "document.doc_id", "item_id") == [
        (n, n) for n, _ in BENCHMARK_ITEMS[25:]
    ]


def test_detects_verbatim_short_and_unsegmented_items(spark):
    short_items = [
        (
            n,
            " ".join(
                word for word in generate_text(8000 + n, 30).split() if len(word) > 5
            ),
        )
        for n in range(30)
    ]
    short_items = [(n, " ".join(text.split()[: 4 + n % 3])) for n, text in short_items]
    # A synthetic question in Chinese.
    question = "一列火车每小时行驶八十公里，三小时能走多远？"
    items = [*short_items, (30, question), (31, "Of the?"), (32, "the")]
    rows = [(n, make_contaminated_text(text, 3 * n)) for n, text in short_items]
    rows += [
        (30, f"今天的练习题是{question}请回答。"),
        (31, f"{generate_text(1)}\nof the\n{generate_text(2)}"),
        (32, "The"),
    ]
    leaks = find_leaks(
        table(spark, rows + CLEAN_ROWS), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert values(leaks, "document.doc_id", "item_id", "overlap") == [
        (n, n, 1.0) for n in range(33)
    ]


def test_index_precision_and_recall_against_brute_force_lcs(spark):
    rng = random.Random(1)
    items = [
        (n, f"Which of the following is true? {generate_text(9000 + n, 24 + n % 30)}")
        for n in range(2000)
    ]

    def perturb(text):
        return " ".join(
            word if rng.random() < 0.75 else "other" for word in text.split()
        )

    rows = [
        (n, f"{generate_text(n, n % 9)} {perturb(text)} {generate_text(n, 5)}")
        for n, text in items[:150]
    ]
    tokenized_items = [(n, split_normalized_words(text)) for n, text in items]
    expected = {
        (doc_id, item_id)
        for doc_id, words in ((n, split_normalized_words(text)) for n, text in rows)
        for item_id, item in tokenized_items
        if lcs_length(item, words) >= 0.7 * len(item)
    }
    leaks = find_leaks(
        table(spark, rows + CLEAN_ROWS),
        table(spark, items, BENCHMARK_SCHEMA),
        LeakRules(min_overlap_with_answer=1),
    )
    actual = set(values(leaks, "document.doc_id", "item_id"))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 100


def test_question_with_different_numbers_matches_all_variants(spark):
    def make_variant(seed, first_number):
        words = generate_text(seed, 16).split()
        words[2:12:3] = map(str, range(first_number, first_number + 4))
        return " ".join(words)

    items = [(n, make_variant(6000 + n // 3, 10 * n)) for n in range(30)]
    rows = [
        (n, f"{generate_text(n, 8 * n)} {make_variant(6000 + n, 1000)}")
        for n in range(10)
    ]
    leaks = find_leaks(
        table(spark, rows + CLEAN_ROWS), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert values(leaks, "document.doc_id", "item_id", "overlap") == [
        (n // 3, n, 0.75) for n in range(30)
    ]


def reference_passage_overlaps(text, item, answer, rules, space):
    """Yield the overlap for each pair of ``text`` and ``item`` passages that satisfies ``rules``."""

    def ngrams(words, length):
        return set(zip(*(words[start:].tolist() for start in range(length))))

    def embed_passages(words, starts):
        terms = np.concatenate(
            [to_passages(words[start : start + 16], space.n_terms) for start in starts]
        )
        return zip(starts, terms, l2_normalize(space.embed(terms)))

    answer = answer if len(answer) else item[-rules.closing_words :]
    margin = 16 + len(item) // 4
    doc_passages = list(embed_passages(text, range(0, len(text), 8)))
    for offset, item_terms, item_vector in embed_passages(
        item, [max(min(pos, len(item) - 16), 0) for pos in range(0, len(item), 16)]
    ):
        for start, doc_terms, doc_vector in doc_passages:
            cosine = doc_vector @ item_vector
            n_shared_terms = (doc_terms[:, None] == item_terms).any(axis=1).sum()
            if (
                cosine < rules.min_cosine * min(len(item) / 16, 1)
                or n_shared_terms < rules.min_shared_terms
            ):
                continue
            window_start = max(start - offset - margin, 0)
            window_end = start - offset + len(item) + margin
            n_common = lcs_length(item.tolist(), text[window_start:window_end].tolist())
            quote_length = rules.min_quoted_words
            has_answer = tuple(answer) in ngrams(
                text[window_start : window_end + len(answer)], len(answer)
            )
            meets_threshold = n_common / len(item) >= (
                rules.min_overlap_with_answer if has_answer else rules.min_overlap
            )
            has_quote = quote_length and ngrams(item, quote_length) & ngrams(
                text[window_start:window_end], quote_length
            )
            if has_quote or (
                meets_threshold and n_common >= min(rules.min_common_words, len(item))
            ):
                yield n_common / len(item)


@pytest.mark.parametrize(
    "rules",
    [LeakRules(), LeakRules(min_cosine=-2, min_shared_terms=0, min_quoted_words=6)],
)
def test_index_matches_brute_force_cosine_search(spark, rules):
    rng = random.Random(2)
    # Some items repeat their words. The answers are empty, a common word, or a phrase.
    texts = [
        " ".join([generate_text(4000 + n, 5 + 2 * n)] * (2 if n % 4 == 3 else 1))
        for n in range(18)
    ]
    items = [
        (n, text, ["", "the", generate_text(n, 6)][n % 3])
        for n, text in enumerate(texts)
    ]

    def perturb(text, answer):
        keep_prob = rng.uniform(0.4, 1)
        insert_prob = rng.random()
        words = (
            word + " some other" * (rng.random() < insert_prob)
            for word in text.split()
            if rng.random() < keep_prob
        )
        return " ".join(
            [
                generate_text(rng.random(), rng.randrange(20)),
                *words,
                generate_text(1, rng.randrange(20)),
                answer,
            ]
        )

    rows = list(enumerate(perturb(text, answer) for _, text, answer in items * 12))
    docs = table(spark, rows + CLEAN_ROWS)
    space = fit_latent_space(docs)
    expected = [
        (doc_id, item_id, overlap)
        for doc_id, text in rows
        for item_id, *item in items
        if (
            overlap := max(
                reference_passage_overlaps(
                    *hash_normalized_words([text, *item]), rules, space
                ),
                default=0,
            )
        )
    ]
    leaks = find_leaks(docs, table(spark, items, BENCHMARK_SCHEMA), rules, space)
    assert values(
        leaks, "document.doc_id", "item_id", "overlap"
    ) == expected and 50 < len(expected) < len(rows)


def test_sample_corpus_flags_match_substring_search(spark, sample_tables):
    def read_normalized_texts(name):
        rows = read_table(spark, sample_tables / "sf0.01", name).collect()
        return {row[0]: b" ".join(split_normalized_words(row.text)) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents").items()
    ]
    assert values(
        benchmark_leaks(spark, sample_tables / "sf0.01"), "doc_id", "contaminated"
    ) == in_order(expected)


def test_distributed_svd_approximates_dense_svd(spark):
    texts = [generate_text(n, 90, lang) for n, lang in enumerate(["en", "de"] * 30)]
    n_terms = 256
    passages = np.concatenate(
        [to_passages(words, n_terms) for words in hash_normalized_words(texts)]
    )
    counts = np.array([np.bincount(terms, minlength=n_terms)[1:] for terms in passages])
    tfidf = counts * np.log1p(len(counts) / np.maximum((counts > 0).sum(axis=0), 1))
    expected = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True), compute_uv=False
    )
    space = fit_latent_space(
        table(spark, list(enumerate(texts))),
        rank=40,
        n_terms=n_terms,
        power_iterations=2,
    )
    assert space.singular_values[:2] == pytest.approx(expected[:2], rel=0.005)
    assert space.singular_values[:20] == pytest.approx(expected[:20], rel=0.08)


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=40)
)
def test_lcs_length_matches_dynamic_programming(left, right):
    dp = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        dp[i + 1, j + 1] = max(
            dp[i, j] + (left[i] == right[j]), dp[i, j + 1], dp[i + 1, j]
        )
    assert lcs_length(left, right) == dp[-1, -1]


def test_word_hashes_are_consistent_and_collision_free():
    similar_words = (
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    )
    texts = [
        "a",
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(1, 3000, "de"),
        ",".join(similar_words),
        "",
    ]
    pairs = {
        pair
        for text, hashes in zip(texts, hash_normalized_words(texts), strict=True)
        for pair in zip(split_normalized_words(text), hashes, strict=True)
    }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({word_hash for _, word_hash in pairs})
        > 1500
    )
