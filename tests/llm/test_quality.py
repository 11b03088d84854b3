import math
import re
import statistics
import unicodedata
from collections import Counter
from itertools import product

import numpy as np
import pytest

from deadhead.llm.documents import read_table
from deadhead.llm.quality import (
    CHARACTER_CLASSES,
    QualityRules,
    assess_quality,
    fit_profiles,
    jensen_shannon,
    filter_by_quality,
)
from deadhead.llm.queries import quality_rules
from tests.builders import values
from tests.llm.corpus import (
    in_order,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_ROWS = [
    (n, generate_text(n, 50 + 7 * n, lang), lang)
    for n, lang in enumerate(["en", "de"] * 20)
]


def reference_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_and_overwrite_conflicting_columns(spark):
    unique_words = [f"w{i}" for i in range(75)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words + unique_words[:25],
        unique_words[:74] + unique_words[:26],
    ]
    rows = (
        CLEAN_ROWS
        + make_edge_case_rows()
        + [(700 + n, " ".join(words), "en") for n, words in enumerate(boundary_cases)]
    )
    assessed_df = assess_quality(
        add_conflicting_columns(table(spark, rows), "n_words", "KEPT", "fields")
    )
    expected = [
        (doc_id, *reference_counts(text or ""), "fields") for doc_id, text, *_ in rows
    ]
    assert values(assessed_df, "doc_id", *COUNT_COLUMNS, "fields") == in_order(expected)
    assert assessed_df.filter("base_failed AND kept").isEmpty()


def test_profile_distance_rejects_spam_but_tolerates_wrong_or_null_language_labels(
    spark,
):
    # Synthetic, deliberately corrupted prose.
    words = generate_text(99, 300).split()
    keywords = [word for word in words if len(word) > 5]
    numbers = map(str, range(300))
    spam_texts = [
        " ".join(keywords),
        " | ".join(keywords),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(numbers),
    ]
    mislabelled_rows = [
        (200, generate_text(200, 300, "de"), "en"),
        (201, generate_text(201, 300), None),
        (202, generate_text(202, 300), "xx"),
    ]
    docs = table(
        spark,
        CLEAN_ROWS
        + mislabelled_rows
        + [(100 + n, text, "en") for n, text in enumerate(spam_texts)],
    )
    assert not any(reference_counts(text)[-1] for text in spam_texts)
    filtered_df = filter_by_quality(add_conflicting_columns(docs, "kept"))
    assert values(filtered_df, "doc_id", "kept") == [
        (row[0], "kept") for row in CLEAN_ROWS + mislabelled_rows
    ]


def test_rarest_language_uses_own_profile_but_is_not_a_reference_language(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1000})
    other_lang_rows = [
        (n, generate_text(n % 7, 300), f"lang{n // 7}") for n in range(7 * 520)
    ]
    rare_lang_rows = [(9000 + n, generate_text(n, 300, "de"), "zz") for n in range(5)]
    # Synthetic cases: a keyword list and a document with the wrong language label.
    keywords = " ".join(
        word for word in generate_text(9, 200, "de").split() if len(word) > 5
    )
    docs = table(
        spark,
        [
            *other_lang_rows,
            *rare_lang_rows,
            (9005, keywords, "zz"),
            (9006, generate_text(5, 300, "de"), "lang0"),
        ],
    )
    # Disable the character distance check so that only the common-word distance can reject a document.
    rules = QualityRules(max_char_distance=1)
    profiles = fit_profiles(docs)
    assert not profiles.references and profiles.others.count() == 521
    for max_broadcast in (521, 520):
        assessed_df = assess_quality(
            docs, rules, profiles._replace(max_broadcast=max_broadcast)
        )
        actual = values(
            assessed_df.filter("doc_id >= 9000"), "doc_id", "kept", "nearest_lang"
        )
        assert actual == [
            *((9000 + n, n < 5, "zz") for n in range(6)),
            (9006, False, "lang0"),
        ]


def generate_keyword_spam(seed):
    """Generate synthetic spam that only the common-word distance distinguishes from prose."""
    return " ".join(word for word in generate_text(seed, 300).split() if len(word) > 5)


@pytest.mark.parametrize("label", ["und", "xx"])
def test_spam_only_language_label_does_not_let_other_spam_pass(spark, label):
    clean_rows = [(n, generate_text(n, 80), "en") for n in range(120)]
    spam_rows = [(200 + n, generate_keyword_spam(n), label) for n in range(5)]
    spam_rows += [
        (300, generate_keyword_spam(7), "en"),
        (301, generate_keyword_spam(8), None),
        (302, generate_keyword_spam(9), "rare"),
    ]
    filtered_df = filter_by_quality(
        table(spark, clean_rows + spam_rows), QualityRules(max_char_distance=1)
    )
    assert values(filtered_df.filter("lang IS DISTINCT FROM 'xx'"), "doc_id") == [
        (n,) for n in range(120)
    ]


def reference_char_class_counts(text):
    chars_by_class = {"space": " \t\n\v\f\r", "symbol": "#*$%&|<>", "stop": ".,"}
    class_by_category = {
        "Lu": "capital",
        "L": "letter",
        "M": "letter",
        "N": "digit",
        "P": "punctuation",
    }
    counts = Counter()
    for char, count in Counter(text).items():
        category = unicodedata.category(char)
        fallback_class = class_by_category.get(category) or class_by_category.get(
            category[0], "other"
        )
        counts[
            next(
                (name for name, members in chars_by_class.items() if char in members),
                fallback_class,
            )
        ] += count
    return [counts[name] for name in CHARACTER_CLASSES]


def reference_distances(text, examples):
    def jensen_shannon_distance(*histograms):
        left, right = (
            [count / sum(counts) for count in counts] for counts in histograms
        )
        return math.sqrt(
            sum(
                p * math.log2(2 * p / sum(pair))
                for pair in zip(left, right)
                for p in pair
                if p
            )
            / 2
        )

    def build_histogram(word_counts):
        return [
            *(word_counts[word] for word in common_words),
            word_counts.total() - sum(word_counts[word] for word in common_words),
        ]

    char_class_shares = [
        [1000 * count // len(example) for count in reference_char_class_counts(example)]
        for example in examples
    ]
    corpus_counts = Counter(" ".join(examples).split())
    common_words = sorted(
        (word for word in corpus_counts if len(word) <= 5),
        key=lambda word: (-corpus_counts[word], word),
    )[:16]
    word_distance = jensen_shannon_distance(
        build_histogram(Counter(text.split())), build_histogram(corpus_counts)
    )
    return (
        jensen_shannon_distance(
            reference_char_class_counts(text),
            list(map(statistics.median, zip(*char_class_shares))),
        ),
        word_distance,
    )


def test_distances_and_filter_decisions_match_reference(spark):
    rows = [
        (
            n,
            generate_text(n, 60 + 9 * n, "de" if n < 6 else "en"),
            "de" if n < 6 else "en",
        )
        for n in range(30)
    ]
    sample_texts = [
        generate_text(50, 300, "de"),
        generate_text(51, 300).upper(),
        generate_keyword_spam(52),
    ]
    rows += [
        (40 + n, text, lang)
        for n, (text, lang) in enumerate(product(sample_texts, ["en", "de", None]))
    ]
    docs = table(spark, rows)
    assessed_df = assess_quality(docs, profiles=fit_profiles(docs, reference_share=0.5))
    examples = {
        lang: [row[1] for row in rows if row[2] == lang] for lang in ("en", "de")
    }
    for row in assessed_df.collect():
        distances = {
            lang: reference_distances(row.text, examples[lang])
            for lang in ("en", row.lang or "en")
        }
        nearest_lang = min(distances, key=lambda lang: math.hypot(*distances[lang]))
        char_distance, word_distance = distances[nearest_lang]
        should_keep = char_distance**2 <= 0.15**2 + 20 / len(
            row.text
        ) and word_distance**2 <= 0.2**2 + 5 / len(row.text.split())
        assert (row.nearest_lang, row.kept) == (nearest_lang, should_keep)
        assert (row.char_distance, row.word_distance) == pytest.approx(
            (char_distance, word_distance), abs=1e-6
        )


def test_falls_back_to_base_rules_without_profiles(spark):
    assessed_df = assess_quality(
        table(spark, [(1, generate_text(1), "en"), (2, None, "en")])
    )
    assert values(assessed_df, "doc_id", "kept", "nearest_lang", "char_distance") == [
        (1, True, None, None),
        (2, False, None, None),
    ]


def test_divergence_is_zero_for_equal_and_one_for_disjoint_histograms():
    divergences = jensen_shannon(
        np.array([[3, 0], [0, 5], [2, 2]]), np.array([1.0, 0.0])
    )
    assert divergences == pytest.approx([0, 1, 0.311278], abs=1e-6)


def test_filter_decisions_agree_with_sample_corpus_labels(spark, sample_tables):
    sf_dir = sample_tables / "sf0.01"
    labelled_df = (
        quality_rules(spark, sf_dir)
        .filter("NOT base_failed")
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(values(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
