import random
import re
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from deadhead.llm.queries import repeated_passages
from deadhead.llm.repeats import remove_repeats
from deadhead.llm.units import UNITS as UNIT_KINDS
from deadhead.llm.words import split_normalized_words
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

UNIT_PATTERNS = {"line": r"[^\n]+\n*", "paragraph": r"(?s).+?(?:\n\n+|$(?!\n))"}


def reference_remove_repeats(texts, pattern, min_words):
    seen = set()
    for text in texts:
        units = []
        for match in re.finditer(pattern, text):
            words = tuple(re.findall(r"\w+", match[0].casefold()))
            units.append((words in seen, len(words), *match.span()))
            seen.add(words)
        runs = [
            list(run)
            for is_duplicate, run in groupby(units, key=lambda unit: unit[0])
            if is_duplicate
        ]
        spans = [
            (run[0][2], run[-1][3])
            for run in runs
            if sum(unit[1] for unit in run) >= min_words
        ]
        yield "".join(
            char
            for i, char in enumerate(text)
            if not any(start <= i < end for start, end in spans)
        ), spans


@pytest.mark.parametrize(
    ("unit", "min_words"), [("line", 1), ("line", 6), ("paragraph", 1)]
)
def test_remove_repeats_matches_sequential_reference(spark, configure, unit, min_words):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(1)
    lines = ["Große Straße, hot", "GROSSE  STRASSE HOT!"] * 40 + [
        generate_text(n, 1 + n % 5) for n in range(160)
    ]
    texts = [
        "".join(rng.choice(lines) + rng.choice(["\n", "\n\n"]) for _ in range(n % 9))
        for n in range(120)
    ]
    cleaned_df = remove_repeats(
        table(spark, rng.sample(list(enumerate(texts)), len(texts))), unit, min_words
    )
    actual = [
        (text, list(map(tuple, spans)))
        for _, text, spans in values(cleaned_df, "doc_id", "text", "removed")
    ]
    assert actual == list(
        reference_remove_repeats(texts, UNIT_PATTERNS[unit], min_words)
    )


def test_removes_inline_duplicate_passage_and_preserves_other_text(spark):
    first_sentence, _, rest = generate_text(1, 60).replace("\n", " ").partition(". ")
    rows = [
        (1, f"Own words {first_sentence}. {rest} more."),
        (2, f"😀 other words {first_sentence}. {rest} The end."),
    ]
    unchanged_rows = [
        rows[0],
        (3, f"The end.\n{generate_text(3)}"),
        *(row[:2] for row in make_edge_case_rows()),
    ]
    cleaned_df = remove_repeats(
        add_conflicting_columns(
            table(spark, rows[1:] + unchanged_rows),
            "cut",
            "removed",
            "rank",
            "document",
        )
    )
    expected = [(*row, 0, "cut") for row in unchanged_rows] + [
        (2, f"😀 other words {first_sentence}. The end.", 50, "cut")
    ]
    assert values(cleaned_df, "doc_id", "text", "n_removed_words", "cut") == in_order(
        expected
    )


def test_keeps_lowest_ranked_duplicates_including_ties_with_nulls_last(spark):
    docs = table(spark, [(doc_id, generate_text(1)) for doc_id in (None, 1, 4, 5)])
    cleaned_df = remove_repeats(docs, rank=-F.floor(F.col("doc_id") / 2))
    assert values(cleaned_df, "doc_id", "text") == [
        (None, ""),
        (1, ""),
        (4, generate_text(1)),
        (5, generate_text(1)),
    ]


def test_detects_51_word_duplicates_regardless_of_punctuation(spark):
    rng = random.Random(3)

    def generate_passage(seed, size, period_prob):
        words = re.findall(r"\w+", generate_text(seed, size, "de"))
        return " ".join(word + "." * (rng.random() < period_prob) for word in words)

    rows, passage_ranges = [], {}
    for n in range(150):
        period_prob = (0, 0.03, 0.1)[n % 3]
        passage = generate_passage(n, 51, period_prob)
        for doc_id, variant in ((n, passage), (1000 + n, passage.upper())):
            prefix = (
                generate_passage(2000 + doc_id, rng.randrange(40), period_prob) + " "
            )
            rows.append(
                (
                    doc_id,
                    f"{prefix}{variant} {generate_passage(4000 + doc_id, rng.randrange(40), period_prob)}",
                )
            )
            passage_ranges[doc_id] = range(len(prefix), len(prefix) + len(variant))
    for doc_id, spans, n_words in values(
        remove_repeats(table(spark, rows)), "doc_id", "removed", "n_removed_words"
    ):
        midpoints_in_passage = [
            (start + end) // 2 in passage_ranges[doc_id] for start, end in spans
        ]
        assert (midpoints_in_passage, n_words >= 20) == (
            ([True], True) if doc_id >= 1000 else ([], False)
        )


def test_individually_repeated_short_sentences_are_not_a_duplicate_passage(spark):
    sentences = [generate_text(n, 6) for n in range(10)]
    rows = [
        *enumerate(sentences),
        (10, " ... ".join(sentences)),
        (11, " ".join(sentences) + "\n* * *"),
    ]
    assert values(remove_repeats(table(spark, rows)), "doc_id", "text") == [
        *rows[:-1],
        (11, "* * *"),
    ]


def test_deduplicates_short_lines_and_texts_keeping_first_occurrence(spark, tmp_path):
    # Synthetic boilerplate.
    texts = [
        "Share this page\nThank you",
        "Own words.\nSHARE this page!\nThank you",
        "Share this page",
    ]
    texts += ["Do share this page", "Back to top\nBack to top"]
    table(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    cleaned_rows = repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.text for row in cleaned_rows] == [
        texts[0],
        "Own words.\nThank you",
        "",
        texts[3],
        "Back to top\n",
    ]
    assert [row.removed_lines for row in cleaned_rows] == [
        [],
        [(11, 28)],
        [(0, 15)],
        [],
        [(12, 23)],
    ]
    assert [(row.removed, row.n_removed_words) for row in cleaned_rows] == [
        ([], n) for n in (0, 3, 3, 0, 3)
    ]


def test_line_deduplication_matches_sequential_reference_and_preserves_passage_spans(
    spark,
):
    rng = random.Random(5)
    lines = [generate_text(n, 1 + n % 30) for n in range(90)]
    texts = [
        "".join(
            rng.choice(lines) + rng.choice(["\n", "\r\n\n", " "]) for _ in range(n % 7)
        )
        for n in range(90)
    ]
    docs = table(spark, list(enumerate(texts)))
    seen = set()
    expected = []
    for doc_id, passage_spans in values(remove_repeats(docs), "doc_id", "removed"):
        text, line_spans = texts[doc_id], []
        for line in re.finditer(UNIT_PATTERNS["line"], text):
            words = tuple(split_normalized_words(line[0]))
            if words in seen and len(words) >= 3:
                line_spans.append(line.span())
            seen.add(words)
        cleaned_text = "".join(
            char
            for i, char in enumerate(text)
            if not any(start <= i < end for start, end in passage_spans + line_spans)
        )
        expected.append(
            (
                doc_id,
                cleaned_text,
                passage_spans,
                line_spans,
                len(split_normalized_words(text))
                - len(split_normalized_words(cleaned_text)),
            )
        )
    cleaned_df = remove_repeats(docs, min_line_words=3)
    assert (
        values(
            cleaned_df, "doc_id", "text", "removed", "removed_lines", "n_removed_words"
        )
        == expected
    )


def test_keeps_lines_differing_by_a_symbol_and_deduplicates_long_unspaced_lines(spark):
    similar_line_pairs = [
        ("total = price + tax", "total = price - tax"),
        ("if a < b: return a", "if a > b: return a"),
        ("The balance is 500 dollars", "The balance is -500 dollars"),
        ("go on while a = b", "go on while a != b"),
        ("x = (a + b) * c", "x = a + b * c"),
        ("It weighs 1 5 tons", "It weighs 1.5 tons"),
    ]
    # Synthetic cases: a Chinese sentence, a URL and a long run of CJK ideographs.
    unspaced = (
        "今天早上我们沿着河边走到了山脚下的小村庄。\nhttps://example.org/"
        + "x" * 60
        + "\n"
        + "q" * 60
    )
    passage = "".join(chr(0x4E00 + i * i % 997) for i in range(120))
    first, second = ("\n".join(lines) for lines in zip(*similar_line_pairs))
    rows = [
        (1, f"{first}\n{unspaced}"),
        (2, f"{second}\n{unspaced}"),
        (3, f"甲{passage}乙"),
        (4, f"丙{passage}丁"),
    ]
    cleaned_rows = values(
        remove_repeats(table(spark, rows), min_line_words=3), "doc_id", "text"
    )
    assert cleaned_rows[:3] == [rows[0], (2, f"{second}\n"), rows[2]]
    assert re.fullmatch("丙.{0,31}丁", cleaned_rows[3][1])


def test_removes_only_duplicated_words_and_detects_every_long_duplicate(spark):
    rng = random.Random(7)
    shared_words = re.findall(r"\S+", generate_text(1, 900).replace(".", ","))
    texts = []
    for n in range(60):
        excerpts = (
            " ".join(shared_words[rng.randrange(800) :][: rng.randrange(90)])
            for _ in range(3)
        )
        texts.append(
            " ".join(
                f"{generate_text(9 * n + k + 2, rng.randrange(30))} {excerpt}"
                for k, excerpt in enumerate(excerpts)
            )
        )
    seen, n_long_duplicates = set(), 0
    for doc_id, spans in values(
        remove_repeats(table(spark, list(enumerate(texts)))), "doc_id", "removed"
    ):
        matches = list(re.finditer(r"\w+", texts[doc_id].lower()))
        words = [match[0] for match in matches]
        removed_positions = {
            n
            for n, match in enumerate(matches)
            if any(a <= match.start() < b for a, b in spans)
        }
        duplicate_positions = set()
        for start, size in product(range(len(words)), (20, 51)):
            ngram = tuple(words[start : start + size])
            positions = set(range(start, start + size))
            if len(ngram) == size and ngram in seen:
                duplicate_positions = duplicate_positions | positions
                n_long_duplicates = n_long_duplicates + (size == 51)
                assert size == 20 or len(removed_positions & positions) >= 20
            seen.add(ngram)
        assert removed_positions <= duplicate_positions
    assert n_long_duplicates > 100


def test_sentence_segmentation_is_lossless_and_independent_of_batching():
    unit = UNIT_KINDS["sentence"]
    texts = [
        generate_text(1, 500).replace(".", ",").replace("\n", " "),
        *(text or "" for text in EDGE_CASE_TEXTS),
        "la " * 99,
    ]
    for text, boundaries in zip(texts, unit.borders(texts), strict=True):
        segments = [text[start:end] for start, end in pairwise(boundaries)]
        assert [boundaries] == unit.borders([text]) and "".join(segments) == text
        assert all(
            segment and len(split_normalized_words(segment)) <= unit.max_words
            for segment in segments
        )
