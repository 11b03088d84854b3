"""Quality filtering by length, repetition and Jensen-Shannon distance to per-language profiles."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deadhead.llm.batches import Columns, map_slices, make_text_udf
from deadhead.llm.documents import text_or_empty, unique_column_name, with_struct_fields
from deadhead.llm.shuffles import join_lookup
from deadhead.llm.words import WHITE_SPACE, Words, split_words
from deadhead.workspace import materialize, scratch_tables

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "space",
    "symbol",
    "stop",
    "capital",
    "letter",
    "digit",
    "punctuation",
    "other",
)
_CLASS_OF_CATEGORY = {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}
# Code points from this one up are mostly ideographs, so they all share its character class.
_CODE_POINT_LIMIT = 0x20000
_SHARE_STEPS = 1000
# Labels that do not identify a language: ISO 639 special codes and language detector fallback values.
NO_LANGUAGE = ("und", "mul", "mis", "zxx", "un", "unk", "unknown", "")

_ASSESSMENT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, nearest_lang string, char_distance double, word_distance double
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Distances range from 0 to 1. Short texts have more sampling noise, so each squared distance threshold is
    increased by its slack divided by the text's character or word count. The common-word check is skipped for texts
    shorter than ``min_words_for_word_test``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.15
    char_slack: float = 20.0
    max_word_distance: float = 0.2
    word_slack: float = 5.0
    min_words_for_word_test: int = 50

    def fails_base(self, n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the texts that are too short or too repetitive."""
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


class LanguageProfile(NamedTuple):
    """Character class and common-word distributions of typical text in one language."""

    lang: str
    char_shares: Sequence[float]  # In `CHARACTER_CLASSES` order.
    common_words: Sequence[str]
    word_shares: Sequence[
        float
    ]  # In ``common_words`` order, followed by the share of all other words.


class Profiles(NamedTuple):
    """Language profiles: ``references`` apply to every text, ``others`` only to texts with a matching language label.

    ``others`` is a materialized table. It is broadcast up to ``max_broadcast`` rows and shuffle-joined above that.
    """

    references: Sequence[LanguageProfile]
    others: DataFrame | None = None
    max_broadcast: int = 10_000


def fit_profiles(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 16,
    common_word_length: int = 5,
    min_documents: int = 5,
    reference_share: float = 0.05,
) -> Profiles:
    """Fit a profile for each ``lang`` from the documents that pass the base rules, in a single scan.

    Character shares are medians across documents, making them robust to outliers. Common words are the most frequent
    words of up to ``common_word_length`` characters. Every language with at least ``min_documents`` gets a profile,
    with no cap on the number of languages; null and `NO_LANGUAGE` labels are excluded. A few low-quality texts are
    enough to form a profile, so only languages with at least ``reference_share`` of these documents become
    references. This also bounds the number of references.
    """
    count_stats = partial(
        _count_language_stats,
        rules=rules,
        classes=_build_char_class_table(),
        word_length=common_word_length,
    )
    labelled = docs.filter(~F.lower(_lang_column()).isin(*NO_LANGUAGE)).select(
        _lang_column(), text_or_empty()
    )
    partial_counts = map_slices(
        labelled,
        count_stats,
        "lang string, word string, class long, share long, n long",
    )
    with scratch_tables() as persist:
        counts = persist(
            partial_counts.groupBy("lang", "word", "class", "share").agg(
                F.sum("n").alias("n")
            )
        )
        medians = [
            F.percentile(
                F.when(F.col("class") == index, F.col("share")), 0.5, F.col("n")
            )
            for index in range(len(CHARACTER_CLASSES))
        ]
        lang_stats = counts.groupBy("lang").agg(
            F.sum(F.when(F.col("class") == 0, F.col("n"))).alias("n_documents"),
            F.sum(F.when(F.isnull("class"), F.col("n"))).alias("n_words"),
            F.array(*medians).alias("medians"),
        )
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("n"), "word")
        )
        top_words = (
            counts.filter(F.isnotnull("word"))
            .withColumn("rank", rank)
            .filter(F.col("rank") <= common_words)
        )
        word_lists = top_words.groupBy("lang").agg(
            F.sort_array(F.collect_list(F.struct("word", "n"))).alias("common")
        )
        eligible_langs = lang_stats.filter(F.col("n_documents") >= min_documents).join(
            word_lists, "lang", "left"
        )
        profiles = persist(eligible_langs.select("n_documents", *_profile_columns()))
        is_reference = (
            F.col("n_documents")
            >= reference_share * lang_stats.select(F.sum("n_documents")).scalar()
        )
        reference_rows = (
            profiles.filter(is_reference)
            .orderBy(F.desc("n_documents"), "lang")
            .drop("n_documents")
            .collect()
        )
        return Profiles(
            [LanguageProfile(*row) for row in reference_rows],
            materialize(profiles.filter(~is_reference)),
        )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Profiles | None = None,
) -> DataFrame:
    """Add per-document counts, ``base_failed``, the distances to ``nearest_lang`` and the ``kept`` flag.

    ``docs`` must have ``text`` and ``lang`` columns; ``profiles`` defaults to `fit_profiles` on ``docs``. Each document
    is scored against the nearest of the reference profiles and its own language's profile, with ties broken in that
    order. A wrong or missing label therefore does not penalize text in a reference language, and a non-reference
    profile fitted on low-quality text only affects documents with that label.

    If no profile applies, the distances are null and only the base rules are used. Null text is treated as empty and
    so fails as too short. Long texts are not truncated. Every input row, including duplicates, produces one output
    row, empty input produces empty output, and result columns overwrite input columns of the same name.
    """
    profile_col = unique_column_name(docs, "profile")
    return with_struct_fields(
        *_build_assessment(docs, profile_col, rules, profiles)
    ).drop(profile_col)


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Profiles | None = None,
) -> DataFrame:
    """Return the rows that `assess_quality` marks as ``kept``, with their columns unchanged."""
    profile_col = unique_column_name(docs, "profile")
    profiled_docs, assessment = _build_assessment(docs, profile_col, rules, profiles)
    return profiled_docs.filter(assessment.kept).drop(profile_col)


def jensen_shannon(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon divergence (squared distance) in bits between each row of ``counts`` and ``shares``."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.maximum(
        _entropy((observed + shares) / 2) - (_entropy(observed) + _entropy(shares)) / 2,
        0,
    )


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)


def _lang_column() -> Column:
    return F.col("lang").cast("string").alias("lang")


def _build_assessment(
    docs: DataFrame, own: str, rules: QualityRules, profiles: Profiles | None
) -> tuple[DataFrame, Column]:
    """Return ``docs``, with any non-reference profiles joined as column ``own``, and the assessment expression."""
    references, other_profiles, max_broadcast = profiles or fit_profiles(docs, rules)
    assess_udf = make_text_udf(
        partial(
            _assess_texts,
            rules=rules,
            classes=_build_char_class_table(),
            references=references,
        ),
        _ASSESSMENT_SCHEMA,
    )
    n_other_profiles = other_profiles.count() if other_profiles else 0
    if not n_other_profiles:
        return docs, assess_udf(text_or_empty())
    join_key = F.struct(_lang_column())
    lookup = other_profiles.select(
        join_key.alias("key"), F.struct(*LanguageProfile._fields).alias("profile")
    )
    if n_other_profiles <= max_broadcast:
        joined = docs.join(
            F.broadcast(lookup.select(F.struct("*").alias(own))),
            join_key == F.col(own).key,
            "left",
        )
    else:
        lang_counts = docs.groupBy(join_key.alias("key")).agg(
            F.count("*").alias("n_rows")
        )
        joined = join_lookup(
            docs,
            join_key,
            materialize(lang_counts.join(lookup, "key", "left")),
            own,
            F.col("text"),
        )
    return joined, assess_udf(text_or_empty(), F.col(own).profile)


def _profile_columns() -> list[Column | str]:
    """Build the `LanguageProfile` columns from a language's ``medians``, ``common`` and ``n_words`` columns."""

    def array_sum(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda total, count: total + count)

    def normalize(counts: Column) -> Column:
        return F.transform(
            counts, lambda count: count / F.greatest(array_sum(counts), F.lit(1))
        )

    common_words = F.coalesce("common", F.array())
    word_counts = F.array_append(
        common_words.n.cast("array<double>"),
        F.col("n_words") - array_sum(common_words.n),
    )
    values = (normalize(F.col("medians")), common_words.word, normalize(word_counts))
    return [
        "lang",
        *(
            value.alias(name)
            for name, value in zip(LanguageProfile._fields[1:], values)
        ),
    ]


def _count_language_stats(
    batch: pa.RecordBatch, rules: QualityRules, classes: np.ndarray, word_length: int
) -> Columns:
    """Count, per language, each short word, all longer words combined, and documents by character class share."""
    words = split_words(batch["text"])
    passes_base = ~rules.fails_base(words.counts, _count_repeat_words(words))
    char_counts = _count_characters(batch["text"].to_pylist(), classes)
    shares = (
        char_counts
        * _SHARE_STEPS
        // np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    )
    is_short = pc.utf8_length(words.vocabulary).to_numpy() <= word_length
    languages = batch["lang"].dictionary_encode()
    rows = []
    for index, lang in enumerate(languages.dictionary.to_pylist()):
        doc_mask = passes_base & (languages.indices.to_numpy() == index)
        counts = np.bincount(words.codes[doc_mask[words.rows]], minlength=len(is_short))
        short_codes = np.flatnonzero(is_short & (counts > 0))
        short_words = words.vocabulary.take(short_codes).to_pylist()
        rows += [
            (lang, word, None, None, n)
            for word, n in zip(short_words, counts[short_codes].tolist())
        ]
        rows.append((lang, None, None, None, counts[~is_short].sum()))
        for class_index, class_shares in enumerate(shares[doc_mask].T):
            rows += [
                (lang, None, class_index, share, n)
                for share, n in zip(*np.unique_counts(class_shares))
            ]
    return dict(zip(("lang", "word", "class", "share", "n"), zip(*rows)))


def _assess_texts(
    texts: pa.Array,
    own: pa.StructArray | None = None,
    *,
    rules: QualityRules,
    classes: np.ndarray,
    references: Sequence[LanguageProfile],
) -> Columns:
    words = split_words(texts)
    strings = texts.to_pylist()
    char_counts = _count_characters(strings, classes)
    n_chars = char_counts.sum(axis=1)
    n_repeat_words = _count_repeat_words(words)
    base_failed = rules.fails_base(words.counts, n_repeat_words)

    nearest_lang = np.full(len(texts), None)
    min_divergences = np.full((2, len(texts)), np.inf)
    for lang, divergences in _compute_divergences(words, char_counts, references, own):
        is_closer = divergences.sum(axis=0) < min_divergences.sum(axis=0)
        nearest_lang = np.where(is_closer, lang, nearest_lang)
        min_divergences = np.where(is_closer, divergences, min_divergences)
    is_unscored = (words.counts == 0) | np.isinf(min_divergences[0])
    char_divergence, word_divergence = np.where(is_unscored, 0, min_divergences)
    char_test_failed = (
        char_divergence
        > rules.max_char_distance**2 + rules.char_slack / np.maximum(n_chars, 1)
    )
    word_test_failed = (
        word_divergence
        > rules.max_word_distance**2 + rules.word_slack / np.maximum(words.counts, 1)
    )
    word_test_applies = words.counts >= rules.min_words_for_word_test
    return {
        "n_words": words.counts,
        "word_chars": n_chars - char_counts[:, CHARACTER_CLASSES.index("space")],
        "n_symbols": char_counts[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": [_count_duplicate_lines(text) for text in strings],
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~(
            base_failed | char_test_failed | (word_test_failed & word_test_applies)
        ),
        "nearest_lang": pa.array(nearest_lang, pa.string(), mask=is_unscored),
        "char_distance": pa.array(np.sqrt(char_divergence), mask=is_unscored),
        "word_distance": pa.array(np.sqrt(word_divergence), mask=is_unscored),
    }


def _compute_divergences(
    words: Words,
    char_counts: np.ndarray,
    references: Sequence[LanguageProfile],
    own: pa.StructArray | None,
) -> Iterator[tuple[str | np.ndarray, np.ndarray]]:
    """Yield the language and per-text character and word divergences for each reference, then for ``own`` profiles."""

    def score_profile(
        profile: LanguageProfile,
        common_codes: np.ndarray,
        texts: slice,
        word_slice: slice,
    ) -> np.ndarray:
        histogram = _count_common_words(
            words.codes[word_slice], words.counts[texts], common_codes
        )
        pairs = (char_counts[texts], profile.char_shares), (
            histogram,
            profile.word_shares,
        )
        return np.array(
            [jensen_shannon(counts, np.array(shares)) for counts, shares in pairs]
        )

    profiled_rows = np.flatnonzero(own.is_valid()) if own is not None else []
    profiles = [
        *references,
        *(LanguageProfile(**own[row].as_py()) for row in profiled_rows),
    ]
    common_words = pa.array(
        [word for profile in profiles for word in profile.common_words], pa.string()
    )
    ends = np.cumsum(
        [len(profile.common_words) for profile in profiles], dtype=np.int64
    )
    encoded_profiles = list(
        zip(
            profiles,
            np.split(
                pc.index_in(common_words, words.vocabulary).fill_null(-1).to_numpy(),
                ends,
            ),
        )
    )
    for profile, common_codes in encoded_profiles[: len(references)]:
        yield profile.lang, score_profile(
            profile, common_codes, slice(None), slice(None)
        )
    langs = np.full(len(char_counts), None)
    divergences = np.full((2, len(char_counts)), np.inf)
    starts = np.append(0, np.cumsum(words.counts))
    for row, (profile, common_codes) in zip(
        profiled_rows, encoded_profiles[len(references) :]
    ):
        row_slice = slice(row, row + 1)
        langs[row_slice], divergences[:, row_slice] = profile.lang, score_profile(
            profile, common_codes, row_slice, slice(*starts[row : row + 2])
        )
    yield langs, divergences


def _count_common_words(
    codes: np.ndarray, lengths: np.ndarray, common_codes: np.ndarray
) -> np.ndarray:
    """Count each of ``common_codes`` per text, then all other words. ``lengths`` splits ``codes`` into texts."""
    positions = np.flatnonzero(np.isin(codes, common_codes, kind="table"))
    rows = np.searchsorted(np.cumsum(lengths), positions, side="right")
    order = np.argsort(common_codes)
    columns = order[np.searchsorted(common_codes, codes[positions], sorter=order)]
    width = len(common_codes) + 1
    counts = np.bincount(
        rows * width + columns, minlength=len(lengths) * width
    ).reshape(-1, width)
    counts[:, -1] = lengths - counts.sum(axis=1)
    return counts


def _count_repeat_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    codes = words.codes
    rows = words.rows
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    head = rows[starts] * vocab_size + codes[starts]
    tail = codes[starts + 1] * vocab_size + codes[starts + 2]
    order = np.lexsort((tail, head))
    duplicates = np.flatnonzero(
        (np.diff(head[order]) == 0) & (np.diff(tail[order]) == 0)
    )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[
        starts[order[np.concatenate([duplicates, duplicates + 1])], None] + np.arange(3)
    ] = True
    return np.bincount(rows[is_repeated], minlength=len(words.counts))


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_characters(texts: Sequence[str], classes: np.ndarray) -> np.ndarray:
    encoded_texts = (np.frombuffer(text.encode("utf-32-le"), "<u4") for text in texts)
    return np.array(
        [
            np.bincount(
                classes.take(code_points, mode="clip"), minlength=len(CHARACTER_CLASSES)
            )
            for code_points in encoded_texts
        ]
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its index in `CHARACTER_CLASSES`."""
    categories = (
        unicodedata.category(chr(code_point))
        for code_point in range(_CODE_POINT_LIMIT + 1)
    )
    names = (
        "capital" if category == "Lu" else _CLASS_OF_CATEGORY.get(category[0], "other")
        for category in categories
    )
    table = np.fromiter(map(CHARACTER_CLASSES.index, names), np.uint8)
    for name, chars in (("space", WHITE_SPACE), ("symbol", SYMBOLS), ("stop", ".,")):
        table[list(chars.encode())] = CHARACTER_CLASSES.index(name)
    return table
