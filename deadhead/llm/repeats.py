"""Hash-based text deduplication at the paragraph, line or sentence level."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deadhead.llm.batches import (
    Columns,
    map_slices,
    positions_within_runs,
    make_text_udf,
)
from deadhead.llm.documents import text_or_empty, unique_column_name, with_struct_fields
from deadhead.llm.shuffles import with_min_by_key
from deadhead.llm.units import UNITS, Spans, TextUnit
from deadhead.workspace import materialize, scratch_tables

_MAX_RANK = 2**63 - 1
_HASHED_SCHEMA = "owner long, rank long, number int, digest binary, again boolean"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_CLEANED_SCHEMA = f"text string, removed {_SPANS_TYPE}, n_removed_words long, removed_lines {_SPANS_TYPE}"


def remove_repeats(
    docs: DataFrame,
    unit: str = "sentence",
    min_words: int = 20,
    rank: str | Column = "doc_id",
    min_line_words: int | None = None,
) -> DataFrame:
    """Remove passages from ``text`` that already appear in an earlier document or earlier in the same document.

    Units are compared across the corpus by a 128-bit digest that ignores case, Unicode normalization form, whitespace
    and sentence punctuation, but no other symbols. Long texts are not truncated. Among duplicate units, the first
    occurrence in the document with the lowest ``rank`` (an integer) is kept. The others are removed where they form
    a consecutive run of at least ``min_words`` words, which preserves short phrases that repeat by chance; use 1 to
    remove every duplicate. Line units only match passages that span whole lines, while sentence units also match
    passages embedded in a line. With the defaults, every duplicate passage of over 50 words is detected regardless of
    punctuation, and at most 31 words remain at its two ends; see `TextUnit`.

    If ``min_line_words`` is set, whole lines with at least that many words, or 48 characters, are also hashed, and
    their later occurrences are removed regardless of context. This catches boilerplate lines and texts too short to
    form a passage of ``min_words``. In scripts without spaces, each character counts as a word.

    ``text`` is overwritten, as are input columns with the same name as a result column. ``removed`` holds the removed
    passages as ``start`` and exclusive ``end`` code point offsets into the original text. ``removed_lines`` holds the
    removed lines in the same format, and these may overlap the passages. ``n_removed_words`` counts each removed word
    once. Null text stays null, and a fully duplicated text loses all its words. Null ranks sort last. Documents with
    equal rank, such as duplicate rows, are not deduplicated against each other. Rows are never dropped, and empty
    input produces empty output.
    """
    if unit not in UNITS:
        raise ValueError(f"The unit must be one of {', '.join(UNITS)}")
    if unit == "paragraph" and min_line_words is not None:
        raise ValueError(
            "Whole lines can be hashed only beside the units line and sentence"
        )
    settings = {
        "unit": UNITS[unit],
        "min_words": min_words,
        "min_line_words": min_line_words,
    }
    doc_hash = F.xxhash64("doc_id", "text")
    rank = F.coalesce(rank, F.lit(_MAX_RANK)).cast("long")
    texts = docs.select(doc_hash.alias("owner"), rank.alias("rank"), text_or_empty())
    with scratch_tables() as persist:
        hashed_units = persist(
            map_slices(texts, partial(_hash_units, **settings), _HASHED_SCHEMA)
        )
        ranked = with_min_by_key(hashed_units, "digest", "rank", "first_rank")
        duplicates_by_doc = ranked.filter("again OR rank > first_rank").groupBy(
            "owner", "rank"
        )
        duplicate_indices = materialize(
            duplicates_by_doc.agg(
                F.sort_array(F.collect_set("number")).alias("numbers")
            )
        )

    duplicates_col = unique_column_name(docs, "cut")
    join_condition = (doc_hash == F.col(duplicates_col).owner) & (
        rank == F.col(duplicates_col).rank
    )
    marked = docs.join(
        duplicate_indices.select(F.struct("*").alias(duplicates_col)),
        join_condition,
        "left",
    )
    clean_udf = make_text_udf(partial(_remove_units, **settings), _CLEANED_SCHEMA)
    return with_struct_fields(
        marked, clean_udf("text", F.col(duplicates_col).numbers)
    ).drop(duplicates_col)


def _hash_units(
    batch: pa.RecordBatch, unit: TextUnit, min_words: int, min_line_words: int | None
) -> Columns:
    """Return one hashed row per text segment. Offsets are omitted and later recomputed from its index, ``number``."""
    digests = [
        segments.digests()
        for segments in unit.stretches(
            batch["text"].to_pylist(), min_words, min_line_words
        )
    ]
    counts = np.array([len(doc_digests) for doc_digests in digests])
    rows = np.repeat(np.arange(len(batch)), counts)
    return {
        "owner": batch["owner"].take(rows),
        "rank": batch["rank"].take(rows),
        "number": positions_within_runs(counts),
        "digest": [digest for doc_digests in digests for digest in doc_digests],
        "again": [
            is_duplicate
            for doc_digests in digests
            for is_duplicate in _flag_duplicates(doc_digests)
        ],
    }


def _flag_duplicates(digests: Sequence[bytes]) -> Iterator[bool]:
    first_indices = {}
    return (
        first_indices.setdefault(digest, index) < index
        for index, digest in enumerate(digests)
    )


def _remove_units(
    texts: pa.Array,
    numbers: pa.Array,
    unit: TextUnit,
    min_words: int,
    min_line_words: int | None,
) -> Columns:
    texts, rows = texts.to_pylist(), np.flatnonzero(numbers.is_valid())
    passages = [[] for _ in texts]
    lines = [[] for _ in texts]
    n_words = [0] * len(texts)
    for row, segments in zip(
        rows, unit.stretches([texts[row] for row in rows], min_words, min_line_words)
    ):
        passages[row], lines[row], n_words[row] = segments.cuts(
            numbers[row].values.to_numpy(), min_words
        )
        texts[row] = _remove_spans(texts[row], sorted(passages[row] + lines[row]))
    return {
        "text": texts,
        "removed": passages,
        "n_removed_words": n_words,
        "removed_lines": lines,
    }


def _remove_spans(text: str, spans: Spans) -> str:
    """Remove ``spans`` from ``text``. The spans must be sorted and may overlap."""
    ends = accumulate((end for _, end in spans), max, initial=0)
    return "".join(
        text[end:start]
        for end, start in zip(ends, [*(start for start, _ in spans), len(text)])
    )
