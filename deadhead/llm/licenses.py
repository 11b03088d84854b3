"""License scanning: find notice phrases and SPDX tags in one Aho-Corasick pass, then evaluate the tag expressions."""

import re
from collections.abc import Collection, Iterator, Mapping
from functools import partial
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from deadhead.llm.batches import Columns, make_text_udf
from deadhead.llm.documents import text_or_empty, with_struct_fields
from deadhead.llm.license_expressions import is_permitted, licenses_in, parse_expression
from deadhead.llm.words import ASCII_FOLDING

# Phrases that identify a license family, mapped to their labels.
FAMILY_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Phrases that identify specific versions or additional licenses, and excerpts from license texts.
SPECIFIC_NOTICES = {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license version 2.0": "apache-2.0",
    "apache license 2.0": "apache-2.0",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted, free of charge": "mit",
    "isc license": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "cc0 1.0": "cc0-1.0",
    "cc by-sa": "cc-by-sa",
    "cc by-nd": "cc-by-nd",
    "cc by-nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution-sharealike": "cc-by-sa",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}

NOTICES = FAMILY_NOTICES | SPECIFIC_NOTICES

# Labels and identifiers of licenses that require at most attribution.
PERMISSIVE = frozenset(
    "0bsd apache apache-2.0 bsd bsd-2-clause bsd-3-clause cc-by cc-by-4.0 cc0-1.0 isc mit unlicense zlib".split()
)

# Common letters-only identifiers. All others contain a digit or hyphen, which distinguishes them from prose.
BARE_IDENTIFIERS = frozenset(
    """agpl apache beerware bsd curl fair ftl gpl hpnd icu ijg isc json lgpl libpng mit mpl ncsa none noassertion ntp
    openssl postgresql proprietary ruby unlicense unlicensed vim wtfpl zlib""".split()
)

_ALL_RIGHTS_RESERVED = "all-rights-reserved"
_FAMILY_PATTERN = re.compile(r"[a-z]+(?:-[a-z]+)*|.*")
_SPDX_TAG = "spdx license identifier"
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TAG_SEPARATOR_PATTERN = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?""")
_FINDINGS_SCHEMA = """
    n_words long, notices array<struct<word: long, phrase: string, label: string>>, labels array<string>,
    score double, permitted boolean
"""


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    allowed: Collection[str] = PERMISSIVE,
) -> DataFrame:
    """Scan each row's ``text`` for licenses and add the findings as columns, without a shuffle.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased, so phrases match across
    line breaks and comment markers. The new columns overwrite existing columns of the same name:

    - ``n_words`` and ``notices``: the word count, and every phrase match with its 0-based word offset.
    - ``labels``: the sorted, distinct notice labels and licenses from ``SPDX-License-Identifier`` tags.
    - ``score``: the confidence of the strongest match: 1 for a tag, 1 - 2 ** -words for a phrase, 0 for no match.
    - ``permitted``: whether ``allowed`` satisfies every tag and includes every notice, using the longest match at
      each offset. A notice is ignored if a tag names its license family, and "all rights reserved" is ignored if any
      license is found. Null if the text has no tags or notices.

    Null text is treated as empty, long text is not truncated, and malformed tags are ignored. Returns one row per
    input row, including duplicates, so empty input produces an empty result.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, _SPDX_TAG: None}.items():
        words = _tokenize(phrase)
        automaton.add_word(_join_with_padding(words), (len(words), phrase, label))
    automaton.make_automaton()
    scan = partial(
        _scan_texts,
        automaton=automaton,
        allowed=frozenset(name.lower() for name in allowed),
    )
    return with_struct_fields(
        docs, make_text_udf(scan, _FINDINGS_SCHEMA)(text_or_empty())
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(ASCII_FOLDING).split()


def _join_with_padding(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that only whole words match."""
    return f" {b' '.join(words).decode()} "


def _scan_texts(
    texts: pa.Array, automaton: ahocorasick.Automaton, allowed: frozenset[str]
) -> Columns:
    results = [_scan_text(text, automaton, allowed) for text in texts.to_pylist()]
    return {column: [result[column] for result in results] for column in results[0]}


def _scan_text(
    text: str, automaton: ahocorasick.Automaton, allowed: frozenset[str]
) -> dict[str, object]:
    words = _tokenize(text)
    matches = sorted(_find_matches(_join_with_padding(words), automaton))
    notices = [
        (offset, length, phrase, label)
        for offset, length, phrase, label in matches
        if label
    ]
    tag_ends = [
        offset + length - 1 for offset, length, _, label in matches if not label
    ]
    tags = [postfix for postfix in _parse_spdx_expressions(text, tag_ends) if postfix]
    notice_labels = set({offset: label for offset, _, _, label in notices}.values())
    tag_families = {
        _FAMILY_PATTERN.match(name)[0]
        for postfix in tags
        for name in licenses_in(postfix)
    }
    notice_exprs = [
        [label]
        for label in notice_labels - {_ALL_RIGHTS_RESERVED}
        if _FAMILY_PATTERN.match(label)[0] not in tag_families
    ]
    expressions = tags + notice_exprs or [[label] for label in notice_labels]
    return {
        "n_words": len(words),
        "notices": [(offset, phrase, label) for offset, _, phrase, label in notices],
        "labels": sorted(
            {label for *_, label in notices}.union(*map(licenses_in, tags))
        ),
        "score": (
            1.0
            if tags
            else 1 - 0.5 ** max((length for _, length, *_ in notices), default=0)
        ),
        "permitted": (
            all(is_permitted(postfix, allowed) for postfix in expressions)
            if expressions
            else None
        ),
    }


def _find_matches(
    padded_text: str, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, int, str, str | None]]:
    """Yield (word offset, word count, phrase, label) for each match, including overlapping matches."""
    position = words_consumed = 0
    for end, (length, phrase, label) in automaton.iter(padded_text):
        words_consumed += padded_text.count(" ", position, end)
        position = end
        yield words_consumed - length, length, phrase, label


def _parse_spdx_expressions(text: str, tag_ends: list[int]) -> Iterator[list[str]]:
    """Parse the expression after each SPDX tag. Uses the raw text because tokenization strips parentheses."""
    words = _WORD_PATTERN.finditer(text)
    words_consumed = 0
    for tag_end in tag_ends:
        tag = next(islice(words, tag_end - words_consumed, None))
        words_consumed = tag_end + 1
        if separator := _TAG_SEPARATOR_PATTERN.match(text, tag.end()):
            yield parse_expression(
                text,
                separator.end(),
                lambda word: word.isalpha() and word not in BARE_IDENTIFIERS,
            )
