"""Tokenize text into exact words (split on ASCII whitespace) or normalized words (case-folded, no punctuation).

In scripts written without spaces, each character counts as one normalized word.
"""

import re
import unicodedata
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Table for ``bytes.translate``: lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
ASCII_FOLDING = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Unicode ranges for Latin-1, general and CJK punctuation.
WIDE_PUNCTUATION = r"\x80-\xbf\u2000-\u206f\u3000-\u303f"
# Unicode ranges for Thai, Lao, Tibetan, Myanmar, Khmer, kana and CJK ideographs.
UNSPACED_SCRIPTS = r"\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
# Searching is twice as fast when the pattern starts with a bare character class instead of a repetition.
_SEPARATING_CHARS_PATTERN = re.compile(
    f"[{WIDE_PUNCTUATION}{UNSPACED_SCRIPTS}]" * 2 + "*"
)
_PUNCTUATION_PATTERN = re.compile(f"[{WIDE_PUNCTUATION}]")
# 2^64 divided by the golden ratio, as a signed 64-bit integer.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15 - 2**64


class Words(NamedTuple):
    """Flattened, dictionary-encoded words for a batch of texts."""

    vocabulary: pa.Array
    codes: np.ndarray  # Vocabulary index of each word.
    rows: np.ndarray  # Index of each word's source text.
    counts: np.ndarray  # Word count of each text.

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.rows, values, len(self.counts))


def split_words(texts: pa.Array) -> Words:
    """Split ``texts`` into words matching `WORD_PATTERN`. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_nonempty).dictionary_encode()
    row_indices = tokens.value_parent_indices().filter(is_nonempty).to_numpy()
    codes = words.indices.to_numpy().astype(np.int64)
    return Words(
        words.dictionary,
        codes,
        row_indices,
        np.bincount(row_indices, minlength=len(texts)),
    )


def split_normalized_words(text: str) -> list[bytes]:
    """Apply NFKC normalization and case folding, then split into UTF-8 words on whitespace and punctuation."""
    return _plain(text).split()


def hash_normalized_words(texts: Sequence[str]) -> list[np.ndarray]:
    """Return 32-bit hashes of each text's words (see `split_normalized_words`), avoiding per-word objects."""
    normalized_texts = [_plain(text) for text in texts]
    buffer = b" ".join([b"", *normalized_texts, b" " * 8])
    is_word_byte = np.frombuffer(buffer, np.uint8) != ord(" ")
    starts, ends = (
        (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = ends - starts
    int64_view = np.ndarray(len(buffer) - 7, "<i8", buffer, strides=(1,))
    # The length plus the first and last 8 bytes uniquely identify a word of up to 16 bytes. Longer words use a CRC32.
    head = int64_view[starts] << 8 * np.maximum(8 - lengths, 0)
    tail = int64_view[np.maximum(ends - 8, 0)] * (lengths > 8)
    long_indices = np.flatnonzero(lengths > 16)
    tail[long_indices] = [
        zlib.crc32(buffer[start:end])
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    ]
    hashes = lengths
    for part in (head, tail, 0):
        hashes = (hashes ^ (hashes >> 32) ^ part) * HASH_MULTIPLIER
    text_ends = np.cumsum([len(text) + 1 for text in normalized_texts])
    return np.split((hashes >> 32) & 0xFFFFFFFF, np.searchsorted(starts, text_ends))[
        :-1
    ]


def _plain(text: str) -> bytes:
    if not text.isascii():
        text = _SEPARATING_CHARS_PATTERN.sub(
            _separate_characters, unicodedata.normalize("NFKC", text).casefold()
        )
    return text.encode().translate(ASCII_FOLDING)


def _separate_characters(run: re.Match) -> str:
    return " ".join(["", *_PUNCTUATION_PATTERN.sub("", run[0]), ""])
