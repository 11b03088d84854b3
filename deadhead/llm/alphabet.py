"""Vectorized text normalization and word hashing for detecting duplicate segments."""

import re
import zlib
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from deadhead.llm.words import UNSPACED_SCRIPTS, WIDE_PUNCTUATION

_BLANK, _STOP, _SYMBOL, _LETTER, _UNSPACED = range(5)
# Patterns for every character class except letters. Later entries take precedence.
_CHAR_CLASS_PATTERNS = {
    _SYMBOL: rf"[\x00-/:-@\[-`{{-\x7f{WIDE_PUNCTUATION}]",
    _UNSPACED: f"[{UNSPACED_SCRIPTS}]",
    _STOP: "[.,;:!?。、]",
    _BLANK: r"\s",
}
# Code points beyond the Basic Multilingual Plane are treated as letters and use the hash weight of its last code point.
_UNICODE_PLANE_SIZE = 1 << 16


class Alphabet:
    """Lookup tables indexed by code point. They are built once, on first use or when serialized for tasks."""

    BYTES = 4

    def spell(self, segments: Sequence[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Return normalized, concatenated ``segments`` and their word and byte offsets. The last must end in a space.

        Whitespace and any sentence punctuation before it collapse to one space, which belongs to the preceding segment.
        Everything else is preserved, so a sign, operator, bracket or decimal point still distinguishes two lines.
        """
        code_points = _to_code_points("".join(segments)).copy()
        classes = self._kinds.take(code_points, mode="clip")
        punct_idx = np.flatnonzero(classes == _STOP)
        run_ends = punct_idx[classes[punct_idx + 1] != _STOP]
        classes[
            punct_idx[
                classes[run_ends[np.searchsorted(run_ends, punct_idx)] + 1] == _BLANK
            ]
        ] = _BLANK
        is_space = classes == _BLANK
        np.putmask(code_points, is_space, ord(" "))
        drop_mask = is_space & np.append(True, is_space[:-1])
        starts = np.cumsum([0, *map(len, segments)])[:-1]
        adjusted_starts = starts + is_space[starts]
        offsets = adjusted_starts - np.searchsorted(
            np.flatnonzero(drop_mask), adjusted_starts
        )
        return (
            code_points[~drop_mask].tobytes(),
            np.searchsorted(_find_word_starts(classes), starts),
            offsets * self.BYTES,
        )

    def hash_words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and a case-insensitive 16-bit hash of each word in ``text``."""
        code_points = _to_code_points(text)
        starts = _find_word_starts(self._kinds.take(code_points, mode="clip"))
        weights = self._weights.take(code_points, mode="clip")
        return starts, np.add.reduceat(weights, starts, dtype=np.uint16).astype(
            np.int64
        )

    @cached_property
    def _kinds(self) -> np.ndarray:
        chars = "".join(map(chr, range(_UNICODE_PLANE_SIZE)))
        classes = np.full(_UNICODE_PLANE_SIZE, _LETTER, np.uint8)
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            for match in re.finditer(f"{pattern}+", chars):
                classes[match.start() : match.end()] = char_class
        return classes

    @cached_property
    def _weights(self) -> np.ndarray:
        casefolded = (
            chr(code_point).casefold().encode(errors="replace")
            for code_point in range(_UNICODE_PLANE_SIZE)
        )
        return np.array(
            [zlib.crc32(char) & 0xFFFF for char in casefolded], np.uint16
        ) * (self._kinds >= _LETTER)

    def __getstate__(self) -> dict[str, np.ndarray]:
        return {"_kinds": self._kinds, "_weights": self._weights}


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _find_word_starts(classes: np.ndarray) -> np.ndarray:
    is_letter = classes == _LETTER
    return np.flatnonzero(
        (is_letter & ~np.append(False, is_letter[:-1])) | (classes == _UNSPACED)
    )
