"""Split text into the units hashed for duplicate detection: paragraphs, lines, or sentences within lines."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128_digest

from deadhead.llm.alphabet import Alphabet

_LINE_END = re.compile(r"\n\s*")
_LONG_LINE = 48

Spans = list[tuple[int, int]]


class TextSegments(NamedTuple):
    """One text's segments to hash, in order. Each array has a row of start offsets and a row of exclusive ends."""

    code_points: np.ndarray
    words: np.ndarray
    spelled_bytes: np.ndarray
    spelled: bytes  # Normalized bytes from `Alphabet.spell`, shared by all texts in the batch.
    first_line: int  # Segments from this index onward are whole lines, hashed in addition to the others.

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each normalized segment. Lines use a separate seed, so they match only lines."""
        segments = [
            self.spelled[start:end] for start, end in zip(*self.spelled_bytes.tolist())
        ]
        line_digests = (
            xxh3_128_digest(line, seed=1) for line in segments[self.first_line :]
        )
        return [*map(xxh3_128_digest, segments[: self.first_line]), *line_digests]

    def cuts(self, indices: np.ndarray, min_words: int) -> tuple[Spans, Spans, int]:
        """Return the passage spans and line spans covered by the sorted segment ``indices``, and their word count.

        Passages with fewer than ``min_words`` words are excluded.
        """
        is_line = indices >= self.first_line
        passages = self._runs(indices[~is_line], min_words)
        lines = [(line, line) for line in indices[is_line]]
        covered = np.zeros(self.words.max(), bool)
        for first, last in passages + lines:
            covered[self.words[0, first] : self.words[1, last]] = True
        return self._spans(passages), self._spans(lines), int(covered.sum())

    def _runs(self, indices: np.ndarray, min_words: int) -> list[tuple[int, int]]:
        """Return the first and last index of each run of contiguous segments with at least ``min_words`` words."""
        if not len(indices):
            return []
        starts, ends = self.code_points
        has_gap = starts[indices[1:]] > ends[indices[:-1]]
        first_indices = indices[np.append(True, has_gap)]
        last_indices = indices[np.append(has_gap, True)]
        is_long = (
            self.words[1, last_indices] - self.words[0, first_indices] >= min_words
        )
        return list(zip(first_indices[is_long], last_indices[is_long]))

    def _spans(self, runs: Sequence[tuple[int, int]]) -> Spans:
        return [
            (self.code_points.item(0, first), self.code_points.item(1, last))
            for first, last in runs
        ]


@dataclass(frozen=True)
class TextUnit:
    """A segmentation rule. Each unit includes its ``end`` delimiter, so the units concatenate to the original text.

    If ``max_words`` is set, long units are split again before the minimum-hash word in each sliding window of that
    many words (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). These boundaries depend only on nearby words,
    so a passage splits into the same units wherever it appears, except for fewer than ``2 * max_words`` words in total
    at its two ends. In a large corpus most units this short recur by chance, so each is hashed together with the
    units that follow it.
    """

    end: re.Pattern
    max_words: int | None = None
    alphabet: Alphabet = field(default_factory=Alphabet, repr=False)

    def stretches(
        self, texts: Sequence[str], min_words: int, min_line_words: int | None = None
    ) -> Iterator[TextSegments]:
        """Yield the segments to hash for each text.

        By default each unit is a segment. If ``max_words`` is set, the segment starting at each unit is the shortest
        run of units with at least ``min_words`` words.

        If ``min_line_words`` is set, lines with at least that many words are appended, as are lines with fewer words
        that reach `_LONG_LINE` characters. In that case, units must not span multiple lines.
        """
        bounds_by_text = self.borders(texts)
        # Append a space to each text to represent its final boundary and separate it from the next text.
        units = [
            _normalize_text(unit)
            for text, bounds in zip(texts, bounds_by_text)
            for unit in (*_split_at_boundaries(text, bounds), " ")
        ]
        normalized, *unit_offsets = self.alphabet.spell(units)
        unit_offsets = np.split(
            np.array(unit_offsets),
            np.cumsum(list(map(len, bounds_by_text)), dtype=np.int64),
            axis=1,
        )
        for text, boundaries, (word_offsets, byte_offsets) in zip(
            texts, bounds_by_text, unit_offsets
        ):
            if self.max_words:
                starts = np.flatnonzero(
                    (np.diff(word_offsets) > 0)
                    & (word_offsets[:-1] + min_words <= word_offsets[-1])
                )
                # Units that are empty after normalization belong to the preceding segment.
                end_bytes = byte_offsets[
                    np.searchsorted(
                        word_offsets, word_offsets[starts] + max(min_words, 1)
                    )
                ]
                ends = np.searchsorted(byte_offsets, end_bytes, side="right") - 1
            else:
                starts = np.arange(len(boundaries) - 1)
                ends = starts + 1
            first_line = len(starts)
            if min_line_words is not None:
                lines = np.searchsorted(
                    boundaries,
                    [
                        0,
                        *(match.end() for match in _LINE_END.finditer(text)),
                        len(text),
                    ],
                )
                n_words = np.diff(word_offsets[lines])
                n_bytes = np.diff(byte_offsets[lines])
                is_long = (n_words > 0) & (
                    (n_words >= min_line_words)
                    | (n_bytes > _LONG_LINE * Alphabet.BYTES)
                )
                starts = np.append(starts, lines[:-1][is_long])
                ends = np.append(ends, lines[1:][is_long])
            offsets = np.array(
                [boundaries, word_offsets - word_offsets[0], byte_offsets]
            )
            yield TextSegments(
                *offsets[:, np.stack([starts, ends])], normalized, first_line
            )

    def borders(self, texts: Sequence[str]) -> list[list[int]]:
        """Return each text's unit boundaries in code points: the start of each unit, followed by the text length."""
        boundaries = [
            [0, *(match.end() for match in self.end.finditer(text)), len(text)]
            for text in texts
        ]
        if not self.max_words or not texts:
            return [sorted(set(bounds)) for bounds in boundaries]
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
        all_bounds = np.concatenate(boundaries) + np.repeat(
            offsets, list(map(len, boundaries))
        )
        minimizers = _find_minimizer_boundaries(
            *self.alphabet.hash_words(" ".join(texts)), all_bounds, self.max_words
        )
        all_bounds = np.sort(np.append(all_bounds, minimizers))
        all_bounds = all_bounds[np.diff(all_bounds, prepend=-1) > 0]
        bounds_by_text = np.split(all_bounds, np.searchsorted(all_bounds, offsets[1:]))
        return [
            (bounds - offset).tolist()
            for bounds, offset in zip(bounds_by_text, offsets)
        ]


UNITS = {
    "paragraph": TextUnit(re.compile(r"\n[^\S\n]*\n\s*")),
    "line": TextUnit(_LINE_END),
    "sentence": TextUnit(re.compile(r"[.!?]\s+|[\n。！？]\s*"), max_words=16),
}


def _split_at_boundaries(text: str, boundaries: Sequence[int]) -> list[str]:
    return [text[start:end] for start, end in pairwise(boundaries)]


def _normalize_text(unit: str) -> str:
    return unicodedata.normalize("NFKC", unit).casefold()


def _find_minimizer_boundaries(
    starts: np.ndarray, hashes: np.ndarray, boundaries: np.ndarray, width: int
) -> np.ndarray:
    """Return the start offset of the minimum-hash word in each window of ``width`` words within a single unit."""
    if len(starts) < width:
        return starts[:0]
    # Pack the hash into the high bits and the index into the low bits, so the minimum identifies its word and ties
    # go to the leftmost one.
    minima = hashes << 32 | np.arange(len(starts))
    window_size = 1
    while step := min(window_size, width - window_size):
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    unit_ids = np.searchsorted(boundaries, starts, side="right")
    return starts[minima[unit_ids[: len(minima)] == unit_ids[width - 1 :]] & 0xFFFFFFFF]
