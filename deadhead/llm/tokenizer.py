"""Tokenize text with a pretrained vocabulary in tiktoken, Hugging Face tokenizers or SentencePiece format."""

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern that splits text into pieces before byte-level BPE merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_END_OF_TEXT = "<|endoftext|>"
_CHUNK_CHARS = 1 << 14
# The split pattern always ends a piece before whitespace, and between a letter or digit and punctuation.
_PIECE_END = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[!-/:-@\[-`{-~，。])")


class Encoder(NamedTuple):
    """A loaded tokenizer. Special token strings in the input are encoded as ordinary text."""

    encode: Callable[[str], Sequence[int]]
    end_id: int
    n_ids: int


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file, serialized with tasks so that executors need no local copy."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> Self:
        """Read the vocabulary at ``path``, defaulting to `DEFAULT_VOCABULARY` under ``TOKENIZER_DIR``."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        return cls(path.name, path.read_bytes())

    def load(self) -> Encoder:
        """Build the encoder. Only the library for this file format needs to be installed."""
        loaders = {
            ".tiktoken": _load_tiktoken,
            ".json": _load_hf_tokenizer,
            ".model": _load_sentencepiece,
        }
        if Path(self.name).suffix not in loaders:
            raise ValueError(f"{self.name} ends in none of {', '.join(loaders)}")
        return loaders[Path(self.name).suffix](self.content)


def _load_tiktoken(content: bytes) -> Encoder:
    import regex
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    # With no special tokens, tiktoken searches for an empty one at every character, which doubles encoding time.
    special_tokens = {_END_OF_TEXT: max(ranks.values()) + 1}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    def encode_short(text: str) -> np.ndarray:
        return encoding.encode_to_numpy(text, disallowed_special=())

    def encode_chunk(chunk: str) -> Iterator[np.ndarray]:
        if len(chunk) <= 2 * _CHUNK_CHARS:
            yield encode_short(chunk)
            return
        # Only oversized chunks can contain a piece long enough to cause quadratic time or a stack overflow in tiktoken.
        for piece in regex.findall(_SPLIT_PATTERN, chunk):
            yield (
                encode_short(piece)
                if len(piece) <= _CHUNK_CHARS
                else _merge_pairs(piece.encode(), ranks)
            )

    def encode(text: str) -> np.ndarray:
        return np.concatenate(
            [ids for chunk in _split_chunks(text) for ids in encode_chunk(chunk)]
        )

    return Encoder(encode, encoding.eot_token, encoding.n_vocab)


def _load_hf_tokenizer(content: bytes) -> Encoder:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    if (end_id := tokenizer.token_to_id(_END_OF_TEXT)) is None:
        raise ValueError(f"The vocabulary has no {_END_OF_TEXT}")
    vocab_size = tokenizer.get_vocab_size()
    return Encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        end_id,
        vocab_size,
    )


def _load_sentencepiece(content: bytes) -> Encoder:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return Encoder(processor.encode, processor.eos_id(), processor.vocab_size())


def _split_chunks(text: str) -> Iterator[str]:
    """Split ``text`` into chunks that end at the first piece boundary after `_CHUNK_CHARS`, so no token is split."""
    start = 0
    while boundary := _PIECE_END.search(text, start + _CHUNK_CHARS):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def _merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> np.ndarray:
    """Apply byte-pair encoding using a heap. The lowest-ranked adjacent pair merges first, leftmost on ties."""
    size, heap = len(piece), []
    # Doubly linked list of token start offsets. A token merged into its predecessor has a next offset of None.
    prev_start = list(range(-1, size))
    next_start = [*range(1, size + 1), None]

    def get_pair_rank(start: int) -> int | None:
        return (
            ranks.get(piece[start : next_start[next_start[start]]])
            if next_start[start] not in (None, size)
            else None
        )

    def push_candidate(start: int) -> None:
        if (rank := get_pair_rank(start)) is not None:
            heapq.heappush(heap, rank * size + start)

    for start in range(size):
        push_candidate(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if get_pair_rank(start) == rank:
            right_start = next_start[start]
            next_start[start], next_start[right_start] = next_start[right_start], None
            prev_start[next_start[start]] = start
            push_candidate(prev_start[start])
            push_candidate(start)
    return np.array(
        [ranks[piece[start:end]] for start, end in enumerate(next_start) if end],
        np.uint32,
    )
