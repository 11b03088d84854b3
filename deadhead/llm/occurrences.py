"""Occurrence relations for set-oriented mining (SETM; Houtsma and Swami, ICDE 1995).

The relation for length k has one row ``(piece, position, id)`` per occurrence of a frequent k-word phrase. A *piece*
is a text segment delimited by punctuation or line breaks. Relations are stored as *runs*: Parquet files of complete
pieces, sorted by piece and position. Phrases never cross piece boundaries, so each run is self-joined locally and
occurrences are never shuffled.

A frequent phrase is identified by its ``id``. A candidate is identified by its prefix (``head``) and suffix
(``tail``): two frequent phrases, each one word shorter. At length 1, the candidate is a ``word``: its language and its
text, separated by a space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext

from deadhead.llm.batches import Batches, Columns, group_batches, slice_text_batches
from deadhead.llm.storage import Folder
from deadhead.llm.tallies import INFREQUENT_ID, PhraseCounts

# Piece delimiters also end the current word.
PIECE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

_POSITION_COLUMNS = ["piece", "position"]
_WORDS_SCHEMA = pa.schema(
    {"piece": pa.int64(), "position": pa.int32(), "word": pa.binary()}
)
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": ["word"],
    "dictionary_pagesize_limit": 16 << 20,
    "column_encoding": {
        "piece": "DELTA_BINARY_PACKED",
        "position": "BYTE_STREAM_SPLIT",
        "id": "BYTE_STREAM_SPLIT",
    },
    "write_statistics": False,
}
_RUNS_PER_TASK = 1 << 24


@dataclass(frozen=True)
class Occurrences:
    """A relation stored as runs in a shared folder. The initial relation contains all words, frequent or not."""

    folder: Folder

    def write_words(self, batches: Batches, run_bytes: int) -> Iterator[Columns]:
        """Write one run per ``run_bytes`` of text and yield its word count ``n`` for each ``lang``.

        Run IDs are unique to each task attempt, so only runs from the attempt that Spark commits are ever read.
        """
        for index, batch_group in enumerate(
            group_batches(slice_text_batches(batches), run_bytes)
        ):
            run_id = TaskContext.get().taskAttemptId() * _RUNS_PER_TASK + index
            tables = []
            first_piece = 0
            for batch in batch_group:
                words, n_words, first_piece = split_pieces(
                    batch["text"], batch["lang"], first_piece
                )
                tables.append(words)
                languages = batch["lang"].dictionary_encode()
                word_counts = np.bincount(languages.indices.to_numpy(), n_words).astype(
                    np.int64
                )
                yield {
                    "run": np.full(len(word_counts), run_id),
                    "lang": languages.dictionary,
                    "n": word_counts,
                }
            self._write(run_id, pa.concat_tables(tables))

    def tally(self, runs: Batches, n_buckets: int) -> Iterator[Columns]:
        """Count each ``run``'s candidates for the next phrase length and yield the counts grouped by bucket."""
        for run in (row for batch in runs for row in batch.to_pylist()):
            counts = PhraseCounts.of(
                self._candidates(run["run"]).drop_columns(_POSITION_COLUMNS), n_buckets
            ).bundles()
            yield counts | {
                name: np.full(len(counts["bucket"]), value)
                for name, value in run.items()
            }

    def extend(
        self, id_batches: Batches, n_buckets: int, longer: Self
    ) -> Iterator[Columns]:
        """Semi-join a run's candidates with the frequent ones in ``id_batches``; write them in order to ``longer``."""
        if id_batches := list(id_batches):
            run_id = id_batches[0]["run"][0].as_py()
            candidates = self._candidates(run_id)
            ids = PhraseCounts.of(
                candidates.drop_columns(_POSITION_COLUMNS), n_buckets
            ).ids(pa.Table.from_batches(id_batches))
            frequent = (
                candidates.select(_POSITION_COLUMNS)
                .append_column("id", [ids])
                .filter(ids != INFREQUENT_ID)
            )
            if len(frequent):
                longer._write(run_id, frequent)
                yield {"run": [run_id]}

    def _candidates(self, run_id: int) -> pa.Table:
        with self.folder.open(_run_file_name(run_id)) as stream:
            relation = pq.read_table(
                stream, read_dictionary=["word"], use_threads=False
            )
        return relation if "word" in relation.column_names else merge_adjacent(relation)

    def _write(self, run_id: int, relation: pa.Table) -> None:
        with self.folder.create(_run_file_name(run_id)) as stream:
            pq.write_table(
                relation,
                stream,
                row_group_size=max(len(relation), 1),
                **_PARQUET_OPTIONS,
            )


def split_pieces(
    texts: pa.Array, langs: pa.Array, first_piece: int
) -> tuple[pa.Table, np.ndarray, int]:
    """Tokenise ``texts``; return the sorted relation of lowercase words, per-text word counts and the next piece ID."""
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), "", "\n")
    text_ends = np.cumsum(pc.binary_length(terminated).to_numpy())
    data = np.frombuffer(terminated.buffers()[2], np.uint8, text_ends[-1])
    is_piece_end = _is_in_byte_set(data, PIECE_DELIMITERS)
    in_word = ~_is_in_byte_set(data, PIECE_DELIMITERS + WORD_DELIMITERS)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, (offsets, data[in_word]))]
    )

    words_per_text = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    cumulative_words = np.searchsorted(starts, np.flatnonzero(is_piece_end))
    words_per_piece = np.diff(cumulative_words, prepend=0)
    languages = langs.cast(pa.binary()).take(
        np.repeat(np.arange(len(texts)), words_per_text)
    )
    relation = {
        "piece": np.repeat(
            first_piece + np.arange(len(words_per_piece)), words_per_piece
        ),
        "position": np.arange(len(starts))
        - np.repeat(cumulative_words - words_per_piece, words_per_piece),
        "word": pc.binary_join_element_wise(languages, words, b" "),
    }
    return (
        pa.table(relation, _WORDS_SCHEMA),
        words_per_text,
        first_piece + len(words_per_piece),
    )


def merge_adjacent(relation: pa.Table) -> pa.Table:
    """Merge-join a sorted relation with itself on the same piece and the next position.

    Each position has at most one phrase of a given length, so the right cursor is always one row ahead of the left.
    """
    left = relation.slice(0, max(len(relation) - 1, 0))
    right = relation.slice(1)
    same_piece = pc.equal(left["piece"], right["piece"])
    adjacent = pc.and_(
        same_piece, pc.equal(pc.add(left["position"], 1), right["position"])
    )
    return (
        left.rename_columns({"id": "head"})
        .append_column("tail", right["id"])
        .filter(adjacent)
    )


def _is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def _run_file_name(run_id: int) -> str:
    return f"run-{run_id}.parquet"
