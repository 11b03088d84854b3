"""Count phrases across runs and report each run's frequent phrases back to it, with a compact shuffle encoding.

Each run hash-partitions its distinct phrases into *buckets* and sends each bucket one *bundle* of partial counts. The
bucket sums the counts, assigns ids to its frequent phrases, and responds to each bundle with one id per phrase, in
the same order. Integers are encoded as varints, and all of a task's bundles are encoded in one step.

Phrases are stored in Arrow tables with either a ``word`` column or ``head`` and ``tail`` id columns.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

from deadhead.llm.batches import Batches, Columns

INFREQUENT_ID = 0
BUNDLES_SCHEMA = "run long, place int, bucket int, size int, firsts binary, seconds binary, counts binary"
# Each row is either the response to a bundle or a frequent phrase with its count.
COUNTS_SCHEMA = "run long, place int, bucket int, ids binary, id long, a long, word binary, head long, tail long"


class PhraseCounts(NamedTuple):
    """A run's distinct ``phrases``, sorted by ``buckets``. ``rows`` maps each occurrence to its row in ``phrases``."""

    phrases: pa.Table
    buckets: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, occurrences: pa.Table, n_buckets: int) -> Self:
        """Deduplicate and bucket ``occurrences``. The result is deterministic, so responses can be matched later."""
        codes, phrases = _factorize_rows(occurrences)
        hashes = np.zeros(len(phrases), np.uint64)
        for column in phrases.columns:
            hashes = hash_array(
                hashes ^ hash_array(column.to_numpy(), categorize=False)
            )
        buckets = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        inverse_order = np.empty(len(phrases), np.int64)
        inverse_order[order] = np.arange(len(order))
        return cls(phrases.take(order), buckets[order], inverse_order[codes])

    def bundles(self) -> Columns:
        """Encode one bundle of phrases and partial counts per non-empty bucket."""
        buckets, sizes = np.unique_counts(self.buckets)
        if "word" in self.phrases.column_names:
            words = self.phrases["word"].combine_chunks()
            lengths = pc.binary_length(words).to_numpy()
            firsts = encode_varints(lengths, sizes)
            seconds = _split_bytes(_concat_bytes(words), lengths, sizes)
        else:
            firsts, seconds = (
                encode_varints(ids.to_numpy(), sizes) for ids in self.phrases.columns
            )
        counts = encode_varints(np.bincount(self.rows), sizes)
        return {
            "bucket": buckets,
            "size": sizes,
            "firsts": firsts,
            "seconds": seconds,
            "counts": counts,
        }

    def ids(self, responses: pa.Table) -> np.ndarray:
        """Return each occurrence's phrase id, or `INFREQUENT_ID`, given the ``responses`` to all bundles."""
        return decode_varints(responses.sort_by("bucket")["ids"])[self.rows]


def count_bucket(
    batches: Batches, of_words: bool, n_buckets: int, min_count: int
) -> Iterator[Columns]:
    """Aggregate all of one bucket's bundles into `COUNTS_SCHEMA` rows. More frequent phrases get smaller ids."""
    if not (batches := list(batches)):
        return
    bundles = pa.Table.from_batches(batches)
    firsts = decode_varints(bundles["firsts"])
    sizes = bundles["size"].to_numpy()
    if of_words:
        decoded = {
            "word": _split_bytes(
                _concat_bytes(bundles["seconds"].combine_chunks()),
                firsts,
                np.ones_like(firsts),
            )
        }
    else:
        decoded = {"head": firsts, "tail": decode_varints(bundles["seconds"])}
    codes, phrases = _factorize_rows(pa.table(decoded))
    totals = np.zeros(len(phrases), np.int64)
    ids = np.full(len(phrases), INFREQUENT_ID)
    np.add.at(totals, codes, decode_varints(bundles["counts"]))
    frequent = np.flatnonzero(totals >= min_count)
    frequent = frequent[np.argsort(-totals[frequent])]
    ids[frequent] = (
        np.arange(len(frequent)) * n_buckets + bundles["bucket"][0].as_py() + 1
    )

    responses = bundles.select(["run", "place", "bucket"]).append_column(
        "ids", encode_varints(ids[codes], sizes)
    )
    frequent_rows = (
        phrases.take(frequent)
        .append_column("id", [ids[frequent]])
        .append_column("a", [totals[frequent]])
    )
    for table in (responses, frequent_rows):
        null_columns = {
            column.split()[0]: pa.nulls(len(table))
            for column in COUNTS_SCHEMA.split(",")
        }
        yield null_columns | {
            name: table[name].combine_chunks() for name in table.column_names
        }


def encode_varints(values: np.ndarray, group_sizes: np.ndarray) -> pa.Array:
    """Encode non-negative ``values`` as varints (7 data bits and a high continuation bit), one byte string per group."""
    values, widths = values.astype(np.int64), np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    data = np.empty(widths.sum(), np.uint8)
    offsets = np.cumsum(widths) - widths
    while len(values):
        has_more = values > 127
        data[offsets] = values & 127 | has_more << 7
        values = values[has_more] >> 7
        offsets = offsets[has_more] + 1
    return _split_bytes(data, widths, group_sizes)


def decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode byte strings produced by `encode_varints` into one flat array."""
    data = _concat_bytes(encoded.combine_chunks())
    starts = np.append(0, np.flatnonzero(data < 128) + 1)[:-1]
    values = np.zeros(len(starts), np.int64)
    pending = np.arange(len(starts))
    for byte_index in count():
        if not len(pending):
            return values
        current_bytes = data[starts[pending] + byte_index]
        values[pending] |= (current_bytes & 127).astype(np.int64) << 7 * byte_index
        pending = pending[current_bytes > 127]


def _factorize_rows(phrases: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return an integer code for each row, and the table of distinct rows that the codes index."""
    key = np.zeros(len(phrases), np.int64)
    for column in phrases.columns:
        encoded = column.combine_chunks().dictionary_encode()
        key = key * len(encoded.dictionary) + encoded.indices.to_numpy()
    encoded = pa.array(key).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    value_schema = pa.schema(
        {
            field.name: getattr(field.type, "value_type", field.type)
            for field in phrases.schema
        }
    )
    return codes, phrases.take(unique_indices).cast(value_schema)


def _concat_bytes(strings: pa.BinaryArray) -> np.ndarray:
    """Return the concatenated bytes of ``strings``."""
    if not strings.total_values_length:
        return np.empty(0, np.uint8)
    _, offsets, data = strings.buffers()
    return np.frombuffer(
        data,
        np.uint8,
        strings.total_values_length,
        np.frombuffer(offsets, "<i4")[strings.offset],
    )


def _split_bytes(
    data: np.ndarray, widths: np.ndarray, group_sizes: np.ndarray
) -> pa.Array:
    """Split ``data`` into byte strings of ``group_sizes`` items each, given the items' byte ``widths``."""
    offsets = np.append(0, np.cumsum(widths))[
        np.append(0, np.cumsum(group_sizes))
    ].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(group_sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
