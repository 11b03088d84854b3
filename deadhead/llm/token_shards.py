"""Write and read shards of fixed-length token sequences, stored in training order for sequential reads."""

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_arrow_partitions,
    positions_within_runs,
)
from deadhead.llm.documents import DOCUMENT_KEY_TYPE, document_key, text_or_empty
from deadhead.llm.feistel import FeistelPermutation
from deadhead.llm.shuffles import shuffle_partitions, with_offsets
from deadhead.llm.storage import (
    Folder,
    prepare_output_folder,
    commit_manifest,
    resolve_folder,
    read_manifest,
    scratch_files,
)
from deadhead.llm.tokenizer import Vocabulary
from deadhead.operators.numbering import number_rows
from deadhead.workspace import scratch_tables

# Use a high compression level because spool files and bundles coexist with the shards until the commit.
_ZSTD_LEVEL = 9
_SPOOLED_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, spool string, start long, n_tokens long"
)
_BUNDLES_SCHEMA = "shard int, doc_ids array<long>, places array<long>, lengths array<long>, tokens binary"
_MANIFEST_SCHEMA = """
    slot long, sequence_id long, file string, byte_offset long, stride int, token_bytes int, n_tokens int, crc32 long,
    doc_ids array<long>
"""


@dataclass(frozen=True)
class _ShardLayout:
    sequence_length: int
    shard_sequences: int
    dtype: np.dtype
    end_id: int
    order: FeistelPermutation


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    key: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), write them to ``folder`` in training order, and return the manifest.

    Documents are concatenated in a pseudorandom order seeded by ``key``, each followed by the EOS token, and split
    into sequences of ``sequence_length``; the last is padded with EOS tokens. A `FeistelPermutation` keyed by ``key``
    assigns each sequence a slot. Each range of ``shard_sequences`` slots is one file of little-endian token ids,
    16-bit if the vocabulary fits and 32-bit otherwise. The output bytes do not depend on partitioning. Writing to a
    folder with committed output raises an error.

    The manifest has one row per sequence: its ``slot``, its ``sequence_id`` before the permutation, its file location,
    its ``n_tokens`` excluding padding, its ``crc32``, and the ``doc_ids`` it contains, in order.

    Texts are tokenized once, map-side, into spool files. Only the document sizes are sorted, and the resulting offsets
    are grouped by spool file, so the tokens are shuffled only once. A task holds either one spool file (one Arrow
    batch of input) or one shard in memory.

    Null text is treated as empty and produces only the EOS token. A long text spans as many sequences as needed. Ids
    may be null, duplicate rows are all written and placed independently, empty input produces no shards, and other
    columns are ignored.
    """
    if min(sequence_length, shard_sequences) < 1:
        raise ValueError("Sequences and shards must not be empty")
    spark = docs.sparkSession
    encoder = vocabulary.load()
    dtype = np.dtype("<u2" if encoder.n_ids <= 1 << 16 else "<u4")
    output = prepare_output_folder(spark, folder)
    with scratch_files(spark) as spools, scratch_tables() as materialize_temp:
        texts = docs.select(document_key().alias("document"), text_or_empty())
        spooled = materialize_temp(
            map_arrow_partitions(
                texts,
                partial(
                    _tokenize_to_spools,
                    spools=spools,
                    vocabulary=vocabulary,
                    dtype=dtype,
                ),
                _SPOOLED_SCHEMA,
            )
        )
        # Assign row numbers first so that duplicate rows each get their own position.
        numbered = number_rows(spooled, ["document", "n_tokens", "spool", "start"])
        doc_offsets, n_tokens = with_offsets(
            numbered, [F.xxhash64(F.lit(key), "row_no"), "row_no"], "n_tokens"
        )
        permutation = FeistelPermutation(-(-n_tokens // sequence_length), key)
        layout = _ShardLayout(
            sequence_length, shard_sequences, dtype, encoder.end_id, permutation
        )

        documents_agg = F.collect_list(
            F.struct("document.doc_id", "start", "n_tokens", "offset")
        ).alias("documents")
        by_spool = (
            doc_offsets.repartition(shuffle_partitions(spark), "spool")
            .groupBy("spool")
            .agg(documents_agg)
        )
        bundles = map_arrow_partitions(
            by_spool,
            partial(_partition_spools, spools=spools, layout=layout),
            _BUNDLES_SCHEMA,
        )
        shards = bundles.repartitionById(
            max(-(-permutation.size // shard_sequences), 1), "shard"
        )
        entries = map_arrow_partitions(
            shards,
            partial(_write_shard, output=output, layout=layout),
            _MANIFEST_SCHEMA,
        )
        return commit_manifest(entries, folder)


def read_token_shards(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read the ``slot``, ``sequence_id`` and unpadded ``token_ids`` of each sequence from ``first_slot`` onward.

    Each shard is read sequentially after a single seek. A checksum mismatch raises an error.
    """
    manifest = (
        read_manifest(spark, folder).filter(F.col("slot") >= first_slot).drop("doc_ids")
    )
    by_file = manifest.repartition(shuffle_partitions(spark), "file").groupBy("file")
    shards = by_file.agg(
        F.sort_array(F.collect_list(F.struct(*manifest.drop("file").columns))).alias(
            "entries"
        )
    )
    read_partition = partial(_read_shards, source=resolve_folder(spark, folder))
    return map_arrow_partitions(
        shards, read_partition, "slot long, sequence_id long, token_ids array<int>"
    )


def _tokenize_to_spools(
    batches: Batches, spools: Folder, vocabulary: Vocabulary, dtype: np.dtype
) -> Iterator[Columns]:
    encoder = None
    compressor = zstandard.ZstdCompressor(_ZSTD_LEVEL)
    for batch in batches:
        encoder = encoder or vocabulary.load()
        name = uuid.uuid4().hex
        token_counts = []
        with spools.create(name) as file, compressor.stream_writer(
            file, closefd=False
        ) as writer:
            for text in batch["text"]:
                ids = np.append(encoder.encode(text.as_py()), encoder.end_id).astype(
                    dtype
                )
                writer.write(ids.tobytes())
                token_counts.append(len(ids))
        starts = np.cumsum(token_counts) - token_counts
        yield {
            "document": batch["document"],
            "spool": [name] * len(batch),
            "start": starts,
            "n_tokens": token_counts,
        }


def _partition_spools(
    batches: Batches, spools: Folder, layout: _ShardLayout
) -> Iterator[Columns]:
    for batch in batches:
        for name, documents in zip(batch["spool"].to_pylist(), batch["documents"]):
            n_bytes = (
                documents.values.field("n_tokens").sum().as_py() * layout.dtype.itemsize
            )
            with spools.open(name) as file, zstandard.ZstdDecompressor().stream_reader(
                file
            ) as reader:
                yield _build_shard_bundles(
                    np.frombuffer(reader.read(n_bytes), layout.dtype),
                    documents.values,
                    layout,
                )


def _build_shard_bundles(
    tokens: np.ndarray, documents: pa.StructArray, layout: _ShardLayout
) -> Columns:
    """Split one spool file's documents at sequence boundaries and return a batch with one bundle per target shard."""
    seq_len = layout.sequence_length
    start, n_tokens, offset = (
        documents.field(name).to_numpy() for name in ("start", "n_tokens", "offset")
    )
    n_chunks = (offset + n_tokens - 1) // seq_len - offset // seq_len + 1
    doc_indices = np.repeat(np.arange(len(documents)), n_chunks)
    sequence_ids = offset[doc_indices] // seq_len + positions_within_runs(n_chunks)
    chunk_starts = np.maximum(offset[doc_indices], sequence_ids * seq_len)
    lengths = (
        np.minimum((offset + n_tokens)[doc_indices], (sequence_ids + 1) * seq_len)
        - chunk_starts
    )
    spool_offsets = (start - offset)[doc_indices] + chunk_starts
    shards, rows = np.divmod(layout.order.forward(sequence_ids), layout.shard_sequences)
    shard_offsets = rows * seq_len + chunk_starts % seq_len
    order = np.argsort(shards)
    chunks = [
        tokens[pos : pos + n]
        for pos, n in zip(spool_offsets[order].tolist(), lengths[order].tolist())
    ]
    target_shards, first_indices = np.unique(shards[order], return_index=True)
    boundaries = [*first_indices.tolist(), len(chunks)]
    compressor = zstandard.ZstdCompressor(_ZSTD_LEVEL)
    per_chunk = {
        "doc_ids": documents.field("doc_id").take(doc_indices),
        "places": shard_offsets,
        "lengths": lengths,
    }
    return {
        "shard": target_shards,
        **{
            name: pa.ListArray.from_arrays(boundaries, values.take(order))
            for name, values in per_chunk.items()
        },
        "tokens": [
            compressor.compress(b"".join(chunks[low:high]))
            for low, high in pairwise(boundaries)
        ],
    }


def _write_shard(
    batches: Batches, output: Folder, layout: _ShardLayout
) -> Iterator[Columns]:
    shard = TaskContext.get().partitionId()
    seq_len = layout.sequence_length
    slots = np.arange(
        shard * layout.shard_sequences,
        min((shard + 1) * layout.shard_sequences, layout.order.size),
    )
    if not len(slots):
        return
    sequences = np.full((len(slots), seq_len), layout.end_id, layout.dtype)
    chunks_by_row = [[] for _ in slots]
    for bundle in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        tokens = np.frombuffer(zstandard.decompress(bundle["tokens"]), layout.dtype)
        token_chunks = np.split(tokens, np.cumsum(bundle["lengths"])[:-1])
        for doc_id, shard_offset, ids in zip(
            bundle["doc_ids"], bundle["places"], token_chunks
        ):
            row, column = divmod(shard_offset, seq_len)
            sequences[row, column : column + len(ids)] = ids
            chunks_by_row[row].append((column, len(ids), doc_id))
    name = f"shard-{shard:08}.bin"
    stride = seq_len * layout.dtype.itemsize
    with output.create(name) as file:
        file.write(sequences.view(np.uint8).reshape(-1))
    yield {
        "slot": slots,
        "sequence_id": layout.order.backward(slots),
        "file": [name] * len(slots),
        "byte_offset": np.arange(len(slots)) * stride,
        "stride": [stride] * len(slots),
        "token_bytes": [layout.dtype.itemsize] * len(slots),
        "n_tokens": [sum(size for _, size, _ in chunks) for chunks in chunks_by_row],
        "crc32": [zlib.crc32(sequence) for sequence in sequences],
        "doc_ids": [
            [doc_id for *_, doc_id in sorted(chunks)] for chunks in chunks_by_row
        ],
    }


def _read_shards(batches: Batches, source: Folder) -> Iterator[Columns]:
    for shard in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        first = shard["entries"][0]
        batch_size = max(SLICE_BYTES // first["stride"], 1)
        with source.open(shard["file"]) as file:
            file.seek(first["byte_offset"])
            for start in range(0, len(shard["entries"]), batch_size):
                entries = shard["entries"][start : start + batch_size]
                tokens = np.frombuffer(
                    file.read(len(entries) * first["stride"]),
                    f"<u{first['token_bytes']}",
                )
                sequences = tokens.reshape(len(entries), -1)
                if [zlib.crc32(sequence) for sequence in sequences] != [
                    entry["crc32"] for entry in entries
                ]:
                    raise ValueError(f"{shard['file']} is damaged")
                yield {
                    "slot": [entry["slot"] for entry in entries],
                    "sequence_id": [entry["sequence_id"] for entry in entries],
                    "token_ids": [
                        ids[: entry["n_tokens"]].astype(np.int32)
                        for ids, entry in zip(sequences, entries)
                    ],
                }
