import base64
import os
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from deadhead.llm import tokenizer
from deadhead.llm.feistel import FeistelPermutation
from deadhead.llm.token_shards import (
    _build_shard_bundles,
    _ShardLayout,
    read_token_shards,
    write_token_shards,
)
from deadhead.llm.tokenizer import Vocabulary
from tests.builders import values
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

# Synthetic byte-level vocabulary: each token ID is the byte value, and 256 is the end-of-text token.
BYTES = Vocabulary(
    "bytes.tiktoken",
    b"".join(b"%s %d\n" % (base64.b64encode(bytes([n])), n) for n in range(256)),
)
ROWS = [(n, generate_text(n, n * 3)) for n in range(60)] + make_edge_case_rows()
SMALL_SHARD_OPTIONS = {"sequence_length": 500, "shard_sequences": 150}


def shards(folder):
    return [path.read_bytes() for path in sorted(folder.glob("shard-*"))]


def test_shards_contain_each_document_once_and_order_depends_only_on_key(
    spark, configure, tmp_path
):
    docs = add_conflicting_columns(table(spark, ROWS), "slot", "offset", "spool")
    output_dir = tmp_path / "first"
    manifest = (
        write_token_shards(docs, str(output_dir), BYTES, **SMALL_SHARD_OPTIONS)
        .orderBy("sequence_id")
        .collect()
    )
    slots = [row.slot for row in manifest]
    assert (
        slots
        == FeistelPermutation(len(slots), key=0).forward(range(len(slots))).tolist()
        != sorted(slots)
    )
    assert {len(shard) for shard in shards(output_dir)[:-1]} == {150 * 500 * 2}

    sequences = np.frombuffer(b"".join(shards(output_dir)), "<u2").reshape(-1, 500)
    token_stream = np.concatenate(
        [sequences[row.slot, : row.n_tokens] for row in manifest]
    )
    texts = [
        bytes(token_ids[:-1].tolist()).decode()
        for token_ids in np.split(
            token_stream, np.flatnonzero(token_stream == 256)[:-1] + 1
        )
    ]
    assert Counter(texts) == Counter(text or "" for _, text, *_ in ROWS)
    doc_id_by_text = {text: doc_id for doc_id, text, *_ in ROWS if text}
    manifest_doc_ids = (
        doc_id
        for row in manifest
        for doc_id in row.doc_ids
        if doc_id in doc_id_by_text.values()
    )
    assert [key for key, _ in groupby(manifest_doc_ids)] == [
        key for key, _ in groupby(doc_id_by_text[text] for text in texts if text)
    ]

    configure(
        {
            "spark.sql.shuffle.partitions": 4,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    write_token_shards(
        table(spark, ROWS[::-1], partitions=1),
        str(tmp_path / "again"),
        BYTES,
        **SMALL_SHARD_OPTIONS,
    )
    write_token_shards(
        docs, str(tmp_path / "other"), BYTES, key=1, **SMALL_SHARD_OPTIONS
    )
    assert (
        shards(tmp_path / "again") == shards(output_dir) != shards(tmp_path / "other")
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(output_dir), BYTES)


def test_read_resumes_from_slot_skipping_earlier_shards_and_detects_corruption(
    spark, tmp_path
):
    manifest_df = write_token_shards(
        table(spark, ROWS), str(tmp_path), BYTES, **SMALL_SHARD_OPTIONS
    )
    sequences = np.frombuffer(b"".join(shards(tmp_path)), "<u2").reshape(-1, 500)
    (tmp_path / "shard-00000000.bin").write_bytes(bytes(150 * 500 * 2))
    expected = [
        (slot, sequences[slot, :n_tokens].tolist())
        for slot, n_tokens in values(manifest_df, "slot", "n_tokens")[170:]
    ]
    assert (
        values(
            read_token_shards(spark, str(tmp_path), first_slot=170), "slot", "token_ids"
        )
        == expected
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_spool_spanning_thousands_of_shards_is_bundled_losslessly_in_one_batch():
    tokens = np.arange(40_000, dtype="<u2")
    permutation = FeistelPermutation(10**9, key=0)
    documents = pa.array(
        [{"doc_id": None, "start": 0, "n_tokens": len(tokens), "offset": 0}]
    )
    batch = pa.RecordBatch.from_pydict(
        _build_shard_bundles(
            tokens, documents, _ShardLayout(16, 100, tokens.dtype, 0, permutation)
        )
    )
    assert len(batch) == len(batch["shard"].unique()) > 2000
    reconstructed = np.zeros_like(tokens).reshape(-1, 16)
    for bundle in batch.to_pylist():
        slots = bundle["shard"] * 100 + np.array(bundle["places"]) // 16
        reconstructed[permutation.backward(slots)] = np.frombuffer(
            zstandard.decompress(bundle["tokens"]), "<u2"
        ).reshape(-1, 16)
    assert reconstructed.ravel().tolist() == tokens.tolist()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=3)
    slots = permutation.forward(range(size))
    assert sorted(slots) == permutation.backward(slots).tolist() == list(range(size))


def test_permutation_spreads_consecutive_indices_uniformly_over_large_range():
    permutation = FeistelPermutation(10**13, key=0)
    slots = permutation.forward(range(10_000))
    assert permutation.backward(slots).tolist() == list(range(10_000))
    assert np.bincount(slots // 10**12).tolist() == pytest.approx([1000] * 10, rel=0.15)
    assert abs(np.corrcoef(slots[:-1], slots[1:])[0, 1]) < 0.05


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_literal_end_token_is_encoded_as_plain_text(name):
    encoder = Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], name)).load()
    token_ids = encoder.encode("before <|endoftext|> </s> after 😀")
    assert (
        encoder.end_id not in token_ids
        and max(*token_ids, encoder.end_id) < encoder.n_ids
    )


def test_chunked_encoding_matches_unchunked_encoding(monkeypatch):
    encoder = Vocabulary.from_file().load()
    text = generate_text(1, 2000).replace(". ", "'s  \n\n ")
    expected = encoder.encode(text).tolist()
    monkeypatch.setattr(tokenizer, "_CHUNK_CHARS", 50)
    assert encoder.encode(text).tolist() == expected


UNSPACED_TEXTS = {
    "commas": ",".join(generate_text(2, 36_000).split()),
    "one word": "".join(filter(str.isalpha, generate_text(3, 600, "de"))),
    "ideographs": "".join(chr(0x4E00 + i * i % 700) for i in range(900)),
    "runs": "a"
    + " " * 333
    + "\n" * 333
    + "'s"
    + "=" * 777
    + "'s"
    + "1234567" * 99
    + "x" * 555,
}


@pytest.mark.parametrize("name", UNSPACED_TEXTS)
def test_chunked_encoding_matches_unchunked_encoding_without_word_boundaries(
    monkeypatch, name
):
    encoder = Vocabulary.from_file().load()
    monkeypatch.setattr(tokenizer, "_CHUNK_CHARS", 10**9)
    expected = encoder.encode(UNSPACED_TEXTS[name]).tolist()
    monkeypatch.setattr(tokenizer, "_CHUNK_CHARS", 50)
    assert encoder.encode(UNSPACED_TEXTS[name]).tolist() == expected
