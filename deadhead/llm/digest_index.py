"""Sharded index of an archive's digests. Lookups shuffle only the queried digests, never the archive's.

Digests are hash-partitioned into shards of bounded size. Each shard is one file containing its `PerfectHash` and one
slot per digest. A slot stores the full 32-byte digest and ``winner``, the key of the canonical archived document.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.llm.batches import Batches
from deadhead.llm.documents import DOCUMENT_KEY_TYPE
from deadhead.llm.perfect_hash import NO_SLOT, PerfectHash
from deadhead.llm.shuffles import shuffle_partitions
from deadhead.llm.storage import (
    Folder,
    prepare_output_folder,
    commit_manifest,
    resolve_folder,
    read_manifest,
)

DIGEST_BYTES = 32
SLOTS_PER_SHARD = 1 << 18

_SLOTS_SCHEMA = f"digest binary, winner {DOCUMENT_KEY_TYPE}"
_HASH_METADATA_KEY = b"perfect_hash"


@dataclass(frozen=True)
class DigestIndex:
    """An immutable, committed digest index. Extending the archive creates a new index."""

    spark: SparkSession
    folder: Folder
    n_shards: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the index that `write` committed to ``path``."""
        return cls(
            spark, resolve_folder(spark, path), read_manifest(spark, path).count()
        )

    @classmethod
    def write(
        cls, slots: DataFrame, path: str, slots_per_shard: int = SLOTS_PER_SHARD
    ) -> Self:
        """Write an index of ``slots``, a materialized and possibly empty table with one ``winner`` per ``digest``."""
        spark = slots.sparkSession
        folder = prepare_output_folder(slots.sparkSession, path)
        n_shards = max(-(-slots.count() // slots_per_shard), shuffle_partitions(spark))
        shard_ids = spark.range(n_shards).toDF("shard").repartition(n_shards, "shard")
        sharded_slots = slots.select(
            _shard_id(n_shards), "digest", "winner"
        ).repartition(n_shards, "shard")

        def write_shard(
            key: tuple[pa.Scalar], _: pa.Table, table: pa.Table
        ) -> pa.Table:
            return _write_shard(folder, key[0].as_py(), table.drop_columns("shard"))

        shards = shard_ids.groupBy("shard").cogroup(sharded_slots.groupBy("shard"))
        commit_manifest(
            shards.applyInArrow(
                write_shard, "shard long, n_slots long, function_bytes long"
            ),
            path,
        )
        return cls(spark, folder, n_shards)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add the ``winner`` for each row's ``digest``, or null if not indexed. ``df`` must not be skewed by digest."""
        folder = self.folder
        sharded_df = df.withColumn("shard", _shard_id(self.n_shards))
        schema = df.withColumn("winner", F.lit(None).cast(DOCUMENT_KEY_TYPE)).schema
        partitioned_df = sharded_df.repartition(
            max(self.n_shards, shuffle_partitions(self.spark)), "shard"
        )
        return partitioned_df.sortWithinPartitions("shard").mapInArrow(
            partial(_probe_shards, folder=folder), schema
        )

    def slots(self) -> DataFrame:
        """Return every indexed ``digest`` with its ``winner``."""
        shards = self.spark.range(self.n_shards, numPartitions=self.n_shards)
        return shards.mapInArrow(
            partial(_read_slots, folder=self.folder), _SLOTS_SCHEMA
        )


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard")


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:06}.arrow"


def _to_uint64_words(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    fixed_width = (
        pa.chunked_array(digests).cast(pa.binary(DIGEST_BYTES)).combine_chunks()
    )
    words = np.frombuffer(
        fixed_width.buffers()[1] or b"",
        "<u8",
        len(fixed_width) * DIGEST_BYTES // 8,
        fixed_width.offset * DIGEST_BYTES,
    )
    return words.reshape(-1, DIGEST_BYTES // 8)


def _write_shard(folder: Folder, shard: int, slots: pa.Table) -> pa.Table:
    digests = _to_uint64_words(slots["digest"])
    perfect_hash = PerfectHash.of(digests)
    serialized_hash = perfect_hash.to_bytes()
    slots = slots.take(np.argsort(perfect_hash.slots(digests))).replace_schema_metadata(
        {_HASH_METADATA_KEY: serialized_hash.hex()}
    )
    with folder.create(_shard_file_name(shard)) as stream, pa.ipc.new_file(
        stream, slots.schema
    ) as writer:
        writer.write_table(slots)
    return pa.table(
        {
            "shard": [shard],
            "n_slots": [len(slots)],
            "function_bytes": [len(serialized_hash)],
        }
    )


def _read_shard(folder: Folder, shard: int) -> pa.Table:
    with folder.open(_shard_file_name(shard)) as stream:
        return pa.ipc.open_file(stream).read_all()


def _read_slots(batches: Batches, folder: Folder) -> Batches:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            yield from _read_shard(folder, shard).replace_schema_metadata().to_batches()


def _probe_shards(batches: Batches, folder: Folder) -> Batches:
    """Look up each row's digest, loading one shard at a time. Rows must be sorted by shard."""
    loaded_shard = None
    for batch in batches:
        shards, starts, counts = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard, start, count in zip(
            shards.tolist(), starts.tolist(), counts.tolist()
        ):
            if shard != loaded_shard:
                loaded_shard = shard
                slots = _read_shard(folder, shard)
                perfect_hash = PerfectHash.from_bytes(
                    bytes.fromhex(slots.schema.metadata[_HASH_METADATA_KEY].decode())
                )
            rows = batch.slice(start, count).drop_columns("shard")
            yield rows.append_column(
                "winner",
                _lookup_canonical_keys(
                    _to_uint64_words(rows["digest"]), perfect_hash, slots
                ),
            )


def _lookup_canonical_keys(
    digests: np.ndarray, perfect_hash: PerfectHash, slots: pa.Table
) -> pa.Array:
    """Return each digest's ``winner`` or null. Unknown digests can also hash to a slot, so all bytes are compared."""
    slot_idxs = perfect_hash.slots(digests)
    is_member = slot_idxs != NO_SLOT
    is_member[is_member] = (
        _to_uint64_words(slots["digest"].take(slot_idxs[is_member]))
        == digests[is_member]
    ).all(axis=1)
    return slots["winner"].take(pa.array(slot_idxs, mask=~is_member)).combine_chunks()
