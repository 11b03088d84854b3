"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using pivot distance tables for similarity search."""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deadhead.llm.batches import Columns, map_slices
from deadhead.llm.documents import DOCUMENT_KEY_TYPE, document_key, text_or_empty
from deadhead.llm.pivots import PivotTable, find_components, link_fingerprints
from deadhead.llm.selection import filter_marked_documents
from deadhead.llm.shuffles import join_lookup
from deadhead.workspace import materialize, scratch_tables

_SHINGLES_PER_VOTE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. ``tile_rows`` and ``links_per_task`` only limit the work per task."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    tile_rows: int = 1024
    links_per_task: int = 500_000

    def fingerprint(self, text: str) -> int:
        """Return the SimHash as a signed long: the bits set in more than half of the shingles' XXH64 hashes.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is
        treated as a single shingle, and a text with no words has a fingerprint of zero.
        """
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            ),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(self.seed))
        votes = np.zeros(64, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_VOTE), np.uint64)
        ):
            bit_counts = (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
        return np.packbits(votes > 0).view(np.int64).item()


def cluster_near_duplicates(
    docs: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and every such pair is found.
    Fingerprints are deduplicated before the search, so a large group of exact duplicates costs no more than one
    document.

    Null text is treated as empty, all texts with no words are duplicates of each other, and long texts are not
    truncated. Null ids sort first, duplicate rows each produce an output row, empty input produces empty output, and
    other columns are ignored.
    """
    assignments = _assign_representatives(docs, settings)
    return assignments.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row, with the minimum id, per `cluster_near_duplicates` cluster. Columns are unchanged."""
    return filter_marked_documents(
        docs,
        _assign_representatives(docs, settings).withColumn(
            "kept", F.col("document") == F.col("leader")
        ),
    )


def _assign_representatives(docs: DataFrame, settings: SimHash) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and ``leader``, the minimum document key in its cluster."""
    texts = docs.select(document_key().alias("document"), text_or_empty())
    schema = f"document {DOCUMENT_KEY_TYPE}, fingerprint long"
    fingerprints = materialize(
        map_slices(texts, partial(_compute_fingerprints, settings=settings), schema)
    )
    agg_exprs = F.min("document").alias("document"), F.count("*").alias("n_rows")
    with scratch_tables() as materialize_temp:
        distinct = materialize_temp(fingerprints.groupBy("fingerprint").agg(*agg_exprs))
        edges = link_fingerprints(
            distinct,
            PivotTable(settings.max_distance),
            settings.tile_rows,
            materialize_temp,
        )
        components = find_components(edges, settings.links_per_task).withColumnRenamed(
            "node", "fingerprint"
        )
        duplicates = distinct.join(components, "fingerprint", "left").filter(
            "n_rows > 1 OR component IS NOT NULL"
        )
        component_key = F.coalesce("component", "fingerprint")
        representatives = materialize_temp(
            duplicates.groupBy(component_key.alias("key")).agg(*agg_exprs)
        )
        joined = join_lookup(
            duplicates, component_key, representatives, "first", F.col("fingerprint")
        )
        lookup = materialize(
            joined.select(F.col("fingerprint").alias("key"), "n_rows", "first.document")
        )
    joined = join_lookup(
        fingerprints, F.col("fingerprint"), lookup, "first", F.col("document")
    )
    return joined.select(
        "document",
        "fingerprint",
        F.coalesce("first.document", "document").alias("leader"),
    )


def _compute_fingerprints(batch: pa.RecordBatch, settings: SimHash) -> Columns:
    return {
        "document": batch["document"],
        "fingerprint": list(map(settings.fingerprint, batch["text"].to_pylist())),
    }
