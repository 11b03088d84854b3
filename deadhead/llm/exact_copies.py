"""Exact deduplication against an archive: drop duplicates of archived texts and keep one row per new text.

Texts are compared after ASCII lowercasing, and null is treated as empty. Each text is hashed in full, regardless of
length. Only digests are shuffled, plus the few texts needed to verify hits in the archive's index.
"""

import hashlib
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deadhead.llm.batches import Columns, make_text_udf
from deadhead.llm.digest_index import SLOTS_PER_SHARD, DigestIndex
from deadhead.llm.documents import document_key, text_or_empty
from deadhead.llm.selection import filter_marked_documents, build_doc_id_prefilter
from deadhead.llm.shuffles import join_lookup
from deadhead.workspace import materialize, scratch_tables


@dataclass(frozen=True)
class Archive:
    """Previously accepted documents (``doc_id`` and ``text``) and the index of their distinct digests."""

    docs: DataFrame
    index: DigestIndex

    @classmethod
    def indexed(
        cls, docs: DataFrame, path: str, slots_per_shard: int = SLOTS_PER_SHARD
    ) -> Self:
        """Index ``docs``, which may be empty, in the new folder ``path``. The largest id per text is canonical."""
        with scratch_tables() as materialize_temp:
            return cls(
                docs,
                DigestIndex.write(
                    materialize_temp(_select_canonical_keys(docs)),
                    path,
                    slots_per_shard,
                ),
            )

    def extended(
        self, new_docs: DataFrame, path: str, slots_per_shard: int = SLOTS_PER_SHARD
    ) -> Self:
        """Return a new archive that also contains ``new_docs``, the output of `drop_exact_duplicates`.

        The new index is written to ``path`` without rereading any archived text.
        """
        with scratch_tables() as materialize_temp:
            new_slots = materialize_temp(_select_canonical_keys(new_docs))
            slots = materialize_temp(
                self.index.slots()
                .join(new_slots, "digest", "anti")
                .unionByName(new_slots)
            )
            docs = self.docs.select("doc_id", "text").unionByName(
                new_docs.select("doc_id", "text")
            )
            return type(self)(docs, DigestIndex.write(slots, path, slots_per_shard))


def mark_exact_duplicates(docs: DataFrame, archive: Archive) -> DataFrame:
    """Identify the canonical document for each row of ``docs`` and flag the rows to keep.

    A text already in the archive is marked ``archived``, and the archived document remains canonical. Index hits are
    verified by fetching that document's text by key and comparing it byte for byte, so a stale entry for a deleted
    document never causes a row to be dropped. All other rows are grouped by digest, keeping the largest ``doc_id``.

    The output columns are ``document`` (a `document_key`), ``digest`` (SHA-256 of the lowercased text), ``archived``,
    ``keep_id``, ``group_size`` (the number of rows in ``docs`` with this text) and ``kept``. ``docs`` may include
    archived rows, in which case the canonical ones are kept. Null ids sort lowest. Only one of several identical
    rows is kept, empty input produces an empty result, and other columns are ignored.
    """
    doc_digests = materialize(
        _compute_document_digests(docs).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    with scratch_tables() as materialize_temp:
        best_row = F.max(F.struct("document", "row")).alias("best")
        groups = doc_digests.groupBy("digest").agg(
            F.count("*").alias("n_rows"), best_row
        )
        groups = materialize_temp(
            archive.index.look_up(groups).withColumnRenamed("digest", "key")
        )
        hits = materialize_temp(
            _join_duplicate_groups(doc_digests, groups)
            .select(*doc_digests.columns, "group.winner")
            .dropna(subset="winner")
        )
        verified_hits = _verify_index_hits(hits, docs, archive.docs).withColumnRenamed(
            "digest", "key"
        )
        status_cols = F.isnotnull("held").alias("archived"), F.coalesce(
            "held", "best"
        ).alias("stays")
        groups = materialize(
            groups.join(verified_hits, "key", "left").select(
                "key", "n_rows", *status_cols
            )
        )
    return _join_duplicate_groups(doc_digests, groups).select(
        "document",
        "digest",
        "group.archived",
        F.col("group.stays.document.doc_id").alias("keep_id"),
        F.col("group.n_rows").alias("group_size"),
        F.col("row").eqNullSafe(F.col("group.stays.row")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, archive: Archive) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates`, preserving the schema. Rows with no duplicate aren't shuffled."""
    return filter_marked_documents(docs, mark_exact_duplicates(docs, archive))


def _verify_index_hits(
    hits: DataFrame, docs: DataFrame, archived_docs: DataFrame
) -> DataFrame:
    """Return the digests in ``hits`` whose text matches that of the canonical document.

    The ``held`` column contains the canonical document's key and its row id in ``docs``, if it has one.
    """
    unverified_hits = hits.filter(F.col("document") != F.col("winner"))
    # Map-side deduplication means each task shuffles a text only once, however many duplicates it has.
    candidate_texts = (
        _fetch_candidate_texts(docs, unverified_hits)
        .distinct()
        .join(unverified_hits.select("digest").distinct(), "digest", "semi")
    )
    canonical_keys = unverified_hits.select(
        "digest", F.col("winner").alias("document")
    ).distinct()
    canonical_texts = (
        _fetch_candidate_texts(archived_docs, canonical_keys, "document")
        .distinct()
        .join(canonical_keys, ["digest", "document"], "semi")
    )
    false_positives = candidate_texts.join(
        canonical_texts, ["digest", "text"], "anti"
    ).select("digest")
    canonical_row_id = F.max(F.when(F.col("document") == F.col("winner"), F.col("row")))
    canonical_row = F.struct(
        F.max("winner").alias("document"), canonical_row_id.alias("row")
    )
    return (
        hits.groupBy("digest")
        .agg(canonical_row.alias("held"))
        .join(false_positives, "digest", "anti")
    )


def _fetch_candidate_texts(
    docs: DataFrame, candidates: DataFrame, *columns: str
) -> DataFrame:
    """Return the ``digest`` and lowercased ``text`` of ``candidates``, plus a few prefilter false positives."""
    content_udf = make_text_udf(_hash_and_lowercase_texts, "digest binary, text string")
    hashed_docs = docs.filter(build_doc_id_prefilter(candidates)).select(
        document_key().alias("document"), content_udf(text_or_empty())
    )
    return hashed_docs.toDF("document", "content").select(*columns, "content.*")


def _join_duplicate_groups(doc_digests: DataFrame, groups: DataFrame) -> DataFrame:
    return join_lookup(doc_digests, F.col("digest"), groups, "group", F.col("row"))


def _select_canonical_keys(docs: DataFrame) -> DataFrame:
    return (
        _compute_document_digests(docs)
        .groupBy("digest")
        .agg(F.max("document").alias("winner"))
    )


def _compute_document_digests(docs: DataFrame) -> DataFrame:
    digest = make_text_udf(_hash_texts, "digest binary")(text_or_empty()).digest
    return docs.select(document_key().alias("document"), digest.alias("digest"))


def _hash_texts(texts: pa.Array) -> Columns:
    return {
        "digest": [
            hashlib.sha256(text.as_buffer()).digest() for text in pc.ascii_lower(texts)
        ]
    }


def _hash_and_lowercase_texts(texts: pa.Array) -> Columns:
    return {**_hash_texts(texts), "text": pc.ascii_lower(texts)}
