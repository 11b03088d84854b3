"""Apply per-document keep/drop decisions to full rows without shuffling unaffected texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deadhead.llm.documents import DOCUMENT_KEY_TYPE, document_key, unique_column_name
from deadhead.operators.key_filter import KeyFilter
from deadhead.workspace import materialize


def build_doc_id_prefilter(target_docs: DataFrame) -> Column:
    """Build a ``doc_id`` predicate that matches every ``document`` in ``target_docs``, with few false positives."""
    # Hash the ids first so that null is handled like any other id.
    id_filter = KeyFilter.of(
        target_docs.select(F.xxhash64("document.doc_id")), max_ranges=1
    )
    return id_filter.admits(F.xxhash64(document_key().doc_id))


def filter_marked_documents(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``document`` marked as ``kept``, with its columns unchanged.

    ``marks`` has one row per row of ``docs``. Only rejected rows, duplicates and a few false positives are shuffled.
    """
    decisions = marks.groupBy("document").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_docs = materialize(decisions.filter("NOT kept OR n_rows > 1"))
    is_drop_candidate = build_doc_id_prefilter(affected_docs)
    key_col = unique_column_name(docs, "document")
    rejected_col = unique_column_name(docs, "loser")
    rejected_keys = affected_docs.filter("NOT kept").select(
        F.col("document").alias(rejected_col)
    )
    # Match the stored key's type exactly. A cast in the join would shuffle the texts a second time.
    deduplicated = (
        docs.filter(is_drop_candidate)
        .withColumn(key_col, document_key().cast(DOCUMENT_KEY_TYPE))
        .dropDuplicates([key_col])
    )
    # An outer join reuses the deduplication shuffle. Spark would push an anti join below it, adding another shuffle.
    retained = (
        deduplicated.join(rejected_keys, F.col(key_col) == F.col(rejected_col), "left")
        .filter(F.isnull(rejected_col))
        .drop(key_col, rejected_col)
    )
    return docs.filter(~is_drop_candidate).union(retained)
