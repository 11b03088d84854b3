"""Queries that run each operator with its production settings on the corpus tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.llm.collocations import find_collocations, top_collocations
from deadhead.llm.decontamination import LeakRules, find_leaks, flag_leaks
from deadhead.llm.documents import read_table
from deadhead.llm.exact_copies import Archive, mark_exact_duplicates
from deadhead.llm.licenses import FAMILY_NOTICES, scan_licenses
from deadhead.llm.lm_scoring import score_documents
from deadhead.llm.mixing import MixPlan, cyclic_weights
from deadhead.llm.quality import assess_quality
from deadhead.llm.repeats import remove_repeats
from deadhead.llm.secret_rules import GENERIC_RULES
from deadhead.llm.secret_scan import BlobLedger, scan_history
from deadhead.llm.simhash import cluster_near_duplicates
from deadhead.llm.token_shards import write_token_shards
from deadhead.llm.tokenizer import Vocabulary
from deadhead.llm.warc import read_warc, write_warc
from deadhead.workspace import new_scratch_path


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Build the production mix: source weights cycle 5, 2, 1, with a 150% word budget and up to two epochs each."""
    return MixPlan(docs, cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def find_benchmark_leaks(docs: DataFrame, folder: str) -> DataFrame:
    """Find ``benchmark`` table leaks with the production rules: full items, paraphrases and 13-word quotations."""
    return find_leaks(
        docs,
        read_table(docs.sparkSession, folder, "benchmark"),
        LeakRules(min_quoted_words=13),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in the training mix, with its source's size and target."""
    return build_training_mix(read_table(spark, folder, "documents")).allocation()


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances to the nearest language profile and ``kept`` flag."""
    return assess_quality(
        read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    ).drop("text", "lang")


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``output`` (default: a new shared folder) and read back the record metadata."""
    output = output or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), output)
    records = read_warc(spark, output)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under unigram and log-bilinear models, using a 1/7 holdout split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, folder, "documents"), held_out)


def secret_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, with counts and a digest of the generic rule findings.

    ``output`` is the ledger folder and defaults to a new one. Reuse the same folder to scan only new texts.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    ledger = BlobLedger(spark, output or new_scratch_path(spark, "blob-ledger"))
    return scan_history(read_table(spark, folder, "documents"), ledger).select(
        "path.doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_findings(filter_findings(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and ``permitted`` flag, with match positions for the four main families."""
    scanned = scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    family_notices = F.filter(
        "notices", lambda notice: notice.phrase.isin(*FAMILY_NOTICES)
    )
    return scanned.withColumn("families", family_notices).select(
        "doc_id",
        "n_words",
        F.size("families").cast("long").alias("n_base"),
        F.array_min("families.word").alias("first_word"),
        F.array_max("families.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("families.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "permitted",
    )


def simhash_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_shards(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write all documents as token shards to ``output`` (default: a new shared folder) and list the sequences."""
    docs = read_table(spark, folder, "documents")
    return write_token_shards(
        docs,
        output or new_scratch_path(spark, "token-shards"),
        Vocabulary.from_file(vocabulary),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages and lines that duplicate earlier text, returning the cleaned text and the removed spans.

    Lines of one or two words repeat by chance, so they are removed only as part of a passage.
    """
    return remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        min_line_words=3,
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains an item from the ``benchmark`` table, with the match evidence."""
    docs = read_table(spark, folder, "documents")
    return flag_leaks(docs, find_benchmark_leaks(docs, folder))


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, with the counts used to score them."""
    top = top_collocations(
        find_collocations(read_table(spark, folder, "documents")), limit=2000
    )
    return top.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def exact_copies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the maximum id and the size of each document's exact-duplicate group.

    Larger ids take precedence, so the upper half of the id range is archived first, with its index in ``output``
    (default: a new shared folder). Every document is then looked up in the archive, and unmatched ones are grouped.
    """
    docs = read_table(spark, folder, "documents")
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    upper_half = docs.filter(F.col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2)
    marked = mark_exact_duplicates(
        docs,
        Archive.indexed(upper_half, output or new_scratch_path(spark, "digest-index")),
    )
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return marked.select(
        "document.doc_id", "keep_id", "group_size", "kept", text_sha256
    )
