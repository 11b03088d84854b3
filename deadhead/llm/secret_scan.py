"""Incremental secret scanning: each distinct text is scanned once per rule version, however many paths share it."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.llm.batches import Columns, map_slices
from deadhead.llm.documents import text_or_empty
from deadhead.llm.secret_rules import RULES, SecretRule
from deadhead.llm.shuffles import join_lookup
from deadhead.operators.key_filter import KeyFilter
from deadhead.sources.files import empty_table
from deadhead.workspace import (
    list_complete_partitions,
    materialize,
    materialize_and_count,
    read_text_file,
    write_text_file,
)

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"


@dataclass(frozen=True)
class BlobLedger:
    """An append-only log of applied rule versions and match offsets, keyed by text SHA-256. It stores no secret values.

    Each scan appends a batch, which becomes visible only once it is fully written. Batches are never rewritten;
    `compact` appends a batch that supersedes all earlier ones.
    """

    spark: SparkSession
    folder: str

    def is_empty(self) -> bool:
        """Return True if no scan has been recorded yet."""
        return not list_complete_partitions(self.spark, self.folder, "batch")

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the ``rules`` applied and their ``findings``."""
        batches = list_complete_partitions(self.spark, self.folder, "batch")
        superseded_manifests = (
            read_text_file(self.spark, f"{self.folder}/superseded/{batch}") or ""
            for batch in batches
        )
        active_paths = [
            f"{self.folder}/batch={batch}"
            for batch in set(batches).difference(*map(str.split, superseded_manifests))
        ]
        return (
            self.spark.read.schema(_LEDGER_SCHEMA).parquet(*active_paths)
            if active_paths
            else empty_table(self.spark, _LEDGER_SCHEMA)
        )

    def known(self, column: str, key_filter: KeyFilter | None = None) -> DataFrame:
        """Merge ``column`` (``rules`` or ``findings``) across all scans of each blob, omitting blobs that have none.

        With ``key_filter``, only blobs whose hash passes the filter are shuffled, regardless of the ledger's size.
        """
        entries = self.entries().filter(F.size(column) > 0)
        if key_filter is not None:
            entries = entries.filter(key_filter.admits(F.xxhash64("blob")))
        return entries.groupBy("blob").agg(_collect_array_union(column))

    def append(
        self, entries: DataFrame, superseded_batches: Sequence[str] = ()
    ) -> None:
        """Write ``entries`` as a new batch that replaces any ``superseded_batches``."""
        batch = uuid.uuid4().hex
        if superseded_batches:
            write_text_file(
                self.spark,
                f"{self.folder}/superseded/{batch}",
                " ".join(superseded_batches),
            )
        entries.write.parquet(f"{self.folder}/batch={batch}")

    def compact(self) -> None:
        """Merge all batches into a single batch with one row per blob. Superseded batch folders are no longer read."""
        batches = list_complete_partitions(self.spark, self.folder, "batch")
        self.append(
            self.entries()
            .groupBy("blob")
            .agg(_collect_array_union("rules"), _collect_array_union("findings")),
            batches,
        )


def scan_history(
    versions: DataFrame,
    ledger: BlobLedger,
    path_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
    max_broadcast: int = 20_000,
) -> DataFrame:
    """Find secrets in each row's ``text``, skipping blob and rule combinations already recorded in ``ledger``.

    ``path_cols`` identify a row's origin, such as a file and a commit. The result has one row per input row, with
    those columns as the struct ``path``, the ``blob`` digest and ``findings``. Each finding has a ``kind``, a ``start``
    and an exclusive ``end`` in code points. Findings are sorted by start, then by the order of ``rules``. Findings
    from outdated rule versions are excluded.

    The digests of up to ``max_broadcast`` pending blobs are broadcast. Above that, size-bounded key filters keep
    most texts out of the shuffle, unless the blobs to scan and the rows to skip both reach many tens of millions.

    Null text is treated as an empty blob with no findings. Long texts are not truncated. Paths may be null or
    duplicated. Empty input produces empty output and leaves the ledger unchanged. Other columns are ignored.
    """
    blob_digest = F.unhex(F.sha2(text_or_empty(), 256))
    hashed_docs = versions.select(
        F.struct(*path_cols).alias("path"), blob_digest.alias("blob"), text_or_empty()
    )
    hashed_docs = hashed_docs.withColumn("place", F.xxhash64("path"))
    paths, n_paths = materialize_and_count(hashed_docs.drop("text"))
    blobs = paths.groupBy("blob").agg(
        F.min("place").alias("place"), F.count("*").alias("n_rows")
    )
    blob_filter = (
        None
        if ledger.is_empty()
        else KeyFilter.of(paths.select(F.xxhash64("blob")), max_ranges=1)
    )

    rule_versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    pending_rules = F.array_except(rule_versions, F.coalesce("rules", F.array())).alias(
        "rules"
    )
    pending = blobs.join(ledger.known("rules", blob_filter), "blob", "left").select(
        "blob", "place", pending_rules
    )
    pending, n_pending = materialize_and_count(pending.filter(F.size("rules") > 0))
    if n_pending:
        if n_pending <= max_broadcast:
            texts = _join_pending_blobs(hashed_docs, F.broadcast(pending))
        elif 2 * n_pending <= n_paths:
            texts = _prefilter_and_join_pending(hashed_docs, pending)
        else:
            texts = _select_pending_by_exclusion(hashed_docs, paths, pending)
        ledger.append(
            map_slices(
                texts,
                partial(_scan_batch, rules={rule.version: rule for rule in rules}),
                _LEDGER_SCHEMA,
            )
        )

    findings = ledger.known("findings", blob_filter).withColumn(
        "findings", _select_current_findings(F.col("findings"), rule_versions, rules)
    )
    findings_lookup = blobs.join(
        findings.filter(F.size("findings") > 0), "blob"
    ).withColumnRenamed("blob", "key")
    joined = join_lookup(
        paths, F.col("blob"), materialize(findings_lookup), "found", F.col("path")
    )
    findings = F.coalesce("found.findings", F.array())
    return joined.select(
        "path", F.lower(F.hex("blob")).alias("blob"), findings.alias("findings")
    )


def _join_pending_blobs(hashed_docs: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the ``text`` of each ``pending`` blob, with the ``rules`` still to be applied to it."""
    # Including the representative path hash in the join key spreads duplicate texts across tasks, avoiding skew.
    return hashed_docs.join(pending, ["blob", "place"]).select("blob", "rules", "text")


def _prefilter_and_join_pending(
    hashed_docs: DataFrame, pending: DataFrame
) -> DataFrame:
    """Filter out most non-pending texts, then apply `_join_pending_blobs`."""
    return _join_pending_blobs(
        hashed_docs.filter(_build_location_filter(pending)), pending
    )


def _select_pending_by_exclusion(
    hashed_docs: DataFrame, paths: DataFrame, pending: DataFrame
) -> DataFrame:
    """Select pending texts when most rows need the same rules, as on a first scan or after a rule change.

    This variant of `_join_pending_blobs` builds a key filter from all other rows. Any text the filter rejects needs
    exactly those rules, so it bypasses the shuffle.
    """
    most_common_rules = F.lit(
        pending.groupBy("rules").count().orderBy(F.desc("count"), "rules").first().rules
    )
    other_paths = paths.join(
        pending.filter(F.col("rules") == most_common_rules), ["blob", "place"], "anti"
    )
    needs_join = _build_location_filter(other_paths)
    unshuffled_texts = hashed_docs.filter(~needs_join).select(
        "blob", most_common_rules.alias("rules"), "text"
    )
    return unshuffled_texts.union(
        _prefilter_and_join_pending(
            hashed_docs, materialize(pending.filter(needs_join))
        )
    )


def _build_location_filter(df: DataFrame) -> Column:
    return KeyFilter.of(df.select("place"), max_ranges=1).admits(F.col("place"))


def _collect_array_union(column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(column))).alias(column)


def _scan_batch(batch: pa.RecordBatch, rules: dict[str, SecretRule]) -> Columns:
    findings = []
    for text, pending_rules in zip(
        batch["text"].to_pylist(), batch["rules"].to_pylist()
    ):
        lowercase_text = text.lower()
        findings.append(
            [
                (version, *span)
                for version in pending_rules
                for span in rules[version].spans(text, lowercase_text)
            ]
        )
    return {"blob": batch["blob"], "rules": batch["rules"], "findings": findings}


def _select_current_findings(
    findings: Column, rule_versions: Column, rules: Sequence[SecretRule]
) -> Column:
    """Return the sorted findings of the current ``rules``, replacing each rule version with its kind."""
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

    def to_sort_key(finding: Column) -> Column:
        rule_position = F.array_position(rule_versions, finding.rule).cast("int")
        return F.struct(
            finding.start.alias("start"),
            rule_position.alias("number"),
            finding.end.alias("end"),
        )

    def with_kind(finding: Column) -> Column:
        return finding.withField(
            "kind", F.element_at(kinds, finding.number)
        ).dropFields("number")

    return F.transform(
        F.sort_array(
            F.filter(
                F.transform(findings, to_sort_key), lambda finding: finding.number > 0
            )
        ),
        with_kind,
    )
