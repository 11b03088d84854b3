"""A deterministic, sharded WARC writer and a reader for its committed output."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deadhead.llm import warc_format
from deadhead.llm.batches import (
    Batches,
    Columns,
    map_arrow_partitions,
    slice_text_batches,
)
from deadhead.llm.documents import text_or_empty
from deadhead.llm.shuffles import join_lookup, shuffle_partitions, with_offsets
from deadhead.llm.storage import (
    Folder,
    prepare_output_folder,
    commit_manifest,
    resolve_folder,
    read_manifest,
)
from deadhead.workspace import scratch_tables

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long, sha256 string, first_page_id long, last_page_id long"
_PAGES_SCHEMA = """
    page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,
    payload binary, file string
"""
# Estimated header size per record, so that a range of empty pages is also bounded.
_HEADER_BYTES = 512
_RECORDS_PER_BATCH = 128


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 16 << 20,
    range_bytes: int = 64 << 20,
    max_ranges: int = 200_000,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder`` as WARC, sorted by id, and return the manifest.

    Pages are range-partitioned by id, with one task per range. Boundaries come from exact running totals, every
    ``range_bytes`` of payload, or more if needed to stay within ``max_ranges``. Files roll over before their compressed
    size would exceed ``file_bytes``. The output is therefore byte-identical regardless of input partitioning. Payloads
    are shuffled once. Files are renamed into place only when complete, and the manifest is committed last. Writing to
    a folder with committed output raises an error.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the response
    record and the others are revisit records that refer to it. Null html becomes an empty payload, and a null or empty
    URL reads back as null. Characters not allowed in a URI are percent-encoded. Null ids sort first. Every row produces
    a record, and rows tied for the largest id are all responses. A record larger than ``file_bytes`` gets its own file,
    empty input produces no files, and other columns are ignored.
    """
    output = prepare_output_folder(pages.sparkSession, folder)
    payload = text_or_empty("html").cast("binary")
    page_id = F.col("page_id").cast("long")
    records = pages.select(
        page_id,
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    with scratch_tables() as materialize_temp:
        index = materialize_temp(
            records.select(
                "page_id", "content", F.length("payload").cast("long").alias("size")
            )
        )
        boundaries = _compute_range_boundaries(index, range_bytes, max_ranges)
        # Union the revisit references into the same shuffle as the pages to avoid a join against the payloads.
        revisits = _find_revisits(
            index, materialize_temp(_find_canonical_pages(index, min_revisit_bytes))
        )
        combined = records.unionByName(revisits, allowMissingColumns=True).withColumn(
            "range", _range_partition_id(boundaries)
        )
        refers_to = F.max("refers_to").over(
            Window.partitionBy("range", "page_id", "content")
        )
        partitioned = combined.repartitionById(len(boundaries) + 1, "range").withColumn(
            "refers_to", refers_to
        )
        ordered = partitioned.filter(F.isnotnull("payload")).sortWithinPartitions(
            "range", "page_id", "content", "url"
        )
        write_partition = partial(
            _write_range, output=output, date=date, file_bytes=file_bytes
        )
        entries = map_arrow_partitions(
            ordered.select("page_id", "url", "payload", "refers_to"),
            write_partition,
            _MANIFEST_SCHEMA,
        )
        return commit_manifest(entries, folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per page from the files listed in the manifest of ``folder``, verifying every digest.

    Revisit records have the size and digest of the full payload, but a null ``payload``. Files are streamed.
    """
    files = (
        read_manifest(spark, folder)
        .select("file")
        .repartition(shuffle_partitions(spark))
    )
    return map_arrow_partitions(
        files, partial(_read_files, source=resolve_folder(spark, folder)), _PAGES_SCHEMA
    )


def _find_canonical_pages(index: DataFrame, min_bytes: int) -> DataFrame:
    by_digest = index.filter(F.col("size") >= min_bytes).groupBy(
        F.col("content").alias("key")
    )
    return by_digest.agg(
        F.max("page_id").alias("page_id"), F.count("*").alias("n_rows")
    ).filter("n_rows > 1")


def _find_revisits(index: DataFrame, canonical_pages: DataFrame) -> DataFrame:
    joined = join_lookup(
        index, F.col("content"), canonical_pages, "original", F.col("page_id")
    )
    references = joined.select(
        "page_id", "content", F.col("original.page_id").alias("refers_to")
    )
    return references.filter(
        "refers_to IS NOT NULL AND page_id IS DISTINCT FROM refers_to"
    )


def _compute_range_boundaries(
    index: DataFrame, range_bytes: int, max_ranges: int
) -> np.ndarray:
    """Return the starting page id of every range partition except the first."""
    sizes = index.select("page_id", (F.col("size") + _HEADER_BYTES).alias("size"))
    page_offsets, total_bytes = with_offsets(sizes, ["page_id", "size"], "size")
    bytes_per_range = max(range_bytes, total_bytes // max_ranges + 1)
    candidates = page_offsets.filter(F.col("offset") >= bytes_per_range).dropna()
    range_starts = candidates.groupBy(F.expr(f"offset DIV {bytes_per_range}")).agg(
        F.min("page_id").alias("page_id")
    )
    return np.unique(
        np.array([row.page_id for row in range_starts.collect()], np.int64)
    )


def _range_partition_id(boundaries: np.ndarray) -> Column:
    def find_partition(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries, ids.fill_null(np.iinfo(np.int64).min), side="right"
            ),
            pa.int32(),
        )

    return F.arrow_udf(find_partition, "int")("page_id")


def _write_range(
    batches: Batches, output: Folder, date: str, file_bytes: int
) -> Iterator[Columns]:
    pages = (
        page
        for batch in slice_text_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    records = (
        (page["page_id"], warc_format.build_page_record(**page, date=date))
        for page in pages
    )
    page_id, record = next(records, (None, None))
    file_index = 0
    while record:
        name = f"part-{TaskContext.get().partitionId():06}-{file_index:05}.warc.gz"
        warcinfo = warc_format.build_warcinfo_record(name, date)
        checksum, entry = hashlib.sha256(warcinfo), {
            "file": name,
            "n_records": 0,
            "first_page_id": page_id,
        }
        with output.create(name) as file:
            bytes_written = file.write(warcinfo)
            while record and (
                not entry["n_records"] or bytes_written + len(record) <= file_bytes
            ):
                bytes_written += file.write(record)
                checksum.update(record)
                entry.update(n_records=entry["n_records"] + 1, last_page_id=page_id)
                page_id, record = next(records, (None, None))
        entry.update(n_bytes=bytes_written, sha256=checksum.hexdigest())
        yield {column: [value] for column, value in entry.items()}
        file_index += 1


def _read_files(batches: Batches, source: Folder) -> Iterator[Columns]:
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        with source.open(name) as file:
            for pages in batched(warc_format.read_pages(file), _RECORDS_PER_BATCH):
                yield {
                    column: [page[column] for page in pages] for column in pages[0]
                } | {"file": [name] * len(pages)}
