import base64
import gzip
import hashlib
import io

import pyarrow as pa
import pytest

from deadhead.llm import warc_format
from deadhead.llm.warc import read_warc, write_warc
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    generate_text,
    table,
    add_conflicting_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
# Synthetic pages. One mimics a WARC record boundary, and its URL attempts header injection.
ROWS = [
    (
        n,
        f"https://example.org/{n}",
        "<p>hot</p>" if n % 3 == 0 else generate_text(n % 100),
    )
    for n in range(-5, 130)
]
ROWS += [(200 + n, None, html) for n, html in enumerate(EDGE_CASE_TEXTS)]
ROWS += [
    (300, "http://example.org/ é\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n"),
    (301, "", generate_text(1, 5000)),
]
ROWS += [(None, None, "<p>hot</p>"), (None, None, "no id"), ROWS[1], ROWS[-1]]
SMALL_FILE_OPTIONS = {"file_bytes": 6000, "range_bytes": 50_000}


def expected_records(min_bytes=0):
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        max_page_id = max(
            (
                row[0]
                for row in ROWS
                if (row[2] or "") == (html or "") and row[0] is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id == max_page_id or len(payload) < min_bytes:
            yield page_id, len(payload), digest, "response", None, payload
        else:
            yield page_id, len(payload), digest, "revisit", max_page_id, None


def records(spark, folder):
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    return values(read_warc(spark, str(folder)), *columns)


def read_archives(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("part-*"))}


def test_round_trip_writes_sorted_size_limited_files_independent_of_partitioning(
    spark, configure, tmp_path
):
    first_dir = tmp_path / "first run"
    second_dir = tmp_path / "second"
    manifest = write_warc(
        add_conflicting_columns(table(spark, ROWS, PAGE_SCHEMA), "payload", "range"),
        str(first_dir),
        **SMALL_FILE_OPTIONS,
    ).collect()
    assert records(spark, first_dir) == in_order(expected_records())

    files = read_archives(first_dir)
    checksums = {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert {row.file: row.sha256 for row in manifest} == checksums
    assert all(
        row.n_bytes == len(files[row.file])
        and (row.n_bytes <= 6000 or row.n_records == 1)
        for row in manifest
    )
    assert len(files) > len({name.split("-")[1] for name in files}) > 2
    ids = [
        (page["page_id"],)
        for content in files.values()
        for page in warc_format.read_pages(io.BytesIO(content))
    ]
    assert ids == in_order(row[:1] for row in ROWS)

    second_dir.mkdir()
    (second_dir / next(iter(files))).write_text(
        "the remains of a stopped run, made up for the test"
    )
    configure(
        {"spark.sql.shuffle.partitions": 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    write_warc(
        table(spark, ROWS[::-1], PAGE_SCHEMA, partitions=1),
        str(second_dir),
        **SMALL_FILE_OPTIONS,
    )
    assert read_archives(second_dir) == files
    assert not list(second_dir.glob("*.open"))
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], PAGE_SCHEMA), str(second_dir))


def test_small_payloads_are_not_deduplicated_and_files_outside_manifest_are_ignored(
    spark, tmp_path
):
    write_warc(table(spark, ROWS, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=11)
    (tmp_path / "part-999999-00000.warc.gz").write_text(
        "a stray file, made up for the test"
    )
    assert records(spark, tmp_path) == in_order(expected_records(min_bytes=11))


def test_revisit_record_refers_to_response_record_id():
    def build_headers(*page):
        lines = (
            gzip.decompress(
                warc_format.build_page_record(*page, "2024-01-01T00:00:00Z")
            )
            .decode()
            .split("\r\n")
        )
        return dict(line.split(": ") for line in lines[1 : lines.index("")])

    response = build_headers(2, "http://example.org/a b", b"abc", None)
    revisit = build_headers(1, None, b"abc", 2)
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Payload-Digest"] == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    assert response["WARC-Target-URI"] == "http://example.org/a%20b"


def test_rejects_corrupt_record():
    record = gzip.decompress(
        warc_format.build_page_record(
            1, None, b"some text", None, "2024-01-01T00:00:00Z"
        )
    )
    with pytest.raises(ValueError, match="damaged"):
        list(
            warc_format.read_pages(
                io.BytesIO(gzip.compress(record.replace(b"some", b"same")))
            )
        )
