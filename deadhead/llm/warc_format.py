"""Read and write WARC 1.1 records (ISO 28500), one gzip member per record. Output is deterministic."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_URI = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_record(
        "warcinfo",
        _make_record_id(file_name),
        date,
        fields,
        b"format: WARC File Format 1.1\r\n",
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record (HTTP headers only) if ``refers_to`` gives the original page ID."""
    digest = _compute_digest(payload)
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Target-URI": quote(url or _NO_URI, safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return _build_record(
            "response",
            _make_record_id(page_id, digest),
            date,
            fields,
            http_headers + payload,
        )
    fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Refers-To"] = _make_record_id(refers_to, digest)
    fields["WARC-Refers-To-Page-ID"] = refers_to
    return _build_record(
        "revisit", _make_record_id(page_id, digest), date, fields, http_headers
    )


def read_pages(file: BinaryIO) -> Iterator[dict[str, object]]:
    """Yield the response and revisit records in ``file``. Raises ``ValueError`` on a corrupt record."""
    with gzip.open(file) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
            fields = _fields(iter(lambda: stream.readline().rstrip(), b""))
            block = stream.read(int(fields["Content-Length"]))
            if (
                stream.read(len(_BLANK_LINE)) != _BLANK_LINE
                or _compute_digest(block) != fields["WARC-Block-Digest"]
            ):
                raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged")
            if fields["WARC-Type"] in ("response", "revisit"):
                yield _parse_page(fields, block)


def _parse_page(fields: Mapping[str, str], block: bytes) -> dict[str, object]:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    if is_response and _compute_digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"The payload of record {fields['WARC-Record-ID']} is damaged")
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URI else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_fields(http_headers.splitlines()[1:])["Content-Length"])
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _build_record(
    record_type: str,
    record_id: str,
    date: str,
    fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    base_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    block_fields = {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", base_fields | fields | block_fields)
        + block
        + _BLANK_LINE,
        compresslevel=6,
        mtime=0,
    )


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"
