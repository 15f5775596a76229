"""Streaming reader and writer for individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_MAX_HEADER_BYTES = 1 << 26
_WRITE_BYTES = 1 << 20
_GZIP_WBITS = 31
_GZIP_LEVEL = 1


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or isn't valid WARC."""


class Chunk(NamedTuple):
    """A slice of a record's payload, with the cumulative length and digest through that slice."""

    record_id: str | None
    record_type: str | None
    chunk_no: int
    is_last: bool
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    warc_headers: dict[str, str] | None
    http_headers: dict[str, str] | None


def write_page(
    archive: BinaryIO,
    page_id: int,
    url: str | None,
    payload: memoryview,
    original_id: int | None,
    date: str,
) -> None:
    """Append a response record, or a revisit of page ``original_id``, as a separate gzip member."""
    digest = _base32(hashlib.sha1(payload))
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is not None:
        payload = payload[:0]
        fields |= {
            "WARC-Type": REVISIT,
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{original_id}:{digest}>",
        }
    fields["Content-Length"] = len(http_header) + len(payload)

    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    archive.write(compressor.compress(_encode_header("WARC/1.1", fields) + http_header))
    for start in range(0, len(payload), _WRITE_BYTES):
        archive.write(compressor.compress(payload[start : start + _WRITE_BYTES]))
    archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield each record's chunks from an uncompressed stream. An empty payload yields one chunk."""
    while line := archive.readline(_MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record_chunks(archive, chunk_bytes)
        elif line.strip():
            raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")


def _read_record_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    warc_headers, _ = _read_header_fields(archive, _MAX_HEADER_BYTES)
    if not warc_headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no Content-Length")
    remaining = int(warc_headers["content-length"])
    http_headers = {}
    if warc_headers.get("content-type", "").lower().startswith("application/http"):
        http_headers, bytes_read = _read_header_fields(
            archive, min(remaining, _MAX_HEADER_BYTES)
        )
        remaining -= bytes_read

    id_and_type = warc_headers.get("warc-record-id"), warc_headers.get("warc-type")
    digest, total = hashlib.sha1(), remaining
    for chunk_no in range(max(1, -(-total // chunk_bytes))):
        read_size = min(remaining, chunk_bytes)
        data = archive.read(read_size)
        if len(data) < read_size:
            raise CorruptArchiveError(f"record {id_and_type[0]} is cut short")
        digest.update(data)
        remaining -= read_size
        headers = (None, None) if remaining else (warc_headers, http_headers)
        yield Chunk(
            *id_and_type,
            chunk_no,
            not remaining,
            data,
            total - remaining,
            _base32(digest),
            *headers,
        )


def _read_header_fields(
    archive: BinaryIO, max_bytes: int
) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line. Return them by lowercase name, with the byte count."""
    fields, name, bytes_read = {}, None, 0
    while bytes_read < max_bytes:
        raw = archive.readline(max_bytes - bytes_read)
        if not raw:
            raise CorruptArchiveError("a header is cut short")
        bytes_read += len(raw)
        line = raw.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        raw_name, colon, value = line.partition(":")
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        elif colon and " " not in raw_name:
            name = raw_name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields, bytes_read


def _encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _base32(digest: Any) -> str:
    return base64.b32encode(digest.digest()).decode()
