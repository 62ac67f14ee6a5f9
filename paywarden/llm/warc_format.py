"""Encode and decode individual WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from io import BytesIO
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 1

_GZIP_WBITS = 31
_VERSION_PATTERN = re.compile(rb"WARC/[0-9]\.[0-9]+\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\r\ncontent-length: *([0-9]{1,18})")


class WarcRecord(NamedTuple):
    """A parsed WARC record. A revisit has no payload but carries the size and digest of the original payload."""

    record_type: str | None
    record_id: str | None
    url: str | None
    page_id: int | None
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return b32encode(sha1(payload).digest()).decode()


def encode_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
    compressed: bool,
) -> bytes:
    """Encode a response record, or a revisit of the page `refers_to`. Invalid URI characters are percent-encoded."""
    digest = payload_digest(payload)
    is_revisit = refers_to is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + BLANK_LINE
    return zlib.compress(record, GZIP_LEVEL, _GZIP_WBITS) if compressed else record


def find_next_record_offset(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the offset of the next record, or None if no well-formed record starts at `offset`."""
    file.seek(offset)
    if compressed:
        prefix = b""
        try:
            for chunk in _inflate(file):
                prefix += chunk[: len(PLAIN_MAGIC) - len(prefix)]
        except zlib.error:
            return None
        return file.tell() if prefix == PLAIN_MAGIC else None
    fields = _read_header(file)
    if (
        fields is None
        or (block_end := file.tell() + int(fields["content-length"])) > file_size
    ):
        return None
    file.seek(block_end)
    return file.tell() if file.read(len(BLANK_LINE)) == BLANK_LINE else None


def decode_records(data: bytes, compressed: bool) -> Iterator[WarcRecord]:
    """Decode the bytes between two record boundaries. A single gzip member may contain multiple records."""
    file = BytesIO(zlib.decompress(data, _GZIP_WBITS) if compressed else data)
    while file.tell() < len(file.getbuffer()):
        fields = _read_header(file)
        block = file.read(int(fields["content-length"])) if fields else b""
        if not fields or file.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError("a gzip member holds a malformed WARC record")
        yield _parse_record(fields, block)


def _parse_record(fields: dict[str, str], block: bytes) -> WarcRecord:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    if fields.get("warc-type") == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        payload_fields = (
            length_match and int(length_match[1]),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            None,
        )
    else:
        payload_fields = len(payload), payload_digest(payload), payload
    page_ids = [
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    ]
    return WarcRecord(
        *map(fields.get, ("warc-type", "warc-record-id", "warc-target-uri")),
        *page_ids,
        *payload_fields,
    )


def _read_header(file: BinaryIO) -> dict[str, str] | None:
    if not _VERSION_PATTERN.fullmatch(file.readline(16)):
        return None
    fields, name = {}, None
    while (line := file.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        fields[name := name.lower()] = value.strip()
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _inflate(file: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the file positioned at the end of the member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (data := file.read(8192)):
            raise zlib.error("the member is cut off")
        yield decompressor.decompress(data)
    file.seek(file.tell() - len(decompressor.unused_data))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"
