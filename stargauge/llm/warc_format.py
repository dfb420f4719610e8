"""Encode and decode WARC 1.1 records. Each record is a separate gzip member, allowing random access by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for null URLs, since WARC requires a target URI.
_UNKNOWN_URL = "urn:x-unknown:url"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEAD_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_READ_BYTES = 1 << 14


def payload_digest(payload: bytes) -> str:
    """Return the uppercase base32 SHA-1 digest that identifies a payload in an archive."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record: Mapping[str, Any], compression_level: int) -> bytes:
    """Serialize a response or revisit as a gzip member. Revisits include the HTTP headers but no payload."""
    is_revisit = record["record_type"] == "revisit"
    block = (
        record["http_head"] if is_revisit else record["http_head"] + record["payload"]
    )
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": _escape_url(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record["refers_to_id"],
            "WARC-Refers-To-Target-URI": _escape_url(record["refers_to_url"]),
            "WARC-Refers-To-Date": record["refers_to_date"],
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *[
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ],
        ]
    )
    return gzip.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        mtime=0,
    )


def decode_record(member: bytes) -> dict[str, Any] | None:
    """Parse a decompressed response or revisit into a dict. Return None for other record types."""
    header, _, body = member.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or not 0 <= length <= len(body)
        or body[length:].strip(b"\r\n")
    ):
        raise ValueError("A gzip member does not hold exactly one WARC record.")
    if fields.get("warc-type") not in ("response", "revisit"):
        return None

    block = body[:length]
    is_http = fields.get("content-type", "").startswith("application/http")
    head_end = _HTTP_HEAD_END_PATTERN.search(block) if is_http else None
    http_head, payload = (
        (block[: head_end.end()], block[head_end.end() :])
        if head_end
        else (None, block)
    )
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = (
        expected_digest.upper()
        if algorithm.lower() == "sha1" and len(expected_digest) == 32
        else None
    )
    if fields["warc-type"] == "revisit":
        payload = None
    else:
        expected_digest = digest
        digest = payload_digest(payload)
        if expected_digest not in (None, digest):
            raise ValueError(
                f"The payload of {fields.get('warc-record-id')} does not match its digest."
            )
    url = fields.get("warc-target-uri")
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": None if url == _UNKNOWN_URL else url,
        "date": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to_id": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "http_head": http_head,
        "payload": payload,
    }


def iter_gzip_members(stream: BinaryIO, offset: int = 0) -> Iterator[tuple[int, bytes]]:
    """Yield each gzip member's offset and decompressed bytes, starting at ``offset``. Buffers one member at a time."""
    stream.seek(offset)
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        start = offset
        chunks = []
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {start}."
                )
            chunks.append(decompressor.decompress(buffer))
            offset += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield start, b"".join(chunks)


def _escape_url(url: str | None) -> str:
    return (
        _UNKNOWN_URL
        if url is None
        else _INVALID_URL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", url)
    )
