"""Read and write WARC 1.1 records (ISO 28500), one gzip member per record for random access."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_PAGE_TYPES = ("response", "revisit")
_CHUNK_BYTES = 32 << 10
_INVALID_URI_CHARS = re.compile(r"[^\x21-\x7e]+")


class CorruptRecordError(ValueError):
    """Raised when a record's content doesn't match its headers or its index entry."""


def format_digest(sha1: bytes) -> str:
    """Encode a SHA-1 digest as uppercase Base32, following the WARC convention."""
    return base64.b32encode(sha1).decode()


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    head = _serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
    return gzip.compress(head + block + _BLANK_LINE, compresslevel=4, mtime=0)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: onblock\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(entry: dict, payload: bytes, date: str) -> bytes:
    """Build the record for an index entry. Revisits include HTTP headers but no payload."""
    digest = entry["payload_digest"]
    url = _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), entry["url"] or "about:blank"
    )
    warc_headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": _make_record_id(entry["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": entry["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": entry["payload_bytes"],
    }
    http_head = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if entry["record_type"] == "response":
        return _build_gzip_member(warc_headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(entry["refers_to"], digest),
        "Refers-To-Page-ID": entry["refers_to"],
    }
    return _build_gzip_member(warc_headers | revisit_headers, http_head)


def _parse_payload_digest(headers: dict[str, str]) -> str | None:
    """Return the SHA-1 payload digest in Base32, if present. Some crawlers write it in hex."""
    algorithm, _, value = headers.get("warc-payload-digest", "").upper().partition(":")
    if algorithm != "SHA1":
        return None
    return format_digest(bytes.fromhex(value)) if len(value) == 40 else value


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    return (
        int(headers[name]) if re.fullmatch("-?[0-9]+", headers.get(name, "")) else None
    )


def _parse_page(headers: dict[str, str], body: bytes) -> dict:
    http_headers = {}
    payload = body[: int(headers["content-length"])]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_headers(payload)
    digest = _parse_payload_digest(headers)
    is_response = headers["warc-type"] == "response"
    if is_response:
        expected_digest = digest
        digest = format_digest(hashlib.sha1(payload).digest())
        if expected_digest not in (None, digest):
            raise CorruptRecordError(
                f"The payload of {headers['warc-record-id']} is damaged."
            )
    return {
        "page_id": _parse_int_header(headers, "page-id"),
        "payload_bytes": (
            len(payload)
            if is_response
            else _parse_int_header(http_headers, "content-length")
        ),
        "payload_digest": digest,
        "record_type": headers["warc-type"],
        "refers_to": _parse_int_header(headers, "refers-to-page-id"),
        "target_uri": headers["warc-target-uri"],
        "payload": payload if is_response else None,
    }


def parse_record(member: bytes) -> dict:
    """Parse a gzipped page record, validating a response's payload against its digest."""
    return _parse_page(*_parse_headers(gzip.decompress(member)))


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, buffering one at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or file.read(_CHUNK_BYTES)):
                raise CorruptRecordError(
                    f"The file ends within the record at {offset}."
                )
            parts.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield offset, length, b"".join(parts)
        offset += length


def scan_pages(file: BinaryIO) -> Iterator[dict]:
    """Yield a file's parsed response and revisit records with their `offset` and `length`."""
    for offset, length, content in _iter_gzip_members(file):
        headers, body = _parse_headers(content)
        if body[int(headers["content-length"]) :].strip():
            raise CorruptRecordError(
                f"The records from {offset} on aren't compressed one by one."
            )
        if headers["warc-type"] in _PAGE_TYPES:
            yield _parse_page(headers, body) | {"offset": offset, "length": length}
