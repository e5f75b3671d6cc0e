"""Byte-level parsing and serialization of WARC records (ISO 28500) and their HTTP responses."""

import gzip
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import NamedTuple

RECORD_END = "\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_LINE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)


class CorruptWarcError(ValueError):
    """Raised when an archive or record is malformed. The message gives the reason."""


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def number(self, name: str) -> int | None:
        """Parse a field as a 64-bit integer, returning None if it is missing or invalid."""
        value = self.fields.get(name, "")
        is_int64 = (
            re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        )
        return int(value) if is_int64 else None


def compute_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record. The caller must append the ``RECORD_END`` terminator."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length can't trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 20))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise CorruptWarcError("archive cut short")
    return b"".join(chunks)


def parse_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, decompressing one record at a time."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptWarcError("not a record")
            header = Record(_read_fields(stream), b"")
            length = header.number("content-length")
            if length is None or length < 0:
                raise CorruptWarcError("record without a length")
            yield header._replace(block=_read_block(stream, length))
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptWarcError("broken compression") from error


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_line := _CHUNK_LINE.match(body, offset):
        chunk_end = size_line.end() + int(size_line[1], 16)
        if chunk_end == size_line.end():
            return b"".join(chunks)
        if not (line_end := _LINE_END.match(body, chunk_end)):
            break
        chunks.append(body[size_line.end() : chunk_end])
        offset = line_end.end()
    raise CorruptWarcError("broken chunk framing")


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body with transfer encoding removed and any content encoding left intact."""
    if not (header_end := _HEADER_END.search(message)):
        raise CorruptWarcError("broken HTTP head")
    body = message[header_end.end() :]
    return (
        decode_chunked(body)
        if _CHUNKED.search(message, 0, header_end.start())
        else body
    )
