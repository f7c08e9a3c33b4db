"""Serialisation and parsing of WARC 1.1 records and the HTTP responses they contain."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
# The zlib `wbits` value that selects the gzip format.
GZIP_WBITS = 31
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CHUNK_BYTES = 2**20


class WarcError(ValueError):
    """Raised when an archive is truncated, corrupt or not a WARC file."""


def payload_digest(payload: bytes) -> str:
    """Return the conventional WARC payload digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def html_response_header(content_length: int) -> bytes:
    """Build the HTTP response header for a UTF-8 HTML page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise header fields and a content block as a complete WARC record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at EOF."""
    line = b"\n"
    while line.isspace():
        line = stream.readline(_CHUNK_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"expected a record but found {line[:40]!r}")
    lines, fields, name = [line], {}, None
    while line not in (b"\r\n", b"\n"):
        if not (line := stream.readline()):
            raise WarcError("the archive ends inside the head of a record")
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise WarcError("a record has no valid Content-Length")
    return b"".join(lines), fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the block after a header in chunks. Only Content-Length delimits it, so it may contain any bytes."""
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise WarcError("the archive ends inside the block of a record")
        remaining_bytes -= len(chunk)
        yield chunk


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the body of an HTTP block, or the entire block for other content types."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block
