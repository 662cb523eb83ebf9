"""Serialises and parses the subset of WARC 1.1 (ISO 28500) that the archive jobs use."""

import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
READ_BYTES = 1 << 20
MAX_HEAD_BYTES = 16 << 20
# Standard profile URI for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def build_page_record(
    record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None
) -> bytes:
    """Build an HTML response record, or a headers-only revisit record if `refers_to` is set."""
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_template % len(payload) + RECORD_END + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), uri or "about:blank"
        ),
        "WARC-Payload-Digest": payload_digest(payload),
        **(
            {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": refers_to}
            if refers_to
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def payload_digest(payload: bytes) -> str:
    """Return the payload's digest as `sha256:<hex>`."""
    return f"sha256:{hashlib.sha256(payload).hexdigest()}"


def read_head(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the trailing blank line, or empty bytes at EOF."""
    while (line := stream.readline(MAX_HEAD_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("A record does not start with a WARC version")
    header = bytearray(line)
    while line.strip():
        header += (line := stream.readline(MAX_HEAD_BYTES - len(header)))
        if not line.endswith(b"\n"):
            raise ValueError("A record's header has no end")
    return bytes(header)


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield a record's content block in chunks, using the Content-Length in `fields`."""
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length")
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, READ_BYTES))):
            raise ValueError("The archive ends within a record")
        remaining -= len(chunk)
        yield chunk


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lower-case name."""
    unfolded = (
        header.replace(b"\r\n", b"\n").replace(b"\n ", b" ").replace(b"\n\t", b" ")
    )
    pairs = (
        line.partition(":")
        for line in unfolded.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, colon, value in pairs if colon}


def parse_payload(
    fields: dict[str, str], block: bytes
) -> tuple[bytes | None, int | None, str | None]:
    """Return (payload, size, digest). Revisits have no payload and use their header values."""
    http_headers: dict[str, str] = {}
    if fields.get("content-type", "").startswith("application/http"):
        header, *rest = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_headers = parse_fields(header)
        block = b"".join(rest)
    if fields.get("warc-type") != "revisit":
        return block, len(block), payload_digest(block)
    length = http_headers.get("content-length", "")
    return (
        None,
        int(length) if length.isdecimal() else None,
        fields.get("warc-payload-digest"),
    )
