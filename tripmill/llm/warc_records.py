"""Encode and decode WARC/1.1 records (ISO 28500), one gzip member per record to allow random access."""

import base64
import gzip
import hashlib
import string
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END, _SECTION_END = "\r\n", b"\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Compresses nearly as well as the default level, at a third of the cost.
_GZIP_LEVEL = 3


class Record(NamedTuple):
    fields: Mapping[str, object]
    payload: bytes


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def sanitize_target_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection. Falls back to `about:blank`, as records require a URI."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def encode_record(record: Record, content_length: int) -> bytes:
    """Serialize a record as a gzip member, wrapping its payload in an HTTP response. Fields set to None are omitted."""
    block = _HTTP_HEAD % content_length + record.payload
    block_fields = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**record.fields, **block_fields}.items()
        if value is not None
    )
    header = _LINE_END.join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _SECTION_END + block + _SECTION_END, _GZIP_LEVEL, mtime=0
    )


def decode_record(gzip_member: bytes) -> Record:
    """Parse a record written by `encode_record`, raising ValueError on a length or digest mismatch."""
    header, _, body = gzip.decompress(gzip_member).partition(_SECTION_END)
    version, *lines = header.decode().split(_LINE_END)
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    block = body[: int(fields["Content-Length"])]
    if (
        body[len(block) :] != _SECTION_END
        or labelled_digest(block) != fields["WARC-Block-Digest"]
    ):
        raise ValueError(f"record {fields.get('WARC-Record-ID')} is damaged")
    return Record(fields, block.partition(_SECTION_END)[2])
