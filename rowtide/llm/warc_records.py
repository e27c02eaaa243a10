"""Build and parse WARC 1.1 (ISO 28500) records, each compressed as a gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

COMPRESSION_LEVEL = 4
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"


class Capture(NamedTuple):
    """A single fetch of a page. ``date`` is in ISO 8601 format, e.g. 2024-01-31T08:00:00Z."""

    page_id: int | None
    url: str | None
    date: str

    def target(self) -> str:
        """Return the URL, percent-encoded for safe use in a header."""
        return quote(self.url, _URL_PUNCTUATION) if self.url else "about:blank"

    def record_id(self, digest: str) -> str:
        """Derive a deterministic id from the content, so a revisit can reference its response."""
        name = f"{self.target()} {self.date} {self.page_id} {digest}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload``, only its size and digest."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(capture: Capture, payload: bytes, original: Capture | None) -> bytes:
    """Build a response record with the payload, or a revisit of ``original`` with only HTTP headers."""
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target(),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": original.date,
            "Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    record = _build_header("WARC/1.1", fields) + block + _BLANK_LINE
    return compressor.compress(record) + compressor.flush()


def parse_record(gzip_member: bytes) -> Record:
    """Parse a gzipped record. Raises an error if a response's payload does not match its digest."""
    fields, body = _split_header(zlib.decompress(gzip_member, _GZIP_WBITS))
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(f"The payload of record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        len(payload) if is_response else int(http_headers["Content-Length"]),
        digest,
        payload if is_response else None,
    )


def _build_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _BLANK_LINE


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
