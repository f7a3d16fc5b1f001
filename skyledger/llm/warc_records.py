"""Serialise and parse individual WARC 1.1 response and revisit records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return a page's record id and serialised record: a revisit if ``refers_to`` is set, otherwise a response.

    ``page`` must also contain ``page_id``, ``url``, ``sha1``, ``payload_bytes`` and, for a response, ``payload``.
    """
    digest = _base32(page["sha1"])
    original_page_id = page["refers_to"]
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": _HTML_CONTENT_TYPE, "Content-Length": page["payload_bytes"]},
    )
    block = http_headers + page["payload"] if original_page_id is None else http_headers
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Page-ID": page["page_id"],
    }
    if original_page_id is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_page_id, digest)
        fields["Refers-To-Page-ID"] = original_page_id
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        fields["WARC-Record-ID"],
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE,
    )


def parse_record(data: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset``, verify its digests, and return it with the offset of the next record."""
    fields, block_start = _parse_headers(data, offset)
    block = data[block_start : block_start + int(fields["Content-Length"])]
    http_headers, payload_start = _parse_headers(block, 0)
    payload = block[payload_start:] if fields["WARC-Type"] == "response" else None
    for name, content in ("WARC-Block-Digest", block), ("WARC-Payload-Digest", payload):
        if (
            content is not None
            and fields[name] != f"sha1:{_base32(hashlib.sha1(content).digest())}"
        ):
            raise ValueError(f"{fields['WARC-Record-ID']} does not match its {name}")
    record = {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "refers_to": int(fields["Refers-To-Page-ID"]) if payload is None else None,
        "payload_bytes": (
            int(http_headers["Content-Length"]) if payload is None else len(payload)
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload,
    }
    return record, block_start + len(block) + len(_BLANK_LINE)


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id, so revisits can reference responses from other tasks and retries give the same ids."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, offset)
    return dict(
        line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)
