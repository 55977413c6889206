"""Metadata and plain-text records derived from WARC response records.

Each response gives a ``metadata`` record with its HTTP status, headers, title and links, and each with text a
``conversion`` record of it. Both refer to the response by its record id, repeat its target
and date, and carry the digest of the source payload and of their own block. ``warc_record`` writes any of
them in the WARC 1.1 format.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE = ("record_id", "target_uri", "date", "block")
NAMES = (
    "record_id", "type", "refers_to", "concurrent_to", "target_uri", "date", "content_type", "block_digest", "source_digest", "source_headers", "content_length", "block"
)
DERIVED = (
    "record_id string, type string, refers_to string, concurrent_to string, target_uri string, date string, content_type string,"
    " block_digest string, source_digest string, source_headers map<string,string>, content_length long, block binary"
)

MOST_BYTES = 1 << 28
RAW = {"script", "style"}
HIDDEN = {"head", "noscript", "template"}
BREAKS = set("br p div li ul ol tr table h1 h2 h3 h4 h5 h6 article section nav header footer blockquote pre".split())
TAG = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][a-zA-Z0-9]*)|!)")
HREF = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r"\s*\n\s*")
# No character has a number this long, and Python refuses to read the longest.
LONG_NUMBER = re.compile(r"&#(?:[0-9]{9,}|[xX][0-9a-fA-F]{9,});?")
TEXT_TYPE = re.compile(r"text/|application/(?:[\w.-]+\+)?(?:xml|json)\b", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
# Python's codecs for names, source code and errors, which no page is written in.
NOT_FOR_PAGES = {"idna", "punycode", "undefined", "unicode-escape", "raw-unicode-escape", "utf-7"}


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block, usedforsecurity=False).digest()).decode()


def derived_id(source: str, kind: str) -> str:
    """The same id whenever a record is derived again from the same source."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{kind}')}>"


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name, and payload of an HTTP response. Repeated headers are joined."""
    head, mark, payload = block.partition(b"\r\n\r\n")
    if not mark or not head.startswith(b"HTTP/"):
        return "", {}, block
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, payload


def _dechunk(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at, at + 64)) >= 0:
        size = int(body[at:end].partition(b";")[0], 16)
        if size <= 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + size + 4
    return b"".join(parts)


def unpack(payload: bytes, headers: dict[str, str]) -> bytes | None:
    """The payload without chunks and compression; none if that fails or gives more than ``MOST_BYTES``."""
    try:
        if "chunked" in headers.get("transfer-encoding", "").lower():
            payload = _dechunk(payload)
        for coding in reversed(headers.get("content-encoding", "").lower().split(",")):
            if coding.strip() in ("gzip", "x-gzip", "deflate"):
                bare = coding.strip() == "deflate" and payload[:1] != b"\x78"
                payload = zlib.decompressobj(-zlib.MAX_WBITS if bare else zlib.MAX_WBITS + 32).decompress(payload, MOST_BYTES + 1)
            elif coding.strip() not in ("", "identity"):
                return None
    except (ValueError, zlib.error):
        return None
    return payload if len(payload) <= MOST_BYTES else None


def decode(payload: bytes, headers: dict[str, str]) -> str:
    """Text in the declared encoding, or in UTF-8 if that is unknown or none for pages."""
    found = CHARSET.search(headers.get("content-type", "")) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        codec = codecs.lookup(found[1]).name.replace("_", "-") if found else "utf-8"
        return payload.decode("utf-8" if codec in NOT_FOR_PAGES else codec, "replace")
    except (LookupError, UnicodeError):
        return payload.decode("utf-8", "replace")


def _unescape(text: str) -> str:
    return html.unescape(LONG_NUMBER.sub("\ufffd", text))


def read_page(page: str) -> tuple[str | None, list[str], str]:
    """Title, links and visible text of a page, with one line for each block element.

    The page is read once from begin to end. What never closes is looked for only once, so that the time
    stays in proportion to the page: an element without an end tag hides nothing, and a tag without an end is text.
    """
    title, links, seen = None, [], []
    at = shown = 0
    endless: set[str] = set()

    def find(mark: str, start: int) -> int:
        """Where an end mark stands, or -1; a mark that is missing once is missing from then on."""
        found = None if mark in endless else re.compile(re.escape(mark), re.I).search(page, start)
        if not found:
            endless.add(mark)
        return found.start() if found else -1

    while tag := TAG.search(page, at):
        if tag.start() > shown:
            seen.append(page[max(at, shown) : tag.start()])
        comment, closing, name = tag[1], tag[2], (tag[3] or "").lower()
        if comment and (end := find("-->", tag.end())) >= 0:
            seen.append(" ")
            at = end + 3
            continue
        end = find(">", tag.end())
        if end < 0:
            at = tag.start()
            break
        at = end + 1
        if name in BREAKS and at > shown:
            seen.append("\n")
        if closing:
            continue
        if name == "a" and (link := HREF.search(page, tag.end(), end)):
            links.append(_unescape(next(filter(None, link.groups()), "")))
        elif name == "title" and title is None and (close := find("</title", at)) >= 0:
            title = _unescape(page[at:close]).strip()
        elif name in RAW | HIDDEN and (close := find(f"</{name}", at)) >= 0:
            seen.append(" ")
            shown = max(shown, close)
            at = close if name in RAW else at
    seen.append(page[max(at, shown) :])
    return title, links, LINES.sub("\n", BLANKS.sub(" ", _unescape("".join(seen)))).strip()


def derive(record_id: str | None, target: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The metadata record of one response and, if it holds text, the conversion record."""
    status, headers, payload = split_response(block or b"")
    source, body = digest(payload), unpack(payload, headers)
    kind = headers.get("content-type", "")
    about = {"status": status, "headers": headers, "title": None, "links": []}
    blocks = {}
    if body is not None and (TEXT_TYPE.match(kind.strip()) if kind else b"\0" not in body[:1024]):
        text = decode(body, headers)
        if not kind.lower().startswith("text/plain"):
            about["title"], about["links"], text = read_page(text)
        blocks["conversion"] = ("text/plain; charset=utf-8", text.encode("utf-8", "replace"))
    blocks["metadata"] = ("application/json", json.dumps(about, ensure_ascii=False).encode("utf-8", "replace"))
    known = record_id or f"{target}#{source}"
    ids = {kind: derived_id(known, kind) for kind in blocks}
    return [
        (ids[kind], kind, record_id, ids.get("conversion" if kind == "metadata" else "metadata"), target, date, content, digest(made), source, list(headers.items()), len(made), made)
        for kind, (content, made) in blocks.items()
    ]


def derive_records(responses: DataFrame) -> DataFrame:
    """Derived records of response records with ``record_id``, ``target_uri``, ``date`` and ``block``.

    Each has a metadata record. Those of a text type, or of none and without zero bytes, also have a conversion
    record; pictures and what can't be unpacked (unknown or broken compression, or over 256 MB) have none.
    Other columns are ignored. A null or empty block gives records without text; blocks that aren't HTTP
    count as payload. An unknown encoding counts as UTF-8. Repeated responses give repeated records with the same ids.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [record for row in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True) for record in derive(*row)]
                text, mapping = pa.string(), pa.map_(pa.string(), pa.string())
                kinds = [text] * 9 + [mapping, pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=NAMES)

    return responses.select(*[F.col(f"`{name}`") for name in RESPONSE]).mapInArrow(convert, DERIVED)


def warc_record(record: dict) -> bytes:
    """One derived record as it stands in a WARC file."""
    fields = {
        "WARC-Type": record["type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Refers-To": record["refers_to"],
        "WARC-Concurrent-To": record["concurrent_to"],
        "WARC-Target-URI": record["target_uri"],
        "WARC-Date": record["date"],
        "WARC-Block-Digest": record["block_digest"],
        "WARC-Source-Payload-Digest": record["source_digest"],
        "Content-Type": record["content_type"],
        "Content-Length": record["content_length"],
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + record["block"] + b"\r\n\r\n"
