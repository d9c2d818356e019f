"""Derived records of archived web responses: metadata and plain text.

For each response of a web archive, :func:`derive` makes a metadata record with
the response's HTTP headers, digest, title and links, and, for pages of text, a
conversion record with the plain text. Both name the response they refer to and
keep its address and date. Ids derive from the response's id, so a repeated run
makes the same records.

A response without a block, or whose block is no HTTP message, gets a metadata
record alone; null addresses and dates are left out of the headers. A response
that was archived twice is derived twice.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

FIELDS = ("record_type", "record_id", "refers_to", "target_uri", "date", "content_type", "block_digest", "source_digest", "block")
#: Bytes of responses passed on together.
BATCH_BYTES = 1 << 24

_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section"
    r"|table|td|th|tr|ul)\b[^<>]*>",
    re.I,
)
_TAG = re.compile(r"</?[a-z!?][^<>]*>", re.I)
_TITLE = re.compile(r"<title\b[^<>]*>(.*?)(?:</title|\Z)", re.I | re.S)
_LINK = re.compile(r"<a\b[^<>]*?\shref\s*=\s*(?:\"([^\"<>]*)\"|'([^'<>]*)'|([^\s\"'<>]+))", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)


def digest(block: bytes) -> str:
    """A block's digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def plain_text(html: str) -> str:
    """The text a reader sees: one line per block of the page, white space collapsed, empty lines dropped."""
    text = unescape(_TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub(" ", html))))
    return "\n".join(line for line in map(" ".join, map(str.split, text.split("\n"))) if line)


def _unchunked(body: bytes) -> bytes:
    """A body without the sizes between its chunks; what follows a damaged size is left out."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and (size := re.match(rb"\s*([0-9a-fA-F]{1,8})\s*(?:;|$)", body[at:end])):
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[end + 2 : end + 2 + length])
        at = end + 4 + length
    return b"".join(parts)


def _transferred(lines: list[str], body: bytes) -> bytes:
    """The body as it was before it was compressed and cut for transfer; one that does not fit its head stays as it is."""
    named = dict(line.lower().split(": ", 1) for line in lines[1:] if ": " in line)
    if "chunked" in named.get("transfer-encoding", ""):
        body = _unchunked(body) or body
    if named.get("content-encoding", "") in ("gzip", "x-gzip", "deflate"):
        for wrapped in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with a header of either kind, or bare
            try:
                return zlib.decompressobj(wrapped).decompress(body)
            except zlib.error:
                continue
    return body


def _http(block: bytes) -> tuple[list[str], str | None]:
    """The lines of an HTTP message's head, and its body if that is text."""
    if not block.startswith(b"HTTP/"):
        return [], None
    head, _, body = block.partition(b"\r\n\r\n")
    lines = [" ".join(x.split()) for x in head.decode("latin-1").split("\r\n")]
    kind = next((x for x in lines[1:] if x.lower().startswith("content-type:")), "content-type: text/html")
    if not re.search(r"text/|html", kind, re.I):
        return lines, None
    charset, body = _CHARSET.search(kind), _transferred(lines, body)
    try:
        return lines, body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return lines, body.decode("utf-8", "replace")


def derived(record_id: str, uri: str | None, date: str | None, source: str | None, block: bytes | None) -> Iterator[tuple]:
    """The records derived from one response, as values of ``FIELDS``."""
    lines, body = _http(block or b"")
    source = source or (digest(block) if block is not None else None)
    facts = [("source-digest", source), *(("http-header", line) for line in lines)]
    if body is not None:
        title = _TITLE.search(body)
        facts += [("title", " ".join(unescape(title[1]).split()))] if title else []
        links = (" ".join(unescape(a or b or c).split()) for a, b, c in _LINK.findall(body))
        facts += [("outlink", link) for link in dict.fromkeys(links) if link]
    made = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts if v))]
    if body is not None:
        made.append(("conversion", "text/plain; charset=utf-8", plain_text(body)))
    for kind, content_type, text in made:
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}#{kind}')}>"
        yield kind, own, record_id, uri, date, content_type, digest(text.encode("utf-8", "replace")), source, text


def derive(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derived records of ``responses``: columns record_id, target_uri, date, digest (or null) and block (binary).

    ``keep`` names further columns of the responses to carry along.
    """
    given = ("record_id", "target_uri", "date", "digest", "block")
    responses = responses.select(*keep, *given)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                some = batch.slice(start, 200)
                rows, at = [], []
                for i, values in enumerate(zip(*[some.column(len(keep) + k) for k in range(len(given))], strict=True)):
                    for record in derived(*[v.as_py() for v in values]):
                        rows.append(record)
                        at.append(i)
                made = [pa.array(c, pa.string()) for c in zip(*rows, strict=True)]
                carried = [some.column(k).take(pa.array(at, pa.int64())) for k in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*carried, *made], [*keep, *FIELDS])

    kinds = [f"`{c}` {responses.schema[c].dataType.simpleString()}" for c in keep]
    return responses.mapInArrow(run, ", ".join([*kinds, *(f"{f} string" for f in FIELDS)]))


def serialize(record: dict[str, str | None]) -> bytes:
    """One derived record in the archive's own format, compressed as a member of its own."""
    block = (record["block"] or "").encode("utf-8", "replace")
    names = {
        "WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri", "WARC-Date": "date", "Content-Type": "content_type",
        "WARC-Block-Digest": "block_digest",
    }
    head = "".join(f"{name}: {record[field]}\r\n" for name, field in names.items() if record[field])
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", mtime=0)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive file, compressed or not, one at a time."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """The response records of the archive files at ``path``.

    Each file, of 2 GB at most, is read by one task, which holds it as stored and
    passes its records on in small batches.
    """
    names = ["record_id", "target_uri", "date", "digest", "block"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [pa.string()] * 4 + [pa.binary()])], names)

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for h, block in parse(content.as_py()):
                    if h.get("warc-type") == "response":
                        rows.append((*map(h.get, ("warc-record-id", "warc-target-uri", "warc-date", "warc-block-digest")), block))
                        size += len(block)
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, "record_id string, target_uri string, date string, digest string, block binary")
