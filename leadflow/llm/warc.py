"""Web archives: writing pages as WARC records, and reading them back with segments reassembled."""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import materialize

VERSION = b"WARC/1.1\r\n"
# What every record of either version starts with.
_MARK = b"WARC/1."
_RECORD_END = b"\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in HTTP chunks of at most ``size`` bytes.

    A chunk also ends inside every version mark that the payload holds, so
    that in the archive a version line only ever starts a record.
    """
    mark = VERSION.rstrip()
    cuts, at = {0, len(payload)}, payload.find(mark)
    while at >= 0:
        cuts.add(at + 4)
        at = payload.find(mark, at + 4)
    bounds = sorted(cuts | set(range(0, len(payload), size)))
    chunks = [payload[a:b] for a, b in zip(bounds, bounds[1:])]
    return b"".join([b"%x\r\n%b\r\n" % (len(c), c) for c in chunks]) + b"0\r\n\r\n"


def unchunked(body: bytes, truncated: bool = False) -> bytes:
    """The payload of an HTTP body in chunked framing; chunk extensions and trailers are skipped.

    Of a ``truncated`` body, the part that is there.
    """
    chunks, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        if end < 0 and truncated:
            return b"".join(chunks)
        if end < 0:
            raise ValueError("a chunk is missing")
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(chunks)
        chunk = body[end + 2 : end + 2 + size]
        at = end + 2 + size
        if truncated and len(chunk) < size:
            return b"".join([*chunks, chunk])
        if not truncated and (len(chunk) != size or body[at : at + 2] != b"\r\n"):
            raise ValueError("a chunk is cut short")
        chunks.append(chunk)
        at += 2


def _record(fields: dict[str, object], block: bytes = b"") -> bytes:
    """A record without its version line and its last line feed, which the text writer adds."""
    head = "".join([f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items()])
    return VERSION + head.encode() + b"\r\n" + block + _RECORD_END[:-1]


def page_records(
    record: int, page_id: object, url: str | None, payload: bytes, digest: str, original: object, segment_bytes: int
) -> list[bytes]:
    """The records of one page: a revisit, or a response in as many segments as it takes."""
    name = f"<urn:page-record:{record}>"
    fields: dict[str, object] = {"WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z"}
    fields |= {"WARC-Target-URI": "".join((url or "urn:none").split()), "WARC-Payload-Digest": f"sha256:{digest}"}
    if page_id is not None:
        fields["X-Page-ID"] = page_id
    if original is not None:
        return [_record({"WARC-Type": "revisit", **fields, "WARC-Profile": _SAME_PAYLOAD, "X-Refers-To-Page-ID": original})]
    block = _HTTP_HEAD + chunked(payload, segment_bytes // 2)
    fields = {"WARC-Type": "response", **fields, "Content-Type": "application/http; msgtype=response"}
    if len(block) <= segment_bytes:
        return [_record(fields, block)]
    records, starts = [], range(0, len(block), segment_bytes)
    for number, start in enumerate(starts, 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page-record:{record}:{number}>", "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Segment-Origin-ID": name}
        if number == len(starts):
            fields["WARC-Segment-Total-Length"] = len(block)
        records.append(_record(fields | {"WARC-Segment-Number": number}, block[start : start + segment_bytes]))
    return records


def write_warc(
    pages: DataFrame, path: str, min_revisit_bytes: int = 100, segment_bytes: int = 32768, id_col: str = "page_id",
    url_col: str = "url", html_col: str = "html",
) -> None:
    """Writes a record for each page to gzipped archives under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is a response and the others revisit it. Payloads are
    the html in UTF-8, null as empty, in chunked framing; a response longer
    than ``segment_bytes`` is split over continuation records. Rows that share
    the smallest id are all responses, as are rows without an id.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    first = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    # Written, so that the join stands alone and Spark can split a payload that many pages share.
    first = materialize(first, "first-payloads")
    original = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    joined = rows.join(first, "digest", "left").select(
        F.monotonically_increasing_id().alias("record"), "page_id", "url", "payload", "digest", original.alias("original")
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [r for row in zip(*batch.columns) for r in page_records(*(v.as_py() for v in row), segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], names=["value"])

    written = joined.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    written.write.option("compression", "gzip").text(path)


def _head(record: bytes, end: int) -> dict[str, str]:
    """The named fields between a record's version and ``end``, names in lower case and folded values on one line."""
    lines = re.sub(rb"\r\n[ \t]+", b" ", record[:end]).decode("utf-8", "replace").split("\r\n")
    named = [line.partition(":") for line in lines[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in named}


def split_records(pieces: Iterable[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record, from (file, piece) for each part of the archives between two marks.

    A page may hold the mark itself. Its record is then shorter than it states,
    and takes in the pieces that follow in the same file.
    """
    file, parts, size, block_start, needed, fields = None, [], 0, 0, None, {}

    def whole() -> tuple[dict[str, str], bytes]:
        if needed is None or size < needed:
            raise ValueError(f"a record is cut short in {file}: {parts[0][:200]!r}")
        return fields, b"".join(parts)[block_start:needed]

    for origin, piece in pieces:
        if parts and origin == file and (needed is None or size < needed):
            parts.append(_MARK + piece)
            size += len(_MARK) + len(piece)
        else:
            if parts:
                yield whole()
            # Nothing stands before the first mark of a file.
            file, parts, size, needed = origin, [piece] if piece else [], len(piece), None
        if parts and needed is None:
            start = b"".join(parts)
            end = start.find(_RECORD_END)
            if end >= 0:
                fields, block_start = _head(start, end), end + len(_RECORD_END)
                needed = block_start + int(fields["content-length"])
    if parts:
        yield whole()


def http_payload(block: bytes, truncated: bool = False) -> bytes:
    """The body of an HTTP response, out of its chunks if its head names chunked framing."""
    head, _, body = block.partition(_RECORD_END)
    framed = re.search(rb"\r\ntransfer-encoding:[^\r\n]*chunked", head, re.IGNORECASE)
    return unchunked(body, truncated) if framed else body


def matches_digest(payload: bytes, digest: str | None) -> bool:
    """Whether ``payload`` has the stated digest: SHA-1 or SHA-256, in hex or base 32. Others aren't checked."""
    algorithm, _, stated = (digest or "").partition(":")
    if algorithm.lower() not in ("sha1", "sha256"):
        return True
    found = hashlib.new(algorithm.lower(), payload).digest()
    return stated.lower() in (found.hex(), base64.b32encode(found).decode().lower(), base64.b32encode(found).decode().lower().rstrip("="))


_FIELDS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "url": "warc-target-uri", "digest": "warc-payload-digest",
    "content_type": "content-type", "truncated": "warc-truncated", "refers_to_record": "warc-refers-to", "page_id": "x-page-id",
    "refers_to": "x-refers-to-page-id", "origin": "warc-segment-origin-id", "segment": "warc-segment-number",
    "total": "warc-segment-total-length",
}
# The record types that hold a page or stand for one.
_PAGE_TYPES = ("response", "resource", "conversion", "revisit", "continuation")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the gzipped web archives of versions 1.0 and 1.1 under ``path``, whoever wrote them.

    Columns: ``record_type``, ``record_id``, ``url``, ``digest`` (as stated in
    the record, without the algorithm), ``refers_to_record``, ``payload`` (null
    for revisits), and ``page_id`` and ``refers_to``, the page ids that
    :func:`write_warc` adds. Records about the crawl itself, such as requests,
    are left out. Archives are streamed record by record, never held whole.
    Segments are grouped by the record they continue and ordered by number; a
    record that is cut short, lacks a segment or has another total length than
    stated fails the read, as does a payload that doesn't match its digest. A
    record marked as truncated gives what it has, unchecked.
    """
    files = spark.read.option("lineSep", _MARK.decode()).text(path)
    raw = files.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((f.as_py(), v.as_py()) for batch in batches for f, v in zip(*batch.columns))
        pages = (r for r in split_records(pieces) if r[0].get("warc-type") in _PAGE_TYPES)
        while some := list(itertools.islice(pages, 256)):
            columns = [pa.array([fields.get(f) for fields, _ in some], pa.string()) for f in _FIELDS.values()]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([b for _, b in some], pa.binary())], names=[*_FIELDS, "block"])

    records = raw.mapInArrow(parse, ", ".join(f"{c} string" for c in _FIELDS) + ", block binary")
    return _decoded(_reassembled(records))


def _reassembled(records: DataFrame) -> DataFrame:
    """Whole records; only those in segments are shuffled."""
    head = [c for c in _FIELDS if c not in ("origin", "segment", "total")]
    segment = F.struct(F.col("segment").cast("int").alias("number"), "block", "total", F.struct(*head).alias("head"))
    groups = (
        records.where("segment is not null")
        .groupBy(F.coalesce("origin", "record_id").alias("origin"))
        .agg(F.sort_array(F.collect_list(segment)).alias("s"))
    )
    block = F.aggregate("s", F.lit(b""), lambda whole, x: F.concat(whole, x["block"]))
    stated = F.element_at("s", -1)
    joined = groups.select("origin", "s", block.alias("block"))
    complete = (
        (F.element_at("s", 1)["number"] == 1)
        & (stated["number"] == F.size("s"))
        & F.coalesce(stated["total"].cast("long") == F.length("block"), F.lit(False))
    )
    checked = F.when(complete, F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing of record "), "origin")).cast("binary")
    )
    whole = joined.select(F.element_at("s", 1)["head"].alias("head"), checked.alias("block")).select("head.*", "block")
    return records.where("segment is null").select(*whole.columns).unionByName(whole)


def _payload(kind: str, content_type: str | None, truncated: str | None, digest: str | None, block: bytes) -> bytes | None:
    if kind == "revisit":
        return None
    is_http = kind == "response" and (content_type or "application/http").lower().startswith("application/http")
    payload = http_payload(block, bool(truncated)) if is_http else block
    if not truncated and not matches_digest(payload, digest):
        raise ValueError(f"a payload doesn't match its digest {digest}")
    return payload


def _decoded(records: DataFrame) -> DataFrame:
    """Payloads out of their HTTP responses, checked against their digests."""
    kept = ["record_type", "record_id", "url", "digest", "refers_to_record", "page_id", "refers_to"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = (batch.column(c) for c in ("record_type", "content_type", "truncated", "digest", "block"))
            payloads = [_payload(*(v.as_py() for v in row)) for row in zip(*inputs)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(payloads, pa.binary())], names=[*kept, "payload"])

    rows = records.mapInArrow(run, ", ".join(f"{c} string" for c in kept) + ", payload binary")
    changed = {"digest": F.substring_index("digest", ":", -1), "page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")}
    return rows.withColumns(changed)
