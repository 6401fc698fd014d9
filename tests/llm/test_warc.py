import base64
import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from leadflow.llm.warc import VERSION, chunked, read_warc, unchunked, write_warc
from leadflow.session import new_work_path

PARTS = st.sampled_from([b"WARC/1.1", b"\r\n", b"WARC", b"/1.1\r\n", b"0\r\n\r\n", b"\x00\xff", b"abc"])


@given(st.lists(PARTS).map(b"".join), st.integers(1, 20))
def test_chunks_round_trip(payload, size):
    body = chunked(payload, size)
    assert VERSION not in body and unchunked(body) == payload


def test_trailers_and_extensions_are_skipped():
    assert unchunked(b"3;a=b\r\nabc\r\n0\r\nX: y\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        unchunked(b"9\r\nabc\r\n0\r\n\r\n")


def test_pages_round_trip(spark):
    page = "<p>é</p>" * 20
    tricky = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc" * 4
    long_page = "😀<b>WARC/1.1\r\n" * 30_000
    rows = [
        (5, "http://a.example/", page, "x"), (3, "http://b.example/", page, "x"), (8, None, page, None), (9, "u r l\r\n", "short", "x"),
        (10, "u", "short", "x"), (11, "u", None, "x"), (12, "u", "", "x"), (13, "u", tricky, "x"), (14, "u", long_page, "x"),
        (15, "u", long_page, "x"), (16, "u", "y" * 70_000, "x"), (3, "u", page, "x"), (None, "u", page, "x"),
    ]
    path = new_work_path(spark, "warc-test")
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), path)
    got = sorted(((r.page_id or 0, r.record_type, r.refers_to, r.digest, r.payload and bytes(r.payload)) for r in read_warc(spark, path).collect()), key=repr)
    first = {page: 3, long_page: 14}
    expected = []
    for i, _, html, _ in rows:
        payload = (html or "").encode()
        again = i is not None and html in first and first[html] != i
        expected.append((i or 0, "revisit" if again else "response", first[html] if again else None, hashlib.sha256(payload).hexdigest(), None if again else payload))
    assert got == sorted(expected, key=repr)


def test_missing_segment_fails(spark):
    path = new_work_path(spark, "warc-test")
    write_warc(spark.createDataFrame([(1, "u", "z" * 90_000)], "page_id long, url string, html string"), path)
    records = spark.read.option("lineSep", VERSION.decode()).text(path).where("value <> ''")
    cut = new_work_path(spark, "warc-test")
    kept = records.where("value not like '%Segment-Number: 2%'").selectExpr(f"concat('{VERSION.decode().strip()}\r\n', substring(value, 1, length(value) - 1)) value")
    kept.write.text(cut)
    with pytest.raises(PySparkException, match="segments are missing"):
        read_warc(spark, cut).collect()


def test_empty_table(spark):
    path = new_work_path(spark, "warc-test")
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_warc(spark, path).collect() == []


def _foreign(kind, block, version="1.0", **fields):
    """A record as other tools write it; the site and its pages are made up for the test."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{kind}>", "content-length": len(block)} | {k.replace("_", "-"): v for k, v in fields.items()}
    return f"WARC/{version}\r\n".encode() + "".join(f"{k}:  {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_tools(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n"
    quoting = b"see WARC/1.0\r\nWARC-Type: response\r\n\r\nand WARC/1.1" * 3
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(quoting).digest()).decode()
    http_type = {"content-TYPE": "application/http;\r\n msgtype=response"}
    records = [
        _foreign("warcinfo", b"software: x\r\n"),
        _foreign("request", b"GET / HTTP/1.1\r\n\r\n"),
        _foreign("response", http + b"\r\n" + quoting, WARC_Target_URI="http://a.example/WARC/1.0/x", warc_payload_digest=sha1, **http_type),
        _foreign("response", http + b"transfer-encoding: Chunked\r\n\r\n3\r\nabc\r\n0\r\n\r\n", "1.1", WARC_Target_URI="b", **http_type),
        _foreign("response", http + b"Transfer-Encoding: chunked\r\n\r\n9\r\nabcd", WARC_Target_URI="c", WARC_Truncated="length", WARC_Payload_Digest="sha1:X"),
        _foreign("response", b"10.0.0.1", WARC_Target_URI="dns:d", Content_Type="text/dns"),
        _foreign("resource", b"\x00\xff\r\n\r\n", WARC_Target_URI="e"),
        _foreign("revisit", http, WARC_Target_URI="f", WARC_Refers_To="<urn:response>"),
        _foreign("metadata", b""),
    ]
    # One compressed stream for each record in the first file, one for all in the second.
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    expected = {
        "http://a.example/WARC/1.0/x": quoting, "b": b"abc", "c": b"abcd", "dns:d": b"10.0.0.1", "e": b"\x00\xff\r\n\r\n", "f": None,
    }
    rows = read_warc(spark, str(tmp_path)).collect()
    assert len(rows) == 12 and all((r.payload if r.payload is None else bytes(r.payload)) == expected[r.url] for r in rows)
    assert {r.refers_to_record for r in rows if r.record_type == "revisit"} == {"<urn:response>"}


def test_damaged_archives_fail(spark, tmp_path):
    page = _foreign("response", b"HTTP/1.1 200 OK\r\n\r\nabc", WARC_Payload_Digest=f"sha256:{hashlib.sha256(b'abd').hexdigest()}")
    for name, data, message in (("digest", page, "match its digest"), ("short", page[:-8], "cut short"), ("other", b"no archive", "cut short")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "x.warc.gz").write_bytes(gzip.compress(data))
        with pytest.raises(PySparkException, match=message):
            read_warc(spark, str(tmp_path / name)).collect()
