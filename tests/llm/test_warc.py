from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from cyclometrics.llm.warc import ARCHIVE_BYTES, _write, read_records, read_warc, record, write_warc


def sha1(data):
    return hashlib.sha1(data).digest()


def test_round_trip_with_revisits_and_long_payloads(spark, tmp_path):
    long = "<p>ö\r\n\r\nWARC/1.1\r\n</p>" * 5000
    rows = [(5, "http://a/ b", long), (3, None, long), (9, "u", "x"), (4, "u", None), (2, "u", ""), (7, "u", ""), (None, "u", long), (None, "u", "lone")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, sha1 string").repartition(3)
    chunks = read_warc(write_warc(pages, str(tmp_path / "w"), archive_bytes=200), chunk_bytes=1000).collect()
    payloads, ends = {}, {}
    for c in sorted(chunks, key=lambda c: c.chunk_no):
        assert len(c.data) <= 1000
        key = (c.page_id, c.record_type, c.refers_to)
        payloads[key] = payloads.get(key, b"") + bytes(c.data)
        if c.record_type == "response":
            assert c.payload_digest == base64.b32encode(sha1(payloads[key])).decode() and c.payload_bytes == len(payloads[key])
        if c.is_last:
            ends[key] = c
    text = {r[0]: (r[2] or "").encode() for r in rows if r[2] != "lone"}
    assert set(ends) == {(5, "revisit", 3), (3, "response", None), (9, "response", None), (4, "revisit", 2), (2, "response", None), (7, "revisit", 2), (None, "revisit", 3), (None, "response", None)}
    for (page, kind, _), c in ends.items():
        expected = b"lone" if (page, kind) == (None, "response") else text[page]
        assert (c.payload_bytes, c.payload_digest) == (len(expected), base64.b32encode(sha1(expected)).decode())
        assert payloads[(page, kind, c.refers_to)] == (expected if kind == "response" else b"")


def test_writing_a_long_page_makes_no_copy_of_it(tmp_path):
    page = random.Random(1).randbytes(16 << 20)
    batch = pa.RecordBatch.from_pydict({"page_id": [1], "url": ["u"], "html": [page], "sha1": [sha1(page).hex()], "first": [1]})
    tracemalloc.start()
    try:
        (manifest,) = _write(str(tmp_path), ARCHIVE_BYTES)([batch])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < len(page) / 2
    with gzip.open(manifest["archive"][0].as_py()) as stream:
        assert b"".join(r[5] for r in read_records(stream)) == page


def test_records_have_all_mandatory_fields():
    for refers_to in (None, 7):
        head = b"".join(record(1, "u", b"x", sha1(b"x"), refers_to)).split(b"\r\n\r\n")[0].decode()
        fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
        assert {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"} <= set(fields)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])


def test_truncated_archive_fails():
    data = b"".join(record(1, "u", b"0123456789", sha1(b"0123456789"), None))
    assert len(list(read_records(io.BytesIO(data)))) == 1
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(data[:-9])))
    assert gzip.decompress(gzip.compress(data)) == data


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_warc(write_warc(pages, str(tmp_path / "w"))).count() == 0
