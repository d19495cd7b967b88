"""WARC archives of web pages, and their records read back as a table of chunks.

Writing: every task streams its pages into archives of its own in a shared
folder, each record a gzip member that is compressed piece by piece. A payload is stored once, by the page with
the smallest id; other pages with the same payload become revisit records. A
repeated or lost task writes new files, and only the files that the manifest
names are part of the archive.

Reading: every record comes back as rows (record, chunk number, bytes). A
payload is read, hashed and handed on in pieces, so the memory needed does not
depend on its length. Each row carries the length and SHA-1 of the payload up
to and including its chunk; those of the last chunk are the payload's.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.sources.storage import ensure_checkpoint_dir, new_work_dir
from cyclometrics.sources.tables import read_table

#: Payload bytes in one row of the chunk table.
CHUNK_BYTES = 1 << 20
#: An archive is closed and another begun once it is this long.
ARCHIVE_BYTES = 1 << 30

MANIFEST = "archive string, n_records long"
CHUNKS = (
    "page_id long, url string, record_type string, refers_to long, chunk_no int, data binary, "
    "is_last boolean, payload_bytes long, payload_digest string"
)


def digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _file(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(number[1]) if number else None


def record(page_id: int | None, url: str | None, payload: bytes | pa.Buffer, sha1: bytes, refers_to: int | None) -> Iterator[bytes | memoryview]:
    """The pieces of one WARC record: a response with its payload, or a revisit of the page ``refers_to`` without it."""
    payload = memoryview(payload)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    stored = payload if refers_to is None else payload[:0]
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": "sha1:" + digest(sha1),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(stored)),
    }
    if refers_to is not None:
        header["WARC-Refers-To"] = _name(refers_to)
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    yield b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + http
    for start in range(0, len(stored), CHUNK_BYTES):
        yield stored[start : start + CHUNK_BYTES]
    yield b"\r\n\r\n"


def _write(folder: str, archive_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, count, written = None, "", 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, sha1, first = (batch.column(c)[i].as_py() for c in ("page_id", "url", "sha1", "first"))
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    system, name = _file(path)
                    out, count = system.open_output_stream(name, compression=None), 0
                refers_to = None if page_id == first else first
                member = zlib.compressobj(6, wbits=zlib.MAX_WBITS | 16)
                for piece in record(page_id, url, batch.column("html")[i].as_buffer(), bytes.fromhex(sha1), refers_to):
                    if packed := member.compress(piece):
                        out.write(packed)
                out.write(member.flush())
                count += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out, written = None, [*written, (path, count)]
        if out is not None:
            out.close()
            written.append((path, count))
        if written:
            yield pa.RecordBatch.from_pydict({"archive": [p for p, _ in written], "n_records": pa.array([n for _, n in written], pa.int64())})

    return run


def write_warc(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record for every row of ``pages`` (page_id, url, html) and return the manifest of archives.

    ``folder`` must be one that every executor can write to. A null html is an
    empty payload. Rows that share the smallest id of a payload are all
    responses, and so are rows without an id whose payload no page with an id has.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"), F.sha1(payload).alias("sha1"))
    firsts = pages.groupBy("sha1").agg(F.min("page_id").alias("first"))
    system, name = _file(folder)
    system.create_dir(name, recursive=True)
    ensure_checkpoint_dir(pages.sparkSession)
    return pages.join(firsts, "sha1").mapInArrow(_write(folder, archive_bytes), MANIFEST).checkpoint()


def _header(stream: BinaryIO) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        key, _, value = line.decode("utf-8", "replace").partition(":")
        found[key.strip().lower()] = value.strip()
    return found


def read_records(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` for an archive; at most one chunk is held at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts here: {line[:40]!r}")
        header = _header(stream)
        end = stream.tell() + int(header["content-length"])
        http = {}
        if header.get("content-type", "").startswith("application/http"):
            stream.readline()
            http = _header(stream)
        left, size, sha1, number = end - stream.tell(), 0, hashlib.sha1(), 0
        about = (_page(header.get("warc-record-id")), header.get("warc-target-uri"), header["warc-type"], _page(header.get("warc-refers-to")))
        if header["warc-type"] == "revisit":
            stated = header.get("warc-payload-digest", "").removeprefix("sha1:")
            yield *about, 0, b"", True, int(http.get("content-length", 0)), stated
        else:
            while left or not number:
                data = stream.read(min(chunk_bytes, left))
                if len(data) < min(chunk_bytes, left):
                    raise EOFError("the archive ends inside a record")
                sha1.update(data)
                left, size = left - len(data), size + len(data)
                yield *about, number, data, not left, size, digest(sha1.digest())
                number += 1
        stream.read(end - stream.tell() + 4)


def _read(chunk_bytes: int):
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.int64(), pa.string()]
    names = [c.split()[0] for c in CHUNKS.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archives in batches:
            for path in archives.column("archive").to_pylist():
                system, name = _file(path)
                rows, held = [], 0
                with system.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in read_records(stream, chunk_bytes):
                        rows.append(row)
                        held += len(row[5]) + 200
                        if held >= 4 * chunk_bytes:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    return run


def read_warc(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives that ``manifest`` names in its column ``archive``."""
    return manifest.select("archive").mapInArrow(_read(chunk_bytes), CHUNKS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in the shared work folder, read the archives back and describe each payload."""
    manifest = write_warc(read_table(spark, folder, "pages"), new_work_dir(spark, "warc"))
    last = read_warc(manifest).where("is_last")
    return last.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
