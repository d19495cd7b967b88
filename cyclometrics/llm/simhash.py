"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where more than half of the hashes of a text's
word shingles have it set. Two fingerprints that differ in at most three of 64
bits differ in at most one bit of one 32-bit half. So every distinct
fingerprint is listed in a table under both halves, and looks up the small
Hamming ball around each of its own halves: the half itself and the halves
with one more bit set (the fingerprint on the other side of such a pair has
that bit, so one direction finds every pair). Matches are kept if the whole
fingerprints are close enough.

Texts are reduced to distinct fingerprints before any pair is formed, so
copies cost nothing, and a fingerprint's partners are bounded by the Hamming
ball, not by the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.llm.common import column
from cyclometrics.llm.components import connected_components
from cyclometrics.sources.storage import ensure_checkpoint_dir
from cyclometrics.sources.tables import read_table

SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    counts = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(shingle: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([simhash(t.as_py(), shingle) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), values], names=["id", "fp"])

    return run


def close_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (a, b) of the distinct values in column ``fp`` that differ in 1 to ``max_bits`` (at most 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one-bit balls find distances up to 3 bits")
    halves = F.array(F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)))
    listed = fingerprints.select("fp", F.posexplode(halves).alias("half", "value"))
    more = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.col("value").bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    ball = F.array_union(F.array("value"), more)
    probes = listed.select(F.col("fp").alias("a"), "half", F.explode(ball).alias("near"), "value")
    table = listed.select(F.col("fp").alias("b"), F.col("half").alias("in_half"), F.col("value").alias("found"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = (F.col("near") != F.col("value")) | (F.col("a") < F.col("b"))
    return probes.join(table, (F.col("half") == F.col("in_half")) & (F.col("near") == F.col("found")) & close & once).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Fingerprint every text and name its group of near copies.

    Returns one row for each row of ``docs``: its id, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id that links of at
    most ``max_bits`` differing bits reach, the row's own included.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case; a text of fewer than ``shingle`` words is one shingle, and a null or
    blank text has fingerprint zero and is linked like any other. Rows without
    an id get the group of their fingerprint, which is null if no row of the
    group has an id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    marked = texts.mapInArrow(_fingerprints(shingle), f"id {texts.schema['id'].dataType.simpleString()}, fp long").checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(close_fingerprints(distinct.select("fp"), max_bits), "a", "b")
    grouped = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    found = grouped.join(least, "root").select("fp", "component_id")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return marked.join(found, "fp").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
