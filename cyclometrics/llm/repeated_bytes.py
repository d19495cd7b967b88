"""Removal of byte strings that occur more than once, by suffix sorting of the places where repeats can be.

1. Every window of ``width`` bytes is assigned to its anchor, the run of
   ``ANCHOR`` bytes in it with the smallest hash. Equal windows have equal
   anchors, and neighbouring windows mostly share one, so a text becomes few
   pieces, each the windows of one anchor. Only pieces whose anchor occurs
   twice in the corpus go on.
2. Equal pieces are counted and reduced to one. Whatever occurs twice as a
   whole is a repeat; so pieces that many copies share are stored once.
3. Distinct pieces are dealt out by anchor. Each task sorts all suffixes of
   its pieces column by column (see ``repeated_windows``), and finds the
   windows that start in more than one place.
   An anchor with more than ``SORTED_TOGETHER`` distinct pieces, as at the edges
   of a passage that very many texts share, is no task's burden: its windows
   are counted one by one.
4. The bytes under repeated windows are cut from their texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.llm.common import packed, row_and, shuffle_width, stored, text_steps, unpacked
from cyclometrics.llm.parcels import GATHERED, Gatherer
from cyclometrics.llm.repeated_passages import BLOCK_PARCEL, NO_ID, match_blocks, settle_blocks
from cyclometrics.llm.suffix_collection import repeated_starts
from cyclometrics.llm.word_windows import RunHash, least_from
from cyclometrics.sources.tables import read_table

#: Bytes of an anchor.
ANCHOR = 32
HASH, CHECK = RunHash(11), RunHash(12)

#: Symbols that make up a window when suffixes are sorted.
BLOCKS = 8
#: Distinct pieces of one anchor that are sorted in one task.
SORTED_TOGETHER = 20_000

RUNS = "one long, two long, runs array<struct<start:bigint,end:bigint>>"
PIECES = "part int, anchor long, one long, two long, piece binary, id long, tag long, start long, n_windows int, lead int"


def pieces(data: np.ndarray, offsets: np.ndarray, width: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, anchor hash and place of the anchor for every piece."""
    n = len(data) - width + 1
    if n <= 0:
        return *(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.arange(len(data) - anchor + 1)
    hashes = HASH.runs(HASH.letters[data], at, at + anchor)
    # Hash and place in one number: the first of equal anchors counts. Places repeat every 2**22 bytes, windows are shorter.
    turn = np.uint64((1 << 22) - 1)
    marked = (hashes & ~turn) | (at.astype(np.uint64) & turn)
    least = least_from(marked, width - anchor + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + width <= offsets[text + 1]
    new = np.flatnonzero(inside & ((np.diff(least, prepend=~least[:1]) != 0) | (np.diff(text, prepend=-1) != 0)))
    stop = np.append(new[1:], n)
    stop = np.minimum(stop, offsets[text[new] + 1] - width + 1)
    place = new + ((least[new] - new.astype(np.uint64)) & turn).astype(np.int64)
    return text[new], new, stop - new, hashes[place], place - new


def _register(width: int, anchor: int, parts: int):
    """Task: the anchors of all pieces."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Gatherer(4)
        for batch in batches:
            ids, tags = (batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("id", "tag"))
            for row, end, data, offsets in text_steps(batch.column("text")):
                text, first, _, hashes, _ = pieces(data, offsets, width, anchor)
                seen.add(ids[row:end][text], tags[row:end][text], first - offsets[text], hashes)
                if seen.size >= GATHERED // 4:
                    found = seen.take()
                    yield settle_blocks(found[3], *found, parts)
        if seen.size:
            found = seen.take()
            yield settle_blocks(found[3], *found, parts)

    return run


def _cut_out(width: int, anchor: int, parts: int):
    """Task: the pieces with a repeated anchor; bytes that a step has sent once are not sent again."""
    names = [c.split()[0] for c in PIECES.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = (batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("id", "tag"))
            hits = batch.column("starts")
            for row, end, data, offsets in text_steps(batch.column("text")):
                text, first, n_windows, hashes, lead = pieces(data, offsets, width, anchor)
                own = hits.slice(row, end - row)
                known = np.repeat(offsets[:-1], own.value_lengths().to_numpy()) + own.flatten().to_numpy()
                keep = np.isin(first, known)
                text, first, n_windows, hashes, lead = (x[keep] for x in (text, first, n_windows, hashes, lead))
                stop = first + n_windows + width - 1
                one, two = (h.runs(h.letters[data], first, stop) for h in (HASH, CHECK))
                _, sent = np.unique(one, return_index=True)
                content = np.full(len(first), None, object)
                for i in sent.tolist():
                    content[i] = data[first[i] : stop[i]].tobytes()
                part = (hashes % np.uint64(parts)).astype(np.int32)
                signed = [x.view(np.int64) for x in (hashes, one, two)]
                columns = [part, *signed, pa.array(content, pa.binary()), ids[row:end][text], tags[row:end][text], first - offsets[text], n_windows.astype(np.int32), lead.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return run


def repeated_windows(strings: list[bytes], leads: np.ndarray, width: int) -> list[np.ndarray]:
    """For each piece, the windows that also start elsewhere; ``leads`` are the places of the pieces' anchors.

    Equal windows lie equally far from their anchors. So pieces can be read in
    symbols of an eighth of a window, counted from the anchor, once for every
    phase: a window that starts with a symbol is eight whole symbols.
    """
    block = width // BLOCKS
    sizes = np.array([len(s) for s in strings], np.int64)
    base = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(strings), np.uint8)
    at = np.arange(max(len(data) - block + 1, 0))
    hashes = HASH.runs(HASH.letters[data], at, at + block)
    found = []
    for phase in range(block):
        first = (leads + phase) % block
        counts = np.maximum(sizes - first, 0) // block
        number = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
        coded = pa.array(hashes[np.repeat(base + first, counts) + number * block]).dictionary_encode()
        kind = np.uint16 if len(coded.dictionary) < 0xFFFF else np.uint32
        who, starts = repeated_starts(coded.indices.to_numpy().astype(kind), counts, BLOCKS)
        found.append((who, first[who] + starts * block))
    who, starts = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((starts, who))
    return np.split(starts[order], np.searchsorted(who[order], np.arange(1, len(strings))))[: len(strings)]


def _sort_suffixes(width: int):
    """Group: windows of distinct pieces that start in several places, as runs [start, end) of windows."""

    def run(table: pa.Table) -> pa.Table:
        runs = []
        for starts in repeated_windows(table["piece"].to_pylist(), table["lead"].to_numpy(), width):
            first = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
            last = np.append(first[1:], len(starts)) - 1
            runs.append([{"start": a, "end": b + 1} for a, b in zip(starts[first].tolist(), starts[last[: len(first)]].tolist())])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"one": table["one"], "two": table["two"], "runs": pa.array(runs, kind)})

    return run


def _list_windows(width: int):
    """Task: every window of each piece, by a 128-bit hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_steps(batch.column("piece")):
                sizes = np.diff(offsets) - width + 1
                starts = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                at = starts + np.repeat(offsets[:-1], sizes)
                both = np.stack([h.runs(h.letters[data], at, at + width) for h in (HASH, CHECK)], axis=1)
                names = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(at), [None, pa.py_buffer(both)]).cast(pa.binary())
                who = pa.array(row + np.repeat(np.arange(len(sizes)), sizes))
                yield pa.RecordBatch.from_arrays([names, batch.column("one").take(who), batch.column("two").take(who), pa.array(starts)], names=["window", "one", "two", "start"])

    return run


def _remove(width: int):
    """Task: texts without the bytes under repeated windows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_removed, n_spans = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data, spans = text.as_py().encode(), []
                for start, end in sorted((r["start"], r["end"] + width - 1) for r in runs.as_py() or ()):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                n_removed.append(len(data) - len(kept[-1]))
                n_spans.append(len(spans))
            done = {"kept": pa.array(kept, pa.binary()), "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64())}
            yield pa.RecordBatch.from_arrays([batch.column("row"), *done.values()], names=["row", *done])

    return run


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 400, anchor: int = ANCHOR, keep: list[str] | None = None
) -> DataFrame:
    """Cut every byte covered by a string of ``width`` bytes that also starts anywhere else.

    Returns the columns ``keep`` of ``docs`` (all by default) and ``kept``
    (the remaining UTF-8 bytes), ``n_removed`` and ``n_spans``, the number of
    maximal removed runs. Strings lie within one text; overlaps count, and so
    does the same text. Strings are judged on the input, not on what is left.

    A null text is empty. Ids only name the rows: rows without one, rows that
    share one and repeated rows are texts like any other. An input column named like an added one is replaced.
    """
    if width % BLOCKS:
        raise ValueError(f"width must be a multiple of {BLOCKS}")
    parts = shuffle_width(docs)
    own = packed(docs, keep, id=id_col, text=text_col)
    text = F.coalesce("text", F.lit(""))
    own = own.select(F.coalesce(F.col("id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("tag"), text.alias("text"), "row")
    hits = (
        own.select("id", "tag", "text")
        .mapInArrow(_register(width, anchor, parts), BLOCK_PARCEL)
        .groupBy("part")
        .applyInArrow(match_blocks, "id long, tag long, block long")
        .groupBy("id", "tag")
        .agg(F.collect_set("block").alias("starts"))
    )
    found = stored(own.join(hits, ["id", "tag"]).mapInArrow(_cut_out(width, anchor, 4 * parts), PIECES), "pieces")
    piece = ["anchor", "one", "two"]
    copies = found.groupBy("part", *piece).agg(F.max("piece").alias("piece"), F.max("n_windows").alias("n_windows"), F.max("lead").alias("lead"), F.count("*").alias("n"))
    copies = stored(copies, "distinct-pieces")
    rivals = copies.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    mixed = copies.join(rivals, "anchor")
    sorted_ = mixed.where(F.col("rivals") <= SORTED_TOGETHER).groupBy("part").applyInArrow(_sort_suffixes(width), RUNS)
    windows = mixed.where(F.col("rivals") > SORTED_TOGETHER).select(*piece, "piece").mapInArrow(_list_windows(width), "window binary, one long, two long, start long")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    single = F.array(F.struct(F.col("start"), (F.col("start") + 1).alias("end")))
    counted = windows.join(again, "window").select("one", "two", single.alias("runs"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_windows").cast("long").alias("end")))
    repeats = copies.where("n > 1").select("one", "two", whole.alias("runs")).union(sorted_).union(counted)
    placed = found.select("one", "two", "id", "tag", F.col("start").alias("base")).join(repeats, ["one", "two"])
    moved = F.transform("runs", lambda r: F.struct((r["start"] + F.col("base")).alias("start"), (r["end"] + F.col("base")).alias("end")))
    spans = placed.groupBy("id", "tag").agg(F.flatten(F.collect_list(moved)).alias("runs"))
    done = own.join(spans, ["id", "tag"], "left").select("row", "text", "runs")
    done = done.mapInArrow(_remove(width), row_and(own, "kept binary, n_removed long, n_spans long"))
    return unpacked(done, ["kept", "n_removed", "n_spans"])


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts and the digest of what is left of each document after cutting repeated strings."""
    docs = read_table(spark, folder, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    cut = remove_repeated_bytes(docs, keep=["doc_id", "n_bytes"])
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
