"""Removal of word passages that an earlier document already holds.

Fixed-block anchors. Every text is cut into non-overlapping blocks of half a
window, counted from its first word. A window of ``window`` words that two
documents share holds at least one whole block of either, so a repeat always
shows as a block that also occurs at some rolling position elsewhere:

1. Every task probes with the hash of each rolling block-wide window and
   registers the blocks. Hashes that repeat inside a task are settled there;
   of the rest each task sends every hash once, sorted and packed, to the
   hash's range, where blocks seen by more than one task are hits.
2. Only windows whose whole blocks are all hits can repeat. Their 96-bit
   hashes are compared across documents; a window is a repeat if a document
   with a smaller id has it. Chains of such windows are the maximal repeats.
3. The words that repeats cover are cut from their texts.

A passage that a third of all documents share is sent once per task and
range, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.llm.common import packed, row_and, shuffle_width, text_steps, unpacked
from cyclometrics.llm.parcels import GATHERED, Gatherer, dealt, parts_of, squeeze, unsqueeze, unsqueeze_all
from cyclometrics.llm.word_windows import RunHash, least_from, mixed, window_starts, word_spans
from cyclometrics.sources.tables import read_table

FIRST, SECOND = RunHash(1), RunHash(2)

#: Words in the runs whose least hash decides where a window is compared.
LEAD = 2

#: Stands for a missing document id.
NO_ID = -(1 << 63)

#: The lowest bits of a probe hash, which are not sent; a false match only costs a closer look.
DROPPED_BITS = np.uint64(16)

BLOCK_PARCEL = "part int, probes binary, ids binary, tags binary, blocks binary, hashes binary"
WINDOW_PARCEL = "part int, ids binary, tags binary, words binary, firsts binary, seconds binary"


def parcel_batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [pa.int32()] + [pa.binary()] * (len(names) - 1)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def settle_blocks(probes, ids, tags, blocks, hashes, parts: int) -> pa.RecordBatch:
    """Blocks whose hash this task has seen twice are repeats (hash 0); the others wait for other tasks."""
    probes = np.sort(probes)
    at = np.flatnonzero(np.diff(probes, prepend=~probes[:1]))
    twice = np.diff(at, append=len(probes)) > 1
    probes = probes[at]
    settled = twice[np.searchsorted(probes, hashes)]
    part = np.where(settled, np.arange(len(hashes)) % parts, parts_of(hashes, parts))
    sent = np.where(settled, 0, hashes >> DROPPED_BITS)
    own = dealt(part, parts, ids, tags, blocks, sent)
    cuts = np.searchsorted(parts_of(probes, parts), np.arange(parts + 1))
    seen = (probes[a:b] >> DROPPED_BITS for a, b in zip(cuts[:-1], cuts[1:]))
    return parcel_batch(BLOCK_PARCEL, [(i, squeeze(p), *map(squeeze, o)) for i, (p, o) in enumerate(zip(seen, own))])


def _register_blocks(block: int, parts: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes, blocks = Gatherer(1), Gatherer(4)
        for batch in batches:
            ids, tags = (batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("id", "tag"))
            for row, end, data, offsets in text_steps(batch.column("text")):
                starts, ends, first = word_spans(data, offsets)
                at = window_starts(first, block)
                hashes = FIRST.runs(FIRST.words(data, starts, ends), at, at + block)
                doc = np.searchsorted(first, at, side="right") - 1
                within = at - first[doc]
                whole = (within % block == 0) & (ids[row:end][doc] != NO_ID)
                probes.add(hashes[ids[row:end][doc] != NO_ID])
                blocks.add(ids[row:end][doc[whole]], tags[row:end][doc[whole]], within[whole] // block, hashes[whole])
                if probes.size >= GATHERED:
                    yield settle_blocks(*probes.take(), *blocks.take(), parts)
        if probes.size:
            yield settle_blocks(*probes.take(), *blocks.take(), parts)

    return run


def match_blocks(table: pa.Table) -> pa.Table:
    """Blocks of one range of hashes that at least two tasks, or one task twice, have seen."""
    seen = np.sort(unsqueeze_all(table["probes"], np.uint64))
    again = seen[1:][seen[1:] == seen[:-1]]
    hashes = unsqueeze_all(table["hashes"], np.uint64)
    at = np.minimum(np.searchsorted(again, hashes), max(len(again) - 1, 0))
    hit = (hashes == 0) | (again[at] == hashes if len(again) else False)
    return pa.table({n: unsqueeze_all(table[c], np.int64)[hit] for n, c in (("id", "ids"), ("tag", "tags"), ("block", "blocks"))})


def _settle_windows(ids, tags, words, firsts, seconds, leads, parts: int) -> pa.RecordBatch:
    """Windows that this task also has from a smaller id are repeats (hash 0); the others wait for other tasks."""
    repeat = _held_by_smaller(ids, firsts, seconds)
    # Neighbouring windows mostly have the same least run, and so stay together.
    part = parts_of(mixed(np.where(repeat, ids.astype(np.uint64), leads)), parts)
    firsts, seconds = np.where(repeat, 0, firsts), np.where(repeat, 0, seconds).astype(np.uint32)
    cells = dealt(part, parts, ids, tags, words, firsts, seconds)
    return parcel_batch(WINDOW_PARCEL, [(i, *map(squeeze, c)) for i, c in enumerate(cells) if len(c[0])])


def _held_by_smaller(ids: np.ndarray, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """For every window, whether an equal one belongs to a smaller id."""
    order = np.lexsort((ids, seconds, firsts))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(firsts[order]) != 0) | (np.diff(seconds[order]) != 0)
    least = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else ids
    held = np.empty(len(order), bool)
    held[order] = ids[order] > least
    return held


def _list_windows(window: int, parts: int):
    """Task: hashes of the windows whose whole blocks are all repeated."""
    block = window // 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Gatherer(6)
        for batch in batches:
            ids, tags = (batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("id", "tag"))
            hits = batch.column("blocks")
            for row, end, data, offsets in text_steps(batch.column("text")):
                starts, ends, first = word_spans(data, offsets)
                # Blocks of all texts of this step, numbered through, with one spare block after each text.
                base = np.concatenate([[0], np.cumsum(np.diff(first) // block + 2)])
                own = hits.slice(row, end - row)
                known = np.zeros(base[-1], bool)
                known[np.repeat(base[:-1], own.value_lengths().to_numpy()) + own.flatten().to_numpy()] = True
                at = window_starts(first, window)
                doc = np.searchsorted(first, at, side="right") - 1
                within = at - first[doc]
                low, high = base[doc] - (-within // block), base[doc] + (within + window) // block - 1
                keep = known[low] & known[high]
                at, doc, within = at[keep], doc[keep], within[keep]
                if len(at):
                    one, two = (h.words(data, starts, ends) for h in (FIRST, SECOND))
                    run = np.arange(len(one) - LEAD + 1)
                    leads = least_from(FIRST.runs(one, run, run + LEAD), window - LEAD + 1)[at]
                    pair = FIRST.runs(one, at, at + window), SECOND.runs(two, at, at + window)
                    pair = np.maximum(pair[0], np.uint64(1)), (pair[1] >> np.uint64(32)).astype(np.uint32)
                    found.add(ids[row:end][doc], tags[row:end][doc], within, *pair, leads)
                if found.size >= GATHERED // 2:
                    yield _settle_windows(*found.take(), parts)
        if found.size:
            yield _settle_windows(*found.take(), parts)

    return run


def _match_windows(table: pa.Table) -> pa.Table:
    """Repeats of one range of hashes, as one row of word positions for each document."""
    ids, tags, words = (unsqueeze_all(table[c], np.int64) for c in ("ids", "tags", "words"))
    firsts, seconds = unsqueeze_all(table["firsts"], np.uint64), unsqueeze_all(table["seconds"], np.uint32)
    repeat = firsts == 0
    repeat[~repeat] = _held_by_smaller(ids[~repeat], firsts[~repeat], seconds[~repeat])
    ids, tags, words = ids[repeat], tags[repeat], words[repeat]
    order = np.lexsort((words, tags, ids))
    ids, tags, words = ids[order], tags[order], words[order]
    at = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1) | np.diff(tags, prepend=tags[:1]))
    return pa.table(
        {"id": ids[at], "tag": tags[at], "spots": pa.array([squeeze(x) for x in np.split(words, at[1:])] if len(at) else [], pa.binary())}
    )


def _cut(window: int):
    """Task: texts without the words that repeats cover."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            spots = batch.column("spots")
            for row, end, data, offsets in text_steps(batch.column("text")):
                for i in range(row, end):
                    words = data[offsets[i - row] : offsets[i - row + 1]].tobytes().split()
                    gone = np.zeros(len(words) + 1, np.int64)
                    for cell in spots[i].as_py() or ():
                        at = unsqueeze(cell, np.int64)
                        np.add.at(gone, at, 1)
                        np.subtract.at(gone, at + window, 1)
                    if gone.any():
                        words = [w for w, g in zip(words, np.cumsum(gone)) if not g]
                    kept.append(b" ".join(words).decode())
                    n_words.append(len(gone) - 1)
                    n_removed.append(len(gone) - 1 - len(words))
            done = {"kept_text": pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([batch.column("row"), *done.values()], names=["row", *done])

    return run


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, keep: list[str] | None = None
) -> DataFrame:
    """Cut every word covered by a window of words that also starts in a document with a smaller id.

    Returns the columns ``keep`` of ``docs`` (all by default) and
    ``kept_text`` (the remaining words joined by one space), ``n_words`` and
    ``n_removed``. Windows are judged on the input, not on what is left of it.

    A null or blank text has no words and gives an empty ``kept_text``. Rows
    without an id neither lose words nor count as earlier documents. Rows that
    share an id are one document: they do not cut each other. An input column
    named like an added one is replaced. ``window`` must be even.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    parts = shuffle_width(docs)
    own = packed(docs, keep, id=id_col, text=text_col)
    # Without nulls in the keys both joins below read the same shuffled copy of the texts.
    text = F.coalesce("text", F.lit(""))
    own = own.select(F.coalesce(F.col("id").cast("long"), F.lit(NO_ID)).alias("id"), F.crc32(text).alias("tag"), text.alias("text"), "row")
    hits = (
        own.select("id", "tag", "text")
        .mapInArrow(_register_blocks(window // 2, parts), BLOCK_PARCEL)
        .groupBy("part")
        .applyInArrow(match_blocks, "id long, tag long, block long")
        .groupBy("id", "tag")
        .agg(F.collect_list("block").alias("blocks"))
    )
    repeats = (
        own.join(hits, ["id", "tag"])
        .mapInArrow(_list_windows(window, parts), WINDOW_PARCEL)
        .groupBy("part")
        .applyInArrow(_match_windows, "id long, tag long, spots binary")
        .groupBy("id", "tag")
        .agg(F.collect_list("spots").alias("spots"))
    )
    done = own.join(repeats, ["id", "tag"], "left").select("row", "text", "spots")
    added = "kept_text string, n_words long, n_removed long"
    done = done.mapInArrow(_cut(window), row_and(own, added))
    return unpacked(done, ["kept_text", "n_words", "n_removed"])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and the digest of what is left of each document after cutting repeated passages."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"), keep=["doc_id"])
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
