"""The prefix trie of a set of conversations: which openings they share, and what storing each once would save.

Every distinct sequence of first turns is a node, known by a hash that is
computed for all turns at once: the exclusive or of one hash for each turn and
its place. Sums over subtrees come from parallel tree contraction. No step
gathers a conversation or a group of equal conversations in one task: rows are
ordered by range, and each range adds to the totals of those before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cyclometrics.llm.common import stored
from cyclometrics.llm.tree_contraction import subtree_sums

#: What counts as a word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Conversation numbers whose text is put together before it is hashed.
IDS_TOGETHER = 1024

RANGE_BITS = 33
EARLIER = (W.unboundedPreceding, -1)


def numbered(turns: DataFrame, *keep: str) -> DataFrame:
    """``conv_id``, ``place`` (1, 2, ... in each conversation), ``n_turns`` of the conversation, and the columns ``keep``.

    Turns are ordered by ``turn`` (null first), those with the same number by
    ``role``, then ``text``; repeated turns are numbered like others. The
    further columns ``range`` and ``at`` tell the part of the sorted rows that
    a turn lies in and its place there.
    """
    order = ["conv_id", "turn", "role", "text", "copy"]
    dealt = turns.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(dealt.select("conv_id", *keep, F.monotonically_increasing_id().alias("at")), "turns")
    rows = rows.withColumn("range", F.shiftright("at", RANGE_BITS))
    parts = rows.groupBy("conv_id", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = W.partitionBy("conv_id")
    before = F.coalesce(F.sum("n").over(whole.orderBy("range").rowsBetween(*EARLIER)), F.lit(0))
    starts = parts.select("conv_id", "range", "first", before.alias("before"), F.sum("n").over(whole).alias("n_turns"))
    placed = rows.join(starts, ["conv_id", "range"])
    return placed.select("conv_id", (F.col("at") - F.col("first") + F.col("before") + 1).alias("place"), "n_turns", *keep, "range", "at")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the hash of all turns up to it (``a``, ``b``) and up to the one before (``up_a``, ``up_b``)."""
    said = turns.select("*", F.xxhash64("role", "text").alias("said"), F.xxhash64("text", F.lit(1), "role").alias("again"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    rows = numbered(said, "said", "again", "words")
    rows = rows.select("*", F.xxhash64("place", "said", "again").alias("own_a"), F.xxhash64("again", "place", "said").alias("own_b"))
    inside = W.partitionBy("conv_id", "range").orderBy("at").rowsBetween(W.unboundedPreceding, 0)
    earlier = W.partitionBy("conv_id").orderBy("range").rowsBetween(*EARLIER)
    parts = rows.groupBy("conv_id", "range").agg(F.bit_xor("own_a").alias("all_a"), F.bit_xor("own_b").alias("all_b"))
    parts = parts.select("conv_id", "range", *[F.coalesce(F.bit_xor(f"all_{h}").over(earlier), F.lit(0)).alias(f"before_{h}") for h in "ab"])
    rows = rows.select("*", *[F.bit_xor(f"own_{h}").over(inside).alias(f"here_{h}") for h in "ab"]).join(parts, ["conv_id", "range"])
    rows = rows.select("*", *[F.col(f"here_{h}").bitwiseXOR(F.col(f"before_{h}")).alias(h) for h in "ab"])
    up = [F.when(F.col("place") > 1, F.col(h).bitwiseXOR(F.col(f"own_{h}"))).otherwise(F.lit(0)).alias(f"up_{h}") for h in "ab"]
    return rows.select("conv_id", F.col("place").alias("depth"), "n_turns", "words", "a", "b", *up)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id)
    names all conversations if some have no turn. A node is one distinct
    sequence of ``depth`` first turns, the root that of none. Nodes have the
    columns ``conv_id`` (the smallest one that begins so), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree, itself included) and
    ``saved_tokens``: the words that need not be stored again in the subtree if
    each node's last turn is stored once. ``conv_id`` and ``depth`` together
    name a node. Ends have ``conv_id``, ``depth`` and ``member``.

    Null roles and texts are empty. Turns are ordered as ``numbered`` says.
    Rows without conversation id belong to no conversation and are left out, as
    are further columns. Without any conversation there is no node.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *text)
    rows = stored(_prefixes(turns), "prefixes")
    known = rows.where("depth = 1").select("conv_id")
    every = known if conversations is None else known.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    every = every.distinct()
    zero = F.lit(0).cast("long")
    top = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = top.select(zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("words"), *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")])
    nodes = rows.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("words", "up_a", "up_b")]
    )
    nodes = stored(nodes.unionByName(top), "nodes")

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["depth", "up_a", "up_b"], "left")
    place = F.struct("conv_id", "depth")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    nodes = stored(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]), "nodes")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    tree = nodes.select(place.alias("node"), parent.alias("parent"), "n_children", (F.col("n_children") == 0).cast("long").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    sums = subtree_sums(tree, ["n_leaves", "saved_tokens"]).select("node.conv_id", "node.depth", "n_leaves", "saved_tokens")

    last = rows.where("depth = n_turns").select("depth", "a", "b", F.col("conv_id").alias("member"))
    names = rows.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    ends = last.join(names, ["depth", "a", "b"]).select("conv_id", "depth", "member")
    silent = every.join(known, "conv_id", "left_anti").select(F.col("conv_id").alias("member"))
    ends = ends.unionByName(nodes.where("depth = 0").select("conv_id", "depth").join(silent))
    return nodes.drop("saved").join(sums, ["conv_id", "depth"]), ends


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of nodes whose pieces follow each other; of a node's text, only one piece is held at a time."""
    node, state = None, None
    for batch in batches:
        found = []
        for conv_id, depth, piece in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "depth", "piece")]):
            if (conv_id, depth) == node:
                state.update(b",")
            else:
                if node:
                    found.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256()
            state.update(piece.encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["conv_id", "depth", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], names=["conv_id", "depth", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (``ends_sha256``) of the conversations that end at each node (conv_id, depth): their ids in order, joined by commas.

    Ids are first joined to texts of ``IDS_TOGETHER`` numbers, so a node where
    many conversations end reaches its task as few rows, which are read one after the other.
    """
    block = F.floor(F.col("member") / IDS_TOGETHER).alias("block")
    ids = F.transform(F.sort_array(F.collect_set("member")), lambda i: i.cast("string"))
    pieces = ends.groupBy("conv_id", "depth", block).agg(F.array_join(ids, ",").alias("piece"))
    dealt = pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
    return dealt.mapInArrow(_digest, "conv_id long, depth long, ends_sha256 string")
