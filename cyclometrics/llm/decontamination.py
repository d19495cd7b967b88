"""Training documents that hold passages of a benchmark, found by spaced-seed hashing.

A seed is a mask over consecutive tokens: only the tokens at its selected
positions are hashed, so a substituted token at an ignored position does not
hide a match. Any ``WINDOW`` aligned tokens with at most two substitutions
match under the mask at some position (checked by the tests). Shorter items
have masks of their own, chosen by length so that no allowed substitution hides
them; items of up to four tokens must match whole.
Seeds of documents and benchmark items are joined, and each hit's alignment is
verified token by token.

The benchmark side is small, so Spark broadcasts its seeds as long as their
size is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles both sides
beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.llm.array_columns import let, positions
from cyclometrics.llm.common import column, spaced_letters
from cyclometrics.sources.tables import read_table

#: Token positions that each seed hashes; further masks make matches likelier with more substitutions.
MASKS = ((0, 1, 3, 6, 7),)
#: Masks for items shorter than WINDOW, each with the item lengths that it serves.
SHORT_MASKS = {
    (0,): (1,),
    (0, 1): (2,),
    (0, 1, 2): (3, 5),
    (0, 1, 3): (5,),
    (0, 1, 2, 3): (4, 6, 10),
    (0, 1, 3, 4): (6, 7, 8, 9),
    (0, 1, 2, 4): (10, 11, 12),
}
#: Aligned tokens that an overlap is judged by; a shorter item is judged whole.
WINDOW = 13
#: The share of them that must be equal.
SIMILARITY = 0.8


def tokens(text: Column) -> Column:
    """Runs of letters and digits in lower case, as hashes; each letter is a token in scripts without spaces."""
    words = F.array_remove(F.split(F.lower(spaced_letters(F.coalesce(text, F.lit("")))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(of: Column, masks: Sequence[tuple[int, ...]]) -> Column:
    """A hash for each mask and token, mask by mask."""

    def masked(number: int) -> Column:
        return F.transform(of, lambda _, i: F.xxhash64(F.lit(number), *[F.get(of, i + o) for o in masks[number]]))

    return F.concat(*[masked(m) for m in range(len(masks))])


def _exploded(rows: DataFrame, name: str, masks: Sequence[tuple[int, ...]]) -> DataFrame:
    """Each seed of the rows with its token position, its mask's number and the row's number of tokens."""
    seeds = rows.select(name, let(tokens(F.col("text")), lambda of: _seeds(of, masks)).alias("seeds")).withColumn("n", (F.size("seeds") / len(masks)).cast("int"))
    placed = seeds.select(name, "n", F.posexplode("seeds").alias("at", "seed"))
    return placed.select(name, "seed", (F.col("at") % F.col("n")).alias(f"{name}_at"), F.floor(F.col("at") / F.col("n")).alias("mask"), "n")


def _hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents and items with a common seed, and where the item's first token would lie in the document."""
    size, short = F.size(tokens(F.col("text"))), list(SHORT_MASKS)
    long_seeds = _exploded(items.where(size >= WINDOW), "item", MASKS)
    # A mask serves only its own item lengths, and only where all of it lies in the item.
    serves = [(F.col("mask") == i) & F.col("n").isin(*SHORT_MASKS[m]) & (F.col("item_at") + m[-1] < F.col("n")) for i, m in enumerate(short)]
    short_seeds = _exploded(items.where(size < WINDOW), "item", short).where(reduce(or_, serves))
    hits = [
        _exploded(docs, "doc", masks).select("doc", "seed", "doc_at").join(seeds.select("item", "seed", "item_at"), "seed")
        for masks, seeds in ((MASKS, long_seeds), (short, short_seeds))
    ]
    return hits[0].unionByName(hits[1]).select("doc", "item", (F.col("doc_at") - F.col("item_at")).alias("shift"))


def _overlap(doc: Column, passage: Column, shift: Column) -> Column:
    """The largest share of equal tokens in a window of the passage laid over the document at ``shift``."""

    def best(equal: Column) -> Column:
        size = F.least(F.size(equal), F.lit(WINDOW))
        sums = F.transform(
            positions(F.size(equal) - size + 1),
            lambda i: F.aggregate(F.slice(equal, i + 1, size), F.lit(0), lambda total, x: total + x),
        )
        return F.array_max(sums) / size

    return let(F.transform(passage, lambda t, i: F.coalesce((F.get(doc, shift + i) == t).cast("int"), F.lit(0))), best)


def _overlaps(text: Column, item: Column, shifts: Column) -> Column:
    """Structs of each ``shift`` and the overlap there (``share``); the text is split once for all of them."""

    def at_each(doc: Column, passage: Column) -> Column:
        return F.transform(shifts, lambda s: F.struct(s.alias("shift"), _overlap(doc, passage, s).alias("share")))

    return let(tokens(text), lambda doc: let(tokens(item), lambda passage: at_each(doc, passage)))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row (id, item, ``n_places``, ``overlap``) for each document that holds a passage of a benchmark item.

    A passage counts if 80 % of 13 aligned tokens are equal (all tokens of a
    shorter item are aligned); ``overlap`` is the largest such share, and
    ``n_places`` the number of alignments. Items of any length are searched for,
    so an item of one common word matches every document with that word. Null
    texts hold nothing; rows without an id are not reported, and rows that
    share an id are reported together.
    """
    docs = docs.select(column(id_col).alias("doc"), column(text_col).alias("text")).where("doc IS NOT NULL")
    items = benchmark.select(column(item_col).alias("item"), column(item_text_col).alias("text")).where("item IS NOT NULL")
    places = _hits(docs, items).groupBy("doc", "item").agg(F.collect_set("shift").alias("shifts"))
    laid = places.join(items.withColumnRenamed("text", "passage"), "item").join(docs, "doc")
    found = laid.select("doc", "item", F.inline(_overlaps(F.col("text"), F.col("passage"), F.col("shifts"))))
    found = found.where(F.col("share") >= SIMILARITY).groupBy("doc", "item")
    return found.agg(F.countDistinct("shift").alias("n_places"), F.max("share").alias("overlap")).withColumnsRenamed({"doc": id_col, "item": item_col})


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds a passage of."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
