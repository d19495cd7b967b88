"""The documents that fit each of a set of queries best, ranked by their common terms.

Scores are BM25 in whole numbers. A first pass keeps of each document only the
terms that some query has, with their counts; the statistics of the corpus and
the frequency of terms come from there. Each task then puts its documents in
trees of shared terms (``document_tree``) and searches them for each query;
the tasks' best documents are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cyclometrics.llm.common import column, stored
from cyclometrics.llm.document_tree import Best, DocumentTree
from cyclometrics.sources.tables import read_table

#: Term bytes: ASCII letters and digits and everything outside of ASCII. Only A to Z are put in lower case.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of a text that are split at once.
PIECE = 1_000_000
#: Bytes of queries that are searched for in one pass over the documents; further ones take further passes.
QUERY_BYTES = 1_000_000
#: Numbers (terms times documents) in one tree's tables.
TREE_CELLS = 4_000_000


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    found, start = Counter(), 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and TERM_BYTES[text[end]] != 32:
            end += 1
        found.update(text[start:end].translate(TERM_BYTES).split())
        start = end
    return found


def _restricted(numbers: dict[bytes, int]):
    """Each document's number of terms, and the numbers and counts of those in ``numbers``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                found = term_counts(text.as_py() or b"")
                known = found.keys() & numbers.keys()
                sizes.append(found.total())
                terms.append([numbers[t] for t in known])
                counts.append([found[t] for t in known])
            lists = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], names=["doc_id", "n", "terms", "counts"])

    return run


def _best(queries: list[tuple[np.ndarray, np.ndarray]], order: np.ndarray, docs: int, words: int, top: int):
    """The best documents of a task for each query (terms, weights); ``order`` has each term's place by frequency."""

    def tree(rows: list[tuple]) -> DocumentTree:
        documents = []
        for doc_id, n, terms, counts in rows:
            placed = sorted(zip(order[terms].tolist(), counts))
            documents.append((tuple(t for t, _ in placed), [c for _, c in placed], 75 + 25 * n * docs // words, doc_id))
        return DocumentTree(documents, len(order))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        together = max(TREE_CELLS // len(order), 1)
        for batch in batches:
            for start in range(0, len(batch), together):
                part = batch.slice(start, together)
                found = tree(list(zip(*[part.column(c).to_pylist() for c in ("doc_id", "n", "terms", "counts")])))
                for (terms, weights), those in zip(queries, best):
                    found.search(terms, weights, those)
        for query, those in enumerate(best):
            if those.found:
                scores, ids = zip(*those.found)
                yield pa.RecordBatch.from_pydict({"query": pa.array([query] * len(ids), pa.int64()), "doc_id": ids, "score": [-s for s in scores]})

    return run


def _ranked(docs: DataFrame, queries: list[Counter], top: int) -> DataFrame:
    """query (its place in ``queries``), doc_id and score of the best documents of each task."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    rows = stored(docs.mapInArrow(_restricted(numbers), "doc_id long, n long, terms array<int>, counts array<int>"), "terms")
    n_docs, n_words = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(numbers), np.int64)
    for term, df in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    order = np.empty(len(held), np.int64)
    order[np.argsort(-held, kind="stable")] = np.arange(len(held))
    asked = []
    for query in queries:
        terms = [numbers[t] for t in query]
        asked.append((order[terms], weights[terms] * np.array(list(query.values()), np.int64)))
    return rows.where(F.size("terms") > 0).mapInArrow(_best(asked, order, n_docs, n_words, top), "query long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """(id, terms) of all items that have a term, in blocks of bounded size."""
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if terms := term_counts((text or "").encode()):
            block.append((item_id, terms))
            size += len(text)
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: item, ``rank`` from 1, document id, ``score``.

    Equal scores are ranked by ascending id (an integer). A term that an item
    repeats counts each time. Null and empty texts have no term and are not
    found. Documents without an id are left out, also of the statistics; rows
    that share an id are ranked as documents of their own, and items that share
    one as items of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text")).where("doc_id IS NOT NULL")
    items = items.select(column(item_col).alias("item"), column(item_text_col).alias("text"))
    names = items.select("item").schema.add("query", "long")
    found = spark.createDataFrame([], "item string, query long, doc_id long, score long").select(F.col("item").cast(items.schema["item"].dataType), "query", "doc_id", "score")
    done = 0
    for block in _blocks(items):
        named = spark.createDataFrame([(item, i) for i, (item, _) in enumerate(block)], names)
        best = _ranked(docs, [terms for _, terms in block], top).join(named, "query")
        found = found.unionByName(best.select("item", (F.col("query") + done).alias("query"), "doc_id", "score"))
        done += len(block)
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
