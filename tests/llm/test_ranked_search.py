from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclometrics.llm import document_tree, ranked_search
from cyclometrics.llm.ranked_search import benchmark_matches, rank_documents, term_counts
from cyclometrics.llm.ranked_search_sql import RANKED_DOCUMENTS_SQL


def expected(docs, items):
    """Rows of the reference SQL over two pandas frames."""
    con = duckdb.connect()
    con.register("documents", docs)
    con.register("benchmark", items)
    return set(con.execute(RANKED_DOCUMENTS_SQL).fetchall())


def test_terms():
    assert term_counts("Ab-aB ÄB äb's 3.5\x00ab_x€".encode()) == {b"ab": 3, "Äb".encode(): 1, "äb".encode(): 1, b"s": 1, b"3": 1, b"5": 1, "x€".encode(): 1}
    assert term_counts(b"abc " * 600_000) == {b"abc": 600_000}
    assert term_counts(b"") == {}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_equals_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet").toPandas() for t in ("documents", "benchmark"))
    got = [tuple(r) for r in benchmark_matches(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(docs, items)


@pytest.mark.parametrize("together", [1, 3, 1000])
def test_trees_of_every_shape(spark, monkeypatch, together):
    # Many copies, ties and documents that begin alike, with terms of very different frequency.
    monkeypatch.setattr(document_tree, "SCORED_TOGETHER", together)
    rng = random.Random(together)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[int(40 * rng.random() ** 3)] for _ in range(rng.randrange(30))) for _ in range(150)]
    documents = [(set(term_counts(t.encode())), t) for t in texts + texts[:60] + ["w1 w2"] * 50]
    terms = {w.encode(): i for i, w in enumerate(words)}
    rows = []
    for i, (_, text) in enumerate(documents):
        found = sorted((terms[t], n) for t, n in term_counts(text.encode()).items())
        if found:
            rows.append((tuple(t for t, _ in found), [n for _, n in found], 75 + len(text), i))
    tree = document_tree.DocumentTree(rows, len(words))
    for _ in range(30):
        asked = np.array(rng.sample(range(40), 5))
        weights = np.array([rng.randrange(5) for _ in asked])
        scores = []
        for path, counts, norm, i in rows:
            tf = dict(zip(path, counts))
            scores.append((-sum(int(w) * (10**9 * tf[t] // (1000 * tf[t] + 12 * norm)) for t, w in zip(asked.tolist(), weights) if t in tf), i))
        best = document_tree.Best(20)
        tree.search(asked, weights, best)
        assert best.found == sorted(s for s in scores if s[0] < 0)[:20]


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 10)
    docs = [(3, "tall tree"), (1, "Tall tree"), (2, None), (4, ""), (None, "tall"), (5, "tree " * 300_000), (6, "else"), (7, "…")]
    docs = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, item_id string")
    items = spark.createDataFrame([("a", "tall tall"), ("b", None), ("c", "tree, tall"), (None, "else where"), ("d", "!")], "item_id string, text string")
    got = sorted(((r.item_id or "", r["rank"], r.doc_id) for r in rank_documents(docs, items).collect()))
    assert got == [("", 1, 6), ("a", 1, 1), ("a", 2, 3), ("c", 1, 1), ("c", 2, 3), ("c", 3, 5)]
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.where(F.lit(False))).count() == 0
