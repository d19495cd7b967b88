from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cyclometrics.llm.common import stored
from cyclometrics.sources.tables import read_table


@pytest.fixture(scope="module")
def stages(spark, small_dir, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    work, docs = tmp_path_factory.mktemp("stages"), read_table(spark, small_dir, "documents")
    tables = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, tables[-1], small_dir).write.parquet(str(work / name))
        tables.append(spark.read.parquet(str(work / name)))
    return tables


def test_stages_keep_the_columns_and_drop_only_some_documents(stages):
    counts = [t.count() for t in stages]
    assert all(t.columns == stages[0].columns for t in stages[:-1])
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[2] > counts[0] // 2
    assert counts[-1] == counts[-2]


def test_tokens_decode_to_the_text(stages):
    last = stages[-2].join(stages[-1], "doc_id")
    assert last.where(F.sha2("text", 256) != F.col("decoded_sha256")).count() == 0


def test_odd_rows(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
    assert docs.columns == read_table(spark, odd_dir, "documents").columns
    assert docs.count() > 0


def test_columns_named_like_those_of_operators_stay(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    clashing = ["score", "lang_pred", "spans", "row", "id", "tag", "n_words", "n_removed", "kept_text", "component_id", "fingerprint", "doc", "item", "a.b"]
    docs = docs.select("*", *[F.concat(F.lit(f"{c} of "), "doc_id").alias(c) for c in clashing])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == [*read_table(spark, small_dir, "documents").columns, *clashing]
        docs = stored(docs, "stage")
    rows = docs.collect()
    assert rows and all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in clashing)


def test_empty_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), "stage")
        assert docs.count() == 0
