"""Preparation of a document corpus for training, as stages that each read the previous one's table.

A stage is a function ``(spark, docs, folder) -> DataFrame``; ``folder`` is the
data folder with the further tables that a stage needs. All stages but the
last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.llm.byte_bpe import document_vocabulary, token_digests
from cyclometrics.llm.common import column
from cyclometrics.llm.decontamination import find_contamination
from cyclometrics.llm.language_id import held_out, identify_languages, train
from cyclometrics.llm.repeated_passages import remove_repeated_passages
from cyclometrics.llm.simhash import near_duplicate_groups
from cyclometrics.sources.storage import new_work_dir
from cyclometrics.sources.tables import read_table

#: Least share of a text's letters that must be in one language.
LEAST_SCORE = 0.5


#: Put before the names of a document's columns while an operator adds its own.
OWN = "document "


def _set_apart(docs: DataFrame) -> DataFrame:
    """The documents with column names that no operator uses, so that none of them is replaced."""
    return docs.toDF(*[f"{OWN}{c}" for c in docs.columns])


def _as_before(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return found.select(*[column(f"{OWN}{c}").alias(c) for c in docs.columns])


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those with no language for at least half of their letters."""
    found = identify_languages(_set_apart(docs), train(docs.where(~held_out())), text_col=f"{OWN}text")
    return _as_before(found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicate_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*map(column, docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go, the others' texts stay as written."""
    cut = remove_repeated_passages(_set_apart(docs), f"{OWN}doc_id", f"{OWN}text")
    text, length = f"{OWN}text", f"{OWN}n_chars"
    left = cut.where("n_removed = 0 OR n_removed < n_words")
    left = left.withColumn(text, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(column(text)))
    return _as_before(left.withColumn(length, F.char_length(column(text)).cast(docs.schema["n_chars"].dataType)), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*map(column, docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text that they decode to."""
    return token_digests(docs, document_vocabulary(), keep_ids=True)


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's table is stored before the next one reads it."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(work, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
