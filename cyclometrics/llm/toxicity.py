"""Toxicity of texts, with disguised words read as what they stand for.

Texts are first restored (``disguised_text``): look-alike symbols, spaced-out
and stretched letters are decoded under a character model of the whole corpus.
A logistic regression over the words of the restored texts, learned from a
bounded sample of labelled rows, then scores them. Beginnings of words count
besides whole words, so that inflected and compound forms are recognised.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.llm.common import packed, row_and, unpacked
from cyclometrics.llm.disguised_text import character_model, restorer
from cyclometrics.llm.language_id import held_out
from cyclometrics.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")

#: About so many labelled rows are learned from, however many there are.
TRAINING_ROWS = 20_000
#: Words in fewer distinct texts of the sample say nothing about other texts.
LEAST_TEXTS = 5
#: Letters of the beginnings of words that are learned like words.
BEGINNINGS = (5, 6)
#: Strength of the penalty on weights, nearly all on their absolute values, which leaves most words without one.
PENALTY, ABSOLUTE = 2e-3, 0.95


def traits(text: str) -> set[str]:
    """The distinct words of a text, and their beginnings with a star at the end."""
    words = set(WORD.findall(text))
    return words.union(*({f"{w[:n]}*" for w in words if len(w) >= n} for n in BEGINNINGS))


@dataclass
class Model:
    """The character model, weights of telling words and beginnings, and the log-odds of a text with none of them."""

    characters: array
    weights: dict[str, float]
    base: float

    def score(self, text: str) -> float:
        margin = self.base + math.fsum(self.weights[w] for w in self.weights.keys() & traits(text))
        return 1 / (1 + math.exp(-min(max(margin, -700.0), 700.0)))


def _restored_traits(characters: array):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = restorer(characters)
        for batch in batches:
            words = [sorted(traits(plain(t.as_py()))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], names=["toxic", "words"])

    return run


def train(corpus: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn characters from all of ``corpus`` (text) and words from about ``rows`` rows of ``labelled`` (text, toxic).

    Rows are chosen by a hash of the text. Null texts and labels are left out,
    and copies of a text count once, as toxic if at least half are. Without
    both toxic and other texts there are no telling words, and every text gets
    the share of toxic ones (0 if there are no labelled texts).
    """
    characters = character_model(corpus)
    known = labelled.select("text", F.col("toxic").cast("double").alias("toxic")).where("text IS NOT NULL AND toxic IS NOT NULL")
    share = min(1.0, rows / max(known.count(), 1))
    some = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = some.groupBy("text").agg((F.avg("toxic") >= 0.5).cast("double").alias("toxic"))
    words = texts.mapInArrow(_restored_traits(characters), "toxic double, words array<string>").persist()
    toxic, total = words.agg(F.coalesce(F.sum("toxic"), F.lit(0.0)), F.count("*")).first()
    if toxic in (0, total):
        words.unpersist()
        return Model(characters, {}, 700.0 if toxic else -700.0)
    counted = CountVectorizer(inputCol="words", outputCol="features", binary=True, minDF=min(LEAST_TEXTS, total)).fit(words)
    learner = LogisticRegression(labelCol="toxic", regParam=PENALTY, elasticNetParam=ABSOLUTE)
    fitted = learner.fit(counted.transform(words))
    words.unpersist()
    weights = {counted.vocabulary[i]: float(w) for i, w in enumerate(fitted.coefficients.toArray()) if w}
    return Model(characters, weights, float(fitted.intercept))


def _score(model: Model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = restorer(model.characters)
        for batch in batches:
            scores = [model.score(plain(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], names=["row", "score"])

    return run


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and ``score``, how likely each whole text is toxic (0 to 1).

    Null and empty texts get the score of a text without telling words. An
    input column named ``score`` is replaced.
    """
    own = packed(docs, keep, text=text_col)
    return unpacked(own.mapInArrow(_score(model), row_and(own, "score double")), ["score"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, learned from the labelled documents that are not held out; toxic from 0.5 on."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    model = train(docs, docs.select("doc_id", "text").join(labels, "doc_id"))
    found = score_toxicity(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
