from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from cyclometrics.llm.language_id import held_out, identify_languages, label_words, train
from cyclometrics.sources.tables import read_table

WORDS = {
    "en": "the and with that house water people think through would",
    "de": "der und mit dass haus wasser menschen denken durch würde",
    "ru": "это и с что дом вода люди думать через бы",
}


def made(language, n, rng):
    return " ".join(rng.choice(WORDS[language].split()) for _ in range(n))


def test_whole_texts_and_spans(spark):
    rng = random.Random(1)
    labelled = [(made(lang, 40, rng), lang) for lang in WORDS for _ in range(20)] + [(None, "en"), ("the", None)]
    model = train(spark.createDataFrame(labelled, "text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    english, german, russian = made("en", 30, rng), made("de", 50, rng), made("ru", 9, rng)
    texts = [english, f"{english}. {german}!", russian, None, "", "12 -- 🙂", "ひらがな", f"🙂 {german} " * 300]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(8)] == ["en", "de", "ru", "und", "und", "und", "de", "de"]
    assert got[0].score == 1.0 and 0.5 < got[1].score < 0.8 and got[3].score == 0.0 and got[3].spans == []
    assert [(texts[1][s.start : s.end], s.lang) for s in got[1].spans] == [(english, "en"), (german, "de")]
    assert len(got[7].spans) == 1


def test_labels_equal_exhaustive_search():
    rng = np.random.default_rng(4)
    sizes = [3, 0, 6, 1, 5]
    scores, texts = rng.normal(size=(sum(sizes), 3)), np.concatenate([[0], np.cumsum(sizes)])
    got = label_words(scores, texts, 0.8)
    for a, b in itertools.pairwise(texts):
        paths = itertools.product(range(3), repeat=b - a)
        value = lambda p: sum(scores[a + i, x] for i, x in enumerate(p)) - 0.8 * sum(x != y for x, y in itertools.pairwise(p))
        assert tuple(got[a:b]) == max(paths, key=value)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train(empty)
    assert identify_languages(empty, model).count() == 0
    assert identify_languages(spark.createDataFrame([("word",)], "text string"), model).first().lang_pred == "und"


def test_held_out_accuracy(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    model = train(docs.where(~held_out()))
    rest = identify_languages(docs.where(held_out() & F.col("lang").isNotNull()), model).collect()
    assert len(rest) > 20 and sum(r.lang == r.lang_pred for r in rest) >= 0.95 * len(rest)
