from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from cyclometrics.llm.disguised_text import character_model, lattice, likeliest, restorer
from cyclometrics.llm.language_id import held_out
from cyclometrics.llm.toxicity import score_toxicity, train
from cyclometrics.sources.tables import read_table

# Made-up sentences for the test; the insults stand for what raters would mark.
PLAIN = "the train was late again and we walked home along the river with our friends talking about music"
INSULTS = ["idiot", "moron", "worthless"]


def sentence(rng, insult=None):
    words = [rng.choice(PLAIN.split()) for _ in range(25)]
    if insult:
        words[rng.randrange(25)] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, INSULTS[i % 3] if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(240)]
    labelled = spark.createDataFrame([*rows, (900, None, 1), (901, "no label", None)], "doc_id long, text string, toxic int")
    return train(labelled, labelled)


def test_disguised_words_are_restored(learned):
    plain = restorer(learned.characters)
    for disguised in ["1d10t", "1D!0T", "i d i o t", "i.d.i.o.t", "i-d-i-o-t", "iiidiooot"]:
        assert plain(f"the {disguised}, again") == "the idiot, again", disguised
    assert plain("m0r0n w0rthl3ss") == "moron worthless"
    assert plain("In 2021 we walked, 3.5 km!!") == "in 2021 we walked, 3.5 km!!"
    assert plain("") == ""


def test_best_path_equals_exhaustive_search(learned):
    def value(path):
        # The score of one reading, symbol by symbol.
        return sum(cost for _, cost in path) + log_probability("".join(text for text, _ in path))

    def log_probability(text):
        from cyclometrics.llm.disguised_text import CONTEXT, SYMBOL_BITS, _symbols

        context, total = 0, 0.0
        for code in (int(_symbols()[ord(c)]) for c in text + "\n"):
            if code or context & 31:
                gram = context << SYMBOL_BITS | code
                total += learned.characters[gram]
                context = gram & CONTEXT
        return total

    for stretch in ["1d10t", "w00rth1", "a l 0 n", "mm00n", "t4lk1ng", "$$ta"]:
        steps = lattice(stretch)
        best = max(itertools.product(*steps), key=value)
        assert likeliest(steps, learned.characters) == "".join(text for text, _ in best), stretch


def test_scores(spark, learned):
    rng = random.Random(8)
    calm, rude, hidden = sentence(rng), sentence(rng, "moron"), sentence(rng, "m 0 r 0 n")
    texts = [calm, rude, hidden, None, "", " \n", rude, f"{calm} " * 3000 + "1d10t", "🙂 -- 12", "x" * 300_000]
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id long, text string, row string, score int")
    got = {r.doc_id: r for r in score_toxicity(docs, learned).collect()}
    assert [got[i].score >= 0.5 for i in range(10)] == [False, True, True, False, False, False, True, True, False, False]
    assert got[1].score == got[6].score and got[3].score == got[4].score == got[5].score
    assert got[0].row == "kept" and all(0 <= r.score <= 1 for r in got.values())
    assert score_toxicity(docs.limit(0), learned).count() == 0


@pytest.mark.parametrize(("toxic", "expected"), [([], 0.0), ([0, 0], 0.0), ([1, 1], 1.0)])
def test_labels_of_one_kind(spark, toxic, expected):
    docs = spark.createDataFrame([(f"text {i}", t) for i, t in enumerate(toxic)], "text string, toxic int")
    model = train(docs, docs)
    assert score_toxicity(spark.createDataFrame([("any",)], "text string"), model).first().score == pytest.approx(expected)


def test_character_counts_cover_whole_texts(spark):
    once = spark.createDataFrame([("ab" * 10,)], "text string")
    many = spark.createDataFrame([("ab" * 10,)] * 50, "text string").repartition(7)
    assert character_model(many)[1 << 5 | 2] > character_model(once)[1 << 5 | 2]


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = read_table(spark, folder, "documents").join(read_table(spark, folder, "labels"), "doc_id").where("text IS NOT NULL")
    model = train(docs, docs.where(~held_out()))
    found = score_toxicity(docs.where(held_out()), model).select("toxic", (F.col("score") >= 0.5).alias("marked")).collect()
    toxic = [r.marked for r in found if r.toxic]
    calm = [r.marked for r in found if r.toxic == 0]
    assert sum(toxic) >= 0.75 * len(toxic) and sum(calm) <= 0.02 * len(calm)
