from __future__ import annotations

import random

import pytest

from cyclometrics.llm.repeated_passages import remove_repeated_passages

BLANK = " \t\n\v\f\r"


def words_of(text):
    for c in BLANK:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def brute_force(rows, window):
    earliest = {}
    for i, text in rows:
        w = words_of(text)
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            earliest[key] = min(earliest.get(key, i), i)
    out = []
    for i, text in rows:
        w = words_of(text)
        gone = set()
        for k in range(len(w) - window + 1):
            if earliest[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return sorted(out)


@pytest.mark.parametrize("window", [4, 10])
def test_equals_brute_force(spark, window):
    rng = random.Random(window)
    vocabulary = ["a", "b", "ü", "word", "x y", " "]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(window - 1, 3 * window))] for _ in range(6)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [f"w{rng.randint(0, 999)}" for _ in range(rng.randint(0, window))] + rng.choice(passages)
        rows.append((i * 7 % 60, rng.choice(BLANK).join(words) + rng.choice(["", " ", "\n\n"])))
    rows += [(100, None), (101, ""), (102, " \n "), (103, rows[0][1]), (104, rows[0][1]), (105, "a " * 500)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), window=window)
    assert sorted((r.doc_id, r.kept_text, r.n_words, r.n_removed) for r in got.collect()) == brute_force(rows, window)


def test_odd_rows_and_columns(spark):
    copy = "one two three four"
    rows = [(2, copy, "x", 1), (1, copy, None, 2), (1, copy, None, 2), (None, copy, "y", 3), (1, "other", "z", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `id` string, n_words int")
    got = remove_repeated_passages(docs, window=4)
    assert got.columns == ["doc_id", "text", "id", "kept_text", "n_words", "n_removed"]
    assert sorted((r.doc_id or 0, r.id or "", r.n_removed) for r in got.collect()) == [(0, "y", 0), (1, "", 0), (1, "", 0), (1, "z", 0), (2, "x", 4)]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
