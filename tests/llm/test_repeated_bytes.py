from __future__ import annotations

import random
from collections import Counter

import pytest

from cyclometrics.llm import repeated_bytes
from cyclometrics.llm.repeated_bytes import remove_repeated_bytes


def brute_force(rows, width):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[k : k + width] for _, d in data for k in range(len(d) - width + 1))
    out = []
    for i, d in data:
        gone = [False] * (len(d) + 1)
        for k in range(len(d) - width + 1):
            if seen[d[k : k + width]] > 1:
                gone[k : k + width] = [True] * width
        kept = bytes(c for c, g in zip(d, gone) if not g)
        out.append((i or -1, kept, len(d) - len(kept), sum(a and not b for a, b in zip(gone, gone[1:]))))
    return sorted(out)


@pytest.mark.parametrize("together", [1, 20_000])
def test_equals_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_bytes, "SORTED_TOGETHER", together)
    rng = random.Random(9)
    letters = "abcdefgh üß🙂\n"
    text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [text(rng.randint(35, 200)) for _ in range(5)] + ["ab" * 60, "x" * 150]
    rows = [(i, "".join(rng.choice([text(rng.randint(0, 90)), rng.choice(shared)]) for _ in range(rng.randint(0, 6)))) for i in range(1, 60)]
    rows += [(70, None), (71, ""), (72, "short"), (73, rows[3][1]), (73, rows[3][1]), (None, rows[4][1]), (None, shared[0])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int").repartition(4)
    got = remove_repeated_bytes(docs, width=40, anchor=8)
    assert got.columns == ["doc_id", "text", "kept", "n_removed", "n_spans"]
    assert sorted((r.doc_id or -1, bytes(r.kept), r.n_removed, r.n_spans) for r in got.collect()) == brute_force(rows, 40)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
