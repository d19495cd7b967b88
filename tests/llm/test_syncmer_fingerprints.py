from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from cyclometrics.llm.syncmer_fingerprints import RUN, as_text, fingerprint, likeness


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randint(0, 5000)}" for _ in range(n)]


def hashed(*values):
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else v.to_bytes(8, "little"), seed)
    return seed


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def plain_anchors(text):
    """(hash, distance) of the anchors of a text that is given as its words, run by run."""
    padded, found, before = [""] * (RUN - 1) + text, [], -1
    for end in range(len(text)):
        run = padded[end : end + RUN]
        pairs = [hashed(*p) for p in zip(run, run[1:])]
        order = [signed(p) for p in pairs]
        if min(order) in (order[0], order[-1]) or end == len(text) - 1:
            found.append((hashed(*pairs[::2]) >> 36, end - before))
            before = end
    return found


def compared(spark, pairs):
    """Likeness and both fingerprints of each pair of texts."""
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    df = df.withColumns({"x": fingerprint(F.col("a")), "y": fingerprint(F.col("b"))})
    return df.select("i", likeness(F.col("x"), F.col("y")).alias("l"), as_text(F.col("x")).alias("f"), as_text(F.col("y")).alias("g")).orderBy("i").collect()


def test_fingerprints_equal_a_run_by_run_version(spark):
    texts = [words(n, n) for n in (0, 1, 2, 5, 6, 7, 40, 300)] + [["a"] * 30, ["a", "b"] * 20, words(20, 1) * 3]
    pairs = [(a, b) for a, b in zip(texts, texts[1:] + texts[:1])] + [(texts[7], texts[7][:150] + texts[6])]
    for (a, b), r in zip(pairs, compared(spark, [(" ".join(a), " \n\t".join(b)) for a, b in pairs])):
        x, y = plain_anchors(a), plain_anchors(b)
        assert r.f == "".join(f"{h << 4 | d:08x}" for h, d in x)
        assert r.g == "".join(f"{h << 4 | d:08x}" for h, d in y)
        assert sum(d for _, d in x) == len(a)
        both = set(x) | set(y)
        assert r.l == (sum(d for _, d in set(x) & set(y)) / sum(d for _, d in both) if both else 1)


def test_likeness(spark):
    base, other = words(900, 7), words(900, 8)
    pairs = [(base, base), (base, base[:600] + other[:300]), (base, other), (base[:3], base[:3]), (base[:3], base[:4]), ([], []), ([], base)]
    got = compared(spark, [(" ".join(a) if a else None, " ".join(b)) for a, b in pairs])
    assert [got[i].l for i in (0, 2, 3, 5, 6)] == [1, 0, 1, 1, 0]
    assert 0.45 < got[1].l < 0.55 and 0 < got[4].l < 1
    assert [r.f == r.g for r in got] == [True, False, False, True, False, True, False]


def test_shared_passages_are_found_wherever_they_stand(spark):
    shared = words(80, 2)
    (got,) = compared(spark, [(" ".join(words(30, 3) + shared), " ".join(words(55, 4) + shared + words(20, 5)))])
    assert 65 / 185 < got.l < 81 / 185


def test_a_small_change_or_common_passage_shows_in_long_texts(spark):
    a, b = words(5000, 9), words(5000, 10)
    changed, sharing = a[:4000] + ["changed"] + a[4001:], b[:2500] + a[700:740] + b[2500:]
    got = compared(spark, [(" ".join(a), " ".join(changed)), (" ".join(a), " ".join(sharing))])
    assert 0.99 < got[0].l < 1 and got[0].f != got[0].g
    assert 0.002 < got[1].l < 0.006


def test_short_texts_and_texts_without_spaces_survive_an_edit(spark):
    rng = random.Random(11)
    chinese = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(600))
    joined, lines = "".join(words(200, 12)), words(300, 13)
    pairs = [
        ("the harbour bridge opens again next spring", "the harbour bridge opens again on monday"),
        (chinese, chinese[:400] + chinese[:200][::-1]),
        (joined, joined[:600] + joined[:300][::-1]),
        ("\n".join(lines), "\t".join(lines[:200] + words(100, 14))),
    ]
    assert all(0.35 < r.l < 0.85 for r in compared(spark, pairs))
