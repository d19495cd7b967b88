from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from cyclometrics.llm.components import connected_components
from cyclometrics.llm.simhash import close_fingerprints, near_duplicate_groups, simhash


def plain_simhash(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > len(hashes) / 2)


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(f"W{rng.randint(0, 50)}" for _ in range(300)) for _ in range(8)]
    rows = [(0, None), (1, " \n"), (2, "One"), (3, "one"), (4, "one\ttwo"), (5, "Ärger\x1cone two three"), (6, "a b c")]
    for i in range(7, 120):
        words = rng.choice(base).split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(300)] = f"new{i}"
        rows.append((i, " ".join(words)))
    prints = {i: plain_simhash(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups(links, prints)
    assert 10 < len(set(expected.values())) < 110
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}


def test_every_close_pair_is_found_once_or_more(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(30):
        value = rng.getrandbits(64)
        values.add(value)
        for _ in range(10):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    expected = {frozenset((a, b)) for a in signed for b in signed if a != b and (signed[a] ^ signed[b]).bit_count() <= 3}
    got = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), 3).collect()
    assert {frozenset(r) for r in got} == expected


def test_spark_hash_agrees(spark):
    text = "Several words of ONE text"
    row = spark.range(1).select(F.xxhash64(F.lit("several words of")).alias("h")).first()
    assert row.h % (1 << 64) == xxhash.xxh64(b"several words of", 42).intdigest()
    assert simhash(text, 3) % (1 << 64) == plain_simhash(text)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "same text here"), (4, "same text here"), (4, "same text here"), (None, "alone as can be")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    rng = random.Random(1)
    names = rng.sample(range(10_000), 300)
    links = list(zip(names[:200], names[1:200])) + [(names[200], x) for x in names[201:]]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.root for r in got} == groups(links, names)
    assert len(got) == len(names)
