from __future__ import annotations

import hashlib
import random

from cyclometrics.llm.conversation_trie import conversation_trie, end_digests, numbered
from cyclometrics.llm.tree_contraction import subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def turns_of(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows], SCHEMA).repartition(3)


def test_subtree_sums_of_random_forests(spark):
    rng = random.Random(4)
    for shape in (lambda i: i - 1, lambda i: rng.randrange(i), lambda i: max(i - rng.choice([1, 1, 1, 5]), 0)):
        parents = [None, None] + [shape(i) for i in range(2, 150)]
        rows = [(i, p, parents.count(i), i * i, 1) for i, p in enumerate(parents)]
        squares, sizes = [r[3] for r in rows], [1] * len(rows)
        for i in reversed(range(2, len(rows))):
            squares[parents[i]] += squares[i]
            sizes[parents[i]] += sizes[i]
        tree = spark.createDataFrame(rows, "node long, parent long, n_children long, square long, own_0 long")
        got = {r.node: (r.square, r.own_0) for r in subtree_sums(tree, ["square", "own_0"]).collect()}
        assert got == {i: (squares[i], sizes[i]) for i in range(len(rows))}


def test_shared_openings(spark):
    # Dialogues made up for this test.
    rows = [(4, 1, "ann", "hi all"), (4, 2, "bob", "hello you two"), (7, 1, "ann", "hi all"), (7, 5, "bob", "no"), (2, 1, "bob", "hi all")]
    nodes, ends = conversation_trie(turns_of(spark, rows), spark.createDataFrame([(1,), (2,), (4,), (7,), (9,)], "conv_id long"))
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect()}
    assert got == {(1, 0): (None, 5, 2, 3, 2), (4, 1): (1, 2, 2, 2, 2), (4, 2): (4, 1, 0, 1, 0), (7, 2): (4, 1, 0, 1, 0), (2, 1): (1, 1, 0, 1, 0)}
    assert {(r.conv_id, r.depth, r.member) for r in ends.collect()} == {(1, 0, 1), (1, 0, 9), (4, 2, 4), (7, 2, 7), (2, 1, 2)}


def test_odd_rows(spark):
    # Made-up turns: without number, role, text or conversation, repeated, and very long.
    long = "word " * 200_000
    rows = [(1, None, None, None), (1, 1, "", long), (1, 1, "", long), (2, None, "", ""), (2, 3, None, long), (None, 1, "ann", "x")]
    nodes, ends = conversation_trie(turns_of(spark, rows))
    got = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in nodes.collect()}
    assert got == {(1, 0): (2, 200_000), (1, 1): (2, 200_000), (1, 2): (2, 200_000), (1, 3): (1, 0)}
    assert {(r.conv_id, r.depth, r.member) for r in ends.collect()} == {(1, 3, 1), (1, 2, 2)}
    nodes, ends = conversation_trie(turns_of(spark, rows).limit(0))
    assert nodes.count() == ends.count() == 0


def test_one_conversation_with_most_turns(spark):
    rows = [(5, i // 7, "ann", str(i % 3)) for i in range(700)] + [(i, 1, "ann", "x") for i in range(5)]
    got = numbered(turns_of(spark, rows), "turn", "text").where("conv_id = 5").orderBy("place").collect()
    assert [r.place for r in got] == list(range(1, 701)) and {r.n_turns for r in got} == {700}
    assert [(r.turn, r.text) for r in got] == sorted((i // 7, str(i % 3)) for i in range(700))


def test_digests_of_many_ends(spark):
    members = [*range(0, 9000, 2), 10**12, 5]
    rows = [(3, 1, m) for m in members] + [(4, 2, 8)]
    ends = spark.createDataFrame(rows, "conv_id long, depth long, member long").repartition(5)
    got = {(r.conv_id, r.depth): r.ends_sha256 for r in end_digests(ends).collect()}
    assert got == {(3, 1): hashlib.sha256(",".join(map(str, sorted(members))).encode()).hexdigest(), (4, 2): hashlib.sha256(b"8").hexdigest()}
