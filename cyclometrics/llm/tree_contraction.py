"""Totals of all subtrees of a forest, by parallel tree contraction.

Each round rakes all leaves, adding their totals to their parents, and
compresses chains: a node with a single child left may be spliced out, its
child then hangs from its parent. Every round takes away all leaves and about
a quarter of all chain nodes, so the number of rounds grows with the logarithm
of the tree's size, however deep it is. Spliced nodes are put back in reverse
order, each with its child's total and its own share. Each round is a grouping
and two joins, stored before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclometrics.sources.storage import new_work_dir


def _heads(node: Column, number: int) -> Column:
    """A coin for each node, tossed anew in each round; no two neighbours on a chain are spliced out in the same round."""
    return F.xxhash64(node, F.lit(number)) % 2 == 0


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, itself included, for each row of ``tree``.

    ``tree`` has the columns ``node`` (unique, of any type that can be compared),
    ``parent`` (null at the top of a tree), ``n_children`` and integer ``values``
    without nulls; a parent must be a node. Other columns are ignored. An empty
    tree gives an empty result.
    """
    spark, folder = tree.sparkSession, new_work_dir(tree.sparkSession, "contraction")
    own, link = [f"own_{i}" for i in range(len(values))], [f"link_{i}" for i in range(len(values))]
    live = tree.select(
        "node",
        "parent",
        (F.col("n_children") == 0).alias("is_leaf"),
        *[F.col(v).cast("long").alias(o) for v, o in zip(values, own)],
        # What nodes spliced out between a node and its parent add to the parent's total.
        *[F.lit(0).cast("long").alias(x) for x in link],
    )
    spliced_rounds, number, left = [], 0, 1
    while left:
        leaf = F.col("is_leaf")
        children = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~leaf).alias("n_left"),
            F.max(F.when(~leaf, F.col("node"))).alias("heir"),
            *[F.coalesce(F.sum(F.when(leaf, F.col(o) + F.col(x))), F.lit(0)).alias(f"raked_{o}") for o, x in zip(own, link)],
            *[F.coalesce(F.max(F.when(~leaf, F.col(x))), F.lit(0)).alias(f"heir_{x}") for x in link],
        )
        spliced = ~leaf & F.col("parent").isNotNull() & (F.col("n_left") == 1) & _heads(F.col("node"), number) & ~_heads(F.col("heir"), number)
        step = live.join(children, "node", "left").select(
            "node",
            "parent",
            F.when(leaf, "raked").when(spliced, "spliced").otherwise("kept").alias("fate"),
            "heir",
            (F.col("n_left") == 0).alias("is_leaf"),
            *[(F.col(o) + F.coalesce(f"raked_{o}", F.lit(0))).alias(o) for o in own],
            *link,
            *[f"heir_{x}" for x in link],
        )
        seen = Observation()
        path = os.path.join(folder, f"round={number}")
        step.observe(seen, F.count_if(F.col("fate") == "kept").alias("kept"), F.count_if(F.col("fate") == "spliced").alias("spliced")).write.parquet(path)
        done = spark.read.schema(step.schema).parquet(path)
        left = seen.get["kept"]
        if seen.get["spliced"]:
            spliced_rounds.append(number)
        moved = done.where("fate = 'spliced'").select(
            F.col("heir").alias("node"), F.col("parent").alias("above"), *[(F.col(o) + F.col(x)).alias(f"more_{x}") for o, x in zip(own, link)]
        )
        live = done.where("fate = 'kept'").join(moved, "node", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "is_leaf", *own, *[(F.col(x) + F.coalesce(f"more_{x}", F.lit(0))).alias(x) for x in link]
        )
        number += 1

    steps = spark.read.schema(T.StructType([*step.schema.fields, T.StructField("round", T.LongType())])).parquet(folder)
    raked = steps.where("fate = 'raked'").select("node", *own, "round")
    restored = raked.schema
    found = [os.path.join(f"{folder}-restored", f"round={n}") for n in spliced_rounds]
    for i in reversed(range(len(spliced_rounds))):
        # A node's only child outlived it, so its total is that of a later round.
        n = spliced_rounds[i]
        known = raked.where(F.col("round") > n).drop("round")
        if found[i + 1 :]:
            known = known.unionByName(spark.read.schema(restored).parquet(*found[i + 1 :]).drop("round"))
        back = steps.where((F.col("fate") == "spliced") & (F.col("round") == n)).select("node", F.col("heir").alias("child"), *[(F.col(o) + F.col(f"heir_{x}")).alias(f"add_{o}") for o, x in zip(own, link)])
        known = known.withColumnRenamed("node", "child")
        back.join(known, "child").select("node", *[(F.col(o) + F.col(f"add_{o}")).alias(o) for o in own]).write.parquet(found[i])
    totals = raked.drop("round")
    if found:
        totals = totals.unionByName(spark.read.schema(restored).parquet(*found).drop("round"))
    return totals.select("node", *[F.col(o).alias(v) for o, v in zip(own, values)])
