"""Groups of stations that exchange most of their trips among themselves.

A division of the stations is rated by its modularity: the share of trips that
stay inside a community, less the share expected if the same trip ends were
paired at random. Starting with each station on its own, communities are merged
and single stations moved while that raises the modularity.

The trips are counted per pair of stations once; all steps work on those
counts. Each step makes many changes at once. No two of them touch the same
community, so their gains add up.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclometrics.operators.graph import station_edges
from cyclometrics.sources.storage import new_work_dir

#: A change must raise the modularity by more than this.
LEAST_GAIN = 1e-10


def _merges(nodes: DataFrame, links: DataFrame, trips: float) -> DataFrame:
    """For each two communities that are better as one: the gain, and ``other`` as the one that joins ``community``."""
    sizes = nodes.groupBy("community").agg(F.sum("ends").alias("size"))
    a, b = (nodes.select(F.col("station_id").alias(end), F.col("community").alias(name)) for end, name in (("a", "community"), ("b", "other")))
    between = links.join(a, "a").join(b, "b").where("community < other").groupBy("community", "other").agg(F.sum("w").alias("w"))
    sized = between.join(sizes, "community").join(sizes.select(F.col("community").alias("other"), F.col("size").alias("other_size")), "other")
    gain = F.col("w") / trips - F.col("size") * F.col("other_size") / (2 * trips * trips)
    return sized.select(gain.alias("gain"), "community", "other", F.lit(False).alias("is_new"), F.lit(None).cast("string").alias("station_id"))


def _moves(nodes: DataFrame, links: DataFrame, trips: float) -> DataFrame:
    """The best move of each station: out of ``community`` to ``other``, or to a new community named for the station."""
    sizes = nodes.groupBy("community").agg(F.sum("ends").alias("size"))
    own = nodes.join(sizes, "community").select("station_id", "ends", "community", "size")
    far_end = nodes.select(F.col("station_id").alias("b"), F.col("community").alias("other"))
    linked = links.join(far_end, "b").groupBy(F.col("a").alias("station_id"), "other").agg(F.sum("w").alias("w"))
    linked = linked.join(sizes.select(F.col("community").alias("other"), F.col("size").alias("other_size")), "other")
    here = linked.select("station_id", F.col("other").alias("community"), F.col("w").alias("own_w"))
    own = own.join(here, ["station_id", "community"], "left").fillna(0.0, ["own_w"])
    none = F.lit(0.0)
    alone = own.select("station_id", F.col("station_id").alias("other"), none.alias("w"), none.alias("other_size"), F.lit(True).alias("is_new"))
    targets = linked.withColumn("is_new", F.lit(False)).unionByName(alone)
    gain = (F.col("w") - F.col("own_w")) / trips - F.col("ends") * (F.col("other_size") - F.col("size") + F.col("ends")) / (2 * trips * trips)
    open_to = own.join(targets, "station_id").where("is_new OR other <> community")
    best = F.max(F.struct(gain.alias("gain"), "community", "other", "is_new", "station_id"))
    return open_to.groupBy("station_id").agg(best.alias("best")).select("best.*")


def _apart(changes: DataFrame) -> DataFrame:
    """The changes that gain more than any other that touches one of their two communities."""

    def community(name: str, is_new: Column) -> Column:
        return F.struct(F.col(name).alias("name"), is_new.alias("is_new"))

    change = F.struct("gain", "community", "other", "is_new", "station_id").alias("change")
    touched = changes.where(F.col("gain") > LEAST_GAIN).select(change, F.explode(F.array(community("community", F.lit(False)), community("other", F.col("is_new")))).alias("touched"))
    best = touched.groupBy("touched").agg(F.max("change").alias("change"))
    return best.groupBy("change").count().where("count = 2").select("change.*")


def _changed(nodes: DataFrame, changes: DataFrame, merging: bool) -> DataFrame:
    """The stations after the changes, each community named for its smallest station again."""
    if merging:
        applied = changes.select(F.col("other").alias("community"), F.col("community").alias("to"), "is_new")
        moved = nodes.drop("changed").join(applied, "community", "left")
    else:
        applied = changes.select("station_id", F.col("other").alias("to"), "is_new")
        moved = nodes.drop("changed").join(applied, "station_id", "left")
    group = F.struct(F.coalesce("to", "community").alias("name"), F.coalesce("is_new", F.lit(False)).alias("is_new"))
    moved = moved.select("station_id", "ends", group.alias("group"), F.col("to").isNotNull().alias("changed"))
    names = moved.groupBy("group").agg(F.min("station_id").alias("community"))
    return moved.join(names, "group").select("station_id", "ends", "community", "changed")


def station_communities(clean: DataFrame) -> DataFrame:
    """Rows (station_id, community); a community is named for the smallest of its station ids.

    In the result, neither moving one station nor merging two communities
    raises the modularity. Ties are broken by name and counts are exact, so the
    same trips in any order give the same communities. Without trips there are
    no rows.
    """
    spark = clean.sparkSession
    work = new_work_dir(spark, "communities")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    edges = stored(station_edges(clean), "edges")
    ways = edges.select(F.inline(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b"), "w"), F.struct(F.col("dst").alias("a"), F.col("src").alias("b"), "w"))))
    trips = edges.agg(F.sum("w")).first()[0]
    if not trips:
        return spark.createDataFrame([], "station_id string, community string")
    links = stored(ways.where("a <> b").groupBy("a", "b").agg(F.sum("w").alias("w")), "links")
    stations = ways.groupBy(F.col("a").alias("station_id")).agg(F.sum("w").alias("ends"))
    nodes = stored(stations.select("*", F.col("station_id").alias("community"), F.lit(True).alias("changed")), "step-0")
    merging, idle, step = True, 0, 0
    while idle < 2:
        step += 1
        found = (_merges if merging else _moves)(nodes, links, trips)
        after = stored(_changed(nodes, _apart(found), merging), f"step-{step}")
        if after.where("changed").isEmpty():
            merging, idle = not merging, idle + 1
        else:
            nodes, idle = after, 0
    return nodes.select("station_id", "community")
