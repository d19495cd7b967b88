"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclometrics.sources.storage import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, root) for every node of a link; root is the smallest node of its component.

    Alternates two steps until no link changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. A node linked only to itself is left out. Minima
    are pre-aggregated and joined back, so a node with very many links is
    never gathered in one task. Each pass ends in a checkpoint.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        down = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = down.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(links.select("v", "v").distinct())
