"""Station importance: PageRank over the directed trip graph.

The trip table is reduced once to a weighted edge list (trips per directed
station pair, self-loops included), so the iterations work on a table the
size of the station graph, never on the trips.

Each iteration joins the rank vector with the edges (stored once,
hash-partitioned by source station) by a shuffled hash join on the source,
and sums the contributions per destination station. Nothing is broadcast,
so the graph may have any number of stations, and the data moved per
iteration is bounded by the number of station pairs with trips.

Several iterations run as one job; the vector is then checkpointed to the
shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cyclometrics.sources.storage import ensure_checkpoint_dir

DAMPING = 0.85


def station_edges(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def station_pagerank(
    clean: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-6,
    max_iter: int = 1000,
    steps_per_job: int = 10,
    partitions: int | None = None,
) -> DataFrame:
    """Rows station_id, rank; ranks sum to 1 and solve the damped PageRank equations.

    Dangling stations (no outgoing trips) spread their rank evenly over all
    stations. That solution is proportional to the solution of the plain
    damped system ``x = (1 - d) / N + d * P^T x`` in which dangling rank
    simply leaks away, so the iterations need no global sum; the vector is
    normalised once at the end. A station with no incoming trips keeps the
    constant ``(1 - d) / N``, so the vector holds only stations with
    incoming trips. Starting from that constant, every component rises
    monotonically, so the L1 change of a step is the growth of the total.

    Iteration stops when that change is below ``tol`` times the smallest
    possible rank ``(1 - d) / N``: the remaining L1 error is then at most
    ``d / (1 - d) * tol`` of the smallest rank, so with the default every
    rank is within about 1e-5 relative of the solution. More than
    ``max_iter`` steps raise an error.
    """
    spark = clean.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = station_edges(clean).checkpoint(eager=True)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    probs = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(parts, "src")
        .checkpoint(eager=True)
    )
    nodes = (
        edges.select(F.col("src").alias("station_id"))
        .union(edges.select(F.col("dst").alias("station_id")))
        .distinct()
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "station_id string, rank double")
    base = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        v = x.select(F.col("station_id").alias("src"), F.col("x").alias("x_src"))
        contrib = probs.join(v.hint("shuffle_hash"), "src", "left").select(
            F.col("dst").alias("station_id"), (F.coalesce(F.col("x_src"), F.lit(base)) * F.col("p")).alias("c")
        )
        return (
            contrib.groupBy("station_id")
            .agg((F.lit(base) + F.lit(damping) * F.sum("c")).alias("x"))
        )

    def total(obs: Observation) -> float:
        m = obs.get
        return (m.get("s") or 0.0) + (n - (m.get("k") or 0)) * base

    # Several steps are planned into one job (one stage per step), then the
    # vector is checkpointed, so the plan never grows beyond one block.
    x = probs.limit(0).select(F.col("src").alias("station_id"), F.lit(base).alias("x"))
    done = 0
    while done < max_iter:
        block = max(2, min(steps_per_job, max_iter - done))
        marks = []
        for i in range(block):
            x = step(x)
            if i >= block - 2:
                obs = Observation(f"pagerank_{uuid.uuid4().hex}")
                x = x.observe(obs, F.sum("x").alias("s"), F.count(F.lit(1)).alias("k"))
                marks.append(obs)
        cached = x.cache()
        cached.count()
        x = cached.checkpoint(eager=True)
        cached.unpersist()
        done += block
        if abs(total(marks[1]) - total(marks[0])) < tol * base:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} steps")
    ranked = nodes.join(x, "station_id", "left").select(
        "station_id", F.coalesce(F.col("x"), F.lit(base)).alias("x")
    )
    norm = ranked.agg(F.sum("x")).first()[0]
    return ranked.select("station_id", (F.col("x") / F.lit(norm)).alias("rank"))
