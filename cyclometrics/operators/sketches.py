"""Approximate monthly statistics with bounded error, for dashboards over very large months.

* distinct bikes: HyperLogLog++ (``approx_count_distinct``), fixed relative
  standard deviation, mergeable partial sketches per task;
* duration quantiles: Greenwald-Khanna summaries (``percentile_approx``),
  whose results are values that occur in the data, with rank error
  ``1 / accuracy`` of the month's trips;
* heavy-hitter start stations: exact per-(month, name) counts with map-side
  partial aggregation (distinct station names per month are few, so the
  exact answer is as cheap as a sketch), kept when at least ``share`` of the
  month's trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_bikes(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return clean.groupBy("year_month").agg(F.approx_count_distinct("bike_id", rsd).cast("long").alias("distinct_bikes"))


def approx_duration_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("trip_duration", [0.5, 0.9], accuracy)
    return (
        clean.groupBy("year_month")
        .agg(q.alias("q"))
        .select("year_month", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def approx_top_start_stations(clean: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Start-station names holding at least ``share`` of their month's trips, with counts."""
    per_name = clean.groupBy("year_month", "start_station_name").agg(F.count(F.lit(1)).alias("est_trips"))
    # Every trip has one start name, so the month's trip count is the sum of
    # its per-name counts: one pass over the trips, then a window over the
    # per-name table (one row per month and station name).
    n = F.sum("est_trips").over(Window.partitionBy("year_month"))
    return (
        per_name.withColumn("n", n)
        .where(F.col("est_trips").cast("double") >= F.lit(share) * F.col("n").cast("double"))
        .select("year_month", "start_station_name", "est_trips")
    )
