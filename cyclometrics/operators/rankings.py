"""Frequency rankings of clean-trip values per month.

Counting is a grouped aggregate with map-side partial aggregation, so a busy
station or bike is pre-counted in every task before the shuffle. The ranking
is a ``row_number`` window filtered to the top ranks, which Spark plans as a
per-task ``WindowGroupLimit`` before the exchange: only the top candidates
of each task cross the network.

Ties are broken by value ascending (Unicode code point order, so ``10``
precedes ``8``), which makes the ranking independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclometrics.schemas import RANKED_LISTS, TOP_N


def _rank_window(*partition_cols: str) -> Window:
    return Window.partitionBy(*partition_cols).orderBy(F.desc("count"), F.asc("value"))


def ranked_values(clean: DataFrame, column: str, top_n: int | None = TOP_N) -> DataFrame:
    """Per month, the most frequent values of ``column`` (as text) with their counts.

    Returns year_month, rank, value, count; ranks beyond the month's number
    of distinct values do not appear. ``top_n=None`` keeps every rank.
    """
    counts = (
        clean.select("year_month", F.col(column).cast("string").alias("value"))
        .groupBy("year_month", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = counts.withColumn("rank", F.row_number().over(_rank_window("year_month")))
    if top_n is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(top_n))
    return ranked.select("year_month", F.col("rank").cast("int"), "value", "count")


def nth_most_frequent(clean: DataFrame, months: DataFrame, column: str, rank: int) -> DataFrame:
    """For every month, the value at frequency rank ``rank`` of ``column`` and its count.

    Months with fewer distinct values (or no trips) get a null value and 0.
    """
    if rank < 1:
        raise ValueError("rank must be >= 1")
    at_rank = ranked_values(clean, column, top_n=rank).where(F.col("rank") == F.lit(rank))
    return (
        months.select("year_month")
        .join(at_rank, "year_month", "left")
        .select(
            "year_month",
            F.col("value"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def top_lists(clean: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The three KPI top lists (bikes, start and end stations) in one pass.

    The three ranked columns are unpivoted so they share one scan, one
    aggregate and one window. Returns year_month, list, rank, value, count.
    """
    stacked = clean.select(
        "year_month",
        *[F.col(col).cast("string").alias(name) for name, col in RANKED_LISTS],
    ).unpivot(["year_month"], [name for name, _ in RANKED_LISTS], "list", "value")
    counts = stacked.groupBy("year_month", "list", "value").agg(F.count(F.lit(1)).alias("count"))
    return (
        counts.withColumn("rank", F.row_number().over(_rank_window("year_month", "list")))
        .where(F.col("rank") <= F.lit(top_n))
        .select("year_month", "list", F.col("rank").cast("int"), "value", "count")
    )


def top_pairs(
    clean: DataFrame, first: str, second: str, top_n: int = TOP_N
) -> DataFrame:
    """Per month, the most frequent (first, second) pairs, ties by first then second ascending."""
    counts = clean.groupBy("year_month", first, second).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("year_month").orderBy(F.desc("trips"), F.asc(first), F.asc(second))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(top_n))
        .select("year_month", F.col("rank").cast("int"), first, second, "trips")
    )
