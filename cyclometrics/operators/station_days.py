"""Days on which a station was used far more or less than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X


def _median(values: Column) -> Column:
    """The middle of an array's values, or the mean of the middle two; null for an empty array."""
    inner, n = F.sort_array(values), F.size(values)
    return (F.get(inner, F.floor((n - 1) / 2).cast("int")) + F.get(inner, F.floor(n / 2).cast("int"))) / 2


def unusual_station_days(lines: DataFrame, weeks: int = 8, factor: float = 4) -> DataFrame:
    """Station days whose departures differ from the usual ones of that weekday by over ``factor * (1 + spread)``.

    ``usual`` is the median of the same weekday in the ``weeks`` before and
    after, ``spread`` the median distance from it. All days between a station's
    first and last departure count, those without departures as 0. Days with
    fewer than ``weeks`` others to compare with are left out.
    """
    daily = lines.groupBy(F.col("start_station_id").alias("station_id"), F.to_date(X.parse_wall_clock("start_time")).alias("day")).agg(F.count("*").alias("departures"))
    span = daily.groupBy("station_id").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    every = span.select("station_id", F.explode("days").alias("day")).join(daily, ["station_id", "day"], "left").fillna(0, ["departures"])
    same = W.partitionBy("station_id", F.weekday("day")).orderBy("day")
    others = F.concat(F.collect_list("departures").over(same.rowsBetween(-weeks, -1)), F.collect_list("departures").over(same.rowsBetween(1, weeks)))
    compared = every.withColumn("others", others).where(F.size("others") >= weeks).withColumn("usual", _median(F.col("others")))
    spread = _median(F.transform("others", lambda n: F.abs(n - F.col("usual"))))
    judged = compared.select("station_id", "day", "departures", "usual", spread.alias("spread"))
    return judged.where(F.abs(F.col("departures") - F.col("usual")) > factor * (1 + F.col("spread")))
