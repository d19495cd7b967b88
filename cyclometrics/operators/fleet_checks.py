"""Bikes that have gone missing and trips that cannot have happened as stated."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X


def missing_bikes(lines: DataFrame, idle_days: int = 30) -> DataFrame:
    """Bikes whose last trip ended more than ``idle_days`` before the latest end of any trip, and where they were left.

    The last trip is that with the latest end, then the latest start, then the
    greatest file name and line, whatever file it was reported in.
    """
    end = F.struct(X.parse_wall_clock("end_time").alias("at"), X.parse_wall_clock("start_time").alias("started"), "source_file", "line_no", "end_station_id", "end_station_name")
    bikes = lines.groupBy("bike_id").agg(F.max(end).alias("last"), F.count("*").alias("trips"))
    now = bikes.agg(F.max("last.at").alias("now"))
    idle = bikes.join(now, F.col("last.at") < F.col("now") - F.make_dt_interval(F.lit(idle_days)))
    return idle.select(
        "bike_id", F.col("last.at").alias("last_seen"), F.col("last.end_station_id").alias("last_station_id"), F.col("last.end_station_name").alias("last_station_name"), "trips"
    )


def trip_speed_outliers(lines: DataFrame, max_speed: float | str | Decimal = 40, long_ride: int = 3600) -> DataFrame:
    """Clean lines that are faster than ``max_speed`` km/h, or took over ``long_ride`` seconds to get nowhere.

    Distances have two decimals; they are compared as whole numbers of 10 m, so
    a trip at exactly the limit is not reported.
    """
    tens = F.round(F.col("station_distance").cast("double") * 100).cast("decimal(12,0)")
    line = F.struct("source_file", "line_no", "year_month", "trip_duration", "station_distance", tens.alias("tens"))

    def too_fast(tens: Column, seconds: Column) -> Column:
        return tens * 36 > F.lit(Decimal(str(max_speed))) * seconds

    # The filter sees the finished line, so the distance is computed once and not again in each condition.
    reported = F.filter(F.array(line), lambda t: too_fast(t["tens"], t["trip_duration"]) | ((t["tens"] == 0) & (t["trip_duration"] > long_ride)))
    reason = F.when(too_fast(F.col("tens"), F.col("trip_duration")), "too_fast").otherwise("no_distance")
    speed = (F.col("tens") * 36).cast("double") / F.col("trip_duration")
    return lines.select(F.inline(reported)).select("source_file", "line_no", "year_month", reason.alias("reason"), "trip_duration", "station_distance", speed.alias("speed_kmh"))
