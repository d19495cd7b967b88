"""How many bikes stand at each station at midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X


def _next_midnight(at: Column) -> Column:
    """The first day that begins at or after a time."""
    day = F.to_date(at)
    return F.when(day.cast("timestamp_ntz") == at, day).otherwise(F.date_add(day, 1))


def overnight_stock(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows (day, station_id, bikes, docks, overfull) for each station with a bike as the day begins.

    A bike stands where its last trip ended, however long ago, unless a trip is
    under way at midnight. The last trip is that with the latest end, then the
    latest start, then the greatest file name and line. Before its first trip a
    bike is nowhere. ``overfull`` is null where the docks are not known.

    Each bike is reduced to one row a day first. Then only changes of a
    station's stock are counted, and days without one are filled in at the end.
    """
    end, start = X.parse_wall_clock("end_time"), X.parse_wall_clock("start_time")
    trips = lines.select("bike_id", "end_station_id", "source_file", "line_no", end.alias("end"), start.alias("start"))
    trips = trips.withColumns({"day": _next_midnight(F.col("end")), "started": _next_midnight(F.col("start"))})
    last = F.max(F.struct("end", "start", "source_file", "line_no", "end_station_id"))["end_station_id"]
    left = trips.groupBy("bike_id", "day").agg(last.alias("station_id"))
    away = trips.where("started < day").select("bike_id", F.explode(F.sequence("started", F.date_sub("day", 1))).alias("day")).distinct()
    # The day after the last midnight, to which bikes stay where they are.
    over = trips.agg(F.date_add(F.to_date(F.max("end")), 1))

    bike = W.partitionBy("bike_id").orderBy("day")
    nights = left.join(away.withColumn("away", F.lit(1)), ["bike_id", "day"], "full")
    nights = nights.select("day", F.last("station_id", ignorenulls=True).over(bike).alias("station_id"), F.coalesce("away", F.lit(0)).alias("away"), F.lead("day").over(bike).alias("until"))
    stays = nights.select("station_id", F.date_add("day", F.col("away")).alias("day"), F.coalesce(F.col("until"), over.scalar()).alias("until"))
    stays = stays.where("station_id IS NOT NULL AND day < until")

    changes = stays.select("station_id", F.inline(F.array(F.struct("day", F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))))
    changes = changes.groupBy("station_id", "day").agg(F.sum("change").alias("change"))
    station = W.partitionBy("station_id").orderBy("day")
    stock = changes.select("station_id", "day", F.sum("change").over(station).alias("bikes"), F.lead("day").over(station).alias("until")).where("bikes > 0")
    days = stock.select(F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "station_id", "bikes")
    return days.join(stations.select("station_id", "docks"), "station_id", "left").select("day", "station_id", "bikes", "docks", (F.col("bikes") > F.col("docks")).alias("overfull"))
