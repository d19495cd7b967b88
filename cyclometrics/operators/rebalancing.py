"""How stations drift out of balance during a day, and what it takes to serve or undo that."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X
from cyclometrics.functions.transport import cheapest_moves


def bike_movements(lines: DataFrame) -> DataFrame:
    """Two rows for each clean line: a bike taken (``change`` -1) at its start and one brought (1) at its end."""

    def end(station: str, at: str, change: int):
        return F.struct(F.col(station).alias("station_id"), X.parse_wall_clock(at).alias("at"), F.lit(change).alias("change"))

    return lines.select(F.inline(F.array(end("start_station_id", "start_time", -1), end("end_station_id", "end_time", 1))))


def _day_plan(drift: pd.DataFrame) -> pd.DataFrame:
    """Moves of one day; its rows are one for each station, however many trips there were."""
    drift = drift.sort_values("station_id", ignore_index=True)
    gives, takes = drift[drift.drift > 0], drift[drift.drift < 0]
    lat, lon = (np.radians(drift[c].to_numpy()) for c in ("latitude", "longitude"))
    a, b = gives.index.to_numpy()[:, None], takes.index.to_numpy()
    h = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[b] - lon[a]) / 2) ** 2
    km = 2 * X.EARTH_RADIUS_KM * np.arctan2(np.sqrt(h), np.sqrt(np.maximum(1 - h, 0)))
    moved = cheapest_moves(gives.drift.to_numpy(), -takes.drift.to_numpy(), km)
    row, column = np.nonzero(moved)
    ids = drift.station_id.to_numpy()
    return pd.DataFrame({"day": drift.day.iloc[0], "from_station_id": ids[gives.index[row]], "to_station_id": ids[takes.index[column]], "bikes": moved[row, column]})


def plan_night_moves(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Moves (day, from_station_id, to_station_id, bikes) that undo each day's drift over the least total distance.

    A station's drift is the number of trips that ended there on that day minus
    those that started there. Each day moves as many bikes as the smaller of all
    surplus and all shortage; no station gives or gets more than its drift.
    Stations that are not listed, or have no finite position, take no part.
    Trips are counted before they are grouped by day, so a day's group is as
    large as the station list. Days are few bytes but much work, so they are
    spread over a fixed number of tasks, which Spark doesn't merge by their size.
    """
    drift = bike_movements(lines).groupBy("station_id", F.to_date("at").alias("day")).agg(F.sum("change").alias("drift"))
    finite = [F.abs(c) < float("inf") for c in ("latitude", "longitude")]
    placed = stations.select("station_id", F.col("latitude").cast("double"), F.col("longitude").cast("double")).where(finite[0] & finite[1])
    uneven = drift.where("drift <> 0").join(placed, "station_id")
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return uneven.repartition(tasks, "day").groupBy("day").applyInPandas(_day_plan, "day date, from_station_id string, to_station_id string, bikes long")


def station_dock_demand(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes and docks that each station needs on each day to run neither empty nor full.

    The balance starts at 0 at midnight; movements at the same instant count as
    one step. ``bikes_needed`` is how far it falls below 0, ``docks_needed`` the
    distance between its extremes, and ``fits`` whether the listed docks
    suffice (null when unknown). Each hour is summed up on its own and a day
    put together from its hours, so a busy station is spread over many tasks.
    """
    steps = bike_movements(lines).groupBy("station_id", "at").agg(F.sum("change").alias("change"))
    steps = steps.select("station_id", F.to_date("at").alias("day"), F.hour("at").alias("hour"), "at", "change")
    hour = W.partitionBy("station_id", "day", "hour").orderBy("at").rowsBetween(W.unboundedPreceding, 0)
    running = steps.withColumn("balance", F.sum("change").over(hour))
    hours = running.groupBy("station_id", "day", "hour").agg(F.min("balance").alias("low"), F.max("balance").alias("high"), F.sum("change").alias("change"))
    earlier = W.partitionBy("station_id", "day").orderBy("hour").rowsBetween(W.unboundedPreceding, -1)
    hours = hours.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    days = hours.groupBy("station_id", "day").agg(
        F.least(F.min(F.col("before") + F.col("low")), F.lit(0)).alias("low"), F.greatest(F.max(F.col("before") + F.col("high")), F.lit(0)).alias("high")
    )
    needed = F.col("high") - F.col("low")
    return days.join(stations.select("station_id", "docks"), "station_id", "left").select(
        "day", "station_id", (-F.col("low")).alias("bikes_needed"), needed.alias("docks_needed"), "docks", (needed <= F.col("docks")).alias("fits")
    )
