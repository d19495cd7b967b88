"""Bike relocations: a trip starts at another station than the bike's previous trip ended.

Each bike's trips are ordered by start time, end time, file and line. The
previous trip is found without putting all trips of one bike into one
task:

1. identical copies of a line are collapsed first (with a copy count), so a
   line repeated many times is pre-aggregated in every task;
2. trips are windowed per (bike, start hour), so even a bike id shared by
   a large share of all trips (a placeholder id) spreads over one task
   group per hour of data;
3. the first trip of each (bike, hour) takes its predecessor from the last
   trip of the bike's previous active hour: the last trips (one per bike and
   active hour, marked by the same window) are ordered per bike and joined
   back, so the trips are read and shuffled once.

A line repeated k times yields k consecutive identical trips: the first is
compared with the previous distinct trip, and each further copy follows a
copy of itself, which is a move when the trip starts and ends at different
stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X

_ORDER = ["start_ts", "end_ts", "source_file", "line_no"]


def bike_relocations(lines: DataFrame, bucket: str = "hour") -> DataFrame:
    """Rows bike_id, from_station_id, to_station_id, left_at, taken_at for every move.

    ``lines`` are clean lines with bike_id, station ids, start_time and
    end_time texts, source_file and line_no. ``bucket`` is the time unit
    (a ``date_trunc`` unit) of the window groups; the result does not
    depend on it.
    """
    trips = lines.select(
        "bike_id",
        X.parse_wall_clock("start_time").alias("start_ts"),
        X.parse_wall_clock("end_time").alias("end_ts"),
        "source_file",
        "line_no",
        "start_station_id",
        "end_station_id",
    )
    cols = trips.columns
    distinct = trips.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    distinct = distinct.withColumn("bucket", F.date_trunc(bucket, "start_ts"))

    in_bucket = Window.partitionBy("bike_id", "bucket").orderBy(*_ORDER)
    with_prev = distinct.select(
        "*",
        F.lag("end_station_id").over(in_bucket).alias("prev_station"),
        F.lag("end_ts").over(in_bucket).alias("prev_end"),
        F.lead(F.lit(1)).over(in_bucket).isNull().alias("is_last"),
    )

    # The last trip of each (bike, bucket) comes from the same window, so both
    # sides of the join below share one exchange of the trips.
    by_bucket = Window.partitionBy("bike_id").orderBy("bucket")
    prev_bucket = with_prev.where(F.col("is_last")).select(
        "bike_id",
        "bucket",
        F.lag("end_station_id").over(by_bucket).alias("bucket_prev_station"),
        F.lag("end_ts").over(by_bucket).alias("bucket_prev_end"),
    )

    linked = with_prev.join(prev_bucket, ["bike_id", "bucket"], "left").select(
        "*",
        F.coalesce(F.col("prev_station"), F.col("bucket_prev_station")).alias("from_station"),
        F.when(F.col("prev_station").isNotNull(), F.col("prev_end")).otherwise(F.col("bucket_prev_end")).alias("from_end"),
    )

    def move(from_station: str, from_end: str):
        return F.struct(
            F.col("bike_id").alias("bike_id"),
            F.col(from_station).alias("from_station_id"),
            F.col("start_station_id").alias("to_station_id"),
            F.col(from_end).alias("left_at"),
            F.col("start_ts").alias("taken_at"),
        )

    # Each distinct trip yields its move from the previous trip, if any, and
    # one move per further copy of itself (a copy follows a copy).
    moved = F.col("from_station").isNotNull() & (F.col("start_station_id") != F.col("from_station"))
    repeats = F.when(
        (F.col("copies") > 1) & (F.col("start_station_id") != F.col("end_station_id")), F.col("copies") - 1
    ).otherwise(F.lit(0))
    return linked.select(
        F.inline(
            F.concat(
                F.array_repeat(move("from_station", "from_end"), F.when(moved, F.lit(1)).otherwise(F.lit(0))),
                F.array_repeat(move("end_station_id", "end_ts"), repeats.cast("int")),
            )
        )
    )
