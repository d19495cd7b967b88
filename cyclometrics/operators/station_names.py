"""Station names printed on trips, judged by the history of renames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X


def station_name_audit(lines: DataFrame, stations: DataFrame, history: DataFrame) -> DataFrame:
    """Uses of each station id and name at the ends of clean lines, with what is to be thought of the name.

    ``status`` is ``valid`` for the name in force at the time of use, ``renamed``
    for another name that the station has had or will have, ``wrong`` for any
    other, and ``unknown_id`` for a station in neither list. A name is in force
    from its rename on; before the first rename it is the old name, and without
    any rename the listed one. Blanks around names don't count.

    All names of a station are gathered into one row first, so every use meets
    one row and is never multiplied.
    """

    def use(end: str):
        return F.struct(
            F.col(f"{end}_station_id").alias("station_id"), F.trim(f"{end}_station_name").alias("station_name"), X.parse_wall_clock(f"{end}_time").alias("at")
        )

    uses = lines.select(F.inline(F.array(use("start"), use("end"))))
    rename = F.struct("renamed_at", F.trim("old_name").alias("old"), F.trim("new_name").alias("new"))
    renames = history.groupBy("station_id").agg(F.sort_array(F.collect_set(rename)).alias("renames"))
    known = stations.select("station_id", F.trim("station_name").alias("listed")).join(renames, "station_id", "full").withColumn("known", F.lit(True))
    past = F.filter("renames", lambda r: r["renamed_at"] <= F.col("at"))
    in_force = F.coalesce(F.try_element_at(past, F.lit(-1))["new"], F.try_element_at("renames", F.lit(1))["old"], F.col("listed"))
    had = F.exists("renames", lambda r: (r["old"] == F.col("station_name")) | (r["new"] == F.col("station_name")))
    status = (
        F.when(F.col("known").isNull(), "unknown_id")
        .when(F.col("station_name") == in_force, "valid")
        .when(had | (F.col("station_name") == F.col("listed")), "renamed")
        .otherwise("wrong")
    )
    judged = uses.join(known, "station_id", "left").withColumn("status", status)
    return judged.groupBy("station_id", "station_name", "status").agg(F.count("*").alias("uses"), F.min("at").alias("first_use"), F.max("at").alias("last_use"))
