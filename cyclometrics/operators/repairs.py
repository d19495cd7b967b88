"""Filling gaps in trip lines from the station list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X
from cyclometrics.operators import cleaning as C


def _finite(value: Column) -> Column:
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def repair_stations(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Trip lines with missing names and positions of listed stations filled in, and ``repaired``, whether any was.

    A position is missing if one of its numbers is, or is not a finite number,
    or if both are 0; then both are taken from the list, if finite there. All
    other values stay as they are, even where the list differs.
    """
    lines = C.normalize_columns(lines)
    columns, filled, taken = lines.columns, {}, F.lit(False)
    for end in ("start", "end"):
        listed = stations.select(
            F.col("station_id").alias(f"{end}_station_id"), F.col("station_name").alias(f"__{end}_name"), F.col("latitude").cast("double").alias("__lat"), F.col("longitude").cast("double").alias("__lon")
        )
        name, lat, lon = (f"{end}_station_{c}" for c in ("name", "latitude", "longitude"))
        own = [F.col("__own_lat"), F.col("__own_lon")]
        missing = ~_finite(own[0]) | ~_finite(own[1]) | ((own[0] == 0) & (own[1] == 0))
        lines = lines.withColumns({"__own_lat": X.parse_coordinate(lat), "__own_lon": X.parse_coordinate(lon)}).join(listed, f"{end}_station_id", "left")
        placed = F.coalesce(missing, F.lit(True)) & _finite(F.col("__lat")) & _finite(F.col("__lon"))
        lines = lines.withColumns({f"__{end}_lat": F.when(placed, F.col("__lat")), f"__{end}_lon": F.when(placed, F.col("__lon"))}).drop("__own_lat", "__own_lon", "__lat", "__lon")
        filled |= {name: F.coalesce(name, f"__{end}_name")} | {c: F.coalesce(F.col(f"__{end}_{new}").cast("string"), c) for c, new in ((lat, "lat"), (lon, "lon"))}
        taken = taken | (F.col(name).isNull() & F.col(f"__{end}_name").isNotNull()) | F.col(f"__{end}_lat").isNotNull()
    # Columns of a generator are made once for each line; plain ones would be worked out again in every condition of a later filter.
    made = F.inline(F.array(F.struct(*[value.alias(c) for c, value in filled.items()], taken.alias("repaired"))))
    return lines.select(*[c for c in columns if c not in filled], made).select(*columns, "repaired")


def repair_trips(lines: DataFrame, stations: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Clean lines after the repair: those that cleaning keeps anyway, and those that lacked only what the station list has."""
    return C.clean_lines(repair_stations(lines, stations), as_of_year)
