"""Stations near each other, found through a grid in space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X


def _cell(lat: Column, lon: Column, side: float) -> list[Column]:
    """The cube of the given side (km) that a position on the globe lies in.

    Cubes treat poles and the 180th meridian like any other place.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    at = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(c * X.EARTH_RADIUS_KM / side) for c in at]


def stations_nearby(stations: DataFrame, radius: float = 1.0) -> DataFrame:
    """Every ordered pair of different stations at most ``radius`` km apart, with the other's docks.

    Stations without a valid position have no rows. Each station is compared
    only with those in its cube and the 26 around it.
    """
    side = max(radius, 0.001) * 1.001
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    placed = stations.where(valid).select("station_id", "latitude", "longitude", "docks")
    here = placed.select("*", *[c.alias(n) for c, n in zip(_cell(F.col("latitude"), F.col("longitude"), side), "xyz")])
    around = F.array(*[F.struct(*[(F.col(n) + d).alias(n) for n, d in zip("xyz", (i // 9 - 1, i // 3 % 3 - 1, i % 3 - 1))]) for i in range(27)])
    near = here.select(
        F.col("station_id").alias("nearby_station_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("docks").alias("nearby_docks"), F.inline(around)
    )
    pairs = here.join(near, ["x", "y", "z"]).where("station_id <> nearby_station_id")
    km = X.haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return pairs.select("station_id", "nearby_station_id", km.alias("distance_km"), "nearby_docks").where(F.col("distance_km") <= radius)


def new_station_effect(lines: DataFrame, stations: DataFrame, radius: float = 1.0, days: int = 90) -> DataFrame:
    """What became of the departures around each new station, compared with the rest of the city.

    Departures are counted over the ``days`` before a station opened and as many
    from that day on; stations whose two periods are not covered by the trips
    have no row. Others that opened in this time count nowhere. ``effect`` is
    the neighbours' growth over that of the rest, less 1: below 0, they lost
    rides. It is null where a count to divide by is 0.

    Trips are counted per station and day first. The rest of the city is the
    whole of it less the station, its neighbours and other new ones.
    """
    daily = lines.groupBy("start_station_id", F.to_date(X.parse_wall_clock("start_time")).alias("day")).agg(F.count("*").alias("trips"))
    totals = daily.groupBy("day").agg(F.sum("trips").alias("trips"))
    covered = totals.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    all_opened = stations.select("station_id", F.to_date("installed_at").alias("opened")).where("opened IS NOT NULL")
    opened = all_opened.where((F.date_sub("opened", days) >= covered.select("first").scalar()) & (F.date_add("opened", days - 1) <= covered.select("last").scalar()))

    period = F.explode(F.sequence(F.date_sub("opened", days), F.date_add("opened", days - 1)))
    dated = opened.select("station_id", "opened", period.alias("day"))
    also = all_opened.select(F.col("station_id").alias("other"), F.col("opened").alias("day"))
    also_new = dated.join(also, "day").where("other <> station_id").select("station_id", "other", F.lit("new").alias("part"))
    near = stations_nearby(stations, radius).select("station_id", F.col("nearby_station_id").alias("other"), F.lit("near").alias("part"))
    own = opened.select("station_id", F.col("station_id").alias("other"), F.lit("own").alias("part"))
    # A neighbour that is new itself counts as new: that name is the greater one.
    parts = own.union(near).union(also_new).groupBy("station_id", "other").agg(F.max("part").alias("part"))

    by_part = dated.join(parts, "station_id").join(daily.withColumnRenamed("start_station_id", "other"), ["other", "day"])
    counts = by_part.select("station_id", "opened", "day", "part", "trips").union(dated.join(totals, "day").select("station_id", "opened", "day", F.lit("all"), "trips"))

    def count(part: str, after: bool) -> Column:
        when = F.col("day") >= F.col("opened") if after else F.col("day") < F.col("opened")
        return F.coalesce(F.sum(F.when(when & (F.col("part") == part), F.col("trips"))), F.lit(0))

    summed = counts.groupBy("station_id", "opened").agg(*[count(p, after).alias(f"{p}_{'after' if after else 'before'}") for p in ("own", "near", "new", "all") for after in (False, True)])
    found = opened.join(summed, ["station_id", "opened"], "left").fillna(0)
    rest = {f"rest_{w}": F.col(f"all_{w}") - F.col(f"own_{w}") - F.col(f"near_{w}") - F.col(f"new_{w}") for w in ("before", "after")}
    effect = F.try_divide(F.try_divide(F.col("near_after"), F.col("near_before")), F.try_divide(F.col("rest_after"), F.col("rest_before"))) - 1
    return found.withColumns(rest).select("station_id", "opened", "own_after", "near_before", "near_after", "rest_before", "rest_after", effect.alias("effect"))
