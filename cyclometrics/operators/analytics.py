"""Operational reports over clean trips: user types, stations, bikes, routes and trends.

Each report is a grouped aggregate keyed by month and an entity, so Spark
pre-aggregates in every task before the shuffle; a busy station or bike
costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X
from cyclometrics.operators import cleaning as C
from cyclometrics.operators.kpis import _avg_distance, _avg_duration_minutes, trips_and_averages
from cyclometrics.operators.rankings import top_pairs
from cyclometrics.schemas import RAW_FIELDS, TOP_N


def kpis_by_user_type(clean: DataFrame) -> DataFrame:
    """Trips and rounded average duration and distance per month and user type."""
    return clean.groupBy("year_month", "user_type").agg(
        F.count(F.lit(1)).alias("trips"),
        _avg_duration_minutes(F.avg("trip_duration")).alias("avg_trip_duration"),
        _avg_distance(F.avg(F.col("station_distance").cast("double"))).alias("avg_trip_distance"),
    )


def rider_generation_trend(clean: DataFrame) -> DataFrame:
    """Trips and rounded average duration and distance per month and generation code (-1 unknown)."""
    agg = clean.groupBy("year_month", "generation").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.avg("trip_duration") / F.lit(60.0)).alias("m"),
        F.avg(F.col("station_distance").cast("double")).alias("d"),
    )
    rounded = X.with_round2(agg, {"avg_trip_duration": F.col("m"), "avg_trip_distance": F.col("d")})
    return rounded.select("year_month", "generation", "trips", "avg_trip_duration", "avg_trip_distance")


def kpis_by_district(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips and rounded average duration and distance per month and start-station district.

    Trips are attributed to the district of their start station in the
    station list (one row per station id); a station that is not listed, or
    has no district, counts under a null district. The station list is
    small, so adaptive execution broadcasts it from its measured size.
    """
    districts = stations.select(F.col("station_id").alias("start_station_id"), "district")
    agg = (
        clean.join(districts, "start_station_id", "left")
        .groupBy("year_month", "district")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            (F.avg("trip_duration") / F.lit(60.0)).alias("m"),
            F.avg(F.col("station_distance").cast("double")).alias("d"),
        )
    )
    rounded = X.with_round2(agg, {"avg_trip_duration": F.col("m"), "avg_trip_distance": F.col("d")})
    return rounded.select("year_month", "district", "trips", "avg_trip_duration", "avg_trip_distance")


def kpi_cube(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips, bikes and rounded averages by month, start district and user type, with every subtotal.

    A dimension that is summed over is null and its ``all_`` flag true, which
    tells it from trips without a district. Trips are first summed up per bike,
    so the eight combinations are built from those sums and not from the trips.
    The sums of a bike lie in one task, and each combination is built on its
    own, so a task never holds more groups than it has sums.
    """
    districts = stations.select(F.col("station_id").alias("start_station_id"), "district")
    per_bike = (
        clean.join(districts, "start_station_id", "left")
        .groupBy("year_month", "district", "user_type", "bike_id")
        .agg(F.count("*").alias("n"), F.sum("trip_duration").alias("s"), F.sum(F.col("station_distance").cast("double")).alias("km"))
        .repartition("bike_id")
    )
    flags = {"all_months": "year_month", "all_districts": "district", "all_user_types": "user_type"}
    totals = [F.sum(c).alias(c) for c in ("n", "s", "km")]

    def combination(kept: tuple[str, ...]) -> DataFrame:
        bikes = per_bike.groupBy(*kept, "bike_id").agg(*totals)
        groups = bikes.groupBy(*kept).agg(*totals, F.count("bike_id").alias("bikes")).where("n > 0")
        dimensions = [(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in flags.values()]
        return groups.select(*dimensions, *[F.lit(c not in kept).alias(flag) for flag, c in flags.items()], "n", "s", "km", "bikes")

    kept = [c for size in range(4) for c in itertools.combinations(flags.values(), size)]
    sums = reduce(DataFrame.unionAll, map(combination, kept)).select(
        "*", F.col("n").alias("trips"), (F.col("s") / F.col("n") / F.lit(60.0)).alias("m"), (F.col("km") / F.col("n")).alias("d")
    )
    rounded = X.with_round2(sums, {"avg_trip_duration": F.col("m"), "avg_trip_distance": F.col("d")})
    return rounded.select("year_month", "district", "user_type", *flags, "trips", "bikes", "avg_trip_duration", "avg_trip_distance")


def station_balance(clean: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per month and station id, for rebalancing."""
    moves = clean.select(
        "year_month",
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ),
    )
    agg = moves.groupBy("year_month", "station_id").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals")
    )
    return agg.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def station_hourly_profile(lines: DataFrame) -> DataFrame:
    """Departures and arrivals per month, station id and hour of the day (wall clock).

    A trip departs in the hour of its start time and arrives in the hour of
    its end time. Rows exist for (month, station, hour) with at least one
    departure or arrival. ``lines`` are clean lines with their raw times.
    """
    moves = lines.select(
        "year_month",
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.hour(X.parse_wall_clock("start_time")).alias("hour"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    F.hour(X.parse_wall_clock("end_time")).alias("hour"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ),
    )
    return moves.groupBy("year_month", "station_id", "hour").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals")
    )


def bike_usage(clean: DataFrame) -> DataFrame:
    """Trips, ride minutes and distance per month and bike, for maintenance planning."""
    return clean.groupBy("year_month", "bike_id").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("trip_duration").cast("double") / F.lit(60.0)).alias("ride_minutes"),
        F.sum(F.col("station_distance").cast("double")).alias("distance_km"),
    )


def top_routes(clean: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The most used directed station-name routes per month."""
    return top_pairs(clean, "start_station_name", "end_station_name", top_n)


def kpi_month_over_month(clean: DataFrame, months: DataFrame) -> DataFrame:
    """Trips and averages per discovered month with the change from the previous month.

    The window runs over one row per month, so a single partition is fine:
    its size is the number of months, not the number of trips.
    """
    per_month = months.select("year_month").join(trips_and_averages(clean), "year_month", "left")
    per_month = per_month.select(
        "year_month",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce("avg_trip_duration", F.lit(0.0)).alias("avg_trip_duration"),
        F.coalesce("avg_trip_distance", F.lit(0.0)).alias("avg_trip_distance"),
    )
    w = Window.orderBy("year_month")

    def prev(c: str):
        return F.lag(c).over(w)

    return per_month.select(
        "year_month",
        prev("year_month").alias("prev_month"),
        "trips",
        "avg_trip_duration",
        "avg_trip_distance",
        (F.col("trips") - prev("trips")).alias("trips_change"),
        (F.col("avg_trip_duration") - prev("avg_trip_duration")).alias("duration_change"),
        (F.col("avg_trip_distance") - prev("avg_trip_distance")).alias("distance_change"),
    )


def late_trip_report(lines: DataFrame) -> DataFrame:
    """Clean trips filed under another month than the one they started in."""
    start_month = F.date_format(X.parse_wall_clock("start_time"), "yyyyMM")
    return (
        lines.select("year_month", start_month.alias("start_month"))
        .where(F.col("year_month") != F.col("start_month"))
        .groupBy("year_month", "start_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def duplicate_trip_report(raw: DataFrame, months: DataFrame) -> DataFrame:
    """Per month: landed lines, distinct trips and extra copies (resent files included).

    Two lines are the same trip when all fifteen fields are equal as text,
    null equal to null. Lines are grouped by the SHA-256 of their fields, each
    written with its length, so tasks keep and exchange 32 bytes a trip
    instead of its texts. Copies are pre-aggregated in every task, so a line
    copied many times stays cheap.
    """
    df = C.with_month_from_file(raw)
    fields = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in RAW_FIELDS]
    trip = F.unhex(F.sha2(F.concat(*fields), 256)).alias("trip")
    per_trip = df.select("year_month", trip).groupBy("year_month", "trip").agg(F.count(F.lit(1)).alias("copies"))
    per_month = per_trip.groupBy("year_month").agg(
        F.sum("copies").cast("long").alias("lines"), F.count(F.lit(1)).alias("distinct_trips")
    )
    out = months.select("year_month").join(per_month, "year_month", "left")
    lines = F.coalesce("lines", F.lit(0)).cast("long")
    distinct = F.coalesce("distinct_trips", F.lit(0)).cast("long")
    return out.select("year_month", lines.alias("lines"), distinct.alias("distinct_trips"), (lines - distinct).alias("extra_copies"))


def monthly_row_audit(raw: DataFrame, months: DataFrame) -> DataFrame:
    """Per month: lines read, dropped for missing values, dropped for duration, and kept."""
    df = C.with_month_from_file(C.normalize_columns(raw))
    reason = C.rejection_reason(df)
    per_month = df.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(reason == F.lit(C.REASON_MISSING)).alias("missing_value"),
        F.count_if(reason == F.lit(C.REASON_DURATION)).alias("bad_duration"),
        F.count_if(reason.isNull()).alias("clean_trips"),
    )
    out = months.select("year_month").join(per_month, "year_month", "left")
    cols = ["raw_lines", "missing_value", "bad_duration", "clean_trips"]
    return out.select("year_month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def station_uses(clean: DataFrame) -> DataFrame:
    """Each trip's start and end as two (station_id, station_name) uses with the month."""
    return clean.select(
        "year_month",
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("station_name")),
                F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("station_name")),
            )
        ),
    )


def station_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (id, name) pairs used in trips with use count and first and last month.

    Uses are counted by month first: Spark sorts its input to find the least or
    greatest text, but only hashes it to count, and the counts are few.
    """
    monthly = station_uses(clean).groupBy("station_id", "station_name", "year_month").agg(F.count(F.lit(1)).alias("uses"))
    return monthly.groupBy("station_id", "station_name").agg(
        F.sum("uses").alias("uses"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
    )


def station_name_conflicts(clean: DataFrame) -> DataFrame:
    """Pairs whose id appears under several names or whose name belongs to several ids.

    The windows run over distinct pairs, a table the size of the station
    list, not of the trips.
    """
    pairs = station_pairs(clean)
    names_per_id = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    ids_per_name = F.count(F.lit(1)).over(Window.partitionBy("station_name"))
    return (
        pairs.withColumn("names_per_id", names_per_id)
        .withColumn("ids_per_name", ids_per_name)
        .where((F.col("names_per_id") >= 2) | (F.col("ids_per_name") >= 2))
        .select("station_id", "station_name", "uses", "first_month", "last_month")
    )


NAME_ONLY = "only"
NAME_RENAME = "rename"
NAME_CONFLICT = "conflict"


def station_renames(clean: DataFrame) -> DataFrame:
    """Names used for each station id over time, telling renames from conflicting names.

    One row per (station_id, station_name) used in trips, with uses, first
    and last month and name_order (1 for the earliest first month; ties by
    last month, then name). kind is ``only`` when the id has one name,
    ``rename`` when the name's month range overlaps no other name of the id
    (one name followed another), else ``conflict``. Ranges are compared
    through running maxima and minima over the id's names in order, so no
    pairs of names are formed; the windows run over distinct pairs, a
    table the size of the station list.
    """
    pairs = station_pairs(clean)
    order = Window.partitionBy("station_id").orderBy("first_month", "last_month", "station_name")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    ranked = pairs.select(
        "*",
        F.row_number().over(order).alias("name_order"),
        F.count(F.lit(1)).over(Window.partitionBy("station_id")).alias("names"),
        F.max("last_month").over(before).alias("prev_last"),
        F.min("first_month").over(after).alias("next_first"),
    )
    overlaps = (F.col("first_month") <= F.col("prev_last")) | (F.col("next_first") <= F.col("last_month"))
    kind = (
        F.when(F.col("names") == F.lit(1), F.lit(NAME_ONLY))
        .when(F.coalesce(overlaps, F.lit(False)), F.lit(NAME_CONFLICT))
        .otherwise(F.lit(NAME_RENAME))
    )
    return ranked.select(
        "station_id",
        "station_name",
        F.col("name_order").cast("int"),
        "uses",
        "first_month",
        "last_month",
        kind.alias("kind"),
    )


STATUS_UNKNOWN_ID = "unknown_id"
STATUS_NAME_DIFFERS = "name_differs"


def station_master_check(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Station uses that do not match the station list: unknown ids and differing names."""
    pairs = station_pairs(clean).select("station_id", "station_name", "uses").alias("p")
    master = stations.select(
        F.col("station_id").alias("m_id"), F.col("station_name").alias("m_name")
    ).alias("m")
    joined = pairs.join(master, F.col("p.station_id") == F.col("m_id"), "left")
    status = F.when(F.col("m_id").isNull(), F.lit(STATUS_UNKNOWN_ID)).when(
        F.col("station_name") != F.col("m_name"), F.lit(STATUS_NAME_DIFFERS)
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("station_id", "station_name", "status", "uses")
    )
