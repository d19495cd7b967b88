"""Directed coordinate routes: trip counts per route and route distances joined back to trips.

The cleaning job computes distances inline (no shuffle). The route table
serves callers that hold routes already, or want one distance per distinct
route: routes are keyed by the parsed coordinates, so texts that give the
same number are the same route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X
from cyclometrics.schemas import COORDINATE_FIELDS


def with_parsed_coordinates(lines: DataFrame) -> DataFrame:
    """Coordinates read as numbers; a coordinate that does not parse is null."""
    return lines.withColumns({c: X.parse_coordinate(c) for c in COORDINATE_FIELDS})


def route_counts(lines: DataFrame) -> DataFrame:
    """Trips per month and directed coordinate pair (nulls group together)."""
    return (
        with_parsed_coordinates(lines)
        .groupBy("year_month", *COORDINATE_FIELDS)
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def route_table(lines: DataFrame) -> DataFrame:
    """Distinct directed routes of the lines, each with its rounded distance."""
    routes = with_parsed_coordinates(lines).select(*COORDINATE_FIELDS).distinct()
    km = X.haversine_km(*[F.col(c) for c in COORDINATE_FIELDS])
    dist = F.coalesce(X.round2(F.nanvl(km, F.lit(None).cast("double"))), F.lit(0.0)).cast("float")
    return routes.withColumn("station_distance", dist)


def attach_route_distance(lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Each line with its route's distance; an inner, many-to-one null-safe equi-join.

    Unparseable coordinates are null and still find their route, so no line
    is lost or repeated. A hot route is split by adaptive skew-join handling.
    """
    trips = with_parsed_coordinates(lines).alias("t")
    r = routes.alias("r")
    cond = None
    for c in COORDINATE_FIELDS:
        term = F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}"))
        cond = term if cond is None else cond & term
    return trips.join(r, cond, "inner").select("t.*", F.col("r.station_distance"))
