"""Monthly KPIs: averages, shares and three top-ten rankings, one row per month.

The whole KPI row of every month comes from one plan with two reads of the
clean trips: a single grouped aggregate computes every scalar KPI with
conditional counts, and one ranking pass (see ``rankings.top_lists``)
computes the three top lists. Both are keyed by month, so they are tiny
after aggregation, and they are joined to the month list so that a month
with no clean trips still gets a row of defaults.

All rounding follows ``round2`` (Python's ``round(x, 2)`` on the exact
binary value). Percentages are ``part / total * 100`` in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X
from cyclometrics.operators.rankings import top_lists
from cyclometrics.schemas import (
    GENDER_COLUMNS,
    GENERATION_COLUMNS,
    KPI_COLUMNS,
    NUMERIC_KPI_COLUMNS,
    RANKED_LISTS,
    SLOT_COLUMNS,
    TOP_N,
)


def _count_where(cond: Column) -> Column:
    return F.count_if(cond)


def scalar_aggregates(clean: DataFrame) -> DataFrame:
    """Per month: trip count, mean duration and distance, and the share numerators."""
    aggs = [
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration").alias("mean_duration_s"),
        F.avg(F.col("station_distance").cast("double")).alias("mean_distance_km"),
        _count_where(F.col("gender").isin(0, 1, 2)).alias("gender_known"),
    ]
    aggs += [_count_where(F.col("gender") == F.lit(g)).alias(f"n_{c}") for c, g in GENDER_COLUMNS]
    aggs += [_count_where(F.col("generation") == F.lit(g)).alias(f"n_{c}") for c, g in GENERATION_COLUMNS]
    aggs += [_count_where(F.col(f"timeslot_{k}") == F.lit(1)).alias(f"n_{SLOT_COLUMNS[k]}") for k in range(4)]
    return clean.groupBy("year_month").agg(*aggs)


def _avg_duration_minutes(mean_s: Column) -> Column:
    return F.coalesce(X.round2(mean_s / F.lit(60.0)), F.lit(0.0))


def _avg_distance(mean_km: Column) -> Column:
    return F.coalesce(X.round2(mean_km), F.lit(0.0))


def scalar_kpis(clean: DataFrame, months: DataFrame) -> DataFrame:
    """Every month of ``months`` with its 16 numeric KPIs (defaults for empty months)."""
    agg = scalar_aggregates(clean)
    joined = months.select("year_month").join(agg, "year_month", "left")
    trips = F.coalesce(F.col("trips"), F.lit(0)).cast("double")
    hundred = F.lit(100.0)
    # Unrounded values first; each is rounded once below.
    raw = {
        "avg_trip_duration": F.col("mean_duration_s") / F.lit(60.0),
        "avg_trip_distance": F.col("mean_distance_km"),
    }
    # Gender shares leave unknown codes out of the denominator and stay null without data.
    raw.update(
        {c: F.try_divide(F.col(f"n_{c}").cast("double"), F.col("gender_known").cast("double")) * hundred for c, _ in GENDER_COLUMNS}
    )
    raw.update({c: F.try_divide(F.col(f"n_{c}").cast("double"), trips) * hundred for c, _ in GENERATION_COLUMNS})
    raw.update({c: F.try_divide(F.col(f"n_{c}").cast("double"), trips) * hundred for c in SLOT_COLUMNS})
    rounded = X.with_round2(joined.select("year_month", "trips", *[e.alias(f"v_{k}") for k, e in raw.items()]), {k: F.col(f"v_{k}") for k in raw})
    gender = {c for c, _ in GENDER_COLUMNS}
    cols = [F.col("year_month"), F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")]
    cols += [(F.col(k) if k in gender else F.coalesce(F.col(k), F.lit(0.0))).alias(k) for k in raw]
    return rounded.select(*cols)


def ranking_columns(clean: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The 60 ranking columns per month (value and count for ranks 1..top_n of three lists).

    The ranked rows of a month (at most 3 x top_n) are gathered into one
    map keyed by list and rank, and the columns are read from it.
    """
    ranked = top_lists(clean, top_n)
    entries = ranked.groupBy("year_month").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.concat_ws("#", F.col("list"), F.col("rank").cast("string")),
                    F.struct(F.col("value").alias("value"), F.col("count").alias("count")),
                )
            )
        ).alias("ranks")
    )
    cols = [F.col("year_month")]
    for name, _ in RANKED_LISTS:
        for r in range(1, top_n + 1):
            hit = F.element_at(F.col("ranks"), F.lit(f"{name}#{r}"))
            cols.append(hit.getField("value").alias(f"{name}_{r}_value"))
            cols.append(hit.getField("count").alias(f"{name}_{r}_count"))
    return entries.select(*cols)


def monthly_kpis(clean: DataFrame, months: DataFrame) -> DataFrame:
    """The 77-column KPI row of every month in ``months``, plus its ``month_key``.

    ``year_month`` holds the ``MM.YYYY`` label; ``month_key`` keeps the
    sortable ``YYYYMM``. Missing ranks hold a null value and count 0.
    """
    scalars = scalar_kpis(clean, months)
    ranks = ranking_columns(clean)
    row = scalars.join(ranks, "year_month", "left")
    out = [X.month_label("year_month").alias("year_month")]
    out += [F.col(c) for c in ["avg_trip_duration", "avg_trip_distance"]]
    out += [F.col(c) for c, _ in GENDER_COLUMNS]
    out += [F.col(c) for c, _ in GENERATION_COLUMNS]
    for name, _ in RANKED_LISTS:
        for r in range(1, TOP_N + 1):
            out.append(F.col(f"{name}_{r}_value"))
            out.append(F.coalesce(F.col(f"{name}_{r}_count"), F.lit(0)).cast("long").alias(f"{name}_{r}_count"))
    out += [F.col(c) for c in SLOT_COLUMNS]
    out.append(F.col("year_month").alias("month_key"))
    return row.select(*out)


def kpi_row(kpis: DataFrame) -> DataFrame:
    """Only the 77 stored KPI columns, in order."""
    return kpis.select(*KPI_COLUMNS)


def kpis_long(kpis: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per month and KPI column: kpi, text_value for ``*_value`` columns, number otherwise."""
    keep = keep or []
    entries = []
    for c in KPI_COLUMNS[1:]:
        if c.endswith("_value"):
            text, number = F.col(c).cast("string"), F.lit(None).cast("double")
        else:
            text, number = F.lit(None).cast("string"), F.col(c).cast("double")
        entries.append(F.struct(F.lit(c).alias("kpi"), text.alias("text_value"), number.alias("number")))
    return kpis.select(*keep, "year_month", F.inline(F.array(*entries)))


def numeric_kpis_long(kpis: DataFrame) -> DataFrame:
    """Sixteen numeric KPIs per month in long form, keyed by the sortable month key."""
    entries = [F.struct(F.lit(c).alias("kpi"), F.col(c).cast("double").alias("value")) for c in NUMERIC_KPI_COLUMNS]
    return kpis.select(F.col("month_key").alias("year_month"), F.inline(F.array(*entries)))


def trips_and_averages(clean: DataFrame) -> DataFrame:
    """Per month with clean trips: trip count and the two rounded averages."""
    agg = clean.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.avg("trip_duration") / F.lit(60.0)).alias("m"),
        F.avg(F.col("station_distance").cast("double")).alias("d"),
    )
    rounded = X.with_round2(agg, {"avg_trip_duration": F.col("m"), "avg_trip_distance": F.col("d")})
    return rounded.select(
        "year_month",
        "trips",
        F.coalesce("avg_trip_duration", F.lit(0.0)).alias("avg_trip_duration"),
        F.coalesce("avg_trip_distance", F.lit(0.0)).alias("avg_trip_distance"),
    )
