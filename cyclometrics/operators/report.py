"""Dashboard tables built from the KPI rows.

The KPI row is wide (77 columns); dashboards want cards, ranking tables and
bar-chart series. Each table here is a narrow projection or an unfold of the
KPI rows, so it costs nothing beyond the KPI rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclometrics.schemas import GENDER_COLUMNS, GENERATION_COLUMNS, RANKED_LISTS, SLOT_COLUMNS, TOP_N

# Bar labels of the gender chart, for the m, w and na shares.
GENDER_LABELS = ["Male", "Female", "Unknown"]
# Bar labels of the time-slot chart, for slots 0..3.
SLOT_LABELS = ["00.00-06.00", "06.00-12.00", "12.00-18.00", "18.00-24.00"]


def dashboard_summary(kpis: DataFrame) -> DataFrame:
    """Value cards: month label with average trip duration and distance."""
    return kpis.select("year_month", "avg_trip_duration", "avg_trip_distance")


def dashboard_rankings(kpis: DataFrame) -> DataFrame:
    """Unfold the three top-ten lists into rows of list, rank, value and count."""
    entries = []
    for name, _ in RANKED_LISTS:
        for r in range(1, TOP_N + 1):
            entries.append(
                F.struct(
                    F.lit(name).alias("list"),
                    F.lit(r).cast("int").alias("rank"),
                    F.col(f"{name}_{r}_value").alias("value"),
                    F.col(f"{name}_{r}_count").cast("long").alias("count"),
                )
            )
    return kpis.select("year_month", F.inline(F.array(*entries)))


def dashboard_shares(kpis: DataFrame) -> DataFrame:
    """Unfold gender, generation and slot shares into labelled bars of three charts."""
    bars = []
    for pos, ((col, _), label) in enumerate(zip(GENDER_COLUMNS, GENDER_LABELS), start=1):
        bars.append(("gender", pos, label, col))
    for pos, (col, _) in enumerate(GENERATION_COLUMNS, start=1):
        bars.append(("generation", pos, col, col))
    for pos, (col, label) in enumerate(zip(SLOT_COLUMNS, SLOT_LABELS), start=1):
        bars.append(("time_slots", pos, label, col))
    entries = [
        F.struct(
            F.lit(chart).alias("chart"),
            F.lit(pos).cast("int").alias("position"),
            F.lit(label).alias("label"),
            F.col(col).cast("double").alias("percentage"),
        )
        for chart, pos, label, col in bars
    ]
    return kpis.select("year_month", F.inline(F.array(*entries)))
