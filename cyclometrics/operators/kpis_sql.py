"""Reference SQL (DuckDB dialect) for the monthly KPIs and the tables derived from them.

``printf('%.2f', x)`` rounds the exact binary value with ties to even, like
Python's ``round(x, 2)``; percentages keep the order ``part / total * 100``.
"""

from __future__ import annotations

from cyclometrics.operators.cleaning_sql import CLEAN_LINES_CTE, MONTHS_CTE
from cyclometrics.operators.report import GENDER_LABELS, SLOT_LABELS
from cyclometrics.schemas import GENDER_COLUMNS, GENERATION_COLUMNS, RANKED_LISTS, SLOT_COLUMNS, TOP_N


def _round2(x: str) -> str:
    return f"printf('%.2f', {x})::DOUBLE"


def _pct(part: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN {_round2(f'CAST({part} AS DOUBLE) / CAST({total} AS DOUBLE) * 100')} END"


_AGG_COLS = ",\n    ".join(
    [
        "count(*) AS trips",
        "avg(trip_duration) AS mean_duration_s",
        "avg(CAST(station_distance AS DOUBLE)) AS mean_distance_km",
        "count(*) FILTER (WHERE gender IN (0, 1, 2)) AS gender_known",
    ]
    + [f"count(*) FILTER (WHERE gender = {g}) AS n_{c}" for c, g in GENDER_COLUMNS]
    + [f"count(*) FILTER (WHERE generation = {g}) AS n_{c}" for c, g in GENERATION_COLUMNS]
    + [f"count(*) FILTER (WHERE timeslot_{k} = 1) AS n_{SLOT_COLUMNS[k]}" for k in range(4)]
)

_SCALAR_COLS = ",\n  ".join(
    [
        "m.year_month",
        "COALESCE(a.trips, 0) AS trips",
        f"COALESCE({_round2('a.mean_duration_s / 60.0')}, 0.0) AS avg_trip_duration",
        f"COALESCE({_round2('a.mean_distance_km')}, 0.0) AS avg_trip_distance",
    ]
    + [f"{_pct(f'a.n_{c}', 'a.gender_known')} AS {c}" for c, _ in GENDER_COLUMNS]
    + [f"COALESCE({_pct(f'a.n_{c}', 'a.trips')}, 0.0) AS {c}" for c, _ in GENERATION_COLUMNS]
    + [f"COALESCE({_pct(f'a.n_{c}', 'a.trips')}, 0.0) AS {c}" for c in SLOT_COLUMNS]
)

# Per discovered month: trip count and the sixteen numeric KPIs.
SCALAR_KPIS_CTE = f"""{MONTHS_CTE}, {CLEAN_LINES_CTE},
kpi_agg AS (
  SELECT year_month,
    {_AGG_COLS}
  FROM clean_trips GROUP BY year_month
), scalar_kpis AS (
  SELECT {_SCALAR_COLS}
  FROM months m LEFT JOIN kpi_agg a USING (year_month)
)"""

_RANK_UNION = "\n  UNION ALL ".join(
    f"SELECT year_month, '{name}' AS list, CAST({col} AS VARCHAR) AS value, count(*) AS cnt FROM clean_trips GROUP BY 1, 2, 3"
    for name, col in RANKED_LISTS
)

RANKED_CTE = f"""list_counts AS (
  {_RANK_UNION}
), ranked AS (
  SELECT year_month, list, value, cnt,
    row_number() OVER (PARTITION BY year_month, list ORDER BY cnt DESC, value ASC) AS rnk
  FROM list_counts
)"""


def _single_ranking(col: str) -> str:
    return f"""WITH {CLEAN_LINES_CTE}, counts AS (
  SELECT year_month, CAST({col} AS VARCHAR) AS value, count(*) AS cnt FROM clean_trips GROUP BY 1, 2
), ranked AS (
  SELECT year_month, value, cnt, row_number() OVER (PARTITION BY year_month ORDER BY cnt DESC, value ASC) AS rnk
  FROM counts
)
SELECT year_month, CAST(rnk AS INTEGER) AS rank, value, cnt AS count FROM ranked WHERE rnk <= {TOP_N}"""


TOP_BIKES_SQL = _single_ranking("bike_id")
TOP_START_STATIONS_SQL = _single_ranking("start_station_name")
TOP_END_STATIONS_SQL = _single_ranking("end_station_name")

# The value at frequency rank 1 of bike_id per discovered month.
NTH_MOST_FREQUENT_SQL = f"""WITH {MONTHS_CTE}, {CLEAN_LINES_CTE}, counts AS (
  SELECT year_month, CAST(bike_id AS VARCHAR) AS value, count(*) AS cnt FROM clean_trips GROUP BY 1, 2
), ranked AS (
  SELECT year_month, value, cnt, row_number() OVER (PARTITION BY year_month ORDER BY cnt DESC, value ASC) AS rnk
  FROM counts
)
SELECT m.year_month, r.value, COALESCE(r.cnt, 0) AS count
FROM months m LEFT JOIN (SELECT * FROM ranked WHERE rnk = 1) r USING (year_month)"""

AVG_TRIP_DURATION_SQL = f"WITH {SCALAR_KPIS_CTE} SELECT year_month, avg_trip_duration FROM scalar_kpis"
AVG_TRIP_DISTANCE_SQL = f"WITH {SCALAR_KPIS_CTE} SELECT year_month, avg_trip_distance FROM scalar_kpis"
GENDER_SHARE_SQL = (
    f"WITH {SCALAR_KPIS_CTE} SELECT year_month, "
    + ", ".join(c for c, _ in GENDER_COLUMNS)
    + " FROM scalar_kpis"
)
GENERATION_SHARE_SQL = (
    f"WITH {SCALAR_KPIS_CTE} SELECT year_month, "
    + ", ".join(c for c, _ in GENERATION_COLUMNS)
    + " FROM scalar_kpis"
)
TIMESLOT_SHARE_SQL = f"WITH {SCALAR_KPIS_CTE} SELECT year_month, " + ", ".join(SLOT_COLUMNS) + " FROM scalar_kpis"

_NUMERIC = ["avg_trip_duration", "avg_trip_distance"] + [c for c, _ in GENDER_COLUMNS] + [
    c for c, _ in GENERATION_COLUMNS
] + SLOT_COLUMNS

_LABEL = "substr(year_month, 5, 2) || '.' || substr(year_month, 1, 4)"

_NUMERIC_LONG = "\n  UNION ALL ".join(
    f"SELECT year_month, '{c}' AS kpi, CAST(NULL AS VARCHAR) AS text_value, CAST({c} AS DOUBLE) AS number FROM scalar_kpis"
    for c in _NUMERIC
)

_LISTS_VALUES = ", ".join(f"('{name}')" for name, _ in RANKED_LISTS)

# Every month x list x rank, with its value and count (null and 0 when the rank is missing).
RANK_GRID_CTE = f"""{RANKED_CTE}, rank_grid AS (
  SELECT m.year_month, l.list, CAST(r.r AS INTEGER) AS rank, k.value, COALESCE(k.cnt, 0) AS count
  FROM months m CROSS JOIN (VALUES {_LISTS_VALUES}) l(list) CROSS JOIN range(1, {TOP_N + 1}) r(r)
  LEFT JOIN ranked k ON k.year_month = m.year_month AND k.list = l.list AND k.rnk = r.r
)"""

# KPI rows of every discovered month in long form.
MONTHLY_KPIS_LONG_CTE = f"""{SCALAR_KPIS_CTE}, {RANK_GRID_CTE}, kpi_long AS (
  {_NUMERIC_LONG}
  UNION ALL SELECT year_month, list || '_' || CAST(rank AS VARCHAR) || '_value', value, NULL FROM rank_grid
  UNION ALL SELECT year_month, list || '_' || CAST(rank AS VARCHAR) || '_count', NULL, CAST(count AS DOUBLE) FROM rank_grid
)"""

MONTHLY_KPIS_SQL = f"WITH {MONTHLY_KPIS_LONG_CTE} SELECT {_LABEL} AS year_month, kpi, text_value, number FROM kpi_long"

STORED_KPIS_LONG_SQL = (
    f"WITH {MONTHLY_KPIS_LONG_CTE} SELECT year_month AS month_key, {_LABEL} AS year_month, kpi, text_value, number "
    "FROM kpi_long"
)

DASHBOARD_SUMMARY_SQL = (
    f"WITH {SCALAR_KPIS_CTE} SELECT {_LABEL} AS year_month, avg_trip_duration, avg_trip_distance FROM scalar_kpis"
)

DASHBOARD_RANKINGS_SQL = (
    f"WITH {SCALAR_KPIS_CTE}, {RANK_GRID_CTE} "
    f"SELECT {_LABEL} AS year_month, list, rank, value, count FROM rank_grid"
)

_BARS = (
    [("gender", i + 1, lab, c) for i, ((c, _), lab) in enumerate(zip(GENDER_COLUMNS, GENDER_LABELS))]
    + [("generation", i + 1, c, c) for i, (c, _) in enumerate(GENERATION_COLUMNS)]
    + [("time_slots", i + 1, lab, c) for i, (c, lab) in enumerate(zip(SLOT_COLUMNS, SLOT_LABELS))]
)

DASHBOARD_SHARES_SQL = f"WITH {SCALAR_KPIS_CTE} " + "\nUNION ALL ".join(
    f"SELECT {_LABEL} AS year_month, '{chart}' AS chart, {pos} AS position, '{label}' AS label, "
    f"CAST({col} AS DOUBLE) AS percentage FROM scalar_kpis"
    for chart, pos, label, col in _BARS
)

MONTHLY_KPIS_LONG_SQL = f"WITH {SCALAR_KPIS_CTE} " + "\nUNION ALL ".join(
    f"SELECT year_month, '{c}' AS kpi, CAST({c} AS DOUBLE) AS value FROM scalar_kpis" for c in _NUMERIC
)

KPI_MONTH_OVER_MONTH_SQL = f"""WITH {SCALAR_KPIS_CTE}
SELECT year_month, lag(year_month) OVER w AS prev_month, trips, avg_trip_duration, avg_trip_distance,
  trips - lag(trips) OVER w AS trips_change,
  avg_trip_duration - lag(avg_trip_duration) OVER w AS duration_change,
  avg_trip_distance - lag(avg_trip_distance) OVER w AS distance_change
FROM scalar_kpis WINDOW w AS (ORDER BY year_month)"""
