"""Reference SQL (DuckDB dialect) for the operational reports and landing checks."""

from __future__ import annotations

from cyclometrics.operators.cleaning_sql import CLEAN_LINES_CTE, MONTHS_CTE
from cyclometrics.schemas import CSV_HEADER, RAW_FIELDS


def _round2(x: str) -> str:
    return f"printf('%.2f', {x})::DOUBLE"


DISCOVER_MONTHS_SQL = """SELECT substr(file_name, 1, 6) AS year_month, count(*) AS files, sum(size_bytes) AS bytes
FROM trip_files WHERE regexp_matches(file_name, '^[0-9]{6}') GROUP BY 1"""

MONTH_LABEL_SQL = f"""WITH {MONTHS_CTE}
SELECT year_month, substr(year_month, 5, 2) || '.' || substr(year_month, 1, 4) AS label FROM months"""

# Trip files written after 2023-06-01, per month.
CHANGED_MONTHS_SQL = """SELECT substr(file_name, 1, 6) AS year_month, count(*) AS files_changed,
  max(modified_at) AS last_modified
FROM trip_files
WHERE regexp_matches(file_name, '^[0-9]{6}') AND modified_at > TIMESTAMP '2023-06-01 00:00:00'
GROUP BY 1"""

_EXPECTED = "[" + ", ".join(f"'{h}'" for h in CSV_HEADER) + "]"

CHECK_FILE_HEADERS_SQL = f"""SELECT path, file_name,
  CASE WHEN header_line IS NULL THEN 'missing'
       WHEN list_transform(string_split(header_line, ','), lambda x: trim(x)) = {_EXPECTED} THEN 'ok'
       WHEN list_sort(list_transform(string_split(header_line, ','), lambda x: trim(x))) = list_sort({_EXPECTED}) THEN 'reordered'
       ELSE 'mismatch' END AS status
FROM trip_files WHERE regexp_matches(file_name, '^[0-9]{{6}}')"""

# Lines selected by the most recently submitted run request.
SELECT_MONTHS_SQL = """WITH r AS (
  SELECT * FROM run_requests ORDER BY submitted_at DESC, request_id DESC LIMIT 1
), e AS (SELECT DISTINCT request_id, unnest(year_months) AS ym FROM r)
SELECT e.request_id, substr(t.source_file, 1, 6) AS year_month, t.source_file, t.line_no
FROM trip_rows t JOIN e ON substr(t.source_file, 1, 6) = e.ym"""

RUN_REQUESTED_JOBS_SQL = f"""WITH {MONTHS_CTE}, {CLEAN_LINES_CTE},
entries AS (SELECT DISTINCT request_id, unnest(year_months) AS year_month FROM run_requests),
counts AS (SELECT year_month, count(*) AS n FROM clean_trips GROUP BY 1),
classified AS (
  SELECT e.request_id, e.year_month,
    CASE WHEN NOT regexp_full_match(e.year_month, '[0-9]{{4}}(0[1-9]|1[0-2])') THEN 'invalid'
         WHEN m.year_month IS NULL THEN 'no_data' ELSE 'done' END AS status
  FROM entries e LEFT JOIN months m ON m.year_month = e.year_month
)
SELECT c.request_id, c.year_month, c.status,
  CASE WHEN c.status = 'done' THEN COALESCE(n.n, 0) ELSE 0 END AS clean_rows
FROM classified c LEFT JOIN counts n ON n.year_month = c.year_month"""

ROUTE_COUNTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT year_month, lat1 AS start_station_latitude, lon1 AS start_station_longitude,
  lat2 AS end_station_latitude, lon2 AS end_station_longitude, count(*) AS trips
FROM (SELECT substr(source_file, 1, 6) AS year_month, * FROM parsed_lines)
GROUP BY 1, 2, 3, 4, 5"""

ATTACH_ROUTE_DISTANCE_SQL = f"WITH {CLEAN_LINES_CTE} SELECT source_file, line_no, station_distance FROM clean_lines"

KPIS_BY_USER_TYPE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT year_month, user_type, count(*) AS trips,
  {_round2('avg(trip_duration) / 60.0')} AS avg_trip_duration,
  {_round2('avg(CAST(station_distance AS DOUBLE))')} AS avg_trip_distance
FROM clean_trips GROUP BY 1, 2"""

TRIPS_AND_AVERAGES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT year_month, count(*) AS trips,
  {_round2('avg(trip_duration) / 60.0')} AS avg_trip_duration,
  {_round2('avg(CAST(station_distance AS DOUBLE))')} AS avg_trip_distance
FROM clean_trips GROUP BY 1"""

RIDER_GENERATION_TREND_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT year_month, generation, count(*) AS trips,
  {_round2('avg(trip_duration) / 60.0')} AS avg_trip_duration,
  {_round2('avg(CAST(station_distance AS DOUBLE))')} AS avg_trip_distance
FROM clean_trips GROUP BY 1, 2"""

KPIS_BY_DISTRICT_SQL = f"""WITH {CLEAN_LINES_CTE}, joined AS (
  SELECT c.*, s.district FROM clean_trips c LEFT JOIN stations s ON c.start_station_id = s.station_id
)
SELECT year_month, district, count(*) AS trips,
  {_round2('avg(trip_duration) / 60.0')} AS avg_trip_duration,
  {_round2('avg(CAST(station_distance AS DOUBLE))')} AS avg_trip_distance
FROM joined GROUP BY 1, 2"""

STATION_BALANCE_SQL = f"""WITH {CLEAN_LINES_CTE}, uses AS (
  SELECT year_month, start_station_id AS station_id, 1 AS dep, 0 AS arr FROM clean_trips
  UNION ALL SELECT year_month, end_station_id, 0, 1 FROM clean_trips
)
SELECT year_month, station_id, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net_flow
FROM uses GROUP BY 1, 2"""

STATION_HOURLY_PROFILE_SQL = f"""WITH {CLEAN_LINES_CTE}, moves AS (
  SELECT year_month, start_station_id AS station_id, hour(CAST(start_time AS TIMESTAMP)) AS hour, 1 AS dep, 0 AS arr
  FROM clean_lines
  UNION ALL SELECT year_month, end_station_id, hour(CAST(end_time AS TIMESTAMP)), 0, 1 FROM clean_lines
)
SELECT year_month, station_id, CAST(hour AS INTEGER) AS hour, sum(dep) AS departures, sum(arr) AS arrivals
FROM moves GROUP BY 1, 2, 3"""

BIKE_USAGE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT year_month, bike_id, count(*) AS trips, CAST(sum(trip_duration) AS DOUBLE) / 60.0 AS ride_minutes,
  sum(CAST(station_distance AS DOUBLE)) AS distance_km
FROM clean_trips GROUP BY 1, 2"""

TOP_ROUTES_SQL = f"""WITH {CLEAN_LINES_CTE}, counts AS (
  SELECT year_month, start_station_name, end_station_name, count(*) AS trips FROM clean_trips GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year_month
    ORDER BY trips DESC, start_station_name ASC, end_station_name ASC) AS rnk
  FROM counts
)
SELECT year_month, CAST(rnk AS INTEGER) AS rank, start_station_name, end_station_name, trips
FROM ranked WHERE rnk <= 10"""

LATE_TRIP_REPORT_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT year_month, strftime(CAST(start_time AS TIMESTAMP), '%Y%m') AS start_month, count(*) AS trips
FROM clean_lines
WHERE year_month <> strftime(CAST(start_time AS TIMESTAMP), '%Y%m')
GROUP BY 1, 2"""

_ALL_FIELDS = ", ".join(RAW_FIELDS)

DUPLICATE_TRIP_REPORT_SQL = f"""WITH {MONTHS_CTE}, per_trip AS (
  SELECT substr(source_file, 1, 6) AS year_month, {_ALL_FIELDS}, count(*) AS copies
  FROM trip_rows GROUP BY ALL
), per_month AS (
  SELECT year_month, sum(copies) AS lines, count(*) AS distinct_trips FROM per_trip GROUP BY 1
)
SELECT m.year_month, COALESCE(p.lines, 0) AS lines, COALESCE(p.distinct_trips, 0) AS distinct_trips,
  COALESCE(p.lines, 0) - COALESCE(p.distinct_trips, 0) AS extra_copies
FROM months m LEFT JOIN per_month p USING (year_month)"""

_PAIRS_CTE = f"""{CLEAN_LINES_CTE}, uses AS (
  SELECT year_month, start_station_id AS station_id, start_station_name AS station_name FROM clean_trips
  UNION ALL SELECT year_month, end_station_id, end_station_name FROM clean_trips
), pairs AS (
  SELECT station_id, station_name, count(*) AS uses, min(year_month) AS first_month, max(year_month) AS last_month
  FROM uses GROUP BY 1, 2
)"""

STATION_NAME_CONFLICTS_SQL = f"""WITH {_PAIRS_CTE}
SELECT station_id, station_name, uses, first_month, last_month FROM pairs
WHERE station_id IN (SELECT station_id FROM pairs GROUP BY 1 HAVING count(*) >= 2)
   OR station_name IN (SELECT station_name FROM pairs GROUP BY 1 HAVING count(*) >= 2)"""

STATION_RENAMES_SQL = f"""WITH {_PAIRS_CTE}, ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY station_id ORDER BY first_month, last_month, station_name) AS name_order,
    count(*) OVER (PARTITION BY station_id) AS names,
    max(last_month) OVER (PARTITION BY station_id ORDER BY first_month, last_month, station_name
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_last,
    min(first_month) OVER (PARTITION BY station_id ORDER BY first_month, last_month, station_name
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_first
  FROM pairs
)
SELECT station_id, station_name, CAST(name_order AS INTEGER) AS name_order, uses, first_month, last_month,
  CASE WHEN names = 1 THEN 'only'
       WHEN coalesce(first_month <= prev_last, false) OR coalesce(next_first <= last_month, false) THEN 'conflict'
       ELSE 'rename' END AS kind
FROM ranked"""

STATION_MASTER_CHECK_SQL = f"""WITH {_PAIRS_CTE}
SELECT p.station_id, p.station_name,
  CASE WHEN s.station_id IS NULL THEN 'unknown_id' ELSE 'name_differs' END AS status, p.uses
FROM pairs p LEFT JOIN stations s ON s.station_id = p.station_id
WHERE s.station_id IS NULL OR s.station_name <> p.station_name"""

BIKE_RELOCATIONS_SQL = f"""WITH {CLEAN_LINES_CTE}, t AS (
  SELECT bike_id, CAST(start_time AS TIMESTAMP) AS s, CAST(end_time AS TIMESTAMP) AS e, source_file, line_no,
    start_station_id, end_station_id
  FROM clean_lines
), w AS (
  SELECT *, lag(end_station_id) OVER o AS prev_station, lag(e) OVER o AS prev_end
  FROM t WINDOW o AS (PARTITION BY bike_id ORDER BY s, e, source_file, line_no)
)
SELECT bike_id, prev_station AS from_station_id, start_station_id AS to_station_id, prev_end AS left_at, s AS taken_at
FROM w WHERE prev_station IS NOT NULL AND start_station_id <> prev_station"""

APPROX_TOP_START_STATIONS_SQL = f"""WITH {CLEAN_LINES_CTE}, per_name AS (
  SELECT year_month, start_station_name, count(*) AS est_trips FROM clean_trips GROUP BY 1, 2
), totals AS (SELECT year_month, count(*) AS n FROM clean_trips GROUP BY 1)
SELECT p.year_month, p.start_station_name, p.est_trips
FROM per_name p JOIN totals t USING (year_month)
WHERE CAST(p.est_trips AS DOUBLE) >= 0.01 * CAST(t.n AS DOUBLE)"""

STREAM_DAILY_STATION_DEPARTURES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(CAST(start_time AS TIMESTAMP) AS DATE) AS start_date, start_station_id AS station_id,
  count(*) AS departures
FROM clean_lines GROUP BY 1, 2"""
