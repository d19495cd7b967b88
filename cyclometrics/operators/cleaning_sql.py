"""Reference SQL (DuckDB dialect) for the cleaning steps, used to test the Spark jobs.

Each constant is a complete query over the landed tables registered as views
under their names (``trip_rows``, ``trip_files``). They restate the rules
in plain SQL, independently of the DataFrame code.
"""

from __future__ import annotations

from cyclometrics.schemas import COORDINATE_FIELDS, RAW_FIELDS

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in RAW_FIELDS)
_NOT_NAN = " AND ".join(f"{c} <> 'NaN'" for c in COORDINATE_FIELDS)

# As-of year of the rider ages that the queries return.
AS_OF_YEAR_SQL = 2024

# Months of the landing folder.
MONTHS_CTE = """months AS (
  SELECT DISTINCT substr(file_name, 1, 6) AS year_month
  FROM trip_files WHERE regexp_matches(file_name, '^[0-9]{6}')
)"""

_BIRTH_YEAR = (
    "CASE WHEN regexp_full_match(trim(birth_year), '[+-]?[0-9]+([.][0-9]*)?') "
    "THEN TRY_CAST(regexp_extract(trim(birth_year), '^([+-]?[0-9]+)', 1) AS INTEGER) END"
)

_KM = """6373.0 * (2 * atan2(sqrt(a), sqrt(1 - a)))"""

# Complete, duration-valid lines with every enrichment, keyed by file and line.
CLEAN_LINES_CTE = f"""complete_lines AS (
  SELECT * FROM trip_rows WHERE {_NOT_NULL} AND {_NOT_NAN}
), kept_lines AS (
  SELECT *, CAST(trim(tripduration) AS INTEGER) AS dur
  FROM complete_lines
  WHERE regexp_full_match(trim(tripduration), '[+-]?[0-9]+')
    AND TRY_CAST(trim(tripduration) AS INTEGER) > 0
    AND TRY_CAST(trim(tripduration) AS INTEGER) < 86400
), parsed_lines AS (
  SELECT *,
    TRY_CAST(trim(start_station_latitude) AS DOUBLE) AS lat1,
    TRY_CAST(trim(start_station_longitude) AS DOUBLE) AS lon1,
    TRY_CAST(trim(end_station_latitude) AS DOUBLE) AS lat2,
    TRY_CAST(trim(end_station_longitude) AS DOUBLE) AS lon2,
    {_BIRTH_YEAR} AS byear,
    CAST(floor(hour(CAST(starttime AS TIMESTAMP)) / 6) AS INTEGER) AS start_slot,
    CAST(floor(hour(CAST(stoptime AS TIMESTAMP)) / 6) AS INTEGER) AS end_slot
  FROM kept_lines
), haversine_lines AS (
  SELECT *,
    pow(sin(radians(lat2 - lat1) / 2), 2)
      + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2) AS a
  FROM parsed_lines
), clean_lines AS (
  SELECT source_file, line_no, substr(source_file, 1, 6) AS year_month,
    dur AS trip_duration,
    start_station_id, start_station_name, end_station_id, end_station_name,
    bikeid AS bike_id, usertype AS user_type,
    CASE WHEN regexp_full_match(trim(gender), '[+-]?[0-9]+') THEN TRY_CAST(trim(gender) AS INTEGER) END AS gender,
    CAST(CASE WHEN a IS NULL OR isnan(a) OR a < 0 OR a > 1 THEN 0.0
              ELSE printf('%.2f', {_KM})::DOUBLE END AS FLOAT) AS station_distance,
    CASE WHEN byear IS NULL THEN -1 WHEN byear < 1945 THEN 0 WHEN byear < 1964 THEN 1
         WHEN byear < 1980 THEN 2 WHEN byear < 1996 THEN 3 WHEN byear < 2012 THEN 4 ELSE 5 END AS generation,
    CAST(COALESCE({AS_OF_YEAR_SQL} - byear, 0) AS INTEGER) AS age,
    start_slot, end_slot,
    CASE WHEN start_slot > end_slot OR (start_slot <= 0 AND 0 <= end_slot) THEN 1 ELSE 0 END AS timeslot_0,
    CASE WHEN start_slot > end_slot OR (start_slot <= 1 AND 1 <= end_slot) THEN 1 ELSE 0 END AS timeslot_1,
    CASE WHEN start_slot > end_slot OR (start_slot <= 2 AND 2 <= end_slot) THEN 1 ELSE 0 END AS timeslot_2,
    CASE WHEN start_slot > end_slot OR (start_slot <= 3 AND 3 <= end_slot) THEN 1 ELSE 0 END AS timeslot_3,
    starttime AS start_time, stoptime AS end_time
  FROM haversine_lines
), clean_trips AS (
  SELECT trip_duration, start_station_id, start_station_name, end_station_id, end_station_name,
    bike_id, user_type, gender, station_distance, generation, age,
    timeslot_0, timeslot_1, timeslot_2, timeslot_3, year_month
  FROM clean_lines
)"""

CLEAN_TRIPS_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean_trips"

DROP_INCOMPLETE_SQL = f"SELECT source_file, line_no FROM trip_rows WHERE {_NOT_NULL} AND {_NOT_NAN}"

FILTER_DURATION_SQL = f"WITH {CLEAN_LINES_CTE} SELECT source_file, line_no, dur AS trip_duration FROM kept_lines"

NORMALIZE_COLUMNS_SQL = """SELECT source_file, line_no, tripduration AS trip_duration, starttime AS start_time,
  stoptime AS end_time, start_station_id, start_station_name, start_station_latitude, start_station_longitude,
  end_station_id, end_station_name, end_station_latitude, end_station_longitude, bikeid AS bike_id,
  usertype AS user_type, birth_year, gender
FROM trip_rows"""

TRIP_DISTANCE_SQL = f"WITH {CLEAN_LINES_CTE} SELECT source_file, line_no, station_distance FROM clean_lines"

RIDER_AGE_SQL = f"WITH {CLEAN_LINES_CTE} SELECT source_file, line_no, age FROM clean_lines"

RIDER_GENERATION_SQL = f"WITH {CLEAN_LINES_CTE} SELECT source_file, line_no, generation FROM clean_lines"

HOUR_TIMESLOT_SQL = f"WITH {CLEAN_LINES_CTE} SELECT source_file, line_no, start_slot, end_slot FROM clean_lines"

TIMESLOT_FLAGS_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT source_file, line_no, timeslot_0, timeslot_1, timeslot_2, timeslot_3 "
    "FROM clean_lines"
)

PROJECT_CLEAN_SQL = CLEAN_TRIPS_SQL

REJECTED_TRIPS_SQL = f"""SELECT source_file, line_no, substr(source_file, 1, 6) AS year_month,
  CASE WHEN NOT ({_NOT_NULL} AND {_NOT_NAN}) THEN 'missing_value' ELSE 'bad_duration' END AS reason
FROM trip_rows
WHERE NOT ({_NOT_NULL} AND {_NOT_NAN})
   OR NOT COALESCE(regexp_full_match(trim(tripduration), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(tripduration) AS INTEGER) > 0
                   AND TRY_CAST(trim(tripduration) AS INTEGER) < 86400, FALSE)"""

LAND_RAW_TRIPS_SQL = f"""SELECT substr(source_file, 1, 6) AS year_month, source_file, line_no,
  {", ".join(RAW_FIELDS)}
FROM trip_rows"""

SCAN_TRIPS_CSV_SQL = """SELECT substr(source_file, 1, 6) AS year_month, tripduration AS trip_duration,
  starttime AS start_time, stoptime AS end_time, start_station_id, start_station_name,
  start_station_latitude, start_station_longitude, end_station_id, end_station_name,
  end_station_latitude, end_station_longitude, bikeid AS bike_id, usertype AS user_type, birth_year, gender
FROM trip_rows"""

MONTHLY_ROW_AUDIT_SQL = f"""WITH {MONTHS_CTE}, {CLEAN_LINES_CTE},
rejected AS ({REJECTED_TRIPS_SQL}),
raw_counts AS (SELECT substr(source_file, 1, 6) AS year_month, count(*) AS n FROM trip_rows GROUP BY 1),
rej_counts AS (
  SELECT year_month, count(*) FILTER (WHERE reason = 'missing_value') AS missing_value,
         count(*) FILTER (WHERE reason = 'bad_duration') AS bad_duration
  FROM rejected GROUP BY 1),
kept_counts AS (SELECT year_month, count(*) AS n FROM clean_trips GROUP BY 1)
SELECT m.year_month, COALESCE(r.n, 0) AS raw_lines, COALESCE(j.missing_value, 0) AS missing_value,
  COALESCE(j.bad_duration, 0) AS bad_duration, COALESCE(k.n, 0) AS clean_trips
FROM months m LEFT JOIN raw_counts r USING (year_month) LEFT JOIN rej_counts j USING (year_month)
  LEFT JOIN kept_counts k USING (year_month)"""
