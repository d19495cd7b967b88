"""Reference SQL (DuckDB dialect) for the reports on stations, bikes and versions of trips."""

from __future__ import annotations

from cyclometrics.operators.cleaning_sql import CLEAN_LINES_CTE


def _round2(x: str) -> str:
    return f"printf('%.2f', {x})::DOUBLE"


_TIMED_CTE = f"""{CLEAN_LINES_CTE}, timed AS (
  SELECT * EXCLUDE (start_time, end_time), CAST(start_time AS TIMESTAMP) AS start_time, CAST(end_time AS TIMESTAMP) AS end_time FROM clean_lines
)"""

MERGED_TRIPS_SQL = f"""WITH {_TIMED_CTE},
written AS (SELECT file_name AS source_file, max(modified_at) AS modified_at FROM trip_files GROUP BY 1)
SELECT bike_id, start_time, trip_duration, start_station_id, start_station_name, end_station_id, end_station_name, user_type, gender,
  station_distance, generation, age, timeslot_0, timeslot_1, timeslot_2, timeslot_3, year_month
FROM timed LEFT JOIN written USING (source_file)
QUALIFY row_number() OVER (PARTITION BY bike_id, start_time ORDER BY modified_at DESC NULLS LAST, source_file DESC, line_no DESC) = 1"""

STATION_DOCK_DEMAND_SQL = f"""WITH {_TIMED_CTE}, moves AS (
  SELECT start_station_id AS station_id, start_time AS moment, -1 AS change FROM timed
  UNION ALL SELECT end_station_id, end_time, 1 FROM timed
), steps AS (SELECT station_id, moment, sum(change) AS change FROM moves GROUP BY 1, 2),
balances AS (
  SELECT station_id, CAST(moment AS DATE) AS day, sum(change) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment) AS balance FROM steps
), days AS (SELECT day, station_id, least(min(balance), 0) AS low, greatest(max(balance), 0) AS high FROM balances GROUP BY 1, 2)
SELECT day, station_id, (-low)::BIGINT AS bikes_needed, (high - low)::BIGINT AS docks_needed, docks, high - low <= docks AS fits
FROM days LEFT JOIN stations USING (station_id)"""

STATION_NAME_AUDIT_SQL = f"""WITH {_TIMED_CTE}, uses AS (
  SELECT start_station_id AS station_id, trim(start_station_name, ' ') AS station_name, start_time AS moment FROM timed
  UNION ALL SELECT end_station_id, trim(end_station_name, ' '), end_time FROM timed
), distinct_uses AS (SELECT station_id, station_name, moment, count(*) AS n FROM uses GROUP BY 1, 2, 3),
names AS (
  SELECT station_id, trim(station_name, ' ') AS name FROM stations
  UNION SELECT station_id, trim(old_name, ' ') FROM station_name_history UNION SELECT station_id, trim(new_name, ' ') FROM station_name_history
), in_force AS (
  SELECT u.*, coalesce(
    (SELECT trim(max_by(new_name, renamed_at), ' ') FROM station_name_history h WHERE h.station_id = u.station_id AND h.renamed_at <= u.moment),
    (SELECT trim(min_by(old_name, renamed_at), ' ') FROM station_name_history h WHERE h.station_id = u.station_id),
    (SELECT trim(max(s.station_name), ' ') FROM stations s WHERE s.station_id = u.station_id)) AS valid_name
  FROM distinct_uses u
), judged AS (
  SELECT *, CASE WHEN station_id NOT IN (SELECT station_id FROM names) THEN 'unknown_id' WHEN station_name = valid_name THEN 'valid'
    WHEN (station_id, station_name) IN (SELECT (station_id, name) FROM names) THEN 'renamed' ELSE 'wrong' END AS status
  FROM in_force
)
SELECT station_id, station_name, status, sum(n)::BIGINT AS uses, min(moment) AS first_use, max(moment) AS last_use FROM judged GROUP BY 1, 2, 3"""

MISSING_BIKES_SQL = f"""WITH {_TIMED_CTE}, lasts AS (
  SELECT *, count(*) OVER (PARTITION BY bike_id) AS trips FROM timed
  QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY end_time DESC, start_time DESC, source_file DESC, line_no DESC) = 1
)
SELECT bike_id, end_time AS last_seen, end_station_id AS last_station_id, end_station_name AS last_station_name, trips
FROM lasts WHERE end_time < (SELECT max(end_time) FROM timed) - INTERVAL 30 DAY"""

TRIP_SPEED_OUTLIERS_SQL = f"""WITH {CLEAN_LINES_CTE}, exact AS (
  SELECT *, CAST(round(station_distance::DOUBLE, 2) AS DECIMAL(12, 2)) AS km FROM clean_lines
)
SELECT source_file, line_no, year_month, CASE WHEN km * 3600 > 40 * trip_duration THEN 'too_fast' ELSE 'no_distance' END AS reason,
  trip_duration, station_distance, (km * 3600)::DOUBLE / trip_duration AS speed_kmh
FROM exact WHERE km * 3600 > 40 * trip_duration OR (km = 0 AND trip_duration > 3600)"""

STATIONS_NEARBY_SQL = """WITH placed AS (
  SELECT * FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT a.station_id, b.station_id AS nearby_station_id, b.docks AS nearby_docks,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2) AS h
  FROM placed a JOIN placed b ON a.station_id <> b.station_id
)
SELECT station_id, nearby_station_id, 6373.0 * 2 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km, nearby_docks FROM pairs WHERE distance_km <= 1"""

UNUSUAL_STATION_DAYS_SQL = f"""WITH {_TIMED_CTE}, daily AS (
  SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS day, count(*) AS departures FROM timed GROUP BY 1, 2
), every AS (
  SELECT station_id, CAST(unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM daily GROUP BY station_id
), filled AS (SELECT station_id, day, coalesce(departures, 0) AS departures FROM every LEFT JOIN daily USING (station_id, day)),
compared AS (
  SELECT a.station_id, a.day, a.departures, b.departures AS other FROM filled a JOIN filled b
    ON a.station_id = b.station_id AND a.day <> b.day AND abs(a.day - b.day) <= 56 AND abs(a.day - b.day) % 7 = 0
), usual AS (SELECT station_id, day, median(other)::DOUBLE AS usual, count(*) AS n FROM compared GROUP BY 1, 2)
SELECT station_id, day, any_value(departures) AS departures, any_value(usual) AS usual, median(abs(other - usual))::DOUBLE AS spread
FROM compared JOIN usual USING (station_id, day) WHERE n >= 8 GROUP BY 1, 2
HAVING abs(any_value(departures) - any_value(usual)) > 4 * (1 + median(abs(other - usual)))"""

KPI_CUBE_SQL = f"""WITH {CLEAN_LINES_CTE}, joined AS (
  SELECT c.*, s.district FROM clean_trips c LEFT JOIN stations s ON c.start_station_id = s.station_id
)
SELECT year_month, district, user_type, grouping(year_month) = 1 AS all_months, grouping(district) = 1 AS all_districts,
  grouping(user_type) = 1 AS all_user_types, count(*) AS trips, count(DISTINCT bike_id) AS bikes,
  {_round2("avg(trip_duration) / 60.0")} AS avg_trip_duration, {_round2("avg(CAST(station_distance AS DOUBLE))")} AS avg_trip_distance
FROM joined GROUP BY CUBE (year_month, district, user_type)"""
