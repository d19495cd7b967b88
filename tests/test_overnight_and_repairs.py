"""Stock at midnight against a bike-by-bike count, and repaired trip lines worked out by hand. All trips are invented."""

from __future__ import annotations

import datetime as dt
import random

from cyclometrics import run
from cyclometrics.operators import cleaning as C
from cyclometrics.operators.neighbours import new_station_effect
from cyclometrics.operators.overnight import overnight_stock
from cyclometrics.operators.repairs import repair_trips
from tests.rows import trip_lines

STATIONS = "station_id string, station_name string, latitude double, longitude double, docks int"


def counted(trips, docks):
    """Stock of every midnight, looking at each bike's trips again."""
    ends = [t[2] for t in trips]
    day, found = min(ends).replace(hour=0, minute=0), {}
    while day <= max(ends):
        for bike in {t[0] for t in trips} if day >= min(ends) else ():
            own = [t for t in trips if t[0] == bike]
            done = [(t[2], t[1], t[4], t[3]) for t in own if t[2] <= day]
            if done and not any(t[1] <= day < t[2] for t in own):
                at = (day.date(), max(done)[3])
                found[at] = found.get(at, 0) + 1
        day += dt.timedelta(days=1)
    return {(*k, n, docks.get(k[1]), docks.get(k[1]) and n > docks[k[1]]) for k, n in found.items()}


def test_stock_equals_a_count_of_every_bike(spark):
    rng, monday, trips = random.Random(3), dt.datetime(2016, 1, 4), []
    for line in range(120):
        # Whole half days make ends and starts at midnight, and ties, common.
        start = monday + dt.timedelta(hours=12 * rng.randint(0, 30))
        trips.append((str(rng.randint(1, 12)), start, start + dt.timedelta(hours=rng.choice([0, 6, 12, 24, 36])), str(rng.randint(1, 4)), line + 2))
    docks = {"1": 1, "2": 3, "3": None}
    rows = [dict(bikeid=b, starttime=str(s), stoptime=str(e), end_station_id=to) for b, s, e, to, _ in trips]
    stations = spark.createDataFrame([(i, i, 42.0, -71.0, n) for i, n in docks.items()], STATIONS)
    for repeats in (rows, rows + rows):
        got = overnight_stock(C.clean_lines(trip_lines(spark, repeats), 2024), stations).collect()
        assert len(got) == len({(r.day, r.station_id) for r in got})
        assert {tuple(r) for r in got} == counted(trips, docks)


def test_repaired_values_are_worked_out_once(spark):
    """Each coordinate is parsed for the repair and for the distance, not again in every condition of cleaning."""
    stations = spark.createDataFrame([("1", "A", 44.9, -93.2, 10)], STATIONS)
    repaired = repair_trips(trip_lines(spark, [{}]), stations, 2024)
    plan = repaired._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") < 30


def test_repairs(spark):
    stations = spark.createDataFrame([("1", "Alder", 42.0, -71.0, 5), ("2", "Birch", 42.01, -71.0, None), ("3", "Cedar", float("nan"), -71.0, 5)], STATIONS)
    lines = [
        dict(),
        dict(start_station_name=None),
        dict(start_station_latitude="0.0", start_station_longitude=" 0 "),
        dict(end_station_latitude="NaN"),
        dict(end_station_longitude=None, end_station_latitude="50"),
        # The name differs from the list, and one number of the position is 0: nothing is missing.
        dict(start_station_name="Old name", start_station_latitude="0"),
        # The list has no position for station 3, and no station 9.
        dict(end_station_id="3", end_station_name=None, end_station_latitude="0", end_station_longitude="0"),
        dict(end_station_id="3", end_station_latitude=None),
        dict(end_station_id="9", end_station_name=None),
        dict(start_station_id=None, start_station_name=None),
        dict(start_station_name=None, gender=None),
    ]
    got = {r.line_no: r for r in repair_trips(trip_lines(spark, lines), stations, 2024).collect()}
    assert {n: r.repaired for n, r in got.items()} == {2: False, 3: True, 4: True, 5: True, 6: True, 7: False, 8: True}
    assert [got[n].start_station_name for n in (2, 3, 7)] == ["Alder", "Alder", "Old name"] and got[8].end_station_name == "Cedar"
    assert [round(got[n].station_distance, 2) for n in (2, 3, 4, 5, 6)] == [1.11] * 5


def test_empty_tables(spark):
    lines, stations = trip_lines(spark, [dict()]), spark.createDataFrame([], STATIONS)
    assert repair_trips(lines, stations, 2024).count() == 1
    assert overnight_stock(C.clean_lines(lines.limit(0), 2024), stations).count() == 0


def test_new_stations(spark):
    """Periods of two days; station 2 opens on the 5th beside station 1, station 4 on the 6th far away."""
    opened = {"1": None, "2": 5, "3": None, "4": 6, "5": 2, "6": 5}
    place = {"1": 42.0, "2": 42.001, "3": 50.0, "4": 60.0, "5": 42.0, "6": -30.0}
    rows = [(i, i, place[i], -71.0, None, day and dt.datetime(2016, 1, day, 15)) for i, day in opened.items()]
    stations = spark.createDataFrame(rows, STATIONS + ", installed_at timestamp_ntz")
    # Departures by station and day; station 9 is not listed.
    departures = {("1", 3): 4, ("1", 4): 4, ("1", 5): 2, ("1", 6): 2, ("2", 6): 5, ("3", 2): 7, ("3", 3): 1, ("9", 4): 3, ("3", 5): 4, ("9", 6): 4, ("4", 5): 50, ("4", 6): 50, ("3", 7): 1}
    trips = [dict(start_station_id=s, starttime=f"2016-01-0{d} 10:00:00", stoptime=f"2016-01-0{d} 10:10:00") for (s, d), n in departures.items() for _ in range(n)]
    got = {r.station_id: tuple(r)[2:] for r in new_station_effect(C.clean_lines(trip_lines(spark, trips), 2024), stations, 1.0, 2).collect()}
    # Around station 2: 8 departures became 4 while the rest went from 4 to 8. Station 5 opened too early to have a period before.
    assert got == {"2": (5, 8, 4, 4, 8, -0.75), "4": (50, 0, 0, 13, 7, None), "6": (0, 0, 0, 12, 12, None)}


def test_corrected_kpis_count_trips_once(spark, tmp_path):
    stations = spark.createDataFrame([("1", "Alder", 42.0, -71.0, 5)], STATIONS)
    lines = [dict(bikeid="1"), dict(bikeid="1"), dict(bikeid="2", start_station_name=None, tripduration="1200"), dict(bikeid="1", source_file="201602-resent.csv", tripduration="60")]
    files = [(f"landing/{n}", n, 1, dt.datetime(2016, m, 1), None) for n, m in (("201601-trips.csv", 5), ("201602-resent.csv", 3))]
    tables = {"trip_rows": trip_lines(spark, lines), "stations": stations, "trip_files": spark.createDataFrame(files, "path string, file_name string, size_bytes long, modified_at timestamp_ntz, header_line string")}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {(r.year_month, r.kpi): r for r in run.corrected_kpis(spark, str(tmp_path), 2024).collect()}
    assert len(got) == 2 * 76
    by_month = {kpi: [(r.number, r.published_number) for (_, k), r in sorted(got.items()) if k == kpi] for kpi in ("avg_trip_duration", "top_used_bikes_1_count", "top_start_stations_1_count")}
    assert by_month == {"avg_trip_duration": [(15.0, 10.0), (0.0, 1.0)], "top_used_bikes_1_count": [(1.0, 2.0), (0.0, 1.0)], "top_start_stations_1_count": [(2.0, 2.0), (0.0, 1.0)]}
