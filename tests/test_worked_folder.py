"""Every report over one small folder of invented trips, with all rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cyclometrics import run
from cyclometrics.schemas import RAW_FIELDS
from tests.rows import trip_lines

ALDER = dict(start_station_id="1", start_station_name="Alder", start_station_latitude="42.0")
BIRCH = dict(start_station_id="2", start_station_name="Birch", start_station_latitude="42.01")
CEDAR = dict(end_station_id="3", end_station_name="Cedar", end_station_latitude="42.02")
JANUARY, MARCH = "202201-trips.csv", "202203-trips.csv"

#: Seconds, start, end, bike and further fields; a hundredth of a degree north is 1.11 km. Unless named, a trip ends at Birch.
TRIPS = [
    (JANUARY, 600, "2022-01-03 08:00:00", "2022-01-03 08:10:00", "8", ALDER),
    (JANUARY, 600, "2022-01-03 08:00:00", "2022-01-03 08:10:00", "10", ALDER | dict(gender="2", birth_year="1944")),
    (JANUARY, 1200, "2022-01-04 11:50:00", "2022-01-04 12:10:00", "9", BIRCH | CEDAR),
    (JANUARY, 1200, "2022-01-05 23:50:00", "2022-01-06 00:10:00", "9", BIRCH | dict(gender="0", birth_year="\\N")),
    (JANUARY, 0, "2022-01-07 08:00:00", "2022-01-07 08:00:00", "8", ALDER),
    # Filed in March, though it starts in February, at an unlisted station without a position.
    (MARCH, 300, "2022-02-28 09:00:00", "2022-02-28 09:05:00", "10",
     dict(start_station_id="4", start_station_name="Dogwood", start_station_latitude="x", end_station_id="1", end_station_name="Alder ", end_station_latitude="42.0")),
    (MARCH, 600, "2022-03-01 18:00:00", "2022-03-01 18:10:00", "8", ALDER | dict(start_station_latitude="42.00", gender="2")),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("worked"))
    rows = [dict(source_file=f, tripduration=str(s), starttime=a, stoptime=b, bikeid=bike, **more) for f, s, a, b, bike, more in TRIPS]
    files = [(f"landing/{n}", n, 10, dt.datetime(2022, 5, 1), ",".join(RAW_FIELDS)) for n in (JANUARY, MARCH, "202204-trips.csv", "readme.txt")]
    requests = [
        (1, "clean", dt.datetime(2022, 5, 1), ["202201", "202201", " 202203", "202213", "202205", "202204"], 2024),
        (2, "kpis", dt.datetime(2022, 5, 2), [], None),
    ]
    tables = {
        "trip_rows": trip_lines(spark, rows),
        "trip_files": spark.createDataFrame(files, "path string, file_name string, size_bytes long, modified_at timestamp_ntz, header_line string"),
        "stations": spark.createDataFrame([("1", "Alder", "North"), ("2", "Birch", "South"), ("3", "Cedar", None)], "station_id string, station_name string, district string"),
        "run_requests": spark.createDataFrame(requests, "request_id long, job string, submitted_at timestamp_ntz, year_months array<string>, as_of_year int"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df, *columns):
    """Rows as tuples, in no particular order, with floats as they print in six digits."""
    found = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*columns or df.columns).collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_requests(spark, folder):
    assert rows(run.select_months(spark, folder, request_id=1)) == {(1, "202201", JANUARY, n) for n in range(2, 7)}
    assert rows(run.select_months(spark, folder)) == set()
    assert rows(run.run_requested_jobs(spark, folder)) == {
        (1, "202201", "done", 4), (1, " 202203", "invalid", 0), (1, "202213", "invalid", 0), (1, "202205", "no_data", 0), (1, "202204", "done", 0),
    }


def test_routes(spark, folder):
    assert rows(run.route_counts(spark, folder)) == {
        ("202201", 42.0, -71.0, 42.01, -71.0, 2), ("202201", 42.01, -71.0, 42.02, -71.0, 1), ("202201", 42.01, -71.0, 42.01, -71.0, 1),
        ("202203", None, -71.0, 42.0, -71.0, 1), ("202203", 42.0, -71.0, 42.01, -71.0, 1),
    }
    assert rows(run.attach_route_distance(spark, folder)) == {
        (JANUARY, 2, 1.11), (JANUARY, 3, 1.11), (JANUARY, 4, 1.11), (JANUARY, 5, 0.0), (MARCH, 2, 0.0), (MARCH, 3, 1.11),
    }


def test_rankings(spark, folder):
    # Bikes 10 and 8 have one trip each in both months: as text, 10 comes first.
    assert rows(run.top_bikes(spark, folder)) == {
        ("202201", 1, "9", 2), ("202201", 2, "10", 1), ("202201", 3, "8", 1), ("202203", 1, "10", 1), ("202203", 2, "8", 1),
    }
    assert rows(run.top_start_stations(spark, folder)) == {
        ("202201", 1, "Alder", 2), ("202201", 2, "Birch", 2), ("202203", 1, "Alder", 1), ("202203", 2, "Dogwood", 1),
    }
    assert rows(run.top_end_stations(spark, folder)) == {
        ("202201", 1, "Birch", 3), ("202201", 2, "Cedar", 1), ("202203", 1, "Alder ", 1), ("202203", 2, "Birch", 1),
    }
    assert rows(run.nth_most_frequent(spark, folder, "bike_id", 2)) == {("202201", "10", 1), ("202203", "8", 1), ("202204", None, 0)}
    assert rows(run.nth_most_frequent(spark, folder, "generation", 1)) == {("202201", "3", 2), ("202203", "3", 2), ("202204", None, 0)}


SHARES = {
    "gender_share_m": (50.0, 50.0), "gender_share_w": (25.0, 50.0), "gender_share_na": (25.0, 0.0),
    "silent_generation": (25.0, 0.0), "generation_x": (0.0, 0.0), "generation_y": (50.0, 100.0), "generation_z": (0.0, 0.0),
    "baby_boomer": (0.0, 0.0), "generation_alpha": (0.0, 0.0), "no_generation_data": (25.0, 0.0),
    "time_slots_0": (25.0, 0.0), "time_slots_1": (100.0, 50.0), "time_slots_2": (50.0, 0.0), "time_slots_3": (25.0, 50.0),
}
AVERAGES = {"avg_trip_duration": (15.0, 7.5, 0.0), "avg_trip_distance": (0.83, 0.56, 0.0)}


def test_dashboard(spark, folder):
    labels = ("01.2022", "03.2022", "04.2022")
    assert rows(run.dashboard_summary(spark, folder)) == set(zip(labels, *AVERAGES.values()))
    ranked = rows(run.dashboard_rankings(spark, folder))
    assert len(ranked) == 90
    assert {r for r in ranked if r[3] is not None} == {
        ("01.2022", "top_used_bikes", 1, "9", 2), ("01.2022", "top_used_bikes", 2, "10", 1), ("01.2022", "top_used_bikes", 3, "8", 1),
        ("01.2022", "top_start_stations", 1, "Alder", 2), ("01.2022", "top_start_stations", 2, "Birch", 2),
        ("01.2022", "top_end_stations", 1, "Birch", 3), ("01.2022", "top_end_stations", 2, "Cedar", 1),
        ("03.2022", "top_used_bikes", 1, "10", 1), ("03.2022", "top_used_bikes", 2, "8", 1),
        ("03.2022", "top_start_stations", 1, "Alder", 1), ("03.2022", "top_start_stations", 2, "Dogwood", 1),
        ("03.2022", "top_end_stations", 1, "Alder ", 1), ("03.2022", "top_end_stations", 2, "Birch", 1),
    }
    assert {r[4] for r in ranked if r[3] is None} == {0}
    names = [("gender", i, n) for i, n in enumerate(["Male", "Female", "Unknown"], 1)]
    names += [("generation", i, n) for i, n in enumerate(list(SHARES)[3:10], 1)]
    names += [("time_slots", i, n) for i, n in enumerate(["00.00-06.00", "06.00-12.00", "12.00-18.00", "18.00-24.00"], 1)]
    shares = rows(run.dashboard_shares(spark, folder))
    assert {r for r in shares if r[0] != "04.2022"} == {(label, *n, v[m]) for m, label in enumerate(labels[:2]) for n, v in zip(names, SHARES.values())}
    assert len(shares) == 42


def test_monthly_numbers(spark, folder):
    found = rows(run.monthly_kpis_long(spark, folder))
    assert len(found) == 48
    both = SHARES | AVERAGES
    assert {r for r in found if r[0] != "202204"} == {(m, k, v[i]) for i, m in enumerate(("202201", "202203")) for k, v in both.items()}
    assert rows(run.kpi_month_over_month(spark, folder)) == {
        ("202201", None, 4, 15.0, 0.83, None, None, None),
        ("202203", "202201", 2, 7.5, 0.56, -2, -7.5, -0.27),
        ("202204", "202203", 0, 0.0, 0.0, -2, -7.5, -0.56),
    }


def test_groups(spark, folder):
    assert rows(run.kpis_by_district(spark, folder)) == {
        ("202201", "North", 2, 10.0, 1.11), ("202201", "South", 2, 20.0, 0.56), ("202203", "North", 1, 10.0, 1.11), ("202203", None, 1, 5.0, 0.0),
    }
    assert rows(run.rider_generation_trend(spark, folder)) == {
        ("202201", 3, 2, 15.0, 1.11), ("202201", 0, 1, 10.0, 1.11), ("202201", -1, 1, 20.0, 0.0), ("202203", 3, 2, 7.5, 0.56),
    }
    assert rows(run.station_hourly_profile(spark, folder), "year_month", "station_id", "hour", "departures", "arrivals") == {
        ("202201", "1", 8, 2, 0), ("202201", "2", 8, 0, 2), ("202201", "2", 11, 1, 0), ("202201", "3", 12, 0, 1), ("202201", "2", 23, 1, 0),
        ("202201", "2", 0, 0, 1), ("202203", "4", 9, 1, 0), ("202203", "1", 9, 0, 1), ("202203", "1", 18, 1, 0), ("202203", "2", 18, 0, 1),
    }


def test_quality_reports(spark, folder):
    assert rows(run.late_trip_report(spark, folder)) == {("202203", "202202", 1)}
    assert rows(run.station_master_check(spark, folder)) == {("4", "Dogwood", "unknown_id", 1), ("1", "Alder ", "name_differs", 1)}
