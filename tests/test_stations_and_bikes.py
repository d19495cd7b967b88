"""Reports on stations, bikes and trip versions over small invented trips, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclometrics.functions.transport import cheapest_moves
from cyclometrics.operators import cleaning as C
from cyclometrics.operators.analytics import kpi_cube
from cyclometrics.operators.fleet_checks import missing_bikes, trip_speed_outliers
from cyclometrics.operators.neighbours import stations_nearby
from cyclometrics.operators.rebalancing import plan_night_moves, station_dock_demand
from cyclometrics.operators.station_days import unusual_station_days
from cyclometrics.operators.station_names import station_name_audit
from cyclometrics.plans.merging import merge_trips, read_merged_trips
from tests.rows import trip_lines

STATIONS = "station_id string, station_name string, latitude double, longitude double, district string, docks int"


def trips(spark, *rows):
    return C.clean_lines(trip_lines(spark, list(rows)), 2024)


def ride(start, end, begin="08:00:00", until="08:10:00", day="2016-01-04", **more):
    return dict(start_station_id=start, end_station_id=end, starttime=f"{day} {begin}", stoptime=f"{day} {until}", **more)


def stations(spark, *rows):
    return spark.createDataFrame([(i, f"Station {i}", lat, lon, None, docks) for i, lat, lon, docks in rows], STATIONS)


# ---------------------------------------------------------------- versions of trips


def listing(spark, files):
    rows = [(f"landing/{name}", name, 1, day and dt.datetime(2024, 1, day), None) for name, day in files]
    return spark.createDataFrame(rows, "path string, file_name string, size_bytes long, modified_at timestamp_ntz, header_line string")


def test_merging_in_any_order(spark, tmp_path):
    files = {
        "201601-a.csv": [dict(bikeid="1"), dict(bikeid="1"), dict(bikeid="2"), dict(bikeid="3")],
        # Corrects bike 1 and writes the time of bike 3 in another way; its line for bike 2 is dropped.
        "201602-resent.csv": [dict(bikeid="1", end_station_id="9"), dict(bikeid="3", starttime="2016-01-04 08:00:00.000"), dict(bikeid="2", tripduration="0")],
        # Listed twice, the later time counts: newer than the second file.
        "201601-b.csv": [dict(bikeid="3", end_station_id="5", gender="2")],
        "201603-unlisted.csv": [dict(bikeid="1", end_station_id="7"), dict(bikeid="4")],
    }
    known = listing(spark, [("201601-a.csv", 1), ("201602-resent.csv", 5), ("201601-b.csv", 2), ("201601-b.csv", 9)])
    expected = {("1", "9", "201602"), ("2", "2", "201601"), ("3", "5", "201601"), ("4", "2", "201603")}
    for number, order in enumerate([[0, 1, 2, 3], [3, 2, 1, 0, 1], [2, 3, 0, 1, 2]]):
        warehouse = str(tmp_path / str(number))
        for i in order:
            name = list(files)[i]
            merge_trips(spark, warehouse, trip_lines(spark, files[name], name), known, 2024)
        got = [(r.bike_id, r.end_station_id, r.year_month) for r in read_merged_trips(spark, warehouse).collect()]
        assert len(got) == 4 and set(got) == expected, order


def test_merge_rewrites_only_months_that_change(spark, tmp_path):
    known = listing(spark, [("201601-a.csv", 1), ("201602-a.csv", 2), ("201603-a.csv", 3)])
    for name, rows in {"201601-a.csv": [dict(bikeid="1")], "201602-a.csv": [dict(bikeid="2")]}.items():
        merge_trips(spark, str(tmp_path), trip_lines(spark, rows, name), known, 2024)
    assert merge_trips(spark, str(tmp_path), trip_lines(spark, [dict(bikeid="1")], "201603-a.csv"), known, 2024) == ["201601", "201603"]
    assert sorted((r.bike_id, r.year_month) for r in read_merged_trips(spark, str(tmp_path)).collect()) == [("1", "201603"), ("2", "201602")]


# ---------------------------------------------------------------- moving bikes


def test_moves_cost_as_little_as_any(spark):
    rng = np.random.default_rng(5)
    for _ in range(60):
        gives, takes = rng.integers(0, 3, 3), rng.integers(0, 3, 3)
        cost = rng.integers(0, 9, (3, 3)).astype(float)
        moved = cheapest_moves(gives, takes, cost)
        few, many = sorted([np.repeat(range(3), gives), np.repeat(range(3), takes)], key=len)
        price = cost if gives.sum() <= takes.sum() else cost.T
        least = min(sum(price[a, b] for a, b in zip(few, chosen)) for chosen in itertools.permutations(many, len(few)))
        assert (moved * cost).sum() == pytest.approx(least)
        assert moved.sum() == len(few) and (moved.sum(1) <= gives).all() and (moved.sum(0) <= takes).all()


def test_no_detour_makes_large_plans_cheaper():
    rng = np.random.default_rng(6)
    gives, takes = rng.integers(1, 40, 50), rng.integers(1, 40, 70)
    places = rng.random((120, 2))
    cost = np.linalg.norm(places[:50, None] - places[50:], axis=2)
    moved = cheapest_moves(gives, takes, cost)
    assert moved.sum() == min(gives.sum(), takes.sum())
    # Least cost means no cycle of lower cost: from a shortage back to a giver that serves it, and on to another.
    spare = takes - moved.sum(0)
    distance = np.where(spare > 0, 0.0, np.inf)
    through = np.where(moved > 0, -cost, np.inf)
    for _ in range(130):
        giver = (through + distance).min(axis=1)
        nearer = np.minimum(distance, (giver[:, None] + cost).min(axis=0))
        if np.allclose(nearer[np.isfinite(nearer)], distance[np.isfinite(nearer)]) and (np.isfinite(nearer) == np.isfinite(distance)).all():
            break
        distance = nearer
    else:
        raise AssertionError("a cheaper plan exists")


def test_night_moves(spark):
    # On the first day two bikes pile up at b and one at c; a lacks two and d, which is near c, one. Station x is not listed.
    rides = [ride("a", "b"), ride("a", "b"), ride("d", "c"), ride("a", "x"), ride("x", "a"), ride("b", "b")]
    # This trip ends on the next day: a lacks a bike on the first day, b has one too many on the second.
    rides += [dict(start_station_id="n", end_station_id="b", starttime="2016-01-05 23:50:00", stoptime="2016-01-06 00:10:00")]
    places = stations(spark, ("a", 42.0, -71.0, 1), ("b", 42.01, -71.0, 1), ("c", 42.5, -71.0, 1), ("d", 42.51, -71.0, 1), ("n", float("nan"), -71.0, 1))
    got = sorted(map(tuple, plan_night_moves(trips(spark, *rides), places).collect()))
    assert got == [(dt.date(2016, 1, 4), "b", "a", 2), (dt.date(2016, 1, 4), "c", "d", 1)]


def test_days_are_planned_by_several_tasks(spark):
    rides = [ride("a", "b", day=f"2016-01-{day:02}") for day in range(1, 29)]
    plan = plan_night_moves(trips(spark, *rides), stations(spark, ("a", 42.0, -71.0, 1), ("b", 42.01, -71.0, 1)))
    found = plan.select("day", F.spark_partition_id().alias("task")).collect()
    assert len(found) == 28 and len({r.task for r in found}) > 1


def test_dock_demand_equals_a_walk_through_the_day(spark):
    rng = random.Random(2)
    rides, walk = [], {}
    for _ in range(120):
        a, b, start, minutes = rng.choice("abc"), rng.choice("abc"), rng.randrange(1300), rng.choice([1, 30, 400])
        times = [dt.datetime(2016, 1, 4) + dt.timedelta(minutes=m // 5 * 5) for m in (start, start + minutes)]
        rides.append(dict(start_station_id=a, end_station_id=b, starttime=str(times[0]), stoptime=str(times[1])))
        for station, at, change in ((a, times[0], -1), (b, times[1], 1)):
            steps = walk.setdefault((at.date(), station), {})
            steps[at] = steps.get(at, 0) + change
    expected = {}
    for key, steps in walk.items():
        levels = [0, *itertools.accumulate(steps[t] for t in sorted(steps))]
        expected[key] = (-min(levels), max(levels) - min(levels))
    found = station_dock_demand(trips(spark, *rides), stations(spark, ("a", 42.0, -71.0, 10), ("b", 42.0, -71.0, None))).collect()
    assert {(r.day, r.station_id): (r.bikes_needed, r.docks_needed) for r in found} == expected
    assert all(r.fits == (r.docks_needed <= 10 if r.station_id == "a" else None) for r in found)


# ---------------------------------------------------------------- names, speeds, missing bikes


def test_names_in_force(spark):
    noon = dt.datetime(2016, 1, 4, 12)
    history = spark.createDataFrame([("1", "Old", "Mid", noon), ("1", "Mid", "New ", noon + dt.timedelta(days=9)), ("8", "P", "Q", noon)], "station_id string, old_name string, new_name string, renamed_at timestamp_ntz")
    listed = spark.createDataFrame([("1", "New"), ("2", "Birch")], "station_id string, station_name string")
    cases = [("1", "Old ", "11:59:59", "valid"), ("1", "Old", "12:00:00", "renamed"), ("1", "Mid", "12:00:00", "valid"), ("1", "New", "13:00:00", "renamed"), ("1", "old", "09:00:00", "wrong")]
    cases += [("8", "P", "09:00:00", "valid"), ("8", "R", "09:00:00", "wrong"), ("9", "Birch", "09:00:00", "unknown_id")]
    rides = [ride(i, "2", begin, "23:00:00", start_station_name=name, end_station_name=" Birch") for i, name, begin, _ in cases]
    found = station_name_audit(trips(spark, *rides), listed, history).collect()
    got = {(r.station_id, r.station_name, r.status): r.uses for r in found}
    expected = {(i, name.strip(), status): 1 for i, name, _, status in cases} | {("2", "Birch", "valid"): len(cases)}
    assert got == expected
    assert {r.first_use for r in found if r.station_name == "Mid"} == {noon}


def test_missing_bikes_and_ties(spark):
    first = ride("1", "5", day="2016-01-04", bikeid="a")
    rides = [
        dict(first, source_file="201602-late.csv"),
        dict(first, source_file="201601-x.csv", end_station_id="6"),
        # Ends with the first two but started later, so it is the last trip.
        dict(ride("1", "7", begin="08:05:00", day="2016-01-04", bikeid="b"), source_file="201601-x.csv"),
        dict(first, bikeid="b", source_file="201602-late.csv"),
        # Exactly 30 days before the latest end, which is not more than 30 days.
        ride("1", "2", day="2016-01-05", bikeid="c"),
        ride("1", "2", day="2016-02-04", bikeid="d"),
    ]
    got = {r.bike_id: (r.last_station_id, r.trips, r.last_seen) for r in missing_bikes(trips(spark, *rides), 30).collect()}
    end = dt.datetime(2016, 1, 4, 8, 10)
    assert got == {"a": ("5", 2, end), "b": ("7", 2, end)}


def test_speed_at_the_limit(spark):
    # About 1.1 km apart; 1.1 km in 99 s is exactly 40 km/h.
    apart = dict(start_station_latitude="42.0", end_station_latitude="42.00989")
    same = dict(end_station_latitude="42.0")
    rides = [dict(apart, tripduration="99"), dict(apart, tripduration="98"), dict(same, tripduration="3600"), dict(same, tripduration="3601"), dict(apart, end_station_latitude="0.0", end_station_longitude="0.0")]
    found = trip_speed_outliers(trips(spark, *rides)).collect()
    assert {r.line_no: r.reason for r in found} == {3: "too_fast", 5: "no_distance", 6: "too_fast"}
    assert next(r.speed_kmh for r in found if r.line_no == 3) == pytest.approx(1.1 * 3600 / 98)


# ---------------------------------------------------------------- places and days


@pytest.mark.parametrize("radius", [0.0, 0.5, 3.0, 400.0])
def test_nearby_equals_all_pairs(spark, radius):
    rng = random.Random(1)
    spots = [(42 + rng.random() / 20, 179.97 + rng.random() / 30) for _ in range(60)]
    spots += [(lat, lon - 360 if lon > 180 else lon) for lat, lon in spots[:20]]
    spots = [(lat, lon - 360 if lon > 180 else lon) for lat, lon in spots] + [(89.99, 0.0), (89.99, 180.0), (-90.0, 5.0), (-90.0, 90.0)]
    rows = [(str(i), lat, lon, i) for i, (lat, lon) in enumerate(spots)] + [("n", float("nan"), 0.0, 1), ("o", 42.0, 181.0, 1), ("p", None, 1.0, 1)]

    def km(a, b):
        (lat1, lon1), (lat2, lon2) = np.radians(a), np.radians(b)
        h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6373.0 * np.arctan2(np.sqrt(h), np.sqrt(1 - h))

    expected = {(str(i), str(j)): km(a, b) for i, a in enumerate(spots) for j, b in enumerate(spots) if i != j and km(a, b) <= radius}
    found = stations_nearby(stations(spark, *rows), radius).collect()
    got = {(r.station_id, r.nearby_station_id): r.distance_km for r in found}
    assert len(found) == len(got) and got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k], abs=1e-9) for k in got)
    assert all(r.nearby_docks == int(r.nearby_station_id) for r in found)


def test_closures_stand_out_and_weekends_do_not(spark):
    # Twenty weeks with 12 departures on working days and 2 at weekends, one closed Wednesday and one busy Sunday.
    rides = []
    for i in range(140):
        day = dt.date(2016, 1, 4) + dt.timedelta(days=i)
        n = {72: 0, 76: 9}.get(i, 12 if day.weekday() < 5 else 2)
        rides += [ride("s", "2", day=str(day))] * n
    got = {(r.day, r.departures, r.usual, r.spread) for r in unusual_station_days(trips(spark, *rides)).collect()}
    assert got == {(dt.date(2016, 3, 16), 0, 12.0, 0.0), (dt.date(2016, 3, 20), 9, 2.0, 0.0)}


def test_cube_tells_subtotals_from_missing_districts(spark):
    places = spark.createDataFrame([("1", "North"), ("2", None)], "station_id string, district string")
    rides = [ride("1", "1", bikeid="7"), ride("2", "1", bikeid="7", usertype=""), ride("9", "1", bikeid="8", tripduration="1200")]
    sums = kpi_cube(C.project_clean(trips(spark, *rides)), places)
    assert "Expand" not in sums._jdf.queryExecution().optimizedPlan().toString(), "all combinations are held at once"
    cube = {tuple(r)[:6]: tuple(r)[6:9] for r in sums.collect()}
    assert len(cube) == 2 * (1 + 2 + 2 + 3)
    assert cube[None, None, None, True, True, True] == (3, 2, 13.33)
    assert cube["201601", None, None, False, False, True] == (2, 2, 15.0)
    assert cube[None, None, "", True, True, False] == (1, 1, 10.0)
