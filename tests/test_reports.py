"""Reports over clean trips, each checked against a brute-force computation in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cyclometrics.operators import analytics as A
from cyclometrics.operators import cleaning as C
from cyclometrics.operators import graph as G
from cyclometrics.operators import rankings as R
from cyclometrics.operators import relocations as RL
from cyclometrics.operators import sketches as SK
from cyclometrics.plans.jobs import months_frame
from tests.rows import trip_lines


def _random_lines(spark, n=400, seed=7):
    """Made-up trips over a few stations, bikes and months, with repeated lines."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        month = rnd.choice(["202101", "202102", "202103"])
        day = rnd.randint(1, 3)
        h, m = rnd.randint(0, 22), rnd.randint(0, 59)
        s, e = rnd.choice("1 2 3 4 5".split()), rnd.choice("1 2 3 4 6".split())
        rows.append(
            {
                "source_file": f"{month}-trips.csv",
                "tripduration": str(rnd.randint(60, 3000)),
                "starttime": f"{month[:4]}-{month[4:]}-{day:02d} {h:02d}:{m:02d}:00",
                "stoptime": f"{month[:4]}-{month[4:]}-{day:02d} {h + 1:02d}:{m:02d}:00",
                "start_station_id": s,
                "start_station_name": {"5": "Five", "1": "One "}.get(s, f"S{s}"),
                "end_station_id": e,
                "end_station_name": f"S{e}",
                "start_station_latitude": str(42 + int(s) / 100),
                "end_station_latitude": str(42 + int(e) / 100),
                "bikeid": str(rnd.randint(1, 12)),
                "usertype": rnd.choice(["Subscriber", "Customer", ""]),
            }
        )
    # Repeated lines (same key) and a late trip.
    rows += [rows[0], rows[0], rows[5]]
    raw = trip_lines(spark, rows)
    return raw


@pytest.fixture(scope="module")
def lines(spark):
    return C.clean_lines(_random_lines(spark), 2024).cache()


@pytest.fixture(scope="module")
def trips(lines):
    return [r.asDict() for r in lines.collect()]


def test_station_balance(lines, trips):
    got = {(r["year_month"], r["station_id"]): (r["departures"], r["arrivals"], r["net_flow"]) for r in A.station_balance(C.project_clean(lines)).collect()}
    dep, arr = Counter(), Counter()
    for t in trips:
        dep[(t["year_month"], t["start_station_id"])] += 1
        arr[(t["year_month"], t["end_station_id"])] += 1
    keys = set(dep) | set(arr)
    assert got == {k: (dep[k], arr[k], arr[k] - dep[k]) for k in keys}


def test_bike_usage(lines, trips):
    got = {(r["year_month"], r["bike_id"]): (r["trips"], r["ride_minutes"], r["distance_km"]) for r in A.bike_usage(C.project_clean(lines)).collect()}
    exp = defaultdict(lambda: [0, 0, 0.0])
    for t in trips:
        e = exp[(t["year_month"], t["bike_id"])]
        e[0] += 1
        e[1] += t["trip_duration"]
        e[2] += float(t["station_distance"])
    assert set(got) == set(exp)
    for k, (n, secs, km) in exp.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(secs / 60) and got[k][2] == pytest.approx(km)


def test_top_routes_ties_and_order(lines, trips):
    got = [(r["year_month"], r["rank"], r["start_station_name"], r["end_station_name"], r["trips"]) for r in A.top_routes(C.project_clean(lines)).collect()]
    by_month = defaultdict(Counter)
    for t in trips:
        by_month[t["year_month"]][(t["start_station_name"], t["end_station_name"])] += 1
    exp = []
    for m, c in by_month.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:10]
        exp += [(m, i + 1, k[0], k[1], v) for i, (k, v) in enumerate(ranked)]
    assert sorted(got) == sorted(exp)


def test_rankings_are_stable_under_repartitioning(lines):
    clean = C.project_clean(lines)
    a = sorted(map(tuple, R.top_lists(clean).collect()))
    b = sorted(map(tuple, R.top_lists(clean.repartition(5, "bike_id")).collect()))
    assert a == b


def test_nth_most_frequent_missing_rank(spark, lines):
    clean = C.project_clean(lines)
    out = {r["year_month"]: (r["value"], r["count"]) for r in R.nth_most_frequent(clean, months_frame(spark, ["202101", "202109"]), "start_station_id", 50).collect()}
    assert out == {"202101": (None, 0), "202109": (None, 0)}


def test_bike_relocations(lines, trips):
    got = Counter(
        (r["bike_id"], r["from_station_id"], r["to_station_id"], r["left_at"], r["taken_at"])
        for r in RL.bike_relocations(lines).collect()
    )
    import datetime as dt

    def ts(s):
        return dt.datetime.fromisoformat(s)

    by_bike = defaultdict(list)
    for t in trips:
        by_bike[t["bike_id"]].append(t)
    exp = Counter()
    for bike, ts_list in by_bike.items():
        ordered = sorted(ts_list, key=lambda t: (ts(t["start_time"]), ts(t["end_time"]), t["source_file"], t["line_no"]))
        for prev, cur in zip(ordered, ordered[1:]):
            if cur["start_station_id"] != prev["end_station_id"]:
                exp[(bike, prev["end_station_id"], cur["start_station_id"], ts(prev["end_time"]), ts(cur["start_time"]))] += 1
    assert got == exp


def test_duplicate_and_audit_reports(spark):
    raw = _random_lines(spark, n=50)
    months = months_frame(spark, ["202101", "202102", "202103", "202104"])
    dup = {r["year_month"]: (r["lines"], r["distinct_trips"], r["extra_copies"]) for r in A.duplicate_trip_report(raw, months).collect()}
    assert dup["202104"] == (0, 0, 0)
    assert sum(v[2] for v in dup.values()) == 3
    audit = {r["year_month"]: tuple(r)[1:] for r in A.monthly_row_audit(raw, months).collect()}
    for m, (n, miss, bad, kept) in audit.items():
        assert n == miss + bad + kept == dup[m][0]


def test_station_name_conflicts(spark):
    raw = trip_lines(
        spark,
        [
            {"start_station_id": "1", "start_station_name": "Alder", "end_station_id": "2", "end_station_name": "Birch"},
            {"start_station_id": "1", "start_station_name": "ALDER", "end_station_id": "3", "end_station_name": "Birch"},
            {"start_station_id": "4", "start_station_name": "Dune", "end_station_id": "4", "end_station_name": "Dune"},
        ],
    )
    got = sorted((r["station_id"], r["station_name"], r["uses"]) for r in A.station_name_conflicts(C.clean_trips(raw, 2024)).collect())
    assert got == [("1", "ALDER", 1), ("1", "Alder", 1), ("2", "Birch", 1), ("3", "Birch", 1)]


def test_pagerank_matches_power_iteration(spark, lines, trips):
    got = {r["station_id"]: r["rank"] for r in G.station_pagerank(C.project_clean(lines)).collect()}
    nodes = sorted({t["start_station_id"] for t in trips} | {t["end_station_id"] for t in trips})
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for t in trips:
        w[idx[t["start_station_id"]], idx[t["end_station_id"]]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += r[u] * w[u] / out[u]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert set(got) == set(nodes)
    for s in nodes:
        assert got[s] == pytest.approx(r[idx[s]], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0)


def test_sketches_within_bounds(lines, trips):
    clean = C.project_clean(lines)
    exact_bikes = defaultdict(set)
    durations = defaultdict(list)
    names = defaultdict(Counter)
    for t in trips:
        exact_bikes[t["year_month"]].add(t["bike_id"])
        durations[t["year_month"]].append(t["trip_duration"])
        names[t["year_month"]][t["start_station_name"]] += 1
    for r in SK.approx_distinct_bikes(clean).collect():
        assert abs(r["distinct_bikes"] - len(exact_bikes[r["year_month"]])) <= 0.05 * len(exact_bikes[r["year_month"]])
    for r in SK.approx_duration_quantiles(clean).collect():
        d = sorted(durations[r["year_month"]])
        n = len(d)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    got = {(r["year_month"], r["start_station_name"]): r["est_trips"] for r in SK.approx_top_start_stations(clean).collect()}
    for m, c in names.items():
        n = sum(c.values())
        for name, k in c.items():
            if k >= 0.01 * n:
                assert abs(got[(m, name)] - k) <= 0.001 * n
            if k < 0.005 * n:
                assert (m, name) not in got


def test_user_type_groups_keep_empty_text(lines, trips):
    got = {(r["year_month"], r["user_type"]): r["trips"] for r in A.kpis_by_user_type(C.project_clean(lines)).collect()}
    exp = Counter((t["year_month"], t["user_type"]) for t in trips)
    assert got == dict(exp)


def test_bike_relocations_do_not_depend_on_window_bucket(lines):
    def moves(bucket):
        return sorted(tuple(r) for r in RL.bike_relocations(lines, bucket).collect())

    assert moves("minute") == moves("hour") == moves("day") == moves("month")


def test_station_renames_kinds(spark):
    # Made-up station uses: id 1 renamed in 201603, id 2 with two names in the same months.
    rows = [
        {"source_file": "201601-a.csv", "start_station_id": "1", "start_station_name": "Old", "end_station_id": "9", "end_station_name": "Nine"},
        {"source_file": "201602-a.csv", "start_station_id": "1", "start_station_name": "Old", "end_station_id": "9", "end_station_name": "Nine"},
        {"source_file": "201603-a.csv", "start_station_id": "1", "start_station_name": "New", "end_station_id": "2", "end_station_name": "Two"},
        {"source_file": "201603-a.csv", "start_station_id": "2", "start_station_name": "TWO", "end_station_id": "9", "end_station_name": "Nine"},
    ]
    got = {
        (r["station_id"], r["station_name"]): (r["name_order"], r["first_month"], r["last_month"], r["kind"])
        for r in A.station_renames(C.clean_trips(trip_lines(spark, rows), 2024)).collect()
    }
    assert got == {
        ("1", "Old"): (1, "201601", "201602", "rename"),
        ("1", "New"): (2, "201603", "201603", "rename"),
        ("2", "TWO"): (1, "201603", "201603", "conflict"),
        ("2", "Two"): (2, "201603", "201603", "conflict"),
        ("9", "Nine"): (1, "201601", "201603", "only"),
    }


def test_distinct_trips_are_exchanged_without_their_texts(spark, capsys):
    trips = [{"bikeid": "1", "usertype": "23"}, {"bikeid": "12", "usertype": "3"}, {"bikeid": None}, {"bikeid": ""}, {"bikeid": None}]
    report = A.duplicate_trip_report(trip_lines(spark, trips), months_frame(spark, ["201601"]))
    assert [tuple(r) for r in report.collect()] == [("201601", 5, 4, 1)]
    report.explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("start_station_name" in line for line in exchanges)


def test_station_pairs_are_counted_without_sorting_trips(spark, capsys):
    clean = C.clean_trips(_random_lines(spark), 2024)
    A.station_pairs(clean).explain()
    plan = capsys.readouterr().out
    trips_side = plan[plan.rindex("Exchange") :]
    assert "HashAggregate" in trips_side and "Sort" not in trips_side
