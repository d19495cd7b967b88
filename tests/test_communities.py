"""Communities of small invented station graphs, against all possible divisions."""

from __future__ import annotations

import itertools
import random

from cyclometrics.operators.communities import station_communities


def modularity(trips, community):
    inside, ends = {}, {}
    for a, b in trips:
        for x in (a, b):
            ends[community[x]] = ends.get(community[x], 0) + 1
        if community[a] == community[b]:
            inside[community[a]] = inside.get(community[a], 0) + 1
    return sum(inside.get(c, 0) / len(trips) - (n / (2 * len(trips))) ** 2 for c, n in ends.items())


def divisions(stations):
    """Every way to divide the stations, as dicts of station to a community number."""
    for labels in itertools.product(*[range(i + 1) for i in range(len(stations))]):
        if all(x <= max(labels[:i], default=-1) + 1 for i, x in enumerate(labels)):
            yield dict(zip(stations, labels))


def found(spark, trips):
    df = spark.createDataFrame(trips, "start_station_id string, end_station_id string")
    rows = station_communities(df).collect()
    got = {r.station_id: r.community for r in rows}
    assert len(got) == len(rows) and set(got) == {x for t in trips for x in t}
    assert all(c == min(s for s in got if got[s] == c) for c in got.values())
    return got


def test_no_single_change_is_better_and_few_divisions_are(spark):
    for seed in range(3):
        rng = random.Random(seed)
        trips = [(str(rng.randint(5, 11)), str(rng.randint(5, 11))) for _ in range(60)]
        got = found(spark, trips)
        reached = modularity(trips, got)
        assert reached >= 0.95 * max(modularity(trips, d) for d in divisions(sorted(got)))
        for station, to in itertools.product(got, [*got.values(), "new"]):
            assert modularity(trips, got | {station: to}) <= reached + 1e-9
        for a, b in itertools.combinations(set(got.values()), 2):
            assert modularity(trips, {s: b if c == a else c for s, c in got.items()}) <= reached + 1e-9


def test_planted_groups_in_any_order(spark):
    rng = random.Random(4)
    groups = [[f"{g}{i}" for i in range(6)] for g in "zyx"]
    trips = [tuple(rng.choices(g, k=2)) for g in groups for _ in range(200)] + [(rng.choice(groups[0]), rng.choice(groups[1])) for _ in range(40)]
    expected = {s: g[0] for g in groups for s in g}
    for _ in range(2):
        rng.shuffle(trips)
        assert found(spark, trips) == expected


def test_few_trips(spark):
    assert found(spark, [("a", "a")]) == {"a": "a"}
    assert found(spark, [("b", "a"), ("c", "c")]) == {"a": "a", "b": "a", "c": "c"}
    assert station_communities(spark.createDataFrame([], "start_station_id string, end_station_id string")).count() == 0
