"""The user-type classifier and the demand forecast, on small invented trips."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cyclometrics.operators import cleaning as C
from cyclometrics.operators import modeling as M
from tests.rows import trip_lines


@pytest.fixture(scope="module")
def labelled_lines(spark):
    # Invented trips: customers ride longer and more often on weekends.
    rnd = random.Random(11)
    rows = []
    for i in range(1200):
        customer = rnd.random() < 0.3
        day = rnd.choice([2, 3, 4, 5, 6]) if not customer or rnd.random() < 0.3 else rnd.choice([9, 10])
        dur = rnd.randint(1800, 5400) if customer else rnd.randint(120, 1500)
        h = rnd.randint(6, 20)
        rows.append(
            {
                "source_file": "202101-trips.csv",
                "tripduration": str(dur),
                "starttime": f"2021-01-{day:02d} {h:02d}:00:00",
                "stoptime": f"2021-01-{day:02d} {h + 1:02d}:00:00",
                "usertype": "Customer" if customer else "Subscriber",
                "birth_year": "\\N" if customer and rnd.random() < 0.7 else str(rnd.randint(1950, 2000)),
            }
        )
    rows.append({"source_file": "202101-trips.csv", "usertype": ""})
    return C.clean_lines(trip_lines(spark, rows), 2024)


def test_scores_every_line_and_beats_majority_on_holdout(labelled_lines):
    scores, _ = M.predict_user_type(labelled_lines)
    rows = scores.collect()
    assert len(rows) == labelled_lines.count()
    held = [r for r in rows if r["holdout"] and r["user_type"] in ("Customer", "Subscriber")]
    assert len(held) > 100
    accuracy = np.mean([r["predicted_user_type"] == r["user_type"] for r in held])
    majority = max(np.mean([r["user_type"] == "Customer" for r in held]), np.mean([r["user_type"] == "Subscriber" for r in held]))
    assert accuracy > majority + 0.1
    assert all(0.0 <= r["customer_probability"] <= 1.0 for r in rows)


def test_native_scoring_equals_model_transform(labelled_lines):
    scores, model = M.predict_user_type(labelled_lines)
    feats, names = M.user_type_features(labelled_lines)
    ref = {
        (r["source_file"], r["line_no"]): float(model.predictProbability(Vectors.dense([r[n] for n in names]))[1])
        for r in feats.collect()
    }
    for r in scores.collect():
        assert r["customer_probability"] == pytest.approx(ref[(r["source_file"], r["line_no"])], abs=1e-9)


def test_forecast_has_stations_where_trips_only_end(spark):
    trips = spark.createDataFrame([("1", "7", "202101"), ("1", "1", "202102"), ("1", None, "202102")], "start_station_id string, end_station_id string, year_month string")
    got = {r.station_id: r for r in M.forecast_station_demand(trips).collect()}
    assert set(got) == {"1", "7"}
    assert (got["7"].forecast_departures, got["7"].months_used, got["7"].forecast_month) == (0.0, 0, "202103")
    assert got["1"].forecast_departures == pytest.approx(3)


def test_forecast_matches_least_squares(spark):
    rnd = random.Random(5)
    rows = []
    counts = defaultdict(int)
    for m in range(1, 7):
        for s in ["1", "2", "3"]:
            k = rnd.randint(0, 6) if s != "3" or m >= 4 else 0
            counts[(s, m)] += k
            rows += [{"source_file": f"2021{m:02d}-trips.csv", "start_station_id": s}] * k
    clean = C.clean_trips(trip_lines(spark, rows), 2024)
    stations = spark.createDataFrame([("1",), ("2",), ("3",), ("9",)], "station_id string")
    got = {r["station_id"]: r for r in M.forecast_station_demand(clean, stations).collect()}
    assert got["9"]["forecast_departures"] == 0.0 and got["9"]["forecast_month"] == "202107"
    for s in ["1", "2", "3"]:
        active = [m for m in range(1, 7) if counts[(s, m)] > 0]
        xs = np.arange(min(active), 7, dtype=float)
        ys = np.array([counts[(s, int(m))] for m in xs], dtype=float)
        slope, intercept = np.polyfit(xs, ys, 1) if len(xs) > 1 else (0.0, ys.mean())
        expected = max(0.0, slope * 7 + intercept)
        assert got[s]["forecast_departures"] == pytest.approx(expected, abs=1e-9)
