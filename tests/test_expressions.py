"""Boundary cases of the per-trip expressions: rounding, parsing, generation, age, slots, distance."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X


def _eval(spark, values, fn, ddl="x double"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_round2_matches_python_on_ties(spark):
    values = [3.125, 2.675, 1.005, 0.025, 0.375, 0.5, 1.115, 20.0, 33.333333, -2.675, 0.0]
    got = _eval(spark, values, X.round2)
    assert got == [round(v, 2) for v in values]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1e6, allow_nan=False), min_size=200, max_size=200))
def test_round2_matches_python_random(spark, values):
    # Tie-heavy values: multiples of 0.005 plus random doubles.
    ties = [k * 0.005 for k in range(2000)]
    got = _eval(spark, values + ties, X.round2)
    assert got == [round(v, 2) for v in values + ties]


def test_round2_passes_null_and_nan(spark):
    got = _eval(spark, [None, float("nan")], X.round2)
    assert got[0] is None and math.isnan(got[1])


def test_birth_year_parsing_and_generation(spark):
    years = ["1944", "1945", "1963", "1964", "1979", "1980", "1995", "1996", "2011", "2012", "abc", "\\N", "NULL", "", " 1985", "1985.0"]
    gens = _eval(spark, years, X.rider_generation, "x string")
    assert gens == [0, 1, 1, 2, 2, 3, 3, 4, 4, 5, -1, -1, -1, -1, 3, 3]


def test_rider_age(spark):
    got = _eval(spark, ["1985", "1985.0", "1885", "2030", "abc", "\\N"], lambda c: X.rider_age(c, 2024), "x string")
    assert got == [39, 39, 139, -6, 0, 0]


def test_hour_slot_boundaries(spark):
    times = [dt.datetime(2016, 1, 1, h, m) for h, m in [(0, 0), (5, 59), (6, 0), (11, 59), (12, 0), (17, 59), (18, 0), (23, 59)]]
    got = _eval(spark, times, X.hour_slot, "x timestamp_ntz")
    assert got == [0, 0, 1, 1, 2, 2, 3, 3]


# Slots set for each (start slot, end slot): a trip whose end slot is earlier
# on the clock than its start slot sets all four.
EXPECTED_FLAGS = {
    (0, 0): {0}, (0, 1): {0, 1}, (0, 2): {0, 1, 2}, (0, 3): {0, 1, 2, 3},
    (1, 0): {0, 1, 2, 3}, (1, 1): {1}, (1, 2): {1, 2}, (1, 3): {1, 2, 3},
    (2, 0): {0, 1, 2, 3}, (2, 1): {0, 1, 2, 3}, (2, 2): {2}, (2, 3): {2, 3},
    (3, 0): {0, 1, 2, 3}, (3, 1): {0, 1, 2, 3}, (3, 2): {0, 1, 2, 3}, (3, 3): {3},
}


def test_slot_flags_all_sixteen_cells(spark):
    pairs = list(EXPECTED_FLAGS)
    df = spark.createDataFrame(pairs, "s int, e int")
    flags = [X.slot_flag(F.col("s"), F.col("e"), k).alias(f"f{k}") for k in range(4)]
    for r in df.select("s", "e", *flags).collect():
        got = {k for k in range(4) if r[f"f{k}"] == 1}
        assert got == EXPECTED_FLAGS[(r["s"], r["e"])], (r["s"], r["e"])


@pytest.mark.parametrize(
    "coords,expected",
    [
        (("0", "0", "0", "1"), 111.23),
        (("0", "179.5", "0", "-179.5"), 111.23),
        (("0", "0", "0", "180"), 20021.37),
        (("42", "-71", "0", "0"), 8453.32),
        (("42.0", "-71.0", "42.01", "-71.0"), 1.11),
        ((" 42.0 ", "-71.0", "42.02", "-71.0"), 2.22),
        (("42.0", "-71.0", "42.0", "-71.0"), 0.0),
        (("abc", "-71.0", "42.0", "-71.0"), 0.0),
    ],
)
def test_trip_distance(spark, coords, expected):
    df = spark.createDataFrame([coords], "a string, b string, c string, d string")
    got = df.select(X.trip_distance("a", "b", "c", "d").alias("km")).first()["km"]
    # Stored as a 32-bit float: compare with the 32-bit value of the rounded km.
    assert got == float(np.float32(expected))
    assert df.select(X.trip_distance("a", "b", "c", "d")).schema.fields[0].dataType.simpleString() == "float"


@settings(max_examples=30, deadline=None)
@given(
    st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180)
)
def test_trip_distance_is_symmetric(spark, a, b, c, d):
    df = spark.createDataFrame([(str(a), str(b), str(c), str(d))], "a string, b string, c string, d string")
    r = df.select(X.trip_distance("a", "b", "c", "d").alias("x"), X.trip_distance("c", "d", "a", "b").alias("y")).first()
    assert r["x"] == r["y"]


def test_month_helpers(spark):
    df = spark.createDataFrame([("201601-trips.csv",), ("stations.csv",), ("2016-trips.csv",)], "f string")
    r = df.select(X.month_of_file("f").alias("m"), X.is_trip_file_name("f").alias("t")).collect()
    assert [x["t"] for x in r] == [True, False, False]
    assert r[0]["m"] == "201601"
    lab = spark.createDataFrame([("201601",)], "m string").select(X.month_label("m")).first()[0]
    assert lab == "01.2016"


def test_malformed_timestamp_fails(spark):
    df = spark.createDataFrame([("2016-01-04 08:00:00",), ("not a time",)], "t string")
    with pytest.raises(Exception, match="malformed trip timestamp"):
        df.select(X.parse_wall_clock("t")).collect()


def test_timestamps_with_milliseconds(spark):
    df = spark.createDataFrame([("2023-05-01 17:59:59.999",)], "t string")
    assert df.select(X.hour_slot(X.parse_wall_clock("t"))).first()[0] == 2
