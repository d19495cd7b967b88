"""Cleaning rules on small invented lines: nulls before casts, duration bounds, odd values kept."""

from __future__ import annotations

from pyspark.sql import functions as F

from cyclometrics.operators import cleaning as C
from cyclometrics.operators import kpis as K
from cyclometrics.plans.jobs import months_frame
from tests.rows import trip_lines


def _kept_durations(spark, durations):
    raw = trip_lines(spark, [{"tripduration": d} for d in durations])
    return sorted(r["trip_duration"] for r in C.clean_trips(raw, 2024).collect())


def test_duration_bounds(spark):
    assert _kept_durations(spark, ["-1", "0", "86400", "abc", "N/A", "1", "86399", " 42 ", "1.5"]) == [1, 42, 86399]


def test_null_tokens_in_birth_year(spark):
    raw = trip_lines(spark, [{"birth_year": v} for v in [None, "", "\\N", "NULL", "null"]])
    rows = C.clean_trips(raw, 2024).collect()
    # Only the null is missing; every other text is kept with the fallbacks.
    assert len(rows) == 4
    assert {(r["generation"], r["age"]) for r in rows} == {(-1, 0)}


def test_nan_coordinate_drops_and_bad_text_keeps(spark):
    raw = trip_lines(
        spark,
        [
            {"start_station_latitude": "NaN"},
            {"end_station_longitude": "abc"},
            {"start_station_latitude": "0.0", "start_station_longitude": "0.0"},
        ],
    )
    rows = sorted(r["station_distance"] for r in C.clean_trips(raw, 2024).collect())
    assert rows[0] == 0.0 and rows[1] > 1000.0 and len(rows) == 2
    reasons = [r["reason"] for r in C.rejected_trips(raw).collect()]
    assert reasons == [C.REASON_MISSING]


def test_every_field_null_drops(spark):
    from cyclometrics.schemas import RAW_FIELDS

    raw = trip_lines(spark, [{f: None} for f in RAW_FIELDS] + [{}])
    assert C.clean_trips(raw, 2024).count() == 1
    assert C.rejected_trips(raw).count() == len(RAW_FIELDS)


def test_verbatim_text_and_odd_gender(spark):
    raw = trip_lines(
        spark,
        [
            {"start_station_name": "Ågatan  ", "usertype": "", "gender": "9", "bikeid": "007"},
            {"gender": "x"},
        ],
    )
    rows = C.clean_trips(raw, 2024).orderBy("gender").collect()
    assert rows[0]["gender"] is None
    assert rows[1]["start_station_name"] == "Ågatan  " and rows[1]["user_type"] == "" and rows[1]["bike_id"] == "007"
    assert rows[1]["gender"] == 9


def test_repeats_are_kept(spark):
    raw = trip_lines(spark, [{}, {}, {"line_no": 2}])
    assert C.clean_trips(raw, 2024).count() == 3


def test_month_comes_from_file_name(spark):
    raw = trip_lines(spark, [{"starttime": "2016-02-27 10:00:00", "stoptime": "2016-02-27 10:10:00"}], "201603-resent.csv")
    assert C.clean_trips(raw, 2024).first()["year_month"] == "201603"


def test_gender_only_unknown_code_gives_null_shares(spark):
    raw = trip_lines(spark, [{"gender": "9"}, {"gender": "9"}])
    kpis = K.monthly_kpis(C.clean_trips(raw, 2024), months_frame(spark, ["201601", "201602"]))
    rows = {r["month_key"]: r for r in kpis.collect()}
    assert (rows["201601"]["gender_share_m"], rows["201601"]["gender_share_w"], rows["201601"]["gender_share_na"]) == (None, None, None)
    # A month with no trips at all: zeros, null gender shares, padded ranks.
    empty = rows["201602"]
    assert empty["year_month"] == "02.2016"
    assert empty["avg_trip_duration"] == 0.0 and empty["avg_trip_distance"] == 0.0
    assert empty["gender_share_m"] is None and empty["no_generation_data"] == 0.0 and empty["time_slots_2"] == 0.0
    assert empty["top_used_bikes_1_value"] is None and empty["top_used_bikes_1_count"] == 0


def test_cleaning_has_no_shuffle_and_no_python(spark):
    raw = trip_lines(spark, [{}])
    plan = C.clean_trips(raw, 2024)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_result_independent_of_partitioning(spark):
    raw = trip_lines(spark, [{"tripduration": str(60 + i), "bikeid": str(i % 5)} for i in range(50)])
    a = sorted(map(tuple, C.clean_trips(raw, 2024).collect()))
    b = sorted(map(tuple, C.clean_trips(raw.repartition(7, F.rand(3)), 2024).collect()))
    assert a == b
