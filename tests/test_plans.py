"""Physical plans: what the jobs ask Spark to do, checked on the plans Spark builds."""

from __future__ import annotations

import os

from cyclometrics import run
from cyclometrics.operators import cleaning as C
from cyclometrics.operators import kpis as K
from cyclometrics.plans.jobs import months_frame
from cyclometrics.sources import storage as S
from tests.rows import trip_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> bool:
    return not any(k in plan for k in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"))


def test_kpis_scan_the_clean_trips_twice_and_stay_in_the_jvm(spark, tmp_path):
    wh = str(tmp_path)
    S.write_clean_trips(C.clean_trips(trip_lines(spark, [{}, {"bikeid": "8"}]), 2024), wh, ["201601"])
    clean = S.read_clean_trips(spark, wh)
    kpis = K.monthly_kpis(clean, months_frame(spark, ["201601"]))
    plan = kpis._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert _no_python(plan)
    # Only the columns the KPIs need are read.
    assert "ReadSchema: struct<trip_duration:int" in plan
    assert "age" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_ranking_window_is_limited_before_the_shuffle(spark):
    clean = C.clean_trips(trip_lines(spark, [{}]), 2024)
    from cyclometrics.operators import rankings as R

    plan = R.top_lists(clean)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_month_list_prunes_partitions(spark, tmp_path):
    wh = str(tmp_path)
    lines = trip_lines(spark, [{"source_file": "201601-a.csv"}, {"source_file": "201602-a.csv"}])
    S.write_clean_trips(C.clean_trips(lines, 2024), wh, ["201601", "201602"])
    plan = _plan(S.read_clean_trips(spark, wh, ["201602"]))
    assert "PartitionFilters: [isnotnull(year_month" in plan and "201602" in plan


def test_landed_table_scan_prunes_columns(spark, small_dir):
    df = run.drop_incomplete(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<source_file:string,line_no:bigint" in plan
    assert _no_python(plan)


def test_every_job_over_a_folder_stays_in_the_jvm(spark, small_dir):
    for job in (run.clean_table, run.monthly_kpis, run.bike_relocations, run.station_balance, run.duplicate_trip_report):
        assert _no_python(_plan(job(spark, small_dir))), job.__name__


def test_checkpoint_root_comes_from_the_session(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert S.scratch_root(spark) == root
    assert os.path.dirname(S.new_work_dir(spark, "x")) == root.rstrip("/")


def test_relocations_read_the_trips_at_most_twice(spark, tmp_path):
    from cyclometrics.operators import relocations as RL

    path = str(tmp_path / "lines")
    trip_lines(spark, [{}, {"bikeid": "8"}]).write.parquet(path)
    lines = C.clean_lines(spark.read.parquet(path), 2024)
    plan = RL.bike_relocations(lines)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") <= 2
    assert "Union" not in plan
