"""Stored tables: month partitions replaced on rerun, other months untouched, emptied months cleared."""

from __future__ import annotations

import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cyclometrics.operators import cleaning as C
from cyclometrics.plans import jobs as J
from cyclometrics.sources import storage as S
from tests.rows import trip_lines


def _lines(spark):
    return trip_lines(
        spark,
        [{"source_file": "201601-trips.csv"}] * 3
        + [{"source_file": "201602-trips.csv", "tripduration": "1200"}] * 2
        + [{"source_file": "201603-trips.csv", "tripduration": "0"}],
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_table_round_trip_and_rerun(spark, tmp_path):
    wh = str(tmp_path)
    clean = C.clean_trips(_lines(spark), 2024)
    written = S.write_clean_trips(clean, wh, ["201601", "201602", "201603"])
    assert written == ["201601", "201602"]
    first = _rows(S.read_clean_trips(spark, wh))
    assert first == _rows(clean)
    S.write_clean_trips(clean, wh, ["201601", "201602", "201603"])
    assert _rows(S.read_clean_trips(spark, wh)) == first
    # The empty month exists as an empty partition.
    assert os.path.isdir(os.path.join(wh, S.CLEAN_DIR, "year_month=201603"))
    # year_month stays text and a month list prunes partitions.
    one = S.read_clean_trips(spark, wh, ["201602"])
    assert {r["year_month"] for r in one.collect()} == {"201602"}
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "201602" in plan


def test_emptied_month_is_cleared_and_others_kept(spark, tmp_path):
    wh = str(tmp_path)
    clean = C.clean_trips(_lines(spark), 2024)
    S.write_clean_trips(clean, wh, ["201601", "201602"])
    # 201602 now has no valid lines: rewriting it alone clears it and keeps 201601.
    now_empty = clean.where(F.col("year_month") != "201602")
    S.write_clean_trips(now_empty, wh, ["201602"])
    counts = {r[0]: r[1] for r in S.read_clean_trips(spark, wh).groupBy("year_month").count().collect()}
    assert counts == {"201601": 3}


def test_refresh_is_repeatable_and_resumable(spark, tmp_path):
    lines = _lines(spark)
    listing = spark.createDataFrame(
        [
            (f"landing/{m}/{m}-trips.csv", f"{m}-trips.csv", 100, None, None)
            for m in ["201601", "201602", "201603"]
        ],
        "path string, file_name string, size_bytes long, modified_at timestamp_ntz, header_line string",
    )
    one = str(tmp_path / "one")
    J.refresh_all_months(spark, lines, listing, one, 2024)
    J.refresh_all_months(spark, lines, listing, one, 2024)
    two = str(tmp_path / "two")
    try:
        J.refresh_all_months(spark, lines, listing, two, 2024, stop_after_steps=2)
    except J.RefreshStopped:
        pass
    result = J.refresh_all_months(spark, lines, listing, two, 2024)
    assert [s for s, _ in result.steps_run] == ["kpis", "report"]
    for read in (S.read_raw_lines, S.read_clean_trips, S.read_monthly_kpis, S.read_kpi_report):
        assert _rows(read(spark, one)) == _rows(read(spark, two))
    kpis = {r["month_key"]: r for r in S.read_monthly_kpis(spark, one).collect()}
    assert sorted(kpis) == ["201601", "201602", "201603"]
    assert kpis["201602"]["avg_trip_duration"] == 20.0
    assert kpis["201603"]["avg_trip_duration"] == 0.0


def test_rerun_month_replaces_only_that_month(spark, tmp_path):
    wh = str(tmp_path)
    lines = _lines(spark)
    listing = spark.createDataFrame(
        [(f"landing/{m}/{m}-trips.csv", f"{m}-trips.csv", 100, None, None) for m in ["201601", "201602"]],
        "path string, file_name string, size_bytes long, modified_at timestamp_ntz, header_line string",
    )
    J.refresh_all_months(spark, lines, listing, wh, 2024)
    before = _rows(S.read_clean_trips(spark, wh, ["201601"]))
    changed = lines.where(~F.col("source_file").startswith("201602"))
    J.rerun_month(spark, wh, "201602", changed, 2024)
    assert _rows(S.read_clean_trips(spark, wh, ["201601"])) == before
    assert S.read_clean_trips(spark, wh, ["201602"]).count() == 0
    k = {r["month_key"]: r["avg_trip_duration"] for r in S.read_monthly_kpis(spark, wh).collect()}
    assert k == {"201601": 10.0, "201602": 0.0}


def test_csv_report_has_header_and_quotes(spark, tmp_path):
    wh = str(tmp_path)
    lines = trip_lines(spark, [{"start_station_name": 'Cedar, "North"'}, {"start_station_name": " Dune  ", "end_station_name": "Elm "}])
    listing = spark.createDataFrame(
        [("landing/201601/201601-trips.csv", "201601-trips.csv", 100, None, None)],
        "path string, file_name string, size_bytes long, modified_at timestamp_ntz, header_line string",
    )
    J.refresh_all_months(spark, lines, listing, wh, 2024)
    folder = os.path.join(wh, S.REPORT_DIR, "month_key=201601")
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    text = open(os.path.join(folder, files[0]), encoding="utf-8").read()
    header = text.splitlines()[0].split(",")
    assert header[0] == "year_month" and header[-1] == "time_slots_3" and len(header) == 77
    assert '"Cedar, ""North"""' in text
    back = S.read_kpi_report(spark, wh).first()
    starts = {back["top_start_stations_1_value"], back["top_start_stations_2_value"]}
    assert starts == {'Cedar, "North"', " Dune  "} and back["top_start_stations_3_value"] is None
    assert back["top_end_stations_2_value"] == "Elm "


def test_writes_do_not_sort_rows_by_month(spark, tmp_path, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    save = DataFrameWriter.save

    def watched(self, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return save(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", watched)
    before = spark.conf.get(setting)
    lines = trip_lines(spark, [{"source_file": f"{m}-trips.csv"} for m in range(201601, 201670)] * 2).coalesce(1)
    S.write_raw_lines(C.with_month_from_file(lines), str(tmp_path))
    assert seen == [S.MONTHS_AT_ONCE]
    assert spark.conf.get(setting) == before
    # More months in one task than it may write at once.
    assert _rows(S.read_raw_lines(spark, str(tmp_path)).groupBy("year_month").count()) == [(str(m), 2) for m in range(201601, 201670)]
