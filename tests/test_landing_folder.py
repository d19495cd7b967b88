"""From a folder of CSV files to the tables, and reports on the folder's listing."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest

from cyclometrics.plans import jobs as J
from cyclometrics.sources import landing as L
from cyclometrics.sources import storage as S
from cyclometrics.schemas import CSV_HEADER
from tests.rows import GOLDEN_CSV, write_golden


def _reversed_columns(text: str) -> str:
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_MINIMAL).writerows(row[::-1] for row in csv.reader(io.StringIO(text)))
    return out.getvalue()


def _averages(spark, warehouse):
    return {r["month_key"]: (r["avg_trip_duration"], r["avg_trip_distance"]) for r in S.read_monthly_kpis(spark, warehouse).collect()}


def test_refresh_from_a_folder_of_files(spark, tmp_path):
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    header, *body = GOLDEN_CSV.splitlines()
    quoted = ",".join(f'"{name}"' for name in header.split(","))
    write_golden(f"{landing}/201601", "201601-trips.csv", "\n".join([quoted, *body]) + "\n")
    write_golden(f"{landing}/201602", "201602-trips.csv", _reversed_columns(GOLDEN_CSV))
    write_golden(f"{landing}/201603", "201603-trips.csv", body[0] + "\n")
    write_golden(landing, "notes.txt", "not a trip file\n")
    J.refresh_folder(spark, landing, warehouse, 2024)
    golden = (20.0, 1.11)
    assert _averages(spark, warehouse) == {"201601": golden, "201602": golden, "201603": (10.0, 1.11)}
    assert J.refresh_folder(spark, landing, warehouse, 2024).steps_run == []
    # A second file for a month changes that month alone.
    write_golden(f"{landing}/201603", "201603-more.csv", "\n".join([header, body[1]]) + "\n")
    again = J.refresh_folder(spark, landing, warehouse, 2024)
    assert again.steps_run == [(step, ["201603"]) for step in J.STEPS]
    assert _averages(spark, warehouse)["201603"][0] == 15.0
    assert S.read_clean_trips(spark, warehouse).count() == 4 + 4 + 2


def _listing(spark):
    ok = ",".join(CSV_HEADER)
    rows = [
        ("a/201601-a.csv", "201601-a.csv", 100, dt.datetime(2024, 1, 1), ok),
        ("a/201601-b.csv", "201601-b.csv", 50, dt.datetime(2024, 1, 3), ",".join(CSV_HEADER[::-1])),
        ("a/201602-a.csv", "201602-a.csv", 0, dt.datetime(2024, 1, 2), None),
        ("a/201603-a.csv", "201603-a.csv", 7, dt.datetime(2023, 1, 1), ok + ",extra"),
        ("a/notes.txt", "notes.txt", 9, dt.datetime(2024, 2, 1), None),
    ]
    return spark.createDataFrame(rows, "path string, file_name string, size_bytes long, modified_at timestamp_ntz, header_line string")


def test_months_headers_and_changes_of_a_listing(spark):
    listing = _listing(spark)
    assert sorted(map(tuple, L.discover_months(listing).collect())) == [("201601", 2, 150), ("201602", 1, 0), ("201603", 1, 7)]
    status = {r["file_name"]: r["status"] for r in L.check_file_headers(listing).collect()}
    assert status == {"201601-a.csv": "ok", "201601-b.csv": "reordered", "201602-a.csv": "missing", "201603-a.csv": "mismatch"}
    # A file written exactly at the given time has not changed since.
    changed = sorted(map(tuple, L.changed_months(listing, dt.datetime(2024, 1, 2)).collect()))
    assert changed == [("201601", 1, dt.datetime(2024, 1, 3))]


def test_going_back_to_an_earlier_year_and_deleted_files(spark, tmp_path):
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    write_golden(landing, "201601-trips.csv", GOLDEN_CSV)
    path = write_golden(landing, "201602-trips.csv", GOLDEN_CSV)

    def ages(year):
        J.refresh_folder(spark, landing, warehouse, year)
        return sorted({r.age for r in S.read_clean_trips(spark, warehouse).collect() if r.age})

    assert [ages(y) for y in (2020, 2024, 2020)] == [[35, 56, 76], [39, 60, 80], [35, 56, 76]]
    os.remove(path)
    assert J.refresh_folder(spark, landing, warehouse, 2020).steps_run == [("remove", ["201602"])]
    tables = [S.read_raw_lines, S.read_clean_trips, S.read_rejected, S.read_monthly_kpis, S.read_kpi_report]
    assert [{r[0] for r in t(spark, warehouse).select("month_key" if i > 2 else "year_month").collect()} for i, t in enumerate(tables)] == [{"201601"}] * 5
    assert J.refresh_folder(spark, landing, warehouse, 2020).steps_run == []
    # The same file comes back.
    write_golden(landing, "201602-trips.csv", GOLDEN_CSV)
    J.refresh_folder(spark, landing, warehouse, 2020)
    assert S.read_clean_trips(spark, warehouse).count() == 8


def test_columns_of_unknown_files(spark, tmp_path):
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    lines = GOLDEN_CSV.splitlines()
    # Further columns, one of them under the name that the trip's duration has after cleaning.
    further = [f"trip_duration,{lines[0]},note", *[f"99,{line},x" for line in lines[1:]]]
    write_golden(f"{landing}/a/b", "201601-trips.csv", "\n".join(further) + "\n")
    write_golden(landing, "201603-empty.csv", lines[0] + "\n")
    J.refresh_folder(spark, landing, warehouse, 2024)
    expected = {"201601": (20.0, 1.11), "201603": (0.0, 0.0)}
    assert _averages(spark, warehouse) == expected
    write_golden(landing, "201601-more.csv", GOLDEN_CSV)
    write_golden(landing, "201602-trips.csv", GOLDEN_CSV.replace(",gender\n", ",sex\n", 1))
    with pytest.raises(ValueError, match="201602"):
        J.refresh_folder(spark, landing, warehouse, 2024)
    assert _averages(spark, warehouse) == expected and S.read_raw_lines(spark, warehouse).count() == 8
