"""Each job over a data folder against its reference SQL, run in DuckDB over the same tables.

The reference SQL states what a job returns in plain SQL, independently of
how the Spark job computes it. Both run over the smallest data folder and
over the odd folder (nulls, repeated rows, repeated keys); the rows must be
equal as multisets.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from functools import partial

import duckdb
import pytest

from cyclometrics import run
from cyclometrics.operators import analytics_sql as AS
from cyclometrics.operators import cleaning_sql as CS
from cyclometrics.operators import kpis_sql as KS
from cyclometrics.operators import stations_and_bikes_sql as BS

CASES = {
    "trip_distance": (run.trip_distance, CS.TRIP_DISTANCE_SQL),
    "rider_age": (partial(run.rider_age, as_of_year=2024), CS.RIDER_AGE_SQL),
    "rider_generation": (run.rider_generation, CS.RIDER_GENERATION_SQL),
    "hour_timeslot": (run.hour_timeslot, CS.HOUR_TIMESLOT_SQL),
    "timeslot_flags": (run.timeslot_flags, CS.TIMESLOT_FLAGS_SQL),
    "month_label": (run.month_label, AS.MONTH_LABEL_SQL),
    "attach_route_distance": (run.attach_route_distance, AS.ATTACH_ROUTE_DISTANCE_SQL),
    "route_counts": (run.route_counts, AS.ROUTE_COUNTS_SQL),
    "normalize_columns": (run.normalize_columns, CS.NORMALIZE_COLUMNS_SQL),
    "drop_incomplete": (run.drop_incomplete, CS.DROP_INCOMPLETE_SQL),
    "filter_duration": (run.filter_duration, CS.FILTER_DURATION_SQL),
    "project_clean": (partial(run.project_clean, as_of_year=2024), CS.PROJECT_CLEAN_SQL),
    "rejected_trips": (run.rejected_trips, CS.REJECTED_TRIPS_SQL),
    "land_raw_trips": (run.land_raw_trips, CS.LAND_RAW_TRIPS_SQL),
    "clean_trips": (partial(run.clean_trips, as_of_year=2024), CS.CLEAN_TRIPS_SQL),
    "write_clean_trips": (partial(run.write_clean_trips, as_of_year=2024), CS.CLEAN_TRIPS_SQL),
    "monthly_kpis": (run.monthly_kpis, KS.MONTHLY_KPIS_SQL),
    "write_monthly_kpis": (run.write_monthly_kpis, KS.STORED_KPIS_LONG_SQL),
    "export_kpi_report": (run.export_kpi_report, KS.STORED_KPIS_LONG_SQL),
    "refresh_all_months": (run.refresh_all_months, KS.MONTHLY_KPIS_SQL),
    "rerun_month": (run.rerun_month, KS.MONTHLY_KPIS_SQL),
    "resume_after_stop": (run.resume_after_stop, KS.MONTHLY_KPIS_SQL),
    "run_requested_jobs": (run.run_requested_jobs, AS.RUN_REQUESTED_JOBS_SQL),
    "discover_months": (run.discover_months, AS.DISCOVER_MONTHS_SQL),
    "select_months": (run.select_months, AS.SELECT_MONTHS_SQL),
    "avg_trip_duration": (run.avg_trip_duration, KS.AVG_TRIP_DURATION_SQL),
    "avg_trip_distance": (run.avg_trip_distance, KS.AVG_TRIP_DISTANCE_SQL),
    "gender_share": (run.gender_share, KS.GENDER_SHARE_SQL),
    "generation_share": (run.generation_share, KS.GENERATION_SHARE_SQL),
    "timeslot_share": (run.timeslot_share, KS.TIMESLOT_SHARE_SQL),
    "nth_most_frequent": (run.nth_most_frequent, KS.NTH_MOST_FREQUENT_SQL),
    "top_bikes": (run.top_bikes, KS.TOP_BIKES_SQL),
    "top_start_stations": (run.top_start_stations, KS.TOP_START_STATIONS_SQL),
    "top_end_stations": (run.top_end_stations, KS.TOP_END_STATIONS_SQL),
    "dashboard_summary": (run.dashboard_summary, KS.DASHBOARD_SUMMARY_SQL),
    "dashboard_rankings": (run.dashboard_rankings, KS.DASHBOARD_RANKINGS_SQL),
    "dashboard_shares": (run.dashboard_shares, KS.DASHBOARD_SHARES_SQL),
    "monthly_kpis_long": (run.monthly_kpis_long, KS.MONTHLY_KPIS_LONG_SQL),
    "kpi_month_over_month": (run.kpi_month_over_month, KS.KPI_MONTH_OVER_MONTH_SQL),
    "monthly_row_audit": (run.monthly_row_audit, CS.MONTHLY_ROW_AUDIT_SQL),
    "check_file_headers": (run.check_file_headers, AS.CHECK_FILE_HEADERS_SQL),
    "late_trip_report": (run.late_trip_report, AS.LATE_TRIP_REPORT_SQL),
    "duplicate_trip_report": (run.duplicate_trip_report, AS.DUPLICATE_TRIP_REPORT_SQL),
    "station_name_conflicts": (run.station_name_conflicts, AS.STATION_NAME_CONFLICTS_SQL),
    "station_master_check": (run.station_master_check, AS.STATION_MASTER_CHECK_SQL),
    "station_renames": (run.station_renames, AS.STATION_RENAMES_SQL),
    "changed_months": (run.changed_months, AS.CHANGED_MONTHS_SQL),
    "kpis_by_user_type": (run.kpis_by_user_type, AS.KPIS_BY_USER_TYPE_SQL),
    "kpis_by_district": (run.kpis_by_district, AS.KPIS_BY_DISTRICT_SQL),
    "rider_generation_trend": (run.rider_generation_trend, AS.RIDER_GENERATION_TREND_SQL),
    "top_routes": (run.top_routes, AS.TOP_ROUTES_SQL),
    "station_balance": (run.station_balance, AS.STATION_BALANCE_SQL),
    "bike_usage": (run.bike_usage, AS.BIKE_USAGE_SQL),
    "station_hourly_profile": (run.station_hourly_profile, AS.STATION_HOURLY_PROFILE_SQL),
    "bike_relocations": (run.bike_relocations, AS.BIKE_RELOCATIONS_SQL),
    "merge_resent_trips": (partial(run.merge_resent_trips, as_of_year=2024), BS.MERGED_TRIPS_SQL),
    "station_dock_demand": (run.station_dock_demand, BS.STATION_DOCK_DEMAND_SQL),
    "station_name_audit": (run.station_name_audit, BS.STATION_NAME_AUDIT_SQL),
    "missing_bikes": (run.missing_bikes, BS.MISSING_BIKES_SQL),
    "trip_speed_outliers": (run.trip_speed_outliers, BS.TRIP_SPEED_OUTLIERS_SQL),
    "stations_nearby": (run.stations_nearby, BS.STATIONS_NEARBY_SQL),
    "unusual_station_days": (run.unusual_station_days, BS.UNUSUAL_STATION_DAYS_SQL),
    "kpi_cube": (run.kpi_cube, BS.KPI_CUBE_SQL),
    "approx_top_start_stations": (run.approx_top_start_stations, AS.APPROX_TOP_START_STATIONS_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = _duck(folder).sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    expected = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert got == expected, (list((got - expected).elements())[:3], list((expected - got).elements())[:3])
