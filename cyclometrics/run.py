"""Ready-to-run jobs over a data folder.

Each function takes a Spark session and the folder holding the landed
tables (``trip_rows``, ``trip_files``, ``stations``, ``run_requests``) and
returns a DataFrame; nothing is collected. Jobs that store tables write
them to a fresh folder under the session's checkpoint root and return what
they read back.

Rider ages need an as-of year: ``as_of_year``, by default the year the job
runs. Pass a fixed year to keep stored history stable.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X
from cyclometrics.operators import analytics as A
from cyclometrics.operators import cleaning as C
from cyclometrics.operators import communities as CM
from cyclometrics.operators import fleet_checks as FC
from cyclometrics.operators import graph as G
from cyclometrics.operators import kpis as K
from cyclometrics.operators import modeling as M
from cyclometrics.operators import neighbours as N
from cyclometrics.operators import overnight as ON
from cyclometrics.operators import rankings as R
from cyclometrics.operators import rebalancing as RB
from cyclometrics.operators import relocations as RL
from cyclometrics.operators import repairs as RE
from cyclometrics.operators import report as RP
from cyclometrics.operators import routes as RT
from cyclometrics.operators import sketches as SK
from cyclometrics.operators import station_days as SD
from cyclometrics.operators import station_names as SN
from cyclometrics.operators import trip_versions as TV
from cyclometrics.plans import jobs as J
from cyclometrics.plans import merging as MG
from cyclometrics.plans import requests as RQ
from cyclometrics.sources import landing as L
from cyclometrics.sources import storage as S
from cyclometrics.sources import tables as TB
from cyclometrics.schemas import CLEAN_COLUMNS, TRIP_FIELDS

# Default parameters of the parameterised reports.
DEFAULT_RANKED_COLUMN = "bike_id"
DEFAULT_RANK = 1
DEFAULT_CHANGED_SINCE = _dt.datetime(2023, 6, 1)


# ---------------------------------------------------------------- inputs


def months(spark: SparkSession, root: str) -> DataFrame:
    """Months of the landing folder (trip file names)."""
    return L.discover_months(TB.trip_files(spark, root)).select("year_month")


def listed_months(spark: SparkSession, root: str) -> list[str]:
    return sorted(r[0] for r in months(spark, root).collect())


def all_months(spark: SparkSession, root: str) -> list[str]:
    """Every month that has landed lines or a listed trip file (the listing may lag behind the lines)."""
    landed = TB.trip_rows(spark, root).select(X.month_of_file("source_file").alias("year_month"))
    return sorted(r[0] for r in months(spark, root).union(landed).distinct().collect())


def clean_lines(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """Clean, enriched lines keeping their line keys and raw times."""
    return C.clean_lines(TB.trip_rows(spark, root), as_of_year)


def clean_table(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """The clean trips computed from the landed lines, not stored."""
    return C.clean_trips(TB.trip_rows(spark, root), as_of_year)


# ---------------------------------------------------------------- per-line enrichments


def _keyed(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("source_file", "line_no", *cols)


def trip_distance(spark: SparkSession, root: str) -> DataFrame:
    return _keyed(clean_lines(spark, root), "station_distance")


def rider_age(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    return _keyed(clean_lines(spark, root, as_of_year), "age")


def rider_generation(spark: SparkSession, root: str) -> DataFrame:
    return _keyed(clean_lines(spark, root), "generation")


def hour_timeslot(spark: SparkSession, root: str) -> DataFrame:
    return _keyed(clean_lines(spark, root), "start_slot", "end_slot")


def timeslot_flags(spark: SparkSession, root: str) -> DataFrame:
    return _keyed(clean_lines(spark, root), *[f"timeslot_{k}" for k in range(4)])


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_columns(TB.trip_rows(spark, root)).select("source_file", "line_no", *TRIP_FIELDS)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return C.drop_incomplete(TB.trip_rows(spark, root)).select("source_file", "line_no")


def filter_duration(spark: SparkSession, root: str) -> DataFrame:
    df = C.filter_duration(C.drop_incomplete(TB.trip_rows(spark, root)))
    return df.select("source_file", "line_no", C.stated_duration(df).alias("trip_duration"))


def project_clean(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    return C.project_clean(clean_lines(spark, root, as_of_year))


def rejected_trips(spark: SparkSession, root: str) -> DataFrame:
    """Store every line cleaning drops, with its reason, in the warehouse's rejected table; read it back.

    The cleaning job writes the same table beside the clean table; this job
    writes only the rejected lines.
    """
    wh = S.new_work_dir(spark, "warehouse")
    S.write_rejected(C.rejected_trips(TB.trip_rows(spark, root)), wh, all_months(spark, root))
    return S.read_rejected(spark, wh).select("source_file", "line_no", "year_month", "reason")


# ---------------------------------------------------------------- landing folder


def discover_months(spark: SparkSession, root: str) -> DataFrame:
    return L.discover_months(TB.trip_files(spark, root))


def month_label(spark: SparkSession, root: str) -> DataFrame:
    return L.month_labels(months(spark, root))


def changed_months(spark: SparkSession, root: str, since: _dt.datetime = DEFAULT_CHANGED_SINCE) -> DataFrame:
    return L.changed_months(TB.trip_files(spark, root), since)


def check_file_headers(spark: SparkSession, root: str) -> DataFrame:
    return L.check_file_headers(TB.trip_files(spark, root))


def select_months(spark: SparkSession, root: str, request_id: int | None = None) -> DataFrame:
    """Lines selected by one run request (by default the most recently submitted one); none without any request."""
    requests = TB.run_requests(spark, root)
    if request_id is None:
        latest = requests.orderBy(F.desc("submitted_at"), F.desc("request_id")).first()
        request_id = latest and latest["request_id"]
    return RQ.select_months(TB.trip_rows(spark, root), requests, request_id)


# ---------------------------------------------------------------- routes


def route_counts(spark: SparkSession, root: str) -> DataFrame:
    lines = C.with_month_from_file(C.filter_duration(C.drop_incomplete(TB.trip_rows(spark, root))))
    return RT.route_counts(lines)


def attach_route_distance(spark: SparkSession, root: str) -> DataFrame:
    lines = C.filter_duration(C.drop_incomplete(TB.trip_rows(spark, root)))
    joined = RT.attach_route_distance(lines, RT.route_table(lines))
    return joined.select("source_file", "line_no", "station_distance")


# ---------------------------------------------------------------- monthly KPIs


def monthly_kpis_wide(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """The 77-column KPI row of every discovered month, plus month_key."""
    return K.monthly_kpis(clean_table(spark, root, as_of_year), months(spark, root))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Store the KPI row of every discovered month and read it back in long form.

    The landed lines are cleaned once, into the stored clean table, which the
    KPI rows are computed from; they are written partitioned by month_key
    (replacing only those months) and returned as (year_month, kpi,
    text_value, number).
    """
    wh = S.new_work_dir(spark, "warehouse")
    ms = all_months(spark, root)
    S.write_clean_trips(clean_table(spark, root), wh, ms)
    J.kpi_job(spark, wh, listed_months(spark, root))
    return K.kpis_long(S.read_monthly_kpis(spark, wh))


def _scalar(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return K.scalar_kpis(clean_table(spark, root), months(spark, root)).select("year_month", *cols)


def avg_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    return _scalar(spark, root, "avg_trip_duration")


def avg_trip_distance(spark: SparkSession, root: str) -> DataFrame:
    return _scalar(spark, root, "avg_trip_distance")


def gender_share(spark: SparkSession, root: str) -> DataFrame:
    return _scalar(spark, root, "gender_share_m", "gender_share_w", "gender_share_na")


def generation_share(spark: SparkSession, root: str) -> DataFrame:
    from cyclometrics.schemas import GENERATION_COLUMNS

    return _scalar(spark, root, *[c for c, _ in GENERATION_COLUMNS])


def timeslot_share(spark: SparkSession, root: str) -> DataFrame:
    return _scalar(spark, root, *[f"time_slots_{k}" for k in range(4)])


def nth_most_frequent(
    spark: SparkSession, root: str, column: str = DEFAULT_RANKED_COLUMN, rank: int = DEFAULT_RANK
) -> DataFrame:
    if column not in CLEAN_COLUMNS:
        raise ValueError(f"not a clean-trip column: {column}")
    return R.nth_most_frequent(clean_table(spark, root), months(spark, root), column, rank)


def top_bikes(spark: SparkSession, root: str) -> DataFrame:
    return R.ranked_values(clean_table(spark, root), "bike_id")


def top_start_stations(spark: SparkSession, root: str) -> DataFrame:
    return R.ranked_values(clean_table(spark, root), "start_station_name")


def top_end_stations(spark: SparkSession, root: str) -> DataFrame:
    return R.ranked_values(clean_table(spark, root), "end_station_name")


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    return RP.dashboard_summary(monthly_kpis_wide(spark, root))


def dashboard_rankings(spark: SparkSession, root: str) -> DataFrame:
    return RP.dashboard_rankings(monthly_kpis_wide(spark, root))


def dashboard_shares(spark: SparkSession, root: str) -> DataFrame:
    return RP.dashboard_shares(monthly_kpis_wide(spark, root))


def monthly_kpis_long(spark: SparkSession, root: str) -> DataFrame:
    return K.numeric_kpis_long(monthly_kpis_wide(spark, root))


# ---------------------------------------------------------------- audits and reports


def monthly_row_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_row_audit(TB.trip_rows(spark, root), months(spark, root))


def duplicate_trip_report(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_trip_report(TB.trip_rows(spark, root), months(spark, root))


def late_trip_report(spark: SparkSession, root: str) -> DataFrame:
    return A.late_trip_report(clean_lines(spark, root))


def station_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return A.station_name_conflicts(clean_table(spark, root))


def station_renames(spark: SparkSession, root: str) -> DataFrame:
    return A.station_renames(clean_table(spark, root))


def station_master_check(spark: SparkSession, root: str) -> DataFrame:
    return A.station_master_check(clean_table(spark, root), TB.stations(spark, root))


def kpis_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    return A.kpis_by_user_type(clean_table(spark, root))


def rider_generation_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.rider_generation_trend(clean_table(spark, root))


def kpis_by_district(spark: SparkSession, root: str) -> DataFrame:
    return A.kpis_by_district(clean_table(spark, root), TB.stations(spark, root))


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    return A.top_routes(clean_table(spark, root))


def station_balance(spark: SparkSession, root: str) -> DataFrame:
    return A.station_balance(clean_table(spark, root))


def station_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.station_hourly_profile(clean_lines(spark, root))


def bike_usage(spark: SparkSession, root: str) -> DataFrame:
    return A.bike_usage(clean_table(spark, root))


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    return RL.bike_relocations(clean_lines(spark, root))


def kpi_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return A.kpi_month_over_month(clean_table(spark, root), months(spark, root))


def approx_distinct_bikes(spark: SparkSession, root: str) -> DataFrame:
    return SK.approx_distinct_bikes(clean_table(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return SK.approx_duration_quantiles(clean_table(spark, root))


def approx_top_start_stations(spark: SparkSession, root: str) -> DataFrame:
    return SK.approx_top_start_stations(clean_table(spark, root))


def station_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return G.station_pagerank(clean_table(spark, root))


def predict_user_type(spark: SparkSession, root: str) -> DataFrame:
    scores, _ = M.predict_user_type(clean_lines(spark, root))
    return scores


def forecast_station_demand(spark: SparkSession, root: str) -> DataFrame:
    return M.forecast_station_demand(clean_table(spark, root), TB.stations(spark, root))


# ---------------------------------------------------------------- stations and bikes


def plan_night_moves(spark: SparkSession, root: str) -> DataFrame:
    return RB.plan_night_moves(clean_lines(spark, root), TB.stations(spark, root))


def station_dock_demand(spark: SparkSession, root: str) -> DataFrame:
    return RB.station_dock_demand(clean_lines(spark, root), TB.stations(spark, root))


def station_name_audit(spark: SparkSession, root: str) -> DataFrame:
    return SN.station_name_audit(clean_lines(spark, root), TB.stations(spark, root), TB.station_name_history(spark, root))


def missing_bikes(spark: SparkSession, root: str, idle_days: int = 30) -> DataFrame:
    return FC.missing_bikes(clean_lines(spark, root), idle_days)


def trip_speed_outliers(spark: SparkSession, root: str, max_speed: float = 40, long_ride: int = 3600) -> DataFrame:
    return FC.trip_speed_outliers(clean_lines(spark, root), max_speed, long_ride)


def stations_nearby(spark: SparkSession, root: str, radius: float = 1.0) -> DataFrame:
    return N.stations_nearby(TB.stations(spark, root), radius)


def unusual_station_days(spark: SparkSession, root: str, weeks: int = 8, factor: float = 4) -> DataFrame:
    return SD.unusual_station_days(clean_lines(spark, root), weeks, factor)


def station_communities(spark: SparkSession, root: str) -> DataFrame:
    return CM.station_communities(clean_table(spark, root))


def overnight_stock(spark: SparkSession, root: str) -> DataFrame:
    return ON.overnight_stock(clean_lines(spark, root), TB.stations(spark, root))


def new_station_effect(spark: SparkSession, root: str, radius: float = 1.0, days: int = 90) -> DataFrame:
    return N.new_station_effect(clean_lines(spark, root), TB.stations(spark, root), radius, days)


def kpi_cube(spark: SparkSession, root: str) -> DataFrame:
    return A.kpi_cube(clean_table(spark, root), TB.stations(spark, root))


# ---------------------------------------------------------------- stored tables


def merge_resent_trips(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """Merge all landed lines into a stored table with one current row per trip, and read it."""
    wh = S.new_work_dir(spark, "warehouse")
    MG.merge_trips(spark, wh, TB.trip_rows(spark, root), TB.trip_files(spark, root), as_of_year)
    return MG.read_merged_trips(spark, wh)


def repair_trips(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """Store the clean trips with gaps filled from the station list, and read them."""
    wh = S.new_work_dir(spark, "warehouse")
    S.write_repaired_trips(RE.repair_trips(TB.trip_rows(spark, root), TB.stations(spark, root), as_of_year), wh)
    return S.read_repaired_trips(spark, wh)


def corrected_kpis(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """KPI rows with each trip counted once and its station data repaired, beside the published ones.

    The corrected tables lie in a warehouse of their own.
    """
    published, corrected = S.new_work_dir(spark, "warehouse"), S.new_work_dir(spark, "corrected")
    repaired = RE.repair_trips(TB.trip_rows(spark, root), TB.stations(spark, root), as_of_year)
    once = TV.newest_versions(TV.trip_versions(repaired, TB.trip_files(spark, root)))
    months = listed_months(spark, root)
    for trips, wh in ((clean_table(spark, root, as_of_year), published), (once, corrected)):
        S.write_clean_trips(trips, wh, months)
        J.kpi_job(spark, wh, months)
    names = {"text_value": "published_text_value", "number": "published_number"}
    return _stored_kpis_long(spark, corrected).join(_stored_kpis_long(spark, published).withColumnsRenamed(names), ["year_month", "kpi"])


def land_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed lines into a raw table and read it back."""
    wh = S.new_work_dir(spark, "warehouse")
    ms = all_months(spark, root)
    lines = TB.trip_rows(spark, root)
    J.land_job(lines, wh, ms)
    return S.read_raw_lines(spark, wh).select(
        "year_month", "source_file", "line_no", *[c for c in S.RAW_TABLE_SCHEMA.fieldNames() if c not in ("year_month", "source_file", "line_no")]
    )


def _cleaned_warehouse(spark: SparkSession, root: str, as_of_year: int | None = None) -> tuple[str, list[str]]:
    wh = S.new_work_dir(spark, "warehouse")
    ms = all_months(spark, root)
    J.land_job(TB.trip_rows(spark, root), wh, ms)
    J.clean_job(spark, wh, ms, as_of_year)
    return wh, ms


def clean_trips(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """Run the cleaning job for every month (landing, cleaning, storing) and read the clean table."""
    wh, _ = _cleaned_warehouse(spark, root, as_of_year)
    return S.read_clean_trips(spark, wh)


def write_clean_trips(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """Store the clean trips of every month and read them back."""
    wh = S.new_work_dir(spark, "warehouse")
    ms = all_months(spark, root)
    S.write_clean_trips(clean_table(spark, root, as_of_year), wh, ms)
    return S.read_clean_trips(spark, wh)


def scan_clean_trips(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    wh, _ = _cleaned_warehouse(spark, root, as_of_year)
    return S.read_clean_trips(spark, wh)


def _kpi_warehouse(spark: SparkSession, root: str) -> str:
    wh, _ = _cleaned_warehouse(spark, root)
    J.kpi_job(spark, wh, listed_months(spark, root))
    return wh


def write_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    wh = _kpi_warehouse(spark, root)
    return K.kpis_long(S.read_monthly_kpis(spark, wh), keep=["month_key"])


def scan_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    wh = _kpi_warehouse(spark, root)
    return K.kpis_long(S.read_monthly_kpis(spark, wh), keep=["month_key"])


def export_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    wh = _kpi_warehouse(spark, root)
    ms = listed_months(spark, root)
    J.report_job(spark, wh, ms)
    return K.kpis_long(S.read_kpi_report(spark, wh), keep=["month_key"])


def _stored_kpis_long(spark: SparkSession, wh: str) -> DataFrame:
    return K.kpis_long(S.read_monthly_kpis(spark, wh))


def refresh_all_months(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """The whole refresh, from landed lines to the KPI table and the CSV report."""
    wh = S.new_work_dir(spark, "warehouse")
    J.refresh_all_months(spark, TB.trip_rows(spark, root), TB.trip_files(spark, root), wh, as_of_year)
    return _stored_kpis_long(spark, wh)


def rerun_month(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Full refresh, then the clean and KPI jobs again for one month (by default the latest with trips)."""
    wh = S.new_work_dir(spark, "warehouse")
    lines = TB.trip_rows(spark, root)
    J.refresh_all_months(spark, lines, TB.trip_files(spark, root), wh)
    if month is None:
        month = lines.select(X.month_of_file("source_file").alias("m")).agg(F.max("m")).first()[0]
    J.rerun_month(spark, wh, month, lines)
    return _stored_kpis_long(spark, wh)


def resume_after_stop(spark: SparkSession, root: str, stop_after_steps: int = 2) -> DataFrame:
    """A refresh stopped after some steps, then started again; the tables equal an uninterrupted run."""
    wh = S.new_work_dir(spark, "warehouse")
    lines, listing = TB.trip_rows(spark, root), TB.trip_files(spark, root)
    try:
        J.refresh_all_months(spark, lines, listing, wh, stop_after_steps=stop_after_steps)
    except J.RefreshStopped:
        pass
    J.refresh_all_months(spark, lines, listing, wh)
    return _stored_kpis_long(spark, wh)


def run_requested_jobs(spark: SparkSession, root: str) -> DataFrame:
    wh = S.new_work_dir(spark, "warehouse")
    return RQ.run_requested_jobs(
        spark, TB.run_requests(spark, root), TB.trip_rows(spark, root), TB.trip_files(spark, root), wh
    )
