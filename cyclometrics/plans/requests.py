"""Run requests: month lists handed to the monthly jobs, as a scheduler passes them.

A request names a job (``clean``, ``kpis``, ``report`` or ``refresh``) and a
list of ``YYYYMM`` months. Entries are checked before anything runs: a
malformed entry is reported as ``invalid`` and a month without trip files as
``no_data``; neither is fatal. Only ``done`` months are written.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X
from cyclometrics.plans import jobs as J
from cyclometrics.sources import landing as L
from cyclometrics.sources import storage as S

VALID_MONTH = r"^[0-9]{4}(0[1-9]|1[0-2])\z"

STATUS_INVALID = "invalid"
STATUS_NO_DATA = "no_data"
STATUS_DONE = "done"


def request_entries(requests: DataFrame) -> DataFrame:
    """One row per request and distinct month entry (an empty list gives none)."""
    return (
        requests.select("request_id", "job", "submitted_at", "as_of_year", F.explode("year_months").alias("year_month"))
        .dropDuplicates(["request_id", "year_month"])
    )


def select_months(lines: DataFrame, requests: DataFrame, request_id: int) -> DataFrame:
    """Lines whose month equals, exactly as text, an entry of the given request.

    The entries are deduplicated first, so a month listed twice selects its
    lines once; the list is tiny, so the join is planned as a broadcast by
    adaptive execution.
    """
    entries = (
        request_entries(requests.where(F.col("request_id") == F.lit(request_id)))
        .select("request_id", "year_month")
        .distinct()
    )
    df = lines.select("source_file", "line_no", X.month_of_file("source_file").alias("year_month"))
    return df.join(entries, "year_month", "inner").select("request_id", "year_month", "source_file", "line_no")


def classify_entries(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Each request entry with its status: invalid, no_data or done."""
    entries = request_entries(requests)
    months = L.discover_months(listing).select("year_month", F.lit(True).alias("has_files"))
    status = (
        F.when(~F.col("year_month").rlike(VALID_MONTH), F.lit(STATUS_INVALID))
        .when(F.col("has_files").isNull(), F.lit(STATUS_NO_DATA))
        .otherwise(F.lit(STATUS_DONE))
    )
    return entries.join(months, "year_month", "left").withColumn("status", status)


def run_requested_jobs(
    spark: SparkSession,
    requests: DataFrame,
    lines: DataFrame,
    listing: DataFrame,
    warehouse: str,
) -> DataFrame:
    """Run every request's job on its valid months, in submission order; report each entry.

    clean_rows is the month's clean trip count for ``done`` entries, else 0.
    """
    classified = classify_entries(requests, listing).cache()
    plan = (
        classified.where(F.col("status") == F.lit(STATUS_DONE))
        .groupBy("request_id", "job", "submitted_at", "as_of_year")
        .agg(F.array_sort(F.collect_set("year_month")).alias("months"))
        .orderBy("submitted_at", "request_id")
        .collect()
    )
    this_year = _dt.date.today().year
    for req in plan:
        months = list(req["months"])
        year = req["as_of_year"] if req["as_of_year"] is not None else this_year
        if req["job"] in ("clean", "refresh"):
            J.land_job(lines.where(X.month_of_file("source_file").isin(months)), warehouse, months)
            J.clean_job(spark, warehouse, months, year)
        if req["job"] in ("kpis", "refresh"):
            _ensure_clean(spark, lines, warehouse, months, year)
            J.kpi_job(spark, warehouse, months)
        if req["job"] in ("report", "refresh"):
            _ensure_kpis(spark, lines, warehouse, months, year)
            J.report_job(spark, warehouse, months)
    clean_counts = (
        S.read_clean_trips(spark, warehouse)
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out = classified.join(clean_counts, "year_month", "left").select(
        F.col("request_id").cast("long"),
        "year_month",
        "status",
        F.when(F.col("status") == F.lit(STATUS_DONE), F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("long").alias(
            "clean_rows"
        ),
    )
    return out


def _stored_months(spark: SparkSession, path: str, partition_col: str) -> set[str]:
    if not S._table_exists(spark, path):
        return set()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    prefix = f"{partition_col}="
    return {
        s.getPath().getName()[len(prefix) :]
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    }


def _ensure_clean(spark, lines, warehouse, months, year) -> None:
    """A KPI job needs the clean trips of its months; clean the ones never cleaned."""
    have = _stored_months(spark, os.path.join(warehouse, S.CLEAN_DIR), "year_month")
    missing = sorted(set(months) - have)
    if missing:
        J.land_job(lines.where(X.month_of_file("source_file").isin(missing)), warehouse, missing)
        J.clean_job(spark, warehouse, missing, year)


def _ensure_kpis(spark, lines, warehouse, months, year) -> None:
    """A report needs the KPI rows of its months; compute the ones never computed."""
    have = _stored_months(spark, os.path.join(warehouse, S.KPI_DIR), "month_key")
    missing = sorted(set(months) - have)
    if missing:
        _ensure_clean(spark, lines, warehouse, missing, year)
        J.kpi_job(spark, warehouse, missing)
