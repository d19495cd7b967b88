"""The monthly jobs and the whole refresh, as one Spark application.

Each job works on a list of months at once (month is a column, not a
loop), reads only those months' partitions and replaces only those months'
partitions, so every job is safe to rerun:

* ``land``: landed trip lines -> raw table (text, unchanged);
* ``clean``: raw table -> clean table, with rejected lines stored beside it;
* ``kpis``: clean table -> KPI table (one 77-column row per month);
* ``report``: KPI table -> CSV report, one folder per month.

``refresh_all_months`` chains them for every discovered month and records
each finished step per month in a journal, keyed by a fingerprint of the
month's landed files. A refresh that was stopped resumes from the journal:
finished steps of unchanged months are skipped, everything else is redone
(also when files or the year of ages go back to an earlier state),
and since every write replaces whole month partitions no row can appear
twice.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclometrics.functions import expressions as X
from cyclometrics.operators import cleaning as C
from cyclometrics.operators.kpis import monthly_kpis
from cyclometrics.sources import csv_files as CF
from cyclometrics.sources import landing as L
from cyclometrics.sources import storage as S

JOURNAL_DIR = "journal"
STEPS = ("land", "clean", "kpis", "report")
#: Stands in the journal for a month whose files have all been deleted.
REMOVED = "removed"

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)


class RefreshStopped(RuntimeError):
    """Raised when a refresh is stopped on request between two steps."""


def months_frame(spark: SparkSession, months: Iterable[str]) -> DataFrame:
    """A one-column DataFrame of month keys (a month list is small metadata)."""
    return spark.createDataFrame([(m,) for m in sorted(set(months))], "year_month string")


def land_job(lines: DataFrame, warehouse: str, months: Iterable[str]) -> list[str]:
    """Store the landed lines of ``months`` unchanged in the raw table."""
    raw = C.with_month_from_file(lines)
    return S.write_raw_lines(raw, warehouse, months)


def clean_job(spark: SparkSession, warehouse: str, months: Iterable[str], as_of_year: int | None) -> list[str]:
    """Clean the raw lines of ``months``; store clean trips and rejected lines."""
    months = sorted(set(months))
    raw = S.read_raw_lines(spark, warehouse, months)
    S.write_rejected(C.rejected_trips(raw), warehouse, months)
    return S.write_clean_trips(C.clean_trips(raw, as_of_year), warehouse, months)


def kpi_job(spark: SparkSession, warehouse: str, months: Iterable[str]) -> list[str]:
    """Compute and store the KPI row of each month in ``months`` from the clean table."""
    months = sorted(set(months))
    clean = S.read_clean_trips(spark, warehouse, months)
    kpis = monthly_kpis(clean, months_frame(spark, months))
    return S.write_monthly_kpis(kpis, warehouse, months)


def report_job(spark: SparkSession, warehouse: str, months: Iterable[str]) -> list[str]:
    """Export the stored KPI rows of ``months`` as CSV, one folder per month."""
    months = sorted(set(months))
    kpis = S.read_monthly_kpis(spark, warehouse, months)
    return S.export_kpi_report(kpis, warehouse, months)


def month_fingerprints(listing: DataFrame) -> dict[str, str]:
    """Per discovered month, a fingerprint of its landed files (path, size and write time of each).

    A month whose fingerprint changed since a step finished must redo that step.
    """
    trip_files = L.trip_file_listing(listing)
    fp = trip_files.groupBy("year_month").agg(
        F.sha2(
            F.concat_ws(
                "|",
                F.count(F.lit(1)).cast("string"),
                F.sum(F.xxhash64("path", "size_bytes", "modified_at").cast("decimal(38,0)")).cast("string"),
            ),
            256,
        ).alias("fingerprint")
    )
    return {r["year_month"]: r["fingerprint"] for r in fp.collect()}


@dataclass
class Journal:
    """Durable record of what each step last did for each month; only the latest entry of a step and month counts."""

    spark: SparkSession
    warehouse: str
    done: dict[tuple[str, str], str | None] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return os.path.join(self.warehouse, JOURNAL_DIR)

    def load(self) -> Journal:
        if S._table_exists(self.spark, self.path):
            log = self.spark.read.schema(JOURNAL_SCHEMA).parquet(self.path)
            latest = log.groupBy("step", "year_month").agg(F.max_by(F.struct("fingerprint"), "finished_at")["fingerprint"])
            self.done = {(step, month): fingerprint for step, month, fingerprint in latest.collect()}
        return self

    def pending(self, step: str, fingerprints: dict[str, str]) -> list[str]:
        return sorted(m for m, fp in fingerprints.items() if self.done.get((step, m)) != fp)

    def record(self, entries: dict[tuple[str, str], str | None]) -> None:
        """Note the fingerprint that each (step, month) now holds; none while the step is under way."""
        if not entries:
            return
        rows = [(*key, fingerprint, _dt.datetime.now()) for key, fingerprint in entries.items()]
        self.spark.createDataFrame(rows, JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        self.done.update(entries)


@dataclass
class RefreshResult:
    months: list[str]
    steps_run: list[tuple[str, list[str]]]


def refresh_all_months(
    spark: SparkSession,
    lines: DataFrame,
    listing: DataFrame,
    warehouse: str,
    as_of_year: int | None = None,
    months: Iterable[str] | None = None,
    stop_after_steps: int | None = None,
    on_step: Callable[[str, list[str]], None] | None = None,
) -> RefreshResult:
    """Refresh raw, clean, KPI and report tables for every discovered month (or ``months``).

    Steps already recorded in the journal for a month with unchanged files
    are skipped, so a stopped refresh can simply be started again. Without
    ``months``, a month that is no longer in the listing is taken out of all tables.
    ``stop_after_steps`` stops the run after that many steps have run
    (used to exercise resumption); ``on_step`` is called after each step.
    """
    landed = month_fingerprints(listing)
    journal = Journal(spark, warehouse).load()
    steps_run: list[tuple[str, list[str]]] = []
    if months is None:
        gone = sorted({m for (_, m), fp in journal.done.items() if fp != REMOVED} - set(landed))
        if gone:
            S.remove_months(spark, warehouse, gone)
            journal.record({(step, m): REMOVED for step in STEPS for m in gone})
            steps_run.append(("remove", gone))
    else:
        wanted = set(months)
        landed = {m: fp for m, fp in landed.items() if m in wanted}
    runners: dict[str, Callable[[list[str]], object]] = {
        "land": lambda ms: land_job(lines.where(X.month_of_file("source_file").isin(ms)), warehouse, ms),
        "clean": lambda ms: clean_job(spark, warehouse, ms, as_of_year),
        "kpis": lambda ms: kpi_job(spark, warehouse, ms),
        "report": lambda ms: report_job(spark, warehouse, ms),
    }
    year = C.default_as_of_year() if as_of_year is None else as_of_year
    # Ages depend on the year, so another year redoes every step from cleaning on.
    wanted_state = {step: landed if step == "land" else {m: f"{fp}-{year}" for m, fp in landed.items()} for step in STEPS}
    todo: dict[str, list[str]] = {}
    for i, step in enumerate(STEPS):
        # A step redone for a month calls for the later steps of that month.
        todo[step] = sorted({*journal.pending(step, wanted_state[step]), *(todo[STEPS[i - 1]] if i else [])})
    journal.record({(step, m): None for step in STEPS for m in todo[step] if journal.done.get((step, m))})
    finished = 0
    for step in STEPS:
        if todo[step]:
            if stop_after_steps is not None and finished >= stop_after_steps:
                raise RefreshStopped(f"stopped before step {step}")
            runners[step](todo[step])
            journal.record({(step, m): wanted_state[step][m] for m in todo[step]})
            finished += 1
            steps_run.append((step, todo[step]))
            if on_step is not None:
                on_step(step, todo[step])
    return RefreshResult(sorted(landed), steps_run)


def refresh_folder(spark: SparkSession, landing: str, warehouse: str, as_of_year: int | None = None) -> RefreshResult:
    """Refresh all tables from a folder of monthly CSV files, each with its own columns in its own order.

    A file that lacks one of the trip columns stops the refresh before any
    table changes; further columns are ignored.
    Only files of months that are new or changed since they were landed are
    opened. The listing is taken once, so a file that arrives meanwhile waits
    for the next refresh.
    """
    listing = L.list_landing(spark, landing)
    changed = Journal(spark, warehouse).load().pending("land", month_fingerprints(listing))
    paths = L.trip_file_listing(listing).where(F.col("year_month").isin(changed)).select("path")
    files = L.header_lines(spark, sorted(r["path"] for r in paths.collect()))
    lines = CF.as_landed_lines(CF.scan_trips_csv(spark, files))
    return refresh_all_months(spark, lines, listing, warehouse, as_of_year)


def rerun_month(
    spark: SparkSession, warehouse: str, month: str, lines: DataFrame, as_of_year: int | None = None
) -> None:
    """Recompute one month after its files changed: land, clean and KPI jobs for it alone."""
    land_job(lines.where(X.month_of_file("source_file") == F.lit(month)), warehouse, [month])
    clean_job(spark, warehouse, [month], as_of_year)
    kpi_job(spark, warehouse, [month])
