"""Stored tables: raw lines, clean trips, rejected lines, KPI rows and the CSV report.

Every table is partitioned by its month so that a job over some months
reads and replaces only those partitions:

* writes use dynamic partition overwrite, so months not being written keep
  their rows, and rerunning a write gives the same table;
* a requested month that produced no rows is cleared explicitly (dynamic
  overwrite alone would leave its old rows behind). Which months received
  rows is observed during the write itself, so the data is computed once;
* a task keeps a file open for each of its months instead of sorting its rows
  by month, so that a write holds and spills no copy of the rows;
* reads declare the schema, so month keys stay text and partition filters
  prune directories.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclometrics.schemas import CLEAN_SCHEMA, KPI_SCHEMA, RAW_TABLE_SCHEMA, STORED_KPI_SCHEMA

RAW_DIR = "raw"
CLEAN_DIR = "clean"
REJECTED_DIR = "rejected"
KPI_DIR = "kpis"
REPORT_DIR = "report"
REPAIRED_DIR = "repaired"

#: Months that a task writes side by side; rows of further months are sorted first.
MONTHS_AT_ONCE = 60

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("year_month", T.StringType()),
    ]
)
#: The clean columns with each line's key and whether the station list filled any gap of it.
REPAIRED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), *CLEAN_SCHEMA.fields, T.StructField("repaired", T.BooleanType())]
)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; set only where it is unset.

    Jobs that need a durable work folder (checkpoints, stream state,
    intermediate tables) take it from ``spark.checkpoint.dir``, which on a
    cluster points at shared storage visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder that every executor can reach"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="cyclometrics-")
        spark.conf.set("spark.checkpoint.dir", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the scratch root for one run."""
    return os.path.join(scratch_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared scratch root."""
    root = scratch_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes inside this block keep several files open in each task rather than sort its rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, max(int(before), MONTHS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    months: Iterable[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> list[str]:
    """Replace the listed months of a month-partitioned table with the rows of ``df``.

    Rows outside ``months`` are ignored; months of the table not listed keep
    their rows; a listed month without rows is left empty. With
    ``months=None`` every month present in ``df`` is replaced. Returns the
    months that received rows.
    """
    spark = df.sparkSession
    wanted = None if months is None else sorted(set(months))
    if wanted is not None:
        df = df.where(F.col(partition_col).isin(wanted))
    obs = Observation(f"months_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.collect_set(F.col(partition_col)).alias("months"))
    writer = (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    with unsorted_writes(spark):
        writer.save(path)
    written = sorted(obs.get.get("months") or [])
    if wanted is not None:
        data_schema = T.StructType([f for f in df.schema.fields if f.name != partition_col])
        for m in sorted(set(wanted) - set(written)):
            empty = spark.createDataFrame([], data_schema).write.mode("overwrite").format(fmt)
            for k, v in (options or {}).items():
                empty = empty.option(k, v)
            empty.save(os.path.join(path, f"{partition_col}={m}"))
    return written


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_col: str,
    months: Iterable[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a month-partitioned table with its declared schema; prune to ``months`` if given."""
    if not _table_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path).select(*[f.name for f in schema.fields])
    if months is not None:
        df = df.where(F.col(partition_col).isin(sorted(set(months))))
    return df


def write_raw_lines(lines: DataFrame, root: str, months: Iterable[str] | None = None) -> list[str]:
    cols = [f.name for f in RAW_TABLE_SCHEMA.fields]
    return write_partitioned(lines.select(*cols), os.path.join(root, RAW_DIR), "year_month", months)


def read_raw_lines(spark: SparkSession, root: str, months: Iterable[str] | None = None) -> DataFrame:
    return read_partitioned(spark, os.path.join(root, RAW_DIR), RAW_TABLE_SCHEMA, "year_month", months)


def write_clean_trips(clean: DataFrame, root: str, months: Iterable[str] | None = None) -> list[str]:
    cols = [f.name for f in CLEAN_SCHEMA.fields]
    return write_partitioned(clean.select(*cols), os.path.join(root, CLEAN_DIR), "year_month", months)


def read_clean_trips(spark: SparkSession, root: str, months: Iterable[str] | None = None) -> DataFrame:
    return read_partitioned(spark, os.path.join(root, CLEAN_DIR), CLEAN_SCHEMA, "year_month", months)


def write_rejected(rejected: DataFrame, root: str, months: Iterable[str] | None = None) -> list[str]:
    cols = [f.name for f in REJECTED_SCHEMA.fields]
    return write_partitioned(rejected.select(*cols), os.path.join(root, REJECTED_DIR), "year_month", months)


def read_rejected(spark: SparkSession, root: str, months: Iterable[str] | None = None) -> DataFrame:
    return read_partitioned(spark, os.path.join(root, REJECTED_DIR), REJECTED_SCHEMA, "year_month", months)


def write_repaired_trips(trips: DataFrame, root: str, months: Iterable[str] | None = None) -> list[str]:
    return write_partitioned(trips.select(*REPAIRED_SCHEMA.fieldNames()), os.path.join(root, REPAIRED_DIR), "year_month", months)


def read_repaired_trips(spark: SparkSession, root: str, months: Iterable[str] | None = None) -> DataFrame:
    return read_partitioned(spark, os.path.join(root, REPAIRED_DIR), REPAIRED_SCHEMA, "year_month", months)


def write_monthly_kpis(kpis: DataFrame, root: str, months: Iterable[str] | None = None) -> list[str]:
    """Store KPI rows (77 columns in order) partitioned by the sortable ``month_key``."""
    cols = [f.name for f in STORED_KPI_SCHEMA.fields]
    return write_partitioned(kpis.select(*cols), os.path.join(root, KPI_DIR), "month_key", months)


def read_monthly_kpis(spark: SparkSession, root: str, months: Iterable[str] | None = None) -> DataFrame:
    """All stored KPI rows in one read: month_key first, then the 77 columns in order."""
    df = read_partitioned(spark, os.path.join(root, KPI_DIR), STORED_KPI_SCHEMA, "month_key", months)
    return df.select("month_key", *[f.name for f in KPI_SCHEMA.fields])


# CSV layout of the exported report: RFC 4180 quoting, header line, null as an empty field,
# text kept verbatim (Spark's CSV writer would otherwise trim blanks around values).
REPORT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_kpi_report(kpis: DataFrame, root: str, months: Iterable[str] | None = None) -> list[str]:
    """Write each month's KPI row as CSV with a header, one folder per ``month_key``."""
    cols = [f.name for f in STORED_KPI_SCHEMA.fields]
    return write_partitioned(
        kpis.select(*cols), os.path.join(root, REPORT_DIR), "month_key", months, fmt="csv", options=REPORT_CSV_OPTIONS
    )


def read_kpi_report(spark: SparkSession, root: str, months: Iterable[str] | None = None) -> DataFrame:
    """The exported CSV report read back with the declared KPI types."""
    df = read_partitioned(
        spark,
        os.path.join(root, REPORT_DIR),
        STORED_KPI_SCHEMA,
        "month_key",
        months,
        fmt="csv",
        options=REPORT_CSV_OPTIONS,
    )
    return df.select("month_key", *[f.name for f in KPI_SCHEMA.fields])


def remove_months(spark: SparkSession, root: str, months: Iterable[str]) -> None:
    """Leave no rows of ``months`` in any of the stored tables."""
    monthly = [(RAW_DIR, RAW_TABLE_SCHEMA), (CLEAN_DIR, CLEAN_SCHEMA), (REJECTED_DIR, REJECTED_SCHEMA)]
    for folder, schema in monthly:
        write_partitioned(spark.createDataFrame([], schema), os.path.join(root, folder), "year_month", months)
    none = spark.createDataFrame([], STORED_KPI_SCHEMA)
    write_monthly_kpis(none, root, months)
    export_kpi_report(none, root, months)
