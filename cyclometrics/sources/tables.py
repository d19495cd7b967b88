"""Reading the landed tables of a data folder.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``):
``trip_rows`` (one row per data line of a landed trip file), ``trip_files``
(the landing listing), ``stations``, ``station_name_history`` and ``run_requests``. Reads name only the
columns the caller asks for, so the scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.schemas import RAW_FIELDS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed trip lines: source_file, line_no and the fifteen trip fields as text."""
    df = read_table(spark, root, "trip_rows")
    return df.select("source_file", F.col("line_no").cast("long"), *RAW_FIELDS)


def trip_files(spark: SparkSession, root: str) -> DataFrame:
    """The landing listing: path, file_name, size_bytes, modified_at, header_line."""
    df = read_table(spark, root, "trip_files")
    return df.select(
        "path",
        "file_name",
        F.col("size_bytes").cast("long"),
        F.col("modified_at").cast("timestamp_ntz"),
        "header_line",
    )


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_requests")


def station_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Recorded renames: station_id, old_name, new_name, renamed_at."""
    return read_table(spark, root, "station_name_history").withColumn("renamed_at", F.col("renamed_at").cast("timestamp_ntz"))
