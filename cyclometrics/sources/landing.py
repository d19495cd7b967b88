"""The landing folder: which trip files have arrived, for which months, and in what shape.

All of these work on a listing DataFrame (path, file_name, size_bytes,
modified_at, header_line). ``list_landing`` builds one from a real folder
with Spark's ``binaryFile`` source, reading only file metadata, never the
file contents.
"""

from __future__ import annotations

import csv
import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X
from cyclometrics.schemas import CSV_HEADER


def list_landing(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """List every file under ``root`` with its size and last write time.

    Only ``path``, ``length`` and ``modificationTime`` are selected, so the
    binary file source never opens the files. ``header_line`` is left null; ``header_lines`` reads them for the
    files that are to be read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.col("path"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").cast("long").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.lit(None).cast("string").alias("header_line"),
    )


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, or None if it is empty; only its beginning is read."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def header_line(spark: SparkSession, path: str) -> str | None:
    """The header line of a trip file, without quotes; None for an empty file or one that begins with data.

    No column is named by a number, and every trip line holds some, which
    tells the two apart.
    """
    line = first_line(spark, path)
    names = next(csv.reader([line]), []) if line else []
    return ",".join(names) if names and not any(n.strip().isdigit() for n in names) else None


def header_lines(spark: SparkSession, paths: list[str], at_once: int = 8) -> list[tuple[str, str | None]]:
    """(path, header line) of each file, read ``at_once`` files at a time."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(zip(paths, pool.map(lambda path: header_line(spark, path), paths)))


def trip_file_listing(listing: DataFrame) -> DataFrame:
    """Only monthly trip files (names starting with six digits), with their month."""
    return listing.where(X.is_trip_file_name("file_name")).withColumn(
        "year_month", X.month_of_file("file_name")
    )


def one_per_name(listing: DataFrame) -> DataFrame:
    """The trip files of a listing with each name once: the latest written, then the greatest path."""
    latest = F.max(F.struct("modified_at", "path", "header_line"))
    files = listing.where(X.is_trip_file_name("file_name")).groupBy("file_name").agg(latest.alias("latest"))
    return files.select("file_name", "latest.*")


def discover_months(listing: DataFrame) -> DataFrame:
    """One row per month present in the landing folder: trip file count and bytes.

    A month whose files hold no data lines is still listed.
    """
    return (
        trip_file_listing(listing)
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("long").alias("bytes"))
    )


def month_labels(months: DataFrame) -> DataFrame:
    """Each month key with its ``MM.YYYY`` label."""
    return months.select("year_month", X.month_label("year_month").alias("label"))


def changed_months(listing: DataFrame, since: _dt.datetime) -> DataFrame:
    """Months with at least one trip file written strictly after ``since``, to rerun only those."""
    return (
        trip_file_listing(listing)
        .where(F.col("modified_at") > F.lit(since).cast("timestamp_ntz"))
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("files_changed"),
            F.max("modified_at").alias("last_modified"),
        )
    )


HEADER_OK = "ok"
HEADER_REORDERED = "reordered"
HEADER_MISSING = "missing"
HEADER_MISMATCH = "mismatch"


def check_file_headers(listing: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Check each trip file's header line against the expected trip columns.

    Names are split at commas and trimmed; case matters. ``reordered`` means
    the same names in another order, which a by-name read still handles.
    """
    names = expected or CSV_HEADER
    exp = F.array(*[F.lit(n) for n in names])
    got = F.transform(F.split(F.col("header_line"), ",", -1), lambda s: F.trim(s))
    status = (
        F.when(F.col("header_line").isNull(), F.lit(HEADER_MISSING))
        .when(got == exp, F.lit(HEADER_OK))
        .when(F.array_sort(got) == F.array_sort(exp), F.lit(HEADER_REORDERED))
        .otherwise(F.lit(HEADER_MISMATCH))
    )
    return trip_file_listing(listing).select("path", "file_name", status.alias("status"))
