"""Merging landed trips into a stored table that holds each trip once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.operators import cleaning as C
from cyclometrics.operators.trip_versions import MERGED_COLUMNS, MERGED_SCHEMA, TRIP_KEY, newest_versions, trip_versions
from cyclometrics.sources import storage as S

MERGED_DIR = "merged"


def merge_trips(spark: SparkSession, warehouse: str, lines: DataFrame, listing: DataFrame, as_of_year: int | None = None) -> list[str]:
    """Merge landed lines into the merged table, and return the months that were rewritten.

    The result does not depend on the order in which files are merged, and
    merging a file again changes nothing. A corrected trip may move to the month
    of another file; both months are then rewritten, all others stay as they
    are. A merge that was stopped is finished by running it again.
    """
    path = os.path.join(warehouse, MERGED_DIR)
    new = newest_versions(trip_versions(C.clean_lines(lines, as_of_year), listing))
    if not S._table_exists(spark, path):
        return S.write_partitioned(new, path, "year_month")
    staged = S.new_work_dir(spark, "merge")
    new.write.parquet(staged)
    new = spark.read.schema(MERGED_SCHEMA).parquet(staged)
    stored = S.read_partitioned(spark, path, MERGED_SCHEMA, "year_month")
    replaced = stored.join(new.select(*TRIP_KEY), TRIP_KEY, "left_semi")
    months = sorted(r[0] for r in new.select("year_month").union(replaced.select("year_month")).distinct().collect())
    if months:
        merged = newest_versions(stored.where(F.col("year_month").isin(months)).unionByName(new))
        S.write_partitioned(merged, path, "year_month", months)
    return months


def read_merged_trips(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per trip: bike, start time and the columns of the clean table."""
    table = S.read_partitioned(spark, os.path.join(warehouse, MERGED_DIR), MERGED_SCHEMA, "year_month")
    return table.select(*MERGED_COLUMNS)
