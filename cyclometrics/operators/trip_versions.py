"""One current row for each trip when files repeat, resend or correct trips.

A bike starts one trip at a time, so lines with the same bike and start time
are versions of one trip. The newest file's version stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclometrics.functions import expressions as X
from cyclometrics.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA

TRIP_KEY = ["bike_id", "start_time"]
#: What decides between versions, in this order; the greatest stands.
VERSION = ["modified_at", "source_file", "line_no"]
#: Columns of the merged table as users see it.
MERGED_COLUMNS = ["bike_id", "start_time", *[c for c in CLEAN_COLUMNS if c != "bike_id"]]

_TYPES = {f.name: f.dataType for f in CLEAN_SCHEMA.fields} | dict(
    start_time=T.TimestampNTZType(), modified_at=T.TimestampNTZType(), source_file=T.StringType(), line_no=T.LongType()
)
MERGED_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in [*MERGED_COLUMNS[:-1], *VERSION, "year_month"]])


def trip_versions(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Clean lines as versions of trips, with the last write time of their file (null if it is not listed)."""
    written = listing.groupBy(F.col("file_name").alias("source_file")).agg(F.max("modified_at").alias("modified_at"))
    timed = lines.withColumn("start_time", X.parse_wall_clock("start_time")).join(written, "source_file", "left")
    return timed.select(*MERGED_SCHEMA.fieldNames())


def newest_versions(versions: DataFrame) -> DataFrame:
    """The whole newest version of each trip; versions are compared in every task before they are shuffled."""
    rest = [c for c in versions.columns if c not in TRIP_KEY + VERSION]
    newest = versions.groupBy(*TRIP_KEY).agg(F.max(F.struct(*VERSION, *rest)).alias("newest"))
    return newest.select(*TRIP_KEY, "newest.*").select(*versions.columns)
