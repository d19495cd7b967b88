"""Column names and declared schemas of every table the pipeline reads or stores.

Schemas are declared, never inferred: monthly trip files change column order
over time, and inference would let a column silently change type between
months.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Headers of a monthly trip file, in the order the current files print them.
CSV_HEADER = [
    "tripduration",
    "starttime",
    "stoptime",
    "start station id",
    "start station name",
    "start station latitude",
    "start station longitude",
    "end station id",
    "end station name",
    "end station latitude",
    "end station longitude",
    "bikeid",
    "usertype",
    "birth year",
    "gender",
]

# The same fields as stored in the landed raw table: spaces become underscores.
RAW_FIELDS = [h.replace(" ", "_") for h in CSV_HEADER]

# Raw field -> canonical snake-case name used from cleaning on.
CANONICAL_NAMES = {
    "tripduration": "trip_duration",
    "starttime": "start_time",
    "stoptime": "end_time",
    "bikeid": "bike_id",
    "usertype": "user_type",
}

TRIP_FIELDS = [CANONICAL_NAMES.get(f, f) for f in RAW_FIELDS]

COORDINATE_FIELDS = [
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
]

LINE_KEY = ["source_file", "line_no"]

RAW_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
    + [T.StructField("year_month", T.StringType())]
)

CLEAN_COLUMNS = [
    "trip_duration",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    "bike_id",
    "user_type",
    "gender",
    "station_distance",
    "generation",
    "age",
    "timeslot_0",
    "timeslot_1",
    "timeslot_2",
    "timeslot_3",
    "year_month",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("trip_duration", T.IntegerType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("bike_id", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("station_distance", T.FloatType()),
        T.StructField("generation", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("timeslot_0", T.IntegerType()),
        T.StructField("timeslot_1", T.IntegerType()),
        T.StructField("timeslot_2", T.IntegerType()),
        T.StructField("timeslot_3", T.IntegerType()),
        T.StructField("year_month", T.StringType()),
    ]
)

# Generation KPI columns in stored order, with the generation code each counts.
GENERATION_COLUMNS = [
    ("silent_generation", 0),
    ("generation_x", 2),
    ("generation_y", 3),
    ("generation_z", 4),
    ("baby_boomer", 1),
    ("generation_alpha", 5),
    ("no_generation_data", -1),
]

GENDER_COLUMNS = [("gender_share_m", 1), ("gender_share_w", 2), ("gender_share_na", 0)]

SLOT_COLUMNS = [f"time_slots_{k}" for k in range(4)]

# The three ranked lists of the KPI row and the clean column each ranks.
RANKED_LISTS = [
    ("top_used_bikes", "bike_id"),
    ("top_start_stations", "start_station_name"),
    ("top_end_stations", "end_station_name"),
]

TOP_N = 10

NUMERIC_KPI_COLUMNS = (
    ["avg_trip_duration", "avg_trip_distance"]
    + [c for c, _ in GENDER_COLUMNS]
    + [c for c, _ in GENERATION_COLUMNS]
    + SLOT_COLUMNS
)


def _kpi_fields() -> list[T.StructField]:
    fields = [T.StructField("year_month", T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in ["avg_trip_duration", "avg_trip_distance"]]
    fields += [T.StructField(c, T.DoubleType()) for c, _ in GENDER_COLUMNS]
    fields += [T.StructField(c, T.DoubleType()) for c, _ in GENERATION_COLUMNS]
    for name, _ in RANKED_LISTS:
        for r in range(1, TOP_N + 1):
            fields.append(T.StructField(f"{name}_{r}_value", T.StringType()))
            fields.append(T.StructField(f"{name}_{r}_count", T.LongType()))
    fields += [T.StructField(c, T.DoubleType()) for c in SLOT_COLUMNS]
    return fields


KPI_SCHEMA = T.StructType(_kpi_fields())
KPI_COLUMNS = [f.name for f in KPI_SCHEMA.fields]

# Stored KPI table: the 77 KPI columns plus the sortable partition key.
STORED_KPI_SCHEMA = T.StructType(KPI_SCHEMA.fields + [T.StructField("month_key", T.StringType())])

KPI_LONG_SCHEMA = "year_month string, kpi string, text_value string, number double"

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("header_line", T.StringType()),
    ]
)
