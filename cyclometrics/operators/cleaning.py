"""From landed raw trip lines to the clean, enriched trip table.

Every step is a DataFrame -> DataFrame transform made of native
expressions, with no shuffle: cleaning is a single narrow pass over the raw
lines, so it scales with the number of input splits.

Nulls are tested on the raw text before any cast: a missing value drops the
line, but a malformed birth year or coordinate keeps it with a fallback
value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X
from cyclometrics.schemas import CANONICAL_NAMES, CLEAN_COLUMNS, COORDINATE_FIELDS, RAW_FIELDS, TRIP_FIELDS

REASON_MISSING = "missing_value"
REASON_DURATION = "bad_duration"


def default_as_of_year() -> int:
    """Ages are computed against the year the job runs unless a year is given."""
    return _dt.date.today().year


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Rename raw headers to canonical snake-case names; values stay as text."""
    return raw.withColumnsRenamed({k: v for k, v in CANONICAL_NAMES.items() if k in raw.columns})


def _canonical(df: DataFrame, name: str) -> Column:
    """Column by canonical name, whether or not the frame was normalized yet."""
    if name in df.columns:
        return F.col(name)
    raw = {v: k for k, v in CANONICAL_NAMES.items()}.get(name, name)
    return F.col(raw)


def is_complete(df: DataFrame) -> Column:
    """No trip field is null and no coordinate is the text ``NaN``."""
    cond = F.lit(True)
    for name in TRIP_FIELDS:
        cond = cond & _canonical(df, name).isNotNull()
    for name in COORDINATE_FIELDS:
        cond = cond & (_canonical(df, name) != F.lit("NaN"))
    return cond


def stated_duration(df: DataFrame) -> Column:
    """The stated duration as an integer; null when it is not sign-and-digits text."""
    return X.parse_int_text(_canonical(df, "trip_duration"))


def has_valid_duration(df: DataFrame) -> Column:
    # Its distance from the middle of the range is one comparison, so the text is parsed once.
    low, high = X.MIN_DURATION_EXCLUSIVE, X.MAX_DURATION_EXCLUSIVE
    off_middle = F.abs(stated_duration(df).cast("long") * F.lit(2) - F.lit(low + high))
    return F.coalesce(off_middle < F.lit(high - low), F.lit(False))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop lines with a missing value in any of the fifteen trip fields."""
    return df.where(is_complete(df))


def filter_duration(df: DataFrame) -> DataFrame:
    """Keep complete lines whose stated duration lies strictly within (0, 86400) seconds.

    The stated duration decides, never stop minus start.
    """
    return df.where(has_valid_duration(df))


def with_month_from_file(df: DataFrame) -> DataFrame:
    """The month of a line is the month its file is named for, never its start time."""
    if "year_month" in df.columns:
        return df
    return df.withColumn("year_month", X.month_of_file("source_file"))


def enrich(df: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Add typed duration and gender, distance, age, generation and slot flags.

    Expects complete, duration-filtered lines with canonical names.
    """
    year = default_as_of_year() if as_of_year is None else as_of_year
    start_slot = X.hour_slot(X.parse_wall_clock("start_time"))
    end_slot = X.hour_slot(X.parse_wall_clock("end_time"))
    cols = {
        "trip_duration": X.parse_int_text("trip_duration"),
        "gender": X.parse_int_text("gender"),
        "__km": X.trip_km(*COORDINATE_FIELDS),
        "__born": X.parse_birth_year("birth_year"),
        "start_slot": start_slot,
        "end_slot": end_slot,
    }
    # Distance and birth year are computed once as their own columns, then used several times.
    out = df.withColumns(cols)
    flags = {f"timeslot_{k}": X.slot_flag(F.col("start_slot"), F.col("end_slot"), k) for k in range(4)}
    flags["station_distance"] = X.stored_distance("__km")
    flags["generation"] = X.generation_of_year(F.col("__born"))
    flags["age"] = X.age_in_year(F.col("__born"), year)
    return out.withColumns(flags).drop("__km", "__born")


def project_clean(df: DataFrame) -> DataFrame:
    """Keep only the stored clean columns, in their stored order."""
    return df.select(*CLEAN_COLUMNS)


def clean_lines(raw: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Clean and enrich raw lines, keeping every input column (line keys included).

    ``raw`` holds the raw trip fields by raw or canonical name, plus
    ``source_file`` (or an existing ``year_month``).
    """
    df = with_month_from_file(normalize_columns(raw))
    df = filter_duration(drop_incomplete(df))
    return enrich(df, as_of_year)


def clean_trips(raw: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Raw trip lines to the clean table: one row per valid line, repeats kept."""
    return project_clean(clean_lines(raw, as_of_year))


def rejection_reason(df: DataFrame) -> Column:
    """Why cleaning drops a line, or null when it keeps it."""
    return F.when(~is_complete(df), F.lit(REASON_MISSING)).when(
        ~has_valid_duration(df), F.lit(REASON_DURATION)
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Every line cleaning drops, with the reason: nothing vanishes silently.

    The rejected lines and the kept lines partition the input exactly.
    """
    df = with_month_from_file(raw)
    return (
        df.withColumn("reason", rejection_reason(df))
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "year_month", "reason")
    )


def raw_line_columns() -> list[str]:
    return ["source_file", "line_no", *RAW_FIELDS]
