"""Column expressions shared by the jobs.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in km used for trip distances.
EARTH_RADIUS_KM = 6373.0

# Stated durations are kept when strictly between these bounds (seconds).
MIN_DURATION_EXCLUSIVE = 0
MAX_DURATION_EXCLUSIVE = 86400

# First birth year of each generation code 1..5; earlier years are code 0.
# Codes: 0 silent, 1 baby boomer, 2 X, 3 Y, 4 Z, 5 alpha.
GENERATION_START_YEARS = [1945, 1964, 1980, 1996, 2012]

# Veltkamp split constant 2**27 + 1, used to get the exact error of x * 100.
_SPLITTER = 134217729.0

_INT_TEXT = r"^[+-]?[0-9]+\z"
_YEAR_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round a double to two decimals the way Python's ``round(x, 2)`` does.

    Python rounds the exact binary value, with true ties to even. Spark's
    ``round`` and ``bround`` both work on the decimal text of ``x * 100``,
    which is itself rounded, so they differ on values like 2.675 or 1.005.
    Here the exact error of ``x * 100`` is recovered with a Dekker split:
    when the product looks like a tie but is not one, the error decides
    the direction. Null and NaN pass through.
    """
    x = _c(c)
    p = x * F.lit(100.0)
    s = x * F.lit(_SPLITTER)
    hi = s - (s - x)
    err = (hi * F.lit(100.0) - p) + (x - hi) * F.lit(100.0)
    looks_like_tie = (p - F.floor(p)) == F.lit(0.5)
    return (
        F.when(looks_like_tie & (err != F.lit(0.0)), (p + F.signum(err) * F.lit(0.5)) / F.lit(100.0))
        .otherwise(F.rint(p) / F.lit(100.0))
    )


def with_round2(df, columns: dict[str, Column]):
    """Add ``round2`` of each expression as a column, computing each expression once.

    ``round2`` repeats its argument several times; the arguments are first
    added as their own columns so the plan evaluates (and compiles) each of
    them once, and Catalyst keeps that projection since its columns are
    referenced more than once.
    """
    tmp = {f"__r2_{name}": expr for name, expr in columns.items()}
    staged = df.withColumns(tmp)
    return staged.withColumns({name: round2(F.col(t)) for name, t in zip(columns, tmp)}).drop(*tmp)


def percentage(part: Column, total: Column) -> Column:
    """``round2(part / total * 100)``; null when total is 0, in that order of operations."""
    return round2(F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0))


def parse_int_text(c: Column | str) -> Column:
    """Integer from text that is an optional sign and digits, blanks trimmed; null otherwise."""
    t = F.trim(_c(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def parse_birth_year(c: Column | str) -> Column:
    """Year from text such as ``1985``, `` 1985`` or ``1985.0``; null when unreadable."""
    t = F.trim(_c(c))
    return F.when(t.rlike(_YEAR_TEXT), F.regexp_extract(t, _YEAR_TEXT, 1).try_cast("decimal(38,0)"))


def parse_coordinate(c: Column | str) -> Column:
    """Decimal degrees from text, blanks around allowed; null when not a number."""
    t = F.trim(_c(c))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def rider_age(birth_year_text: Column | str, as_of_year: int) -> Column:
    """As-of year minus the birth year, without range check; 0 when unreadable or beyond any integer."""
    return age_in_year(parse_birth_year(birth_year_text), as_of_year)


def age_in_year(birth_year: Column, as_of_year: int) -> Column:
    """``rider_age`` of a parsed birth year."""
    age = F.lit(int(as_of_year)).cast("decimal(38,0)") - birth_year
    return F.coalesce(age.try_cast("int"), F.lit(0))


def rider_generation(birth_year_text: Column | str) -> Column:
    """Generation code of the birth year (see GENERATION_START_YEARS); -1 when unreadable."""
    return generation_of_year(parse_birth_year(birth_year_text))


def generation_of_year(year: Column) -> Column:
    """``rider_generation`` of a parsed birth year; the year is used several times, so it should be a column."""
    expr = F.when(year.isNull(), F.lit(-1))
    expr = expr.when(year < F.lit(GENERATION_START_YEARS[0]), F.lit(0))
    for code, start in enumerate(GENERATION_START_YEARS[1:], start=1):
        expr = expr.when(year < F.lit(start), F.lit(code))
    return expr.otherwise(F.lit(len(GENERATION_START_YEARS))).cast("int")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius EARTH_RADIUS_KM (unrounded)."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2.0), 2.0) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2.0), 2.0
    )
    c = F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    return F.lit(EARTH_RADIUS_KM) * c


def trip_km(
    start_lat: Column | str,
    start_lon: Column | str,
    end_lat: Column | str,
    end_lon: Column | str,
) -> Column:
    """Unrounded km from coordinate texts; null when a coordinate does not parse or the result is NaN."""
    km = haversine_km(
        parse_coordinate(start_lat),
        parse_coordinate(start_lon),
        parse_coordinate(end_lat),
        parse_coordinate(end_lon),
    )
    return F.nanvl(km, F.lit(None).cast("double"))


def stored_distance(km: Column | str) -> Column:
    """Rounded km as a 32-bit float; 0.0 when there is no distance."""
    return F.coalesce(round2(_c(km)), F.lit(0.0)).cast("float")


def trip_distance(
    start_lat: Column | str,
    start_lon: Column | str,
    end_lat: Column | str,
    end_lon: Column | str,
) -> Column:
    """Rounded trip distance as a 32-bit float, from coordinate texts.

    A coordinate that does not parse, or a result that is not a real number,
    gives 0.0; coordinates are not range-checked.
    """
    return stored_distance(trip_km(start_lat, start_lon, end_lat, end_lon))


def parse_wall_clock(c: Column | str) -> Column:
    """Wall-clock timestamp from ``YYYY-MM-DD HH:MM:SS[.fff]`` text; malformed text fails the job."""
    raw = _c(c)
    ts = F.when(raw.rlike(_TIME_TEXT), raw.try_cast("timestamp_ntz"))
    malformed = F.raise_error(F.concat(F.lit("malformed trip timestamp: "), raw))
    return F.coalesce(ts, F.when(raw.isNotNull(), malformed).cast("timestamp_ntz"))


def hour_slot(ts: Column | str) -> Column:
    """Slot of the day: hours 0-5 are 0, 6-11 are 1, 12-17 are 2, 18-23 are 3."""
    return F.floor(F.hour(_c(ts)) / F.lit(6)).cast("int")


def slot_flag(start_slot: Column, end_slot: Column, k: int) -> Column:
    """1 when slot k lies between the start and end slot.

    A trip whose end slot comes before its start slot on the clock (it
    crossed midnight) is flagged in all four slots. Dates play no part.
    """
    return (
        F.when(start_slot > end_slot, F.lit(1))
        .when((start_slot <= F.lit(k)) & (F.lit(k) <= end_slot), F.lit(1))
        .otherwise(F.lit(0))
    )


def month_of_file(file_name: Column | str) -> Column:
    """Month key of a landed file: the first six characters of its name."""
    return F.substring(_c(file_name), 1, 6)


def month_label(year_month: Column | str) -> Column:
    """``YYYYMM`` to the ``MM.YYYY`` label of the KPI rows, without validation."""
    ym = _c(year_month)
    return F.concat(F.substring(ym, 5, 2), F.lit("."), F.substring(ym, 1, 4))


def is_trip_file_name(file_name: Column | str) -> Column:
    """A landed file is a monthly trip file when its name starts with six digits."""
    return _c(file_name).rlike(r"^[0-9]{6}")
