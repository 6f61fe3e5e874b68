"""Column parsers for text as it arrives from the services: numbers, dates, instants, keys.

All of them return NULL for text they cannot read instead of raising, so one bad
row never stops a job (Spark runs with ANSI mode on by default).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Markers the services use for a missing observation.
MISSING_MARKERS = (".", "NA")
# Year-month-day with '-', month and day of one or two digits.
YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Strict YYYY-MM-DD.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Instants: 'YYYY-MM-DD HH:MM:SS' with an hour offset such as '-05', ISO with 'Z', or a bare date.
OFFSET_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}$"
ISO_Z_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_number(col: Column | str) -> Column:
    """Decimal text to double; missing markers and any other text give NULL, never NaN."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def is_missing_marker(col: Column | str) -> Column:
    return _c(col).isin(*MISSING_MARKERS)


def to_date_loose(col: Column | str) -> Column:
    """'YYYY-M-D' text (one- or two-digit month and day) to a date; impossible dates give NULL.

    The pattern admits only what a cast reads as a date, and a cast takes a fraction of the time of
    a date format.
    """
    c = _c(col)
    return F.when(c.rlike(YMD_TEXT), c.try_cast("date"))


def to_date_iso(col: Column | str) -> Column:
    """Strict 'YYYY-MM-DD' text to a date, else NULL."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def to_instant(col: Column | str) -> Column:
    """Service time text to a UTC instant, whatever the session time zone.

    Accepts 'YYYY-MM-DD HH:MM:SS-05', 'YYYY-MM-DDTHH:MM:SSZ' and a bare date
    (midnight UTC); any other text gives NULL.
    """
    c = _c(col)
    return (
        F.when(c.rlike(OFFSET_INSTANT_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ssX")))
        .when(c.rlike(ISO_Z_INSTANT_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
        .when(c.rlike(ISO_DATE_TEXT), F.try_to_timestamp(F.concat(c, F.lit("T00:00:00Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    )


def utc_date(col: Column | str) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / micros_per_day).cast("int"))


def series_key(col: Column | str) -> Column:
    """A requested series id as a catalog key: outer white space trimmed, upper case."""
    return F.upper(F.trim(_c(col)))


def first_filled(primary: Column, fallback: Column) -> Column:
    """The first of two text fields that is neither NULL nor empty."""
    return F.coalesce(F.nullif(primary, F.lit("")), fallback)
