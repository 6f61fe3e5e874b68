"""Frequency codes and calendar buckets.

A code names a target calendar (case-insensitive). Periods of a month or more are
labelled by their first day; weeks and fortnights by their last day. The bucket
expressions work for a literal code or for a code column, so one table can mix
frequencies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekly codes and the weekday each week ends on.
WEEK_ENDS = {
    "w": "SUN",
    "wesu": "SUN",
    "wef": "FRI",
    "weth": "THU",
    "wew": "WED",
    "wetu": "TUE",
    "wem": "MON",
    "wesa": "SAT",
}
# Biweekly codes and an ending day that anchors the fortnights.
FORTNIGHT_ANCHORS = {
    "bw": "1970-01-04",
    "bwew": "1970-01-07",
    "bwem": "1970-01-05",
}
CALENDAR_CODES = ("d", "m", "q", "sa", "a")
ALL_CODES = ("d",) + tuple(WEEK_ENDS) + tuple(FORTNIGHT_ANCHORS) + ("m", "q", "sa", "a")

# Catalog short codes of native frequencies, finest first.
NATIVE_ORDER = {"d": 0, "w": 1, "bw": 2, "m": 3, "q": 4, "sa": 5, "a": 6}
# Periods per year at each native frequency (daily counts business days).
PERIODS_PER_YEAR = {"d": 260, "w": 52, "bw": 26, "m": 12, "q": 4, "sa": 2, "a": 1}

METHODS = ("avg", "sum", "eop")


def normalise_code(code: str) -> str:
    c = code.strip().lower()
    if c not in ALL_CODES:
        raise ValueError(f"unknown frequency code {code!r}")
    return c


def native_of(code: str) -> str:
    """The native frequency family of a target code: a weekly code is 'w', and so on."""
    c = normalise_code(code)
    if c in WEEK_ENDS:
        return "w"
    if c in FORTNIGHT_ANCHORS:
        return "bw"
    return c


def native_codes(code: Column) -> Column:
    """As :func:`native_of` for a column of codes in lower case; NULL for unknown ones."""
    family = F.when(code.isin(*CALENDAR_CODES), code).when(code.isin(*WEEK_ENDS), "w")
    return family.when(code.isin(*FORTNIGHT_ANCHORS), "bw")


def _literal_bucket(date: Column, code: str) -> Column:
    c = normalise_code(code)
    if c == "d":
        return date
    if c in WEEK_ENDS:
        return F.next_day(F.date_sub(date, 1), WEEK_ENDS[c])
    if c in FORTNIGHT_ANCHORS:
        anchor = F.lit(FORTNIGHT_ANCHORS[c]).cast("date")
        return F.date_add(date, F.pmod(F.datediff(anchor, date), F.lit(14)).cast("int"))
    if c == "m":
        return F.trunc(date, "month")
    if c == "q":
        return F.trunc(date, "quarter")
    if c == "sa":
        return F.make_date(F.year(date), F.when(F.month(date) <= 6, F.lit(1)).otherwise(F.lit(7)), F.lit(1))
    return F.trunc(date, "year")


def bucket(date: Column | str, code: str | Column) -> Column:
    """The label of the period containing ``date`` at frequency ``code``."""
    d = F.col(date) if isinstance(date, str) else date
    if isinstance(code, str):
        return _literal_bucket(d, code)
    lowered = F.lower(F.trim(code))
    expr = None
    for c in ALL_CODES:
        branch = _literal_bucket(d, c)
        expr = F.when(lowered == c, branch) if expr is None else expr.when(lowered == c, branch)
    return expr


def native_rank(short_code: Column) -> Column:
    """Order of a catalog frequency_short code, finest first; NULL for unknown codes."""
    lowered = F.lower(F.trim(short_code))
    expr = None
    for c, r in NATIVE_ORDER.items():
        expr = F.when(lowered == c, F.lit(r)) if expr is None else expr.when(lowered == c, F.lit(r))
    return expr


def periods_per_year(short_code: Column, daily: int = 260) -> Column:
    lowered = F.lower(F.trim(short_code))
    expr = F.when(lowered == "d", F.lit(daily))
    for c, n in PERIODS_PER_YEAR.items():
        if c != "d":
            expr = expr.when(lowered == c, F.lit(n))
    return expr


def month_index(date: Column) -> Column:
    """Months since year 0, so a month, quarter, half-year or year back is a fixed offset."""
    return F.year(date) * 12 + F.month(date) - 1


def day_index(date: Column) -> Column:
    return F.unix_date(date)
