"""Unit transforms: level, changes, percent changes, compounded rates and logs.

``x`` is the value, ``p`` the value one period before, ``y`` the value a year
before and ``n`` the number of periods per year. Zero divisors, negative ratios
under a power and non-positive log arguments give NULL rather than errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_CODES = ("lin", "chg", "ch1", "pch", "pc1", "pca", "cch", "cca", "log")


def safe_ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def safe_ln(a: Column) -> Column:
    return F.when(a > 0, F.ln(a))


def pct_change(x: Column, base: Column) -> Column:
    """100 * (x / base - 1), NULL when either side is NULL or the base is zero."""
    return F.lit(100.0) * (safe_ratio(x, base) - F.lit(1.0))


def unit_value(code: str | Column, x: Column, p: Column, y: Column, n: Column) -> Column:
    """The ``code`` transform of one value; a column of codes in lower case gives each row its own."""
    if isinstance(code, Column):
        return F.coalesce(*(F.when(code == c, unit_value(c, x, p, y, n)) for c in UNIT_CODES))
    c = code.strip().lower()
    if c == "lin":
        return x
    if c == "chg":
        return x - p
    if c == "ch1":
        return x - y
    if c == "pch":
        return pct_change(x, p)
    if c == "pc1":
        return pct_change(x, y)
    if c == "pca":
        r = safe_ratio(x, p)
        return F.when(r >= 0, F.lit(100.0) * (F.pow(r, n) - F.lit(1.0)))
    if c == "cch":
        return F.lit(100.0) * (safe_ln(x) - safe_ln(p))
    if c == "cca":
        return n * F.lit(100.0) * (safe_ln(x) - safe_ln(p))
    if c == "log":
        return safe_ln(x)
    raise ValueError(f"unknown unit code {code!r}")
