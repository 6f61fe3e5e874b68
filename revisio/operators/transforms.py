"""Unit transforms at each series' own frequency, as window functions.

The previous period and the year-earlier period are found with range frames on a
calendar index (months for monthly and coarser series, days for weekly, biweekly
and daily ones), so a missing period gives NULL instead of the wrong neighbour.
Daily series use the previous stored date. The window is partitioned by series
(plus any extra keys such as a vintage); one partition holds at most one row per
date, which the calendar bounds whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import periods
from ..functions.units import unit_value

# Offsets, in index units, of the previous period and of the period a year back,
# per native frequency: month index for m/q/sa/a, day index for d/w/bw.
PREVIOUS_OFFSET = {"m": 1, "q": 3, "sa": 6, "a": 12, "w": 7, "bw": 14}
YEAR_OFFSET = {"m": 12, "q": 12, "sa": 12, "a": 12, "w": 364, "bw": 364, "d": 364}
DAY_INDEXED = ("d", "w", "bw")


def calendar_index(freq: Column) -> Column:
    f = F.lower(F.trim(freq))
    return F.when(f.isin(*DAY_INDEXED), periods.day_index(F.col("date"))).otherwise(
        periods.month_index(F.col("date"))
    )


def _shift(w, offset: int) -> Column:
    return F.max("value").over(w.rangeBetween(-offset, -offset))


def with_neighbours(values: DataFrame, freq_col: str = "frequency_short", keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Adds ``p`` (previous period) and ``y`` (a year earlier) to (keys, date, value, freq)."""
    f = F.lower(F.trim(F.col(freq_col)))
    indexed = values.withColumn("_idx", calendar_index(F.col(freq_col)))
    w = Window.partitionBy(*keys).orderBy("_idx")
    p = F.when(f == "d", F.lag("value").over(w))
    for code, off in PREVIOUS_OFFSET.items():
        p = p.when(f == code, _shift(w, off))
    year_cols = {}
    for off in sorted(set(YEAR_OFFSET.values())):
        year_cols[off] = _shift(w, off)
    y = None
    for code, off in YEAR_OFFSET.items():
        y = F.when(f == code, year_cols[off]) if y is None else y.when(f == code, year_cols[off])
    return indexed.withColumn("p", p).withColumn("y", y).drop("_idx")


def apply_units(values: DataFrame, code: str | Column, freq_col: str = "frequency_short",
                keys: tuple[str, ...] = ("series_id",), daily_periods: int = 260) -> DataFrame:
    """Replace ``value`` by the ``code`` transform (lin, chg, ch1, pch, pc1, pca, cch, cca, log)."""
    nb = with_neighbours(values, freq_col, keys)
    n = periods.periods_per_year(F.col(freq_col), daily_periods).cast("double")
    out = unit_value(code, F.col("value"), F.col("p"), F.col("y"), n)
    return nb.withColumn("value", out).drop("p", "y")


def shifted_by_months(values: DataFrame, months: int, keys: tuple[str, ...] = ("series_id",),
                      period_col: str = "period", value_col: str = "value", out: str = "base") -> DataFrame:
    """Adds the value ``months`` months earlier on the same key (NULL if that period is absent)."""
    w = Window.partitionBy(*keys).orderBy(periods.month_index(F.col(period_col))).rangeBetween(-months, -months)
    return values.withColumn(out, F.max(value_col).over(w))
