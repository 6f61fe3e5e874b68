"""Backtests of simple forecasts, each fitted on what was known on its day."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import vintages as vt

FORECAST_FIELDS = "series_id string, vintage date, n_pairs long, last_value double, forecast double, target_date date, actual double"


def _backtest(days: np.ndarray):
    """A function that fits one series at all vintages ``days`` at once, one column of a grid for each."""

    def fit(rows: pa.Table) -> pa.Table:
        date, release, low, high = (rows.column(c).fill_null(-1).to_numpy() for c in ("day", "release", "low", "high"))
        value = rows.column("value").to_numpy(zero_copy_only=False).astype(float)
        dates, at = np.unique(date, return_inverse=True)
        first, first_value = np.zeros(len(dates), np.int64), np.full(len(dates), np.nan)
        grid, known = np.zeros((len(dates), len(days))), np.zeros((len(dates), len(days)), bool)
        for n, row in enumerate(at):
            if low[n] < 0:
                first[row], first_value[row] = release[n], value[n]
            else:
                grid[row, low[n] : high[n] + 1], known[row, low[n] : high[n] + 1] = value[n], True
        place, column = np.arange(len(dates))[:, None], np.arange(len(days))
        newest = np.maximum.accumulate(np.where(known, place, -1))
        before = np.vstack([np.full(len(days), -1), newest[:-1]])
        pairs, last = known & (before >= 0), newest[-1]
        x, p, n = grid, grid[before, column], pairs.sum(0)
        count = np.maximum(n, 1)
        mean_x, mean_p = (np.where(pairs, v, 0).sum(0) / count for v in (x, p))
        off_x, off_p = np.where(pairs, x - mean_x, 0), np.where(pairs, p - mean_p, 0)
        flat = np.where(pairs, p, np.inf).min(0) >= np.where(pairs, p, -np.inf).max(0)
        fitted = (n >= 3) & ~flat
        slope = (off_x * off_p).sum(0) / np.where(fitted, np.square(off_p).sum(0), 1)
        last_value = grid[last, column]
        target = (place > last) & (first[:, None] > days)
        met, goal = target.any(0), target.argmax(0)
        kept = last >= 0
        result = {
            "series_id": pa.array([rows.column("series_id")[0].as_py()] * int(kept.sum()), pa.string()),
            "vintage": pa.array(days[kept].astype(np.int32)).cast(pa.date32()),
            "n_pairs": pa.array(n[kept]),
            "last_value": pa.array(last_value[kept]),
            "forecast": pa.array((mean_x + slope * (last_value - mean_p))[kept], mask=~fitted[kept]),
            "target_date": pa.array(dates[goal][kept].astype(np.int32), mask=~met[kept]).cast(pa.date32()),
            "actual": pa.array(first_value[goal][kept], mask=~met[kept] | np.isnan(first_value[goal][kept])),
        }
        return pa.table(result)

    return fit


def forecast_backtest(obs: DataFrame, vintages: Sequence[_dt.date]) -> DataFrame:
    """Forecast the next value of every series at every vintage, beside what was first published.

    The forecast is a least-squares line from each value to the next, over the values known on
    the vintage. The history isn't copied for each of them: a value travels once, with the range of
    vintages that saw it, and values revised away between two vintages stay behind. What remains
    of a series is bounded by its calendar and goes to one task.
    """
    days = sorted(set(vintages))
    listed = F.array(*[F.lit(str(day)).cast("date") for day in days])
    low = F.size(F.filter(listed, lambda day: day < F.col("realtime_start")))
    high = F.size(F.filter(listed, lambda day: day <= F.col("realtime_end"))) - 1
    day, none = F.unix_date("date").cast("long").alias("day"), F.lit(None).cast("long")
    seen = obs.filter("value IS NOT NULL").select(
        "series_id", day, none.alias("release"), low.cast("long").alias("low"), high.cast("long").alias("high"), "value"
    )
    released = vt.first_release(obs).select(
        "series_id", day, F.unix_date("first_published").cast("long").alias("release"), none.alias("low"), none.alias("high"), "value"
    )
    rows = seen.filter("low <= high").unionByName(released)
    grid = np.array([(day - _dt.date(1970, 1, 1)).days for day in days])
    return rows.groupBy("series_id").applyInArrow(_backtest(grid), FORECAST_FIELDS)
