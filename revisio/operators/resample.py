"""Frequency conversion: aggregate values into coarser calendar buckets.

``groupBy(keys, period)`` with avg, sum or end-of-period; NULLs are skipped, an
all-NULL bucket gives NULL, partial buckets stay and ``n_obs`` counts the
non-NULL values. The aggregate runs partial-then-final, so it combines map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import periods


def cancelling_sum(value: Column) -> Column:
    """Sum of doubles in which totals that cancel up to rounding are exactly zero.

    Growth on such a total is then NULL and not a ratio of rounding noise.
    """
    total = F.sum(value)
    return F.when(F.abs(total) <= F.sum(F.abs(value)) * 1e-14, F.lit(0.0)).otherwise(total)


def _aggregate(method: str | Column) -> Column:
    value, date = F.col("value"), F.col("date")
    eop = F.max_by(value, F.when(value.isNotNull(), date))
    if isinstance(method, str):
        m = method.strip().lower()
        if m not in periods.METHODS:
            raise ValueError(f"unknown aggregation method {method!r}")
        return {"avg": F.avg(value), "sum": cancelling_sum(value), "eop": eop}[m]
    lowered = F.lower(method)
    return (
        F.when(F.first(lowered) == "avg", F.avg(value))
        .when(F.first(lowered) == "sum", cancelling_sum(value))
        .when(F.first(lowered) == "eop", eop)
    )


def resample(values: DataFrame, code: str, method: str = "avg", keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Convert ``values`` (keys, date, value) to frequency ``code`` by ``method``."""
    periods.normalise_code(code)
    return (
        values.withColumn("period", periods.bucket("date", code))
        .groupBy(*keys, "period")
        .agg(_aggregate(method).alias("value"), F.count("value").alias("n_obs"))
    )


def resample_by_request(values: DataFrame, requests: DataFrame, keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Convert each series to its own target: ``requests`` holds keys, target, method.

    The request table is joined on the series key (Catalyst broadcasts it when its
    size statistics allow), so one job serves any mix of targets.
    """
    return resample_each(values.join(requests, list(keys)), (*keys, "target"))


def resample_each(values: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Convert every row to the ``target`` frequency and by the ``method`` it carries.

    Rows of one group of ``keys`` must agree on both.
    """
    return (
        values.withColumn("period", periods.bucket("date", F.col("target")))
        .groupBy(*keys, "period")
        .agg(_aggregate(F.col("method")).alias("value"), F.count("value").alias("n_obs"))
    )


def coarser_than(catalog_current: DataFrame, code: str) -> DataFrame:
    """Series ids whose native frequency is known to be coarser than the target code."""
    target_rank = periods.NATIVE_ORDER[periods.native_of(code)]
    return catalog_current.filter(periods.native_rank(F.col("frequency_short")) > target_rank).select("series_id")
