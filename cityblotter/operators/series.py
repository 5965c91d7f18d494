"""Gap-free series: one row per period between a group's first and last period, zeros filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityblotter.session import materialize


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def fill_daily(counts: DataFrame, keys: list[str], day: str = "day", value: str = "incidents") -> DataFrame:
    """Per group, every date from its first to its last ``day``; missing dates get ``value`` 0.

    The spine is generated per group with ``sequence`` (its size is bounded by the date range, not by the
    data volume) and joined back on (keys, day). ``counts`` is written once, since both need it and it may be long in the making.
    """
    counts = materialize(counts.sparkSession, counts, "period-counts")
    bounds = counts.groupBy(*keys).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(day))
    out = _null_safe_join(spine, counts, keys + [day], "left")
    return out.withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("bigint"))


def fill_range(counts: DataFrame, keys: list[str], period: str, value: str) -> DataFrame:
    """Like ``fill_daily`` for an integer period (years, week numbers)."""
    counts = materialize(counts.sparkSession, counts, "period-counts")
    bounds = counts.groupBy(*keys).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(period))
    out = _null_safe_join(spine, counts, keys + [period], "left")
    return out.withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("bigint"))


null_safe_join = _null_safe_join
