"""Per-key event sequences ordered by time, without putting a hot key in one task.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every event of a key to one task; one address or
neighborhood may hold a large share of all events. Here events are split into fixed time buckets: the
ordered work runs per (key, bucket), and only a one-row summary per (key, bucket) -- bounded by the time
range, not by the data volume -- is ordered per key to stitch sequences across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def epoch_seconds(ts) -> Column:
    """Exact seconds (decimal, microsecond fraction) from 1970-01-01 00:00:00 to a zone-less wall time.

    Built from the calendar fields, so it never depends on the session time zone (interval functions on
    zone-less times can shift by an hour around daylight-saving changes in a non-UTC session).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.unix_date(F.to_date(c)).cast("decimal(18,0)")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c)


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds (fractional), for zone-less timestamps, independent of the session zone."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double")


def hour_start(ts) -> Column:
    """The zone-less timestamp truncated to its hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def sessionize(df: DataFrame, keys: list[str], ts: str, gap_seconds: float, out: str = "session_start",
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Label each event with the start time of its session.

    Events of one key, ordered by ``ts``, belong to one session while each is at most ``gap_seconds`` after
    the previous one (equal times never split). ``out`` is the session's first event time, which identifies
    the session within its key. Rows with NULL ``ts`` are not allowed.
    """
    e = df.withColumn("_t", epoch_seconds(ts)).withColumn("_b", F.floor(F.col("_t") / bucket_seconds))
    kb = keys + ["_b"]
    w = Window.partitionBy(*kb).orderBy("_t")
    e = e.withColumn("_new", F.coalesce(F.col("_t") - F.lag("_t").over(w) > gap_seconds, F.lit(True)))
    e = e.withColumn("_first", F.row_number().over(w) == 1)
    # Start of the local session: the last event so far that opened one.
    e = e.withColumn("_lstart", F.last(F.when(F.col("_new"), F.col(ts)), ignorenulls=True)
                     .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    e = e.withColumn("_lidx", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = e.groupBy(*kb).agg(F.min("_t").alias("_bt0"), F.max("_t").alias("_bt1"),
                                 F.max("_lidx").alias("_nl"), F.max("_lstart").alias("_lastl"),
                                 F.min(ts).alias("_firstts"))
    wk = Window.partitionBy(*keys).orderBy("_b")
    summary = summary.withColumn("_cont", F.coalesce(F.col("_bt0") - F.lag("_bt1").over(wk) <= gap_seconds, F.lit(False)))
    # The last session of a bucket started in this bucket unless the bucket is one session continuing the
    # previous bucket's last session; then it inherits that session's start.
    fresh = ~((F.col("_nl") == 1) & F.col("_cont"))
    summary = summary.withColumn("_own_last", F.when(fresh, F.when(F.col("_nl") == 1, F.col("_firstts"))
                                                     .otherwise(F.col("_lastl"))))
    summary = summary.withColumn("_origin_last", F.last("_own_last", ignorenulls=True)
                                 .over(wk.rowsBetween(Window.unboundedPreceding, 0)))
    summary = summary.withColumn("_first_start", F.when(F.col("_cont"), F.lag("_origin_last").over(wk))
                                 .otherwise(F.col("_firstts")))
    joined = e.join(summary.select(*kb, "_first_start"), kb, "inner")
    label = F.when(F.col("_lidx") == 1, F.col("_first_start")).otherwise(F.col("_lstart"))
    return joined.withColumn(out, label).drop("_t", "_b", "_new", "_first", "_lstart", "_lidx", "_first_start")


def gap_stats(df: DataFrame, keys: list[str], ts: str,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per key: ``events``, ``first_ts``, ``last_ts`` and ``max_gap`` (largest whole-second gap between
    consecutive events, NULL for one event). The mean gap is ``(last - first) / (events - 1)``."""
    e = df.withColumn("_t", epoch_seconds(ts)).withColumn("_b", F.floor(F.col("_t") / bucket_seconds))
    kb = keys + ["_b"]
    w = Window.partitionBy(*kb).orderBy("_t")
    e = e.withColumn("_gap", F.floor(F.col("_t") - F.lag("_t").over(w)))
    per_bucket = e.groupBy(*kb).agg(F.count(F.lit(1)).alias("_n"), F.max("_gap").alias("_g"),
                                    F.min(ts).alias("_lo"), F.max(ts).alias("_hi"),
                                    F.min("_t").alias("_lot"), F.max("_t").alias("_hit"))
    wk = Window.partitionBy(*keys).orderBy("_b")
    per_bucket = per_bucket.withColumn("_edge", F.floor(F.col("_lot") - F.lag("_hit").over(wk)))
    return per_bucket.groupBy(*keys).agg(
        F.sum("_n").alias("events"), F.min("_lo").alias("first_ts"), F.max("_hi").alias("last_ts"),
        F.greatest(F.max("_g"), F.max("_edge")).alias("max_gap"))
