"""Streaming jobs: a second run from the same checkpoint and output adds nothing and changes nothing."""

import os

from pyspark.sql import functions as F

from cityblotter.plans import inputs
from cityblotter.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hourly_counts_match_batch_and_restart(spark, tiny, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    first = _rows(jobs.stream_fire_counts_hourly(spark, tiny, out, ck))
    second = _rows(jobs.stream_fire_counts_hourly(spark, tiny, out, ck))
    assert first == second
    typed = inputs.fire_landed(spark, tiny)
    from cityblotter.plans.staging import typed_fire

    t = typed_fire(typed).where(F.col("incident_number").isNotNull() & F.col("datetime").isNotNull())
    firsts = t.groupBy("incident_number").agg(F.min("datetime").alias("d"))
    expected = _rows(firsts.groupBy(F.date_trunc("hour", "d").cast("timestamp_ntz").alias("w")).count())
    assert first == expected


def test_parts_added_later_are_counted_once(spark, tiny, scratch):
    whole = spark.read.parquet(f"{tiny}/feed_records.parquet")
    first, later = whole.where("fetch_id % 2 = 0"), whole.where("fetch_id % 2 = 1")
    root, out, ck = (os.path.join(scratch, name) for name in ("tables", "out", "ck"))
    first.repartition(3).write.parquet(f"{root}/feed_records.parquet")
    jobs.stream_fetch_lateness(spark, root, out, ck)
    later.write.mode("append").parquet(f"{root}/feed_records.parquet")
    assert _rows(jobs.stream_fetch_lateness(spark, root, out, ck)) == _rows(jobs.stream_fetch_lateness(spark, tiny))


def test_bursts_count_shapes_of_one_name_together(spark, scratch):
    # Two squares of one made-up name, with two calls each in the same ten minutes.
    square = lambda x: f"[[[{x},0],[{x + 0.01},0],[{x + 0.01},0.01],[{x},0.01],[{x},0]]]"
    spark.createDataFrame([(i, "D", "N", None, "Polygon", square(i)) for i in range(2)],
                          "objectid long, l_hood string, s_hood string, s_hood_alt_name string, geometry_type string, "
                          "coordinates string").write.parquet(f"{scratch}/neighborhoods.parquet")
    spark.createDataFrame([("a", "t", f"2024-01-01T10:0{i}:00.000", "0.004", str(i % 2 + 0.004), None, f"F{i}") for i in range(4)],
                          "address string, type string, datetime string, latitude string, longitude string, "
                          "report_location string, incident_number string").write.parquet(f"{scratch}/fire_calls.parquet")
    assert [r[-1] for r in jobs.stream_burst_alerts(spark, scratch).collect()] == [4]
