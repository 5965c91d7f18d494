"""Proximity joins and per-address sequences checked against brute force over the smallest folder."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from cityblotter.functions.geometry import KM_PER_DEG_LAT, KM_PER_DEG_LON
from cityblotter.plans import fire_reports, inputs
from cityblotter.session import materialize


def _km(a, b):
    return math.sqrt((float(a.longitude - b.longitude) * KM_PER_DEG_LON) ** 2
                     + (float(a.latitude - b.latitude) * KM_PER_DEG_LAT) ** 2)


def _located(df):
    return df.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & F.col("datetime").isNotNull())


def _norm(a):
    return " ".join(a.split()).upper()


def test_episodes_and_near_duplicate_chains(spark, tiny):
    fires = inputs.staged_fire(spark, tiny).where(F.col("address").isNotNull() & F.col("datetime").isNotNull()).collect()
    by_address = defaultdict(list)
    for f in fires:
        by_address[_norm(f.address)].append(f)

    def sessions(gap, rows):
        out = []
        for addr, items in by_address.items():
            items = sorted((i for i in items if rows(i)), key=lambda i: i.datetime)
            cur = []
            for i in items:
                if cur and (i.datetime - cur[-1].datetime).total_seconds() > gap:
                    out.append((addr, cur))
                    cur = []
                cur.append(i)
            if cur:
                out.append((addr, cur))
        return out

    expected = sorted((a, s[0].datetime, s[-1].datetime, len(s)) for a, s in sessions(1800, lambda i: True))
    got = sorted(tuple(r) for r in fire_reports.fire_call_episodes(spark, tiny).collect())
    assert got == expected
    groups = {}
    for _, s in sessions(600, lambda i: i.incident_number is not None):
        if len(s) >= 2:
            gid = min(i.incident_number for i in s)
            for i in s:
                groups[i.incident_number] = (gid, len(s))
    got = {r["incident_number"]: (r["group_id"], r["group_size"])
           for r in fire_reports.near_duplicate_fire_groups(spark, tiny).collect()}
    assert got == groups


def test_sessions_across_bucket_edges(spark):
    from cityblotter.operators.sequences import gap_stats, sessionize

    times = ["2020-01-01 00:50:00", "2020-01-01 01:10:00", "2020-01-01 01:39:00", "2020-01-01 02:08:59",
             "2020-01-01 05:00:00", "2020-01-01 05:00:00", "2020-01-01 05:30:00"]
    df = spark.createDataFrame([("A", t) for t in times], "k string, t string").select(
        "k", F.col("t").cast("timestamp_ntz").alias("ts"))
    s = sessionize(df, ["k"], "ts", 1800, bucket_seconds=3600)
    starts = sorted({str(r["session_start"]) for r in s.collect()})
    assert starts == ["2020-01-01 00:50:00", "2020-01-01 05:00:00"]
    g = gap_stats(df, ["k"], "ts", bucket_seconds=3600).first()
    assert g["events"] == 7 and g["max_gap"] == 10261
