"""Streaming versions of the feed jobs.

Sources are Parquet tables, single files or folders of parts, read with the file stream source; state lives in the checkpoint, output in a batch-partitioned table (see ``runner``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityblotter.functions.parse import parse_coordinate, parse_timestamp
from cityblotter.operators.conform import bind_by_position
from cityblotter.operators.spatial import join_points_to_polygons
from cityblotter.plans import feeds, inputs, staging, star
from cityblotter.schemas import FIRE_COLUMNS
from cityblotter.session import scratch_path
from cityblotter.sources.feed import is_json_object, json_fields
from cityblotter.operators.sequences import hour_start, seconds_between
from cityblotter.sources.tables import read_table, table_path
from cityblotter.streaming.runner import latest_per_key, read_batch_log, run_to_batch_log


def read_table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a stream: one file, or a folder whose later parts become new batches."""
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file stream source takes a single file only through a pattern.
    return reader.parquet(f"{table_path(root, name)[:-1]}[t]")


def _paths(spark, name, output, checkpoint):
    base = None if (output and checkpoint) else scratch_path(spark, name)
    return output or f"{base}/output", checkpoint or f"{base}/checkpoint"


def stream_fire_counts_hourly(spark: SparkSession, root: str, output: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Distinct fire incidents per hour of their earliest call time, maintained from the landed feed as a stream.

    State: the earliest parsed time per incident number (a streaming aggregation, so a late copy with an
    earlier time moves the incident). The hourly counts are taken over that state.
    """
    out, ck = _paths(spark, "stream-fire-hourly", output, checkpoint)
    s = bind_by_position(read_table_stream(spark, root, "fire_calls"), FIRE_COLUMNS)
    s = s.select("incident_number", parse_timestamp("datetime").alias("datetime")).where(
        F.col("incident_number").isNotNull() & F.col("datetime").isNotNull())
    first_seen = s.groupBy("incident_number").agg(F.min("datetime").alias("first_call"))
    run_to_batch_log(first_seen, out, ck, "update")
    schema = T.StructType([T.StructField("incident_number", T.StringType()), T.StructField("first_call", T.TimestampNTZType())])
    state = latest_per_key(read_batch_log(spark, out, schema), ["incident_number"])
    return (state.groupBy(hour_start("first_call").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("calls")))


def stream_latest_feed_record(spark: SparkSession, root: str, output: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Latest valid fetched record per (feed, record key), upserted per micro-batch."""
    out, ck = _paths(spark, "stream-latest-record", output, checkpoint)
    s = read_table_stream(spark, root, "feed_records").where(is_json_object("body"))
    fields = json_fields("body", ["incident_number", "offense_id"])
    s = s.select("feed", "fetch_id", "fetched_at", "body", *fields)
    key = F.when(F.col("feed") == "fire", F.col("incident_number")).when(F.col("feed") == "crime", F.col("offense_id"))
    s = s.withColumn("record_key", key).where(F.col("record_key").isNotNull())
    latest = s.groupBy("feed", "record_key").agg(F.max(F.struct("fetched_at", "fetch_id", "body")).alias("r"))
    latest = latest.select("feed", "record_key", F.col("r.fetch_id").alias("fetch_id"),
                           F.col("r.fetched_at").alias("fetched_at"), F.col("r.body").alias("body"))
    run_to_batch_log(latest, out, ck, "update")
    schema = T.StructType([T.StructField("feed", T.StringType()), T.StructField("record_key", T.StringType()),
                           T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
                           T.StructField("body", T.StringType())])
    return latest_per_key(read_batch_log(spark, out, schema), ["feed", "record_key"])


def stream_tag_neighborhood(spark: SparkSession, root: str, output: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Fetched fire records tagged with every containing neighborhood polygon as they stream in."""
    out, ck = _paths(spark, "stream-tag-neighborhood", output, checkpoint)
    s = read_table_stream(spark, root, "feed_records")
    rows = feeds.landed_fire_records(s).select(
        "fetch_id", "incident_number", parse_coordinate("longitude").alias("longitude"),
        parse_coordinate("latitude").alias("latitude"))
    polys = staging.distinct_polygons(inputs.neighborhoods(spark, root)).select("district", "neighborhood", "geometry", "parts")
    tagged = join_points_to_polygons(rows, polys, ["district", "neighborhood", "geometry"])
    run_to_batch_log(tagged.select("fetch_id", "incident_number", "district", "neighborhood"), out, ck, "append")
    schema = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("incident_number", T.StringType()),
                           T.StructField("district", T.StringType()), T.StructField("neighborhood", T.StringType())])
    return read_batch_log(spark, out, schema).drop("batch_id")


def stream_burst_alerts(spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None,
                        min_calls: int = 4, window: str = "10 minutes") -> DataFrame:
    """Neighborhoods with at least ``min_calls`` fire calls in one ten-minute window.

    Staged fire incidents (one per incident number, deduplicated in stream state) are tagged with their
    neighborhoods by a stream-static join and counted per window. No watermark: late rows update their
    window, and every update of a window at or above the threshold is written as an alert. Shapes of one name count together.
    """
    out, ck = _paths(spark, "stream-burst-alerts", output, checkpoint)
    s = bind_by_position(read_table_stream(spark, root, "fire_calls"), FIRE_COLUMNS)
    s = staging._type_fire(s, []).dropDuplicates(["incident_number"])
    polys = staging.distinct_polygons(inputs.neighborhoods(spark, root)).select(*star.POLYGON_ATTRS, "parts")
    tagged = join_points_to_polygons(s, polys, star.POLYGON_ATTRS, how="inner").where(F.col("datetime").isNotNull())
    counts = (tagged.where(F.col("neighborhood").isNotNull()).groupBy("district", "neighborhood", F.window("datetime", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("calls")).where(F.col("calls") >= min_calls)
              .select("district", "neighborhood", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "calls"))
    run_to_batch_log(counts, out, ck, "update")
    schema = T.StructType([T.StructField("district", T.StringType()), T.StructField("neighborhood", T.StringType()),
                           T.StructField("window_start", T.TimestampNTZType()), T.StructField("calls", T.LongType())])
    return latest_per_key(read_batch_log(spark, out, schema), ["district", "neighborhood", "window_start"])


def stream_fetch_lateness(spark: SparkSession, root: str, output: str | None = None,
                          checkpoint: str | None = None, late_days: float = 7.0) -> DataFrame:
    """How late fetched records arrive after their event time, per feed and fetch day, as a stream."""
    out, ck = _paths(spark, "stream-fetch-lateness", output, checkpoint)
    s = read_table_stream(spark, root, "feed_records").where(is_json_object("body"))
    s = s.select("feed", "fetched_at", *json_fields("body", ["datetime", "offense_start_datetime"]))
    event = (F.when(F.col("feed") == "fire", parse_timestamp("datetime"))
             .when(F.col("feed") == "crime", parse_timestamp("offense_start_datetime")))
    s = s.withColumn("event_time", event).where(F.col("event_time").isNotNull())
    lateness = seconds_between("event_time", "fetched_at") / 86400.0
    agg = (s.groupBy("feed", F.to_date("fetched_at").alias("fetch_day"))
           .agg(F.count(F.lit(1)).alias("records"), F.sum((lateness > late_days).cast("int")).cast("bigint").alias("late_records"),
                F.max(lateness).alias("max_lateness_days")))
    run_to_batch_log(agg, out, ck, "update")
    schema = T.StructType([T.StructField("feed", T.StringType()), T.StructField("fetch_day", T.DateType()),
                           T.StructField("records", T.LongType()), T.StructField("late_records", T.LongType()),
                           T.StructField("max_lateness_days", T.DoubleType())])
    return latest_per_key(read_batch_log(spark, out, schema), ["feed", "fetch_day"])
