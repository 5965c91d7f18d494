"""Reading feeds from the feed service in pages that hold every record exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityblotter.session import materialize

FEEDS = ("fire", "crime")


def read_feed_pages(spark: SparkSession, service: DataFrame, feeds: tuple[str, ...] = FEEDS, page_size: int = 1000) -> DataFrame:
    """The records of ``feeds`` with the page and the row in it on which the service serves them.

    The order is ``sort_time`` with NULL last, ties by ``record_id``, so no page border can lose or repeat a record. The
    feeds are sorted in parallel ranges; a record's place is its place in the range plus the sizes of the ranges before,
    which is one small row for each range. An unknown feed raises ``ValueError``.
    """
    unknown = sorted(set(feeds) - set(FEEDS))
    if unknown:
        raise ValueError(f"unknown feeds: {', '.join(unknown)}")
    rows = (service.where(F.col("feed").isin(*feeds)).select("feed", "sort_time", "record_id", "body")
            .sort("feed", F.asc_nulls_last("sort_time"), "record_id")
            .select("record_id", "feed", "body", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")))
    rows = materialize(spark, rows, "feed-pages")
    ranges = rows.groupBy("feed", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("feed").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    place = F.col("_at") - F.col("_first") + F.col("_before")
    return rows.join(ranges, ["feed", "_range"]).select(
        "record_id", "feed", (place - place % page_size).alias("page_offset"), (place % page_size).cast("int").alias("row_in_page"), "body")
