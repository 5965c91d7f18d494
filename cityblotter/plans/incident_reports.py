"""Counts, trends and shares over the incident table: dashboards by neighborhood, type and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityblotter.functions.calendar_parts import month_start
from cityblotter.functions.text import canonical_lower, normalize_text, upper_or_null
from cityblotter.operators.ranking import top_k_with_ties
from cityblotter.operators.series import fill_daily, fill_range, null_safe_join
from cityblotter.plans import inputs

HOOD = ["district", "neighborhood"]


def _dated_in_hood(df: DataFrame) -> DataFrame:
    return df.where(F.col("datetime").isNotNull() & F.col("neighborhood").isNotNull())


def incidents_by_neighborhood_type(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of each type in each neighborhood; incidents in no polygon form the (NULL, NULL) group."""
    return (inputs.incidents(spark, root).groupBy("district", "neighborhood", "incident_type")
            .agg(F.count(F.lit(1)).alias("incidents")))


def monthly_incidents_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts per neighborhood and type; undated rows form the NULL month."""
    return (inputs.incidents(spark, root).withColumn("month", month_start("datetime"))
            .groupBy("district", "neighborhood", "incident_type", "month").agg(F.count(F.lit(1)).alias("incidents")))


def hour_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts of dated staged incidents by day of week (1 = Sunday) and hour, with the share of the type."""
    s = inputs.staged(spark, root).where(F.col("datetime").isNotNull())
    counts = (s.groupBy("incident_type", F.dayofweek("datetime").alias("day_of_week"), F.hour("datetime").alias("hour"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    total = F.sum("incidents").over(Window.partitionBy("incident_type"))
    return counts.withColumn("share", F.col("incidents") / total)


def top_fire_types_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent canonical fire call types per neighborhood, ties kept."""
    a = inputs.incidents(spark, root).where(
        (F.col("incident_type") == "fire") & F.col("neighborhood").isNotNull() & F.col("fire_type").isNotNull())
    counts = (a.groupBy("district", "neighborhood", canonical_lower("fire_type").alias("fire_type"))
              .agg(F.count(F.lit(1)).alias("calls")))
    return top_k_with_ties(counts, "calls", 3, HOOD)


def yearly_change_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per neighborhood and year (gap years as 0) with the change from the previous year."""
    a = _dated_in_hood(inputs.incidents(spark, root))
    counts = a.groupBy(*HOOD, F.year("datetime").alias("year")).agg(F.count(F.lit(1)).alias("incidents"))
    full = fill_range(counts, HOOD, "year", "incidents")
    w = Window.partitionBy(*HOOD).orderBy("year")
    prev = F.lag("incidents").over(w)
    return (full.withColumn("prev_incidents", prev)
            .withColumn("pct_change", F.when(F.col("prev_incidents") != 0,
                                             100.0 * (F.col("incidents") - F.col("prev_incidents")) / F.col("prev_incidents"))))


def daily_counts_by_neighborhood(incidents: DataFrame) -> DataFrame:
    """Daily incident counts per neighborhood, every date from its first to its last incident."""
    a = _dated_in_hood(incidents)
    counts = a.groupBy(*HOOD, F.to_date("datetime").alias("day")).agg(F.count(F.lit(1)).alias("incidents"))
    return fill_daily(counts, HOOD, "day", "incidents")


def rolling_28_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily incidents per neighborhood with the trailing 28-day total."""
    daily = daily_counts_by_neighborhood(inputs.incidents(spark, root))
    w = Window.partitionBy(*HOOD).orderBy(F.unix_date("day")).rangeBetween(-27, 0)
    return daily.withColumn("rolling_28d", F.sum("incidents").over(w).cast("bigint"))


def daily_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with more incidents than the neighborhood's daily mean plus three population standard deviations."""
    daily = daily_counts_by_neighborhood(inputs.incidents(spark, root))
    stats = daily.groupBy(*HOOD).agg(F.avg("incidents").alias("mean"), F.stddev_pop("incidents").alias("std"))
    j = null_safe_join(daily, stats, HOOD, "inner")
    return j.where(F.col("incidents") > F.col("mean") + 3 * F.col("std")).select(*HOOD, "day", "incidents", "mean", "std")


def daily_incident_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily counts of staged incidents per incident type."""
    s = inputs.staged(spark, root).where(F.col("datetime").isNotNull())
    counts = s.groupBy("incident_type", F.to_date("datetime").alias("day")).agg(F.count(F.lit(1)).alias("incidents"))
    return fill_daily(counts, ["incident_type"], "day", "incidents")


def busiest_hour_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """The hour with most incidents per neighborhood (smallest hour on ties) and its share."""
    a = _dated_in_hood(inputs.incidents(spark, root))
    counts = a.groupBy(*HOOD, F.hour("datetime").alias("hour")).agg(F.count(F.lit(1)).alias("incidents"))
    w = Window.partitionBy(*HOOD)
    ranked = (counts.withColumn("_total", F.sum("incidents").over(w))
              .withColumn("_r", F.row_number().over(w.orderBy(F.desc("incidents"), F.asc("hour")))))
    return ranked.where(F.col("_r") == 1).select(*HOOD, "hour", "incidents", (F.col("incidents") / F.col("_total")).alias("share"))


def night_share_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Share of incidents between 22:00 and 06:00 per neighborhood and type."""
    a = _dated_in_hood(inputs.incidents(spark, root))
    h = F.hour("datetime")
    night = ((h >= 22) | (h < 6)).cast("int")
    out = a.groupBy(*HOOD, "incident_type").agg(F.count(F.lit(1)).alias("incidents"), F.sum(night).cast("bigint").alias("night_incidents"))
    return out.withColumn("night_share", F.col("night_incidents") / F.col("incidents"))


def busiest_days_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest calendar days per incident type, ties kept."""
    s = inputs.staged(spark, root).where(F.col("datetime").isNotNull())
    counts = s.groupBy("incident_type", F.to_date("datetime").alias("day")).agg(F.count(F.lit(1)).alias("incidents"))
    return top_k_with_ties(counts, "incidents", 10, ["incident_type"])


def incident_rollup_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Counts per neighborhood, per district and city-wide for each incident type, in one grouping-sets pass."""
    a = inputs.incidents(spark, root)
    r = (a.rollup("incident_type", "district", "neighborhood")
         .agg(F.count(F.lit(1)).alias("incidents"),
              F.grouping("incident_type").alias("_gt"), F.grouping("district").alias("_gd"),
              F.grouping("neighborhood").alias("_gn")))
    level = F.when(F.col("_gn") == 0, "neighborhood").when(F.col("_gd") == 0, "district").otherwise("city")
    return (r.where(F.col("_gt") == 0)
            .select(level.alias("level"), "district", "neighborhood", "incident_type", "incidents"))


def beat_neighborhood_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """How each patrol beat's crime incidents split across neighborhoods."""
    a = inputs.incidents(spark, root).where(F.col("incident_type") == "crime")
    counts = a.groupBy(upper_or_null("beat").alias("beat"), *HOOD).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("beat")))


def grid_heatmap_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staged incident counts on a 0.005-degree grid per type and year (cells computed on exact decimals)."""
    s = inputs.staged(spark, root).where(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & F.col("datetime").isNotNull())
    step = F.lit(0.005).cast("decimal(4,3)")
    return (s.groupBy(F.floor(F.col("longitude") / step).cast("bigint").alias("cell_x"),
                      F.floor(F.col("latitude") / step).cast("bigint").alias("cell_y"),
                      "incident_type", F.year("datetime").alias("year"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def feed_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Dates strictly inside a feed's dated range on which it has no staged incident."""
    s = inputs.staged(spark, root).where(F.col("datetime").isNotNull())
    days = s.select(F.col("incident_type").alias("feed"), F.to_date("datetime").alias("day")).distinct()
    counts = days.withColumn("incidents", F.lit(1))
    full = fill_daily(counts, ["feed"], "day", "incidents")
    return full.where(F.col("incidents") == 0).select("feed", "day")


def stratified_sample(incidents: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its id and the seed,
    so every stratum is sampled at the same rate and the sample does not depend on partitioning."""
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("incident_id"), F.lit(seed)), F.lit(scale))
    return incidents.where(draw < F.lit(int(round(fraction * scale))))


def stratified_incident_sample(spark: SparkSession, root: str) -> DataFrame:
    """A one-percent sample of incident rows, drawn within every (type, district, neighborhood) stratum."""
    return stratified_sample(inputs.incidents(spark, root))


def approx_distinct_addresses_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate (about 1% error) of distinct normalised addresses per neighborhood."""
    a = inputs.incidents(spark, root).where(F.col("address").isNotNull())
    return (a.groupBy(*HOOD).agg(F.approx_count_distinct(normalize_text("address"), 0.01).cast("double")
                                 .alias("distinct_addresses")))
