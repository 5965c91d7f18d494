"""Fire-call reports: address hot spots, episodes, call-type spellings, inter-arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.geometry import KM_PER_DEG_LAT, KM_PER_DEG_LON
from cityblotter.functions.text import canonical_lower, normalize_text
from cityblotter.operators.ranking import top_k_with_ties
from cityblotter.operators.sequences import gap_stats, seconds_between, sessionize
from cityblotter.plans import inputs


def _fire_by_address(spark, root) -> DataFrame:
    f = inputs.staged_fire(spark, root).where(F.col("address").isNotNull())
    return f.withColumn("address", normalize_text("address"))


def repeat_address_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The hundred addresses with the most fire incidents (ties kept), with first and last call."""
    counts = (_fire_by_address(spark, root).groupBy("address")
              .agg(F.count(F.lit(1)).alias("incidents"), F.min("datetime").alias("first_seen"),
                   F.max("datetime").alias("last_seen")))
    return top_k_with_ties(counts, "incidents", 100).select("address", "incidents", "rank", "first_seen", "last_seen")


def address_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Calls, distinct call types and first/last call time for every normalised fire-call address."""
    return (_fire_by_address(spark, root).groupBy("address")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_distinct(F.lower(F.trim("fire_type"))).alias("call_types"),
                 F.min("datetime").alias("first_seen"), F.max("datetime").alias("last_seen")))


def fire_call_episodes(spark: SparkSession, root: str, quiet_minutes: int = 30) -> DataFrame:
    """Episodes of calls at one address, split by more than ``quiet_minutes`` without a call."""
    f = _fire_by_address(spark, root).where(F.col("datetime").isNotNull())
    s = sessionize(f.select("address", "datetime"), ["address"], "datetime", quiet_minutes * 60, "episode_start")
    return (s.groupBy("address", "episode_start")
            .agg(F.max("datetime").alias("episode_end"), F.count(F.lit(1)).alias("calls")))


def near_duplicate_fire_groups(spark: SparkSession, root: str, window_minutes: int = 10) -> DataFrame:
    """Incidents at the same address chained by calls at most ``window_minutes`` apart (groups of 2+)."""
    f = (_fire_by_address(spark, root)
         .where(F.col("datetime").isNotNull() & F.col("incident_number").isNotNull())
         .select("address", "datetime", "incident_number"))
    s = sessionize(f, ["address"], "datetime", window_minutes * 60, "_group")
    groups = (s.groupBy("address", "_group")
              .agg(F.min("incident_number").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return s.join(groups, ["address", "_group"], "inner").select("incident_number", "group_id", "group_size")


def fire_type_canonical_counts(spark: SparkSession, root: str) -> DataFrame:
    """Canonical call types with their incident counts and number of raw spellings."""
    f = inputs.staged_fire(spark, root)
    canon = canonical_lower("fire_type")
    return (f.groupBy(F.when(canon != "", canon).alias("fire_type"))
            .agg(F.count(F.lit(1)).alias("incidents"), F.count_distinct("fire_type").alias("spellings")))


def fire_interarrival_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest time between consecutive fire calls in each neighborhood."""
    a = inputs.incidents(spark, root).where(
        (F.col("incident_type") == "fire") & F.col("neighborhood").isNotNull() & F.col("datetime").isNotNull())
    g = gap_stats(a.select("district", "neighborhood", "datetime"), ["district", "neighborhood"], "datetime")
    mean = F.when(F.col("events") > 1, seconds_between("first_ts", "last_ts") / (F.col("events") - 1))
    return g.select("district", "neighborhood", F.col("events").alias("calls"), mean.alias("mean_gap_seconds"),
                    F.col("max_gap").cast("bigint").alias("max_gap_seconds"))


def address_coordinate_consensus(spark: SparkSession, root: str, radius_km: float = 0.5) -> DataFrame:
    """Median location of each address with 3+ located calls and how many calls lie farther than ``radius_km``."""
    f = _fire_by_address(spark, root).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    f = f.select("address", F.col("longitude").cast("double").alias("lon"), F.col("latitude").cast("double").alias("lat"))
    med = (f.groupBy("address").agg(F.count(F.lit(1)).alias("calls"), F.percentile("lon", 0.5).alias("median_lon"),
                                    F.percentile("lat", 0.5).alias("median_lat"))
           .where(F.col("calls") >= 3))
    j = f.join(med, "address", "inner")
    dist = F.sqrt(((F.col("lon") - F.col("median_lon")) * KM_PER_DEG_LON) ** 2
                  + ((F.col("lat") - F.col("median_lat")) * KM_PER_DEG_LAT) ** 2)
    far = j.groupBy("address").agg(F.sum((dist > radius_km).cast("int")).cast("bigint").alias("outliers"))
    return med.join(far, "address", "inner").select("address", "calls", "median_lon", "median_lat", "outliers")


def approx_heavy_hitter_addresses(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Addresses with at least ``share`` of all fire calls.

    Counts come from one hash aggregation with map-side combine, so the estimate is exact (zero error) and
    the total ``N`` is a one-row aggregate joined to the candidates.
    """
    f = _fire_by_address(spark, root)
    counts = f.groupBy("address").agg(F.count(F.lit(1)).alias("est_calls"))
    total = counts.agg(F.sum("est_calls").alias("_n"))
    j = counts.crossJoin(F.broadcast(total))
    return (j.where(F.col("est_calls") >= share * F.col("_n"))
            .select("address", "est_calls", (F.col("est_calls") / F.col("_n")).alias("share")))


def hundred_block(address) -> F.Column:
    """'1234 PINE ST' -> '12XX BLOCK OF PINE ST' (house number div 100); NULL when there is no house number."""
    m = F.regexp_extract(address, r"^([0-9]+) (.+)$", 1)
    rest = F.regexp_extract(address, r"^([0-9]+) (.+)$", 2)
    hundreds = F.when(F.length(m) <= 2, F.lit("0")).otherwise(
        F.regexp_replace(F.substring(m, F.lit(1), F.length(m) - 2), r"^0+(?=.)", ""))
    return F.when(m != "", F.concat(hundreds, F.lit("XX BLOCK OF "), rest))


def block_level_cross_feed(spark: SparkSession, root: str) -> DataFrame:
    """Fire calls and crime reports per hundred-block address."""
    fire = (inputs.staged_fire(spark, root).select(hundred_block(normalize_text("address")).alias("block"))
            .where(F.col("block").isNotNull()).withColumn("_f", F.lit(1)).withColumn("_c", F.lit(0)))
    crime_addr = normalize_text("address")
    crime = (inputs.staged_crime(spark, root).select(crime_addr.alias("block"))
             .where(F.col("block").contains(" BLOCK OF ")).withColumn("_f", F.lit(0)).withColumn("_c", F.lit(1)))
    return (fire.unionByName(crime).groupBy("block")
            .agg(F.sum("_f").cast("bigint").alias("fire_incidents"), F.sum("_c").cast("bigint").alias("crime_incidents")))
