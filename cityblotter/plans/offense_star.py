"""A star with one fact for each offense.

The incident star keeps one offense of a report. Here every offense of the crime feed is a fact, with a dimension for its
kind and one for its patrol area; a report can be put together again by its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.keys import stable_key
from cityblotter.functions.text import upper_or_null
from cityblotter.plans import inputs, staging, star
from cityblotter.session import warehouse_root
from cityblotter.sources.editions import Edition, buckets_for

OFFENSE_TYPE = ["group_a_b", "crime_against_category", "offense_parent_group", "offense", "offense_code"]
PATROL_AREA = ["precinct", "sector", "beat", "mcpp"]


def build_offense_star(crime_landed: DataFrame, neighborhoods: DataFrame) -> dict[str, DataFrame]:
    """``dim_offense_type``, ``dim_patrol_area``, ``dim_neighborhood`` and ``fact_offense`` as lazy tables.

    Dimension texts are trimmed and in upper case, empty ones NULL. An offense has a fact row for each polygon around it, or
    one without. Places come in before the join with the map, so its rows carry the keys and not the texts.
    """
    o = staging.offenses(crime_landed)
    o = o.withColumns({c: upper_or_null(c) for c in OFFENSE_TYPE + PATROL_AREA})
    facts = o.select("offense_id", "report_number", F.col("offense_start_datetime").alias("datetime"),
                     stable_key(*OFFENSE_TYPE).alias("offense_type_id"), stable_key(*PATROL_AREA).alias("patrol_area_id"),
                     F.col("_100_block_address").alias("address"), "longitude", "latitude")
    tagged = star.tag_neighborhoods(facts, staging.distinct_polygons(neighborhoods))
    fact = tagged.drop(*star.POLYGON_ATTRS)
    return {
        "dim_offense_type": o.select(stable_key(*OFFENSE_TYPE).alias("offense_type_id"), *OFFENSE_TYPE).distinct(),
        "dim_patrol_area": o.select(stable_key(*PATROL_AREA).alias("patrol_area_id"), *PATROL_AREA).distinct(),
        "dim_neighborhood": star.neighborhood_dimension(neighborhoods),
        "fact_offense": fact,
    }


def check_offense_star(tables: dict[str, DataFrame]) -> None:
    """Raise if a dimension repeats a key or a fact has a key that its dimension lacks."""
    for name, key in (("dim_offense_type", "offense_type_id"), ("dim_patrol_area", "patrol_area_id"), ("dim_neighborhood", "neighborhood_id")):
        keys = tables[name].groupBy(key).count()
        if not keys.where("count > 1").isEmpty():
            raise ValueError(f"keys are not unique in {name}; nothing was published")
        if not tables["fact_offense"].where(F.col(key).isNotNull()).join(keys, key, "left_anti").isEmpty():
            raise ValueError(f"facts have keys that {name} lacks; nothing was published")


def refresh_offense_star(spark: SparkSession, crime_landed: DataFrame, neighborhoods: DataFrame, star_root: str) -> None:
    """Write all tables, check them as written and put them in force together; a stopped run leaves the earlier star."""
    edition = Edition(spark, star_root)
    buckets = buckets_for(crime_landed.count())
    for name, table in build_offense_star(crime_landed, neighborhoods).items():
        edition.replace(name, table, *(("offense_id", buckets) if name == "fact_offense" else ()))
    check_offense_star({name: edition.prepared(name) for name in ("dim_offense_type", "dim_patrol_area", "dim_neighborhood", "fact_offense")})
    edition.publish()


def read_offenses(spark: SparkSession, star_root: str) -> DataFrame:
    """The stored star as one row per offense, with its dimension texts and the names of its neighborhoods."""
    t = Edition(spark, star_root).table
    names = t("dim_neighborhood").select("neighborhood_id", "neighborhood")
    offenses = (t("fact_offense").join(names, "neighborhood_id", "left")
                .groupBy("offense_id", "report_number", "datetime", "offense_type_id", "patrol_area_id")
                .agg(F.count("*").alias("fact_rows"), F.sort_array(F.collect_set("neighborhood")).alias("neighborhoods")))
    return (offenses.join(t("dim_offense_type"), "offense_type_id").join(t("dim_patrol_area"), "patrol_area_id")
            .select("offense_id", "report_number", "datetime", *OFFENSE_TYPE, *PATROL_AREA, "fact_rows", "neighborhoods"))


def offense_star_refresh(spark: SparkSession, tables_root: str, star_root: str | None = None) -> DataFrame:
    """Store the offense star of the landed crime feed in place of the earlier one and read its offenses back."""
    root = star_root or f"{warehouse_root(spark).rstrip('/')}/cityblotter_offense_star"
    refresh_offense_star(spark, inputs.crime_landed(spark, tables_root), inputs.neighborhoods(spark, tables_root), root)
    return read_offenses(spark, root)
