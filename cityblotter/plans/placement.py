"""Place incidents that lack coordinates by their address.

Other incidents on the same block, of either feed, show where the block is: the median of their coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.parse import parse_coordinate
from cityblotter.functions.text import normalize_text
from cityblotter.operators.conform import bind_by_position
from cityblotter.operators.ranking import exact_medians
from cityblotter.operators.spatial import join_points_to_polygons
from cityblotter.plans import inputs, staging
from cityblotter.plans.fire_reports import hundred_block
from cityblotter.schemas import FIRE_COLUMNS
from cityblotter.session import materialize

INCIDENT = ["incident_type", "record_key"]


def _block(address: str):
    text = normalize_text(address)
    return F.when((text != "") & (text != "REDACTED"), F.coalesce(hundred_block(text), text))


def addressed_rows(fire_landed: DataFrame, crime_landed: DataFrame) -> DataFrame:
    """Every landed row with a record key: incident, block, coordinates and whether they name a place."""
    fire = bind_by_position(fire_landed, FIRE_COLUMNS).select(
        F.lit("fire").alias("incident_type"), F.col("incident_number").alias("record_key"), "address", "longitude", "latitude")
    crime = staging.repaired_crime(crime_landed).select(F.lit("crime"), "report_number", "_100_block_address", "longitude", "latitude")
    rows = fire.union(crime).where("record_key IS NOT NULL").select(
        *INCIDENT, _block("address").alias("block"), parse_coordinate("longitude").alias("longitude"), parse_coordinate("latitude").alias("latitude"))
    place = F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & ~((F.col("longitude") == 0) & (F.col("latitude") == 0))
    return rows.withColumn("located", place).distinct()


def locate_unplaced(spark: SparkSession, fire_landed: DataFrame, crime_landed: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """One row per incident without any located row and block of its rows, with the median place of that block.

    ``support`` counts the located places of incidents on the block; without any (also for a NULL block) the place is NULL.
    ``objectids`` are the map features around the place.
    """
    rows = materialize(spark, addressed_rows(fire_landed, crime_landed), "addressed-rows")
    unplaced = rows.groupBy(*INCIDENT).agg(F.max("located").alias("placed")).where("NOT placed").select(*INCIDENT)
    unplaced = materialize(spark, rows.join(unplaced, INCIDENT, "left_semi").select(*INCIDENT, "block").distinct(), "unplaced-incidents")
    wanted = unplaced.select("block").distinct()
    evidence = materialize(spark, rows.where("located").join(wanted, "block", "left_semi")
                           .select(*INCIDENT, "block", "longitude", "latitude").distinct(), "located-incidents")
    blocks = materialize(spark, exact_medians(spark, evidence, "block", ["longitude", "latitude"]), "block-places")
    features = staging.polygon_layer(neighborhoods).select("objectid", "district", "neighborhood", "parts")
    around = (join_points_to_polygons(blocks, features, ["objectid", "district", "neighborhood"], how="inner")
              .groupBy("block").agg(F.sort_array(F.collect_set("objectid")).alias("objectids")))
    return unplaced.join(blocks, "block", "left").join(around, "block", "left").select(
        *INCIDENT, "block", F.coalesce("n", F.lit(0)).alias("support"), "longitude", "latitude",
        F.coalesce("objectids", F.array().cast("array<bigint>")).alias("objectids"))


def locate_unplaced_incidents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Incidents of both landed feeds without coordinates, placed by the other incidents on their block."""
    return locate_unplaced(spark, inputs.fire_landed(spark, tables_root), inputs.crime_landed(spark, tables_root),
                           inputs.neighborhoods(spark, tables_root))
