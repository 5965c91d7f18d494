"""The incident star: the wide incident table, five dimensions and the fact table.

Keys are ``stable_key`` hashes of natural keys, so the fact computes its foreign keys in place instead of
joining five dimensions (two of them as large as the fact), and a re-run gives the same keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.calendar_parts import calendar_columns
from cityblotter.functions.keys import legacy_name_hash, stable_key
from cityblotter.operators.conform import union_conformed
from cityblotter.operators.spatial import join_points_to_polygons
from cityblotter.plans.staging import distinct_polygons, polygon_layer, repaired_crime, stage_crime, stage_fire
from cityblotter.functions.parse import parse_coordinate
from cityblotter.schemas import (ALL_INCIDENT_COLUMNS, ALL_INCIDENTS_SCHEMA, CRIME_DETAIL_ATTRIBUTES,
                                 DIM_CRIME_DETAILS_COLUMNS, DIM_DATE_COLUMNS, DIM_FIRE_DETAILS_COLUMNS,
                                 DIM_INCIDENT_TYPE_COLUMNS, DIM_NEIGHBORHOOD_COLUMNS, FACT_COLUMNS)
from cityblotter.sources.tables import read_table
from cityblotter.session import warehouse_root

POLYGON_ATTRS = ["geometry", "district", "neighborhood"]
_STAGED_SCHEMA = ALL_INCIDENTS_SCHEMA.__class__(
    [f for f in ALL_INCIDENTS_SCHEMA.fields if f.name not in ("incident_id", "geometry", "district", "neighborhood")])


def neighborhood_key(district="district", neighborhood="neighborhood", geometry="geometry"):
    return stable_key(district, neighborhood, geometry)


# ---------------------------------------------------------------- wide table

def staged_incidents(fire_landed: DataFrame, crime_landed: DataFrame) -> DataFrame:
    """Both staged feeds conformed to the incident columns (without polygon columns and id)."""
    return union_conformed([stage_fire(fire_landed), stage_crime(crime_landed)], _STAGED_SCHEMA)


def tag_neighborhoods(incidents: DataFrame, polygons: DataFrame) -> DataFrame:
    """Each incident once per containing polygon (geometry, district, neighborhood and their key ``neighborhood_id``), or once with NULLs.

    The key is taken once for each polygon, since a geometry text is long.
    """
    keyed = polygons.select(*POLYGON_ATTRS, "parts", F.when(F.col("geometry").isNotNull(), neighborhood_key()).alias("neighborhood_id"))
    return join_points_to_polygons(incidents, keyed, [*POLYGON_ATTRS, "neighborhood_id"])


def with_incident_ids(tagged: DataFrame) -> DataFrame:
    """``incident_id`` for each pair of incident and containing polygon."""
    return tagged.withColumn("incident_id", stable_key(
        "incident_type", "incident_number", "report_number", "neighborhood_id"))


def all_incidents(fire_landed: DataFrame, crime_landed: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """The 25-column incident table with a unique 64-bit ``incident_id`` per (incident, polygon) row."""
    tagged = tag_neighborhoods(staged_incidents(fire_landed, crime_landed), distinct_polygons(neighborhoods))
    return with_incident_ids(tagged).select(*ALL_INCIDENT_COLUMNS)


def build_all_incidents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Both feeds staged, unioned and tagged with every containing neighborhood polygon."""
    return all_incidents(read_table(spark, tables_root, "fire_calls"), read_table(spark, tables_root, "crime_offenses"),
                         read_table(spark, tables_root, "neighborhoods"))


# ---------------------------------------------------------------- dimensions

def neighborhood_dimension(neighborhoods: DataFrame) -> DataFrame:
    polys = polygon_layer(neighborhoods).select("district", "neighborhood", "geometry").distinct()
    return polys.withColumn("neighborhood_id", neighborhood_key()).select(*DIM_NEIGHBORHOOD_COLUMNS)


def date_dimension(incidents: DataFrame) -> DataFrame:
    """One row per distinct timestamp (NULL included), keyed by the timestamp itself."""
    d = incidents.select("datetime").distinct()
    return d.withColumns({"date_id": stable_key("datetime"), **calendar_columns("datetime")}).select(*DIM_DATE_COLUMNS)


def incident_type_dimension(incidents: DataFrame) -> DataFrame:
    d = incidents.select("incident_type").distinct()
    return d.withColumn("incident_type_id", stable_key("incident_type")).select(*DIM_INCIDENT_TYPE_COLUMNS)


def crime_details_dimension(staged_crime: DataFrame) -> DataFrame:
    """One row per staged crime report with a report number; no padding rows from fire incidents."""
    d = staged_crime.where(F.col("report_number").isNotNull()).select(*CRIME_DETAIL_ATTRIBUTES)
    return d.withColumn("crime_detail_id", stable_key("report_number")).select(*DIM_CRIME_DETAILS_COLUMNS)


def fire_details_dimension(staged_fire: DataFrame) -> DataFrame:
    d = staged_fire.where(F.col("incident_number").isNotNull()).select("fire_type", "report_location", "incident_number")
    return d.withColumn("fire_detail_id", stable_key("incident_number")).select(*DIM_FIRE_DETAILS_COLUMNS)


def fact_from_incidents(incidents: DataFrame) -> DataFrame:
    """Fact rows with foreign keys computed from the natural keys each dimension is keyed by."""
    return incidents.select(
        "incident_id",
        "neighborhood_id",
        stable_key("datetime").alias("date_id"),
        stable_key("incident_type").alias("incident_type_id"),
        F.when((F.col("incident_type") == "crime") & F.col("report_number").isNotNull(),
               stable_key("report_number")).alias("crime_detail_id"),
        F.when((F.col("incident_type") == "fire") & F.col("incident_number").isNotNull(),
               stable_key("incident_number")).alias("fire_detail_id"),
        "address", "longitude", "latitude").select(*FACT_COLUMNS)


def build_star(fire_landed: DataFrame, crime_landed: DataFrame, neighborhoods: DataFrame,
               staged: DataFrame | None = None) -> dict[str, DataFrame]:
    """All six star tables as lazy DataFrames, dimensions first. ``staged`` may pass a materialised
    ``staged_incidents`` so the feeds are staged once for all tables."""
    staged = staged if staged is not None else staged_incidents(fire_landed, crime_landed)
    incidents = with_incident_ids(tag_neighborhoods(staged, distinct_polygons(neighborhoods)))
    return {
        "dim_incident_type": incident_type_dimension(staged),
        "dim_neighborhood": neighborhood_dimension(neighborhoods),
        "dim_date": date_dimension(staged),
        "dim_crime_details": crime_details_dimension(staged.where(F.col("incident_type") == "crime")),
        "dim_fire_details": fire_details_dimension(staged.where(F.col("incident_type") == "fire")),
        "fact_incident": fact_from_incidents(incidents),
    }


def _inputs(spark, tables_root):
    return (read_table(spark, tables_root, "fire_calls"), read_table(spark, tables_root, "crime_offenses"),
            read_table(spark, tables_root, "neighborhoods"))


def build_dim_neighborhood(spark: SparkSession, tables_root: str) -> DataFrame:
    """Neighborhood dimension: every distinct polygon with its key and WKT."""
    return neighborhood_dimension(read_table(spark, tables_root, "neighborhoods"))


def build_dim_date(spark: SparkSession, tables_root: str) -> DataFrame:
    """Date dimension over every distinct observed incident timestamp."""
    return date_dimension(staged_incidents(*_inputs(spark, tables_root)[:2]))


def build_dim_incident_type(spark: SparkSession, tables_root: str) -> DataFrame:
    """Incident type dimension."""
    return incident_type_dimension(staged_incidents(*_inputs(spark, tables_root)[:2]))


def build_dim_crime_details(spark: SparkSession, tables_root: str) -> DataFrame:
    """Crime detail dimension: one row per staged crime report."""
    return crime_details_dimension(stage_crime(read_table(spark, tables_root, "crime_offenses")))


def build_dim_fire_details(spark: SparkSession, tables_root: str) -> DataFrame:
    """Fire detail dimension: one row per staged fire incident."""
    return fire_details_dimension(stage_fire(read_table(spark, tables_root, "fire_calls")))


def build_fact_incident(spark: SparkSession, tables_root: str) -> DataFrame:
    """Incident fact table, one row per incident and containing polygon."""
    return build_star(*_inputs(spark, tables_root))["fact_incident"]


# ---------------------------------------------------------------- legacy ids and point tagging

def legacy_neighborhood_ids(neighborhoods: DataFrame) -> DataFrame:
    d = polygon_layer(neighborhoods).select("district", "neighborhood", "geometry").distinct()
    return d.withColumn("legacy_id", legacy_name_hash("district", "neighborhood"))


def reference_neighborhood_hash(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each distinct polygon with the 32-bit id that older warehouse tables carry."""
    return legacy_neighborhood_ids(read_table(spark, tables_root, "neighborhoods"))


def reported_points(fire_landed: DataFrame, crime_landed: DataFrame) -> DataFrame:
    """Distinct parsed (longitude, latitude) pairs of every landed row of both feeds (crime rows repaired)."""
    fire = fire_landed.select(parse_coordinate(F.col(fire_landed.columns[4])).alias("longitude"),
                              parse_coordinate(F.col(fire_landed.columns[3])).alias("latitude"))
    crime = repaired_crime(crime_landed).select(parse_coordinate("longitude").alias("longitude"),
                                                parse_coordinate("latitude").alias("latitude"))
    pts = fire.unionByName(crime)
    return pts.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).distinct()


def assign_points(fire_landed: DataFrame, crime_landed: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    polys = polygon_layer(neighborhoods).select("objectid", "district", "neighborhood", "parts")
    tagged = join_points_to_polygons(reported_points(fire_landed, crime_landed), polys,
                                     ["objectid", "district", "neighborhood"])
    return tagged.select("longitude", "latitude", "objectid", "district", "neighborhood")


def assign_points_to_neighborhoods(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every distinct reported location of both feeds with each map feature that contains it."""
    return assign_points(*_inputs(spark, tables_root))


def default_star_root(spark: SparkSession) -> str:
    return f"{warehouse_root(spark).rstrip('/')}/cityblotter_star"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
