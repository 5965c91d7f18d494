"""Staging: type, repair and deduplicate the landed feeds; read the neighborhood map.

Landed feeds keep every field as text. Staging binds fields to the feed layout, repairs crime rows written
in the shifted layout, keeps one row per natural key and types times and coordinates by the rules in
``cityblotter.functions.parse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.geometry import parse_parts, parts_to_wkt
from cityblotter.functions.parse import parse_coordinate, parse_timestamp
from cityblotter.operators.conform import bind_by_name, bind_by_position, repair_shifted_columns
from cityblotter.operators.dedup import dedup_by_key
from cityblotter.schemas import CRIME_COLUMNS, FIRE_COLUMNS, STAGED_CRIME_COLUMNS
from cityblotter.sources.tables import read_table

CRIME_TIMES = ["offense_start_datetime", "report_datetime", "offense_end_datetime"]


# ---------------------------------------------------------------- fire

def _type_fire(b: DataFrame, extra: list[str]) -> DataFrame:
    return b.select(
        "address", F.col("type").alias("fire_type"), parse_timestamp("datetime").alias("datetime"),
        parse_coordinate("latitude").alias("latitude"), parse_coordinate("longitude").alias("longitude"),
        "report_location", "incident_number", F.lit("fire").alias("incident_type"), *extra)


def typed_fire(landed: DataFrame) -> DataFrame:
    """Every landed fire row bound to the feed layout and typed (no deduplication)."""
    return _type_fire(bind_by_position(landed, FIRE_COLUMNS), [])


def stage_fire(landed: DataFrame, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per incident number (all NULL numbers are one key), tagged ``fire``.

    ``keep_raw`` names landed fields whose text is also kept, as ``raw_<name>``, from the surviving row.
    """
    b = bind_by_position(landed, FIRE_COLUMNS)
    b = b.withColumns({f"raw_{c}": F.col(c) for c in keep_raw}) if keep_raw else b
    survivors = dedup_by_key(b, ["incident_number"], order=["datetime", "type", "address"])
    return _type_fire(survivors, [f"raw_{c}" for c in keep_raw])


def stage_fire_calls(spark: SparkSession, tables_root: str) -> DataFrame:
    """Staged fire incidents from the landed fire feed."""
    return stage_fire(read_table(spark, tables_root, "fire_calls"))


# ---------------------------------------------------------------- crime

def repaired_crime(landed: DataFrame, flag: str | None = None) -> DataFrame:
    """Every landed crime row bound by header name with shifted rows put back in header order (text)."""
    b = bind_by_name(landed, CRIME_COLUMNS)
    return repair_shifted_columns(b, "report_datetime", "offense_end_datetime", flag=flag)


def type_crime_fields(df: DataFrame) -> DataFrame:
    """Parse the three crime times and the coordinates of repaired crime rows; other fields stay text."""
    return df.withColumns({
        **{c: parse_timestamp(c) for c in CRIME_TIMES if c in df.columns},
        "longitude": parse_coordinate("longitude"),
        "latitude": parse_coordinate("latitude"),
    })


def stage_crime(landed: DataFrame, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per report number (lowest offense id survives), renamed and tagged ``crime``.

    ``keep_raw`` names repaired fields whose text is also kept, as ``raw_<name>``.
    """
    rep = repaired_crime(landed)
    rep = rep.withColumns({f"raw_{c}": F.col(c) for c in keep_raw}) if keep_raw else rep
    survivors = dedup_by_key(rep, ["report_number"], order=["offense_id"])
    typed = type_crime_fields(survivors).withColumnsRenamed(
        {"_100_block_address": "address", "offense_start_datetime": "datetime"})
    return (typed.withColumn("incident_type", F.lit("crime"))
            .select(*STAGED_CRIME_COLUMNS, *[f"raw_{c}" for c in keep_raw]))


def stage_crime_offenses(spark: SparkSession, tables_root: str) -> DataFrame:
    """Staged crime reports from the landed crime feed."""
    return stage_crime(read_table(spark, tables_root, "crime_offenses"))


def offenses(landed: DataFrame) -> DataFrame:
    """One repaired row per distinct non-NULL offense id, times and coordinates typed, other fields text.

    Column names stay those of the landed feed (``offense_start_datetime``, ``_100_block_address``).
    """
    rep = repaired_crime(landed).where(F.col("offense_id").isNotNull())
    return type_crime_fields(dedup_by_key(rep, ["offense_id"]))


def read_offenses(spark: SparkSession, tables_root: str) -> DataFrame:
    return offenses(read_table(spark, tables_root, "crime_offenses"))


# ---------------------------------------------------------------- polygons

def polygon_layer(neighborhoods: DataFrame) -> DataFrame:
    """One row per map feature: ``objectid``, ``district``, ``neighborhood``, ``geometry_type``, WKT
    ``geometry`` and the parsed ``parts`` used by the spatial operators."""
    parts = parse_parts("geometry_type", "coordinates")
    return (neighborhoods
            .select("objectid", F.col("l_hood").alias("district"), F.col("s_hood").alias("neighborhood"),
                    "geometry_type", parts.alias("parts"))
            .withColumn("geometry", parts_to_wkt("geometry_type", "parts")))


def load_polygons(neighborhoods: DataFrame) -> DataFrame:
    """The polygon rows as published: objectid, names, geometry type and WKT geometry."""
    return polygon_layer(neighborhoods).select("objectid", "district", "neighborhood", "geometry_type", "geometry")


def load_neighborhood_polygons(spark: SparkSession, tables_root: str) -> DataFrame:
    """The neighborhood map, one polygon row per feature (repeats kept)."""
    return load_polygons(read_table(spark, tables_root, "neighborhoods"))


def distinct_polygons(neighborhoods: DataFrame) -> DataFrame:
    """Polygon rows with repeats of the same (geometry, district, neighborhood) removed."""
    return polygon_layer(neighborhoods).dropDuplicates(["geometry", "district", "neighborhood"])
