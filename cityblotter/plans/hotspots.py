"""Hot spots of fire calls and of crime reports over their whole history, and those that both share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.parse import parse_coordinate
from cityblotter.operators.components import connected_components
from cityblotter.operators.conform import bind_by_position
from cityblotter.operators.density import dense_places, first_cell, on_grid, touching
from cityblotter.plans import inputs, staging
from cityblotter.schemas import FIRE_COLUMNS
from cityblotter.session import materialize


def incident_points(fire_landed: DataFrame, crime_landed: DataFrame) -> DataFrame:
    """One located point per record key: the smallest (longitude, latitude) of its rows, (0, 0) being a withheld place."""
    fire = bind_by_position(fire_landed, FIRE_COLUMNS).select(
        F.lit("fire").alias("kind"), F.col("incident_number").alias("record_key"), "longitude", "latitude")
    crime = staging.repaired_crime(crime_landed).select(F.lit("crime"), "report_number", "longitude", "latitude")
    rows = fire.union(crime).withColumns({c: parse_coordinate(c) for c in ("longitude", "latitude")}).where(
        "record_key IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)")
    return rows.groupBy("kind", "record_key").agg(F.min(F.struct("longitude", "latitude")).alias("at")).select("kind", "record_key", "at.*")


def hotspots(spark: SparkSession, points: DataFrame, radius_km: float = 0.05, min_points: int = 10, one_in: int = 5000) -> DataFrame:
    """Clusters of the points of each ``kind``, one row each.

    A point is core when at least ``min_points`` points of its kind, and at least one in ``one_in`` of all of them, lie within the
    radius, itself included. Core points within the radius of each other share a cluster, over any number of steps. ``points``
    also counts other points within the radius of a core point, once for each cluster that they border on.
    """
    places = points.groupBy("kind", "longitude", "latitude").agg(F.count("*").alias("weight"), F.min("record_key").alias("first_key"))
    places = materialize(spark, places, "places")
    totals = places.groupBy("kind").agg(F.sum("weight").alias("total"))
    places = places.join(totals, "kind").withColumn("need", F.greatest(F.lit(min_points), F.ceil(F.col("total") / one_in)))
    places = materialize(spark, on_grid(places.withColumn("owner", F.col("kind")), radius_km), "places-on-grid")
    core = dense_places(spark, places, radius_km)

    # Core places of one first cell are all near each other; the smallest record key names the cell, and later the cluster.
    cell = ["kind", first_cell("gx").alias("cx"), first_cell("gy").alias("cy")]
    nodes = core.groupBy(*cell).agg(F.min(F.concat_ws(":", "kind", "first_key")).alias("node"))
    core = materialize(spark, core.select("*", *cell[1:]).join(nodes, ["kind", "cx", "cy"]).drop("owner", "cx", "cy"), "core-places")
    nodes = core.withColumnRenamed("node", "owner")
    links = touching(spark, nodes, nodes, "a.kind = b.kind AND a.owner < b.owner", radius_km)
    clusters = connected_components(spark, links, "left_owner", "right_owner").withColumnRenamed("component", "owner")
    core = materialize(spark, core.join(clusters, "node", "left").withColumn("owner", F.coalesce("owner", "node")).drop("node"), "clustered-places")

    place = ["kind", "longitude", "latitude"]
    other = places.join(core.select(*place), place, "left_anti").withColumn("owner", F.concat_ws(":", "kind", "first_key"))
    border = (touching(spark, other, core, "a.kind = b.kind", radius_km)
              .join(other.select(F.col("owner").alias("left_owner"), "weight"), "left_owner")
              .groupBy(F.col("right_owner").alias("owner")).agg(F.sum("weight").alias("border_points")))
    shared = touching(spark, core, core, "a.kind < b.kind", radius_km)
    shared = shared.union(shared.select("right_owner", "left_owner")).groupBy(F.col("left_owner").alias("owner")).agg(F.count("*").alias("shared_with"))

    def centre(column: str):
        return F.sum(F.col(column).cast("double") * F.col("weight")) / F.sum("weight")

    found = core.groupBy("kind", "owner").agg(
        F.min("first_key").alias("first_key"), F.sum("weight").alias("core_points"), F.max("total").alias("total"),
        centre("longitude").alias("center_lon"), centre("latitude").alias("center_lat"))
    count = F.col("core_points") + F.coalesce("border_points", F.lit(0))
    return found.join(border, "owner", "left").join(shared, "owner", "left").select(
        F.col("kind").alias("incident_type"), "first_key", "core_points", count.alias("points"), (count / F.col("total")).alias("share"),
        "center_lon", "center_lat", F.coalesce("shared_with", F.lit(0)).alias("shared_with"))


def incident_hotspot_clusters_by_type(spark: SparkSession, tables_root: str) -> DataFrame:
    """Dense clusters of fire calls and of crime reports, clustered apart, with the number of clusters that each shares."""
    return hotspots(spark, incident_points(inputs.fire_landed(spark, tables_root), inputs.crime_landed(spark, tables_root)))
