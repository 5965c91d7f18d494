"""Bring stored tables up to date with newly fetched records, without building them again.

Fetched records come in pages. A page is applied once: its name is stored in the same edition as the rows that it changed,
so a run after a stop takes up exactly the pages that are missing. Of several records of one key the latest fetch counts,
also when an older page arrives late. Bodies that are not JSON objects go to a quarantine table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityblotter.operators.conform import union_conformed
from cityblotter.plans import feeds, inputs, refresh, staging, star
from cityblotter.schemas import STAGED_CRIME_COLUMNS, STAGED_FIRE_COLUMNS
from cityblotter.session import materialize, warehouse_root
from cityblotter.sources.editions import Edition, buckets_for
from cityblotter.sources.feed import quarantined_records
from cityblotter.sources.tables import read_table

PAGE = ["feed", "fetched_at", "page_offset"]
WRITER = ["fetched_at", "fetch_id"]
_INCIDENT_UPDATES = T.StructType([*star._STAGED_SCHEMA.fields, T.StructField("fetched_at", T.TimestampNTZType()),
                                  T.StructField("fetch_id", T.LongType())])


def _pending(edition: Edition, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records on pages that no edition holds yet, and those pages."""
    pages = records.select(*PAGE).distinct().join(edition.table("applied_pages"), PAGE, "left_anti")
    pages = materialize(edition.spark, pages, "new-pages")
    return records.join(F.broadcast(pages), PAGE, "left_semi"), pages


def _note_pages(edition: Edition, records: DataFrame, pages: DataFrame) -> None:
    none = edition.spark.createDataFrame([], "key long")
    edition.merge("applied_pages", pages, none)
    bad = quarantined_records(records)
    edition.merge("quarantine", bad, bad.select("fetch_id"))


# ---------------------------------------------------------------- the star

def _latest_incidents(records: DataFrame) -> DataFrame:
    """The last record of each incident as a staged row, with its key in the fact table and its fetch."""
    fire = feeds._latest(feeds.typed_fetched_fire(records), "incident_number", [c for c in STAGED_FIRE_COLUMNS if c != "incident_number"])
    crime = feeds._latest(feeds.typed_fetched_crime(records), "report_number", [c for c in STAGED_CRIME_COLUMNS if c != "report_number"])
    both = union_conformed([fire, crime], _INCIDENT_UPDATES)
    number = star.stable_key("incident_number"), F.bitwise_not(star.stable_key("report_number"))
    return both.withColumns({"record_key": F.coalesce("incident_number", "report_number"),
                             "incident_key": F.when(F.col("incident_type") == "fire", number[0]).otherwise(number[1])})


def update_star(spark: SparkSession, star_root: str, records: DataFrame, neighborhoods: DataFrame) -> bool:
    """Apply fetched records to the star stored at ``star_root``; False if all their pages are in it already.

    A record replaces its incident or adds one. Only buckets with such incidents are read and written again; rows of all other
    incidents, their keys included, stay as they are. Times that no incident has any more leave the date dimension.
    Afterwards the tables equal a star built from the merged feeds. All tables change together.
    """
    edition = Edition(spark, star_root)
    records, pages = _pending(edition, records)
    if pages.isEmpty():
        return False
    written = edition.table("written_incidents").select("incident_key", F.struct(*WRITER).alias("_last"), F.col("change").alias("_change"))
    known = edition.table("dim_fire_details").select(F.col("fire_detail_id").alias("incident_key")).union(
        edition.table("dim_crime_details").select(F.bitwise_not("crime_detail_id"))).withColumn("_known", F.lit(True))
    changes = _latest_incidents(records).join(written, "incident_key", "left").where(F.col("_last").isNull() | (F.struct(*WRITER) > F.col("_last")))
    changes = changes.join(known, "incident_key", "left").withColumn(
        "change", F.coalesce("_change", F.when(F.col("_known"), "replaced").otherwise("new")))
    changes = materialize(spark, changes.drop("_last", "_change", "_known"), "changed-incidents")
    ids = changes.select("incident_key")

    facts = materialize(spark, star.fact_from_incidents(star.with_incident_ids(
        star.tag_neighborhoods(changes, staging.distinct_polygons(neighborhoods)))), "changed-facts")
    old_dates = materialize(spark, edition.table("fact_incident").join(ids, F.expr(refresh.INCIDENT_KEY) == ids["incident_key"], "left_semi")
                            .select("date_id").distinct(), "replaced-dates")
    edition.merge("fact_incident", facts, ids)
    for kind, build in (("fire", star.fire_details_dimension), ("crime", star.crime_details_dimension)):
        details = build(changes.where(F.col("incident_type") == kind))
        edition.merge(f"dim_{kind}_details", details, details.select(f"{kind}_detail_id"))

    # Old times may have lost their last incident; new ones may be there already.
    unused = old_dates.join(edition.prepared("fact_incident").select("date_id"), "date_id", "left_anti")
    dates = star.date_dimension(changes).join(edition.table("dim_date").select("date_id"), "date_id", "left_anti")
    edition.merge("dim_date", materialize(spark, dates, "new-dates"), materialize(spark, unused, "unused-dates"))
    types = star.incident_type_dimension(changes).join(edition.table("dim_incident_type"), "incident_type_id", "left_anti")
    if not types.isEmpty():
        edition.replace("dim_incident_type", edition.table("dim_incident_type").unionByName(types))

    edition.merge("written_incidents", changes.select("incident_key", "incident_type", "record_key", "change", *WRITER), ids)
    _note_pages(edition, records, pages)
    edition.publish()
    return True


def read_incidents(spark: SparkSession, star_root: str) -> DataFrame:
    """The stored star as one row per incident, found through its keys, with how fetched records changed it."""
    edition = Edition(spark, star_root)
    t = edition.table
    # One join for both detail tables: with one for each, all rows of the other feed would meet at the key NULL.
    details = t("dim_fire_details").select(F.lit(True).alias("is_fire"), F.col("fire_detail_id").alias("detail_id"),
                                           F.col("incident_number").alias("record_key"), F.col("fire_type").alias("detail")).union(
        t("dim_crime_details").select(F.lit(False), "crime_detail_id", "report_number", "offense"))
    facts = t("fact_incident").select("incident_type_id", "date_id", "neighborhood_id", "address", F.col("fire_detail_id").isNotNull().alias("is_fire"),
                                      F.coalesce("fire_detail_id", "crime_detail_id").alias("detail_id"))
    rows = (facts.join(t("dim_incident_type"), "incident_type_id").join(t("dim_date").select("date_id", "datetime"), "date_id")
            .join(t("dim_neighborhood").select("neighborhood_id", "neighborhood"), "neighborhood_id", "left")
            .join(details, ["is_fire", "detail_id"], "left"))
    incidents = (rows.groupBy("incident_type", "record_key")
                 .agg(F.first("datetime").alias("datetime"), F.first("detail").alias("detail"),
                      F.first("address").alias("address"), F.count("*").alias("fact_rows"),
                      F.sort_array(F.collect_set("neighborhood")).alias("neighborhoods")))
    written = t("written_incidents").select("incident_type", "record_key", "change")
    return incidents.join(written, ["incident_type", "record_key"], "left").select(
        "incident_type", "record_key", F.coalesce("change", F.lit("kept")).alias("change"), "datetime", "detail", "address",
        "fact_rows", "neighborhoods")


def _own_folder(spark: SparkSession, purpose: str, tables_root: str) -> str:
    return f"{warehouse_root(spark).rstrip('/')}/{purpose}/{hashlib.md5(tables_root.encode()).hexdigest()[:12]}"


def star_incremental_refresh(spark: SparkSession, tables_root: str, star_root: str | None = None) -> DataFrame:
    """Store a star of the landed feeds, apply all fetched records to it and read its incidents back.

    With ``star_root`` the star stored there is brought up to date instead; only a first run builds it.
    """
    root = star_root or _own_folder(spark, "cityblotter_updated_star", tables_root)
    if star_root is None or "fact_incident" not in Edition(spark, root):
        refresh.star_full_refresh(spark, tables_root, root)
    update_star(spark, root, read_table(spark, tables_root, "feed_records"), inputs.neighborhoods(spark, tables_root))
    return read_incidents(spark, root)


# ---------------------------------------------------------------- staged feeds

STAGED_FEEDS = {
    "fire": ("incident_number", STAGED_FIRE_COLUMNS, feeds.typed_fetched_fire, lambda spark, root: staging.stage_fire_calls(spark, root)),
    "crime": ("report_number", STAGED_CRIME_COLUMNS, feeds.typed_fetched_crime, lambda spark, root: staging.stage_crime_offenses(spark, root)),
}


def store_staged_feed(spark: SparkSession, tables_root: str, feed: str, store_root: str) -> None:
    """Store the staged rows of one landed feed in buckets by key, untouched by any record."""
    key, columns, _, stage = STAGED_FEEDS[feed]
    edition = Edition(spark, store_root)
    none = F.lit(None)
    staged = stage(spark, tables_root).select(*columns, none.cast("long").alias("last_fetch_id"), none.cast("timestamp_ntz").alias("last_fetched_at"))
    landed = read_table(spark, tables_root, "fire_calls" if feed == "fire" else "crime_offenses")
    edition.replace("staged", staged, key, buckets_for(landed.count()))
    for name in ("applied_pages", "quarantine"):
        edition.create(name, *refresh.UPDATE_TABLES[name])
    edition.publish()


def merge_fetched_records(spark: SparkSession, store_root: str, records: DataFrame, feed: str) -> bool:
    """Merge fetched records of one feed into its stored rows by key; False if all their pages are in it already.

    The latest record of a key replaces the whole row or adds one; only buckets with such keys are written again.
    """
    key, columns, typed, _ = STAGED_FEEDS[feed]
    edition = Edition(spark, store_root)
    records, pages = _pending(edition, records.where(F.col("feed") == feed))
    if pages.isEmpty():
        return False
    stored = edition.table("staged").where(F.col("last_fetch_id").isNotNull()).select(
        key, F.struct(F.col("last_fetched_at").alias("fetched_at"), F.col("last_fetch_id").alias("fetch_id")).alias("_last"))
    rows = feeds._latest(typed(records), key, [c for c in columns if c != key]).join(stored, key, "left")
    rows = rows.where(F.col("_last").isNull() | (F.struct(*WRITER) > F.col("_last"))).select(
        *columns, F.col("fetch_id").alias("last_fetch_id"), F.col("fetched_at").alias("last_fetched_at"))
    rows = materialize(spark, rows, "merged-records")
    edition.merge("staged", rows, rows.select(key))
    _note_pages(edition, records, pages)
    edition.publish()
    return True


def _upserted(spark: SparkSession, tables_root: str, feed: str, store_root: str | None) -> DataFrame:
    root = store_root or _own_folder(spark, f"cityblotter_staged_{feed}", tables_root)
    if store_root is None or "staged" not in Edition(spark, root):
        store_staged_feed(spark, tables_root, feed, root)
    merge_fetched_records(spark, root, read_table(spark, tables_root, "feed_records"), feed)
    return Edition(spark, root).table("staged").drop("last_fetched_at")


def upsert_fire_feed(spark: SparkSession, tables_root: str, store_root: str | None = None) -> DataFrame:
    """Stored staged fire incidents with newly fetched records merged in by incident number.

    With ``store_root`` the rows stored there are merged with; only a first run stages the landed feed.
    """
    return _upserted(spark, tables_root, "fire", store_root)


def upsert_crime_feed(spark: SparkSession, tables_root: str, store_root: str | None = None) -> DataFrame:
    """Stored staged crime reports with newly fetched records merged in by report number; see :func:`upsert_fire_feed`."""
    return _upserted(spark, tables_root, "crime", store_root)


# ---------------------------------------------------------------- history of fetched incidents

_FETCHED = "address string, fire_type string, datetime timestamp_ntz, latitude decimal(25,20), longitude decimal(25,20)"
HISTORY_TABLES = {
    "fetched_incidents": f"incident_number string, fetched_at timestamp_ntz, fetch_id long, {_FETCHED}",
    "versions": f"incident_number string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, {_FETCHED}",
}


def create_fire_history(spark: SparkSession, history_root: str, expected_records: int) -> None:
    """An empty stored history, in buckets by incident number."""
    edition = Edition(spark, history_root)
    for name, schema in HISTORY_TABLES.items():
        edition.create(name, schema, "incident_number", buckets_for(expected_records))
    for name in ("applied_pages", "quarantine"):
        edition.create(name, *refresh.UPDATE_TABLES[name])
    edition.publish()


def extend_stored_history(spark: SparkSession, history_root: str, records: DataFrame) -> bool:
    """Add fetched fire records to the stored history; False if all their pages are in it already.

    Every typed record is kept beside the versions, so a page that arrives late can split a version or start an earlier one.
    Only versions of incidents in the new records are built again, and only their buckets are written.
    """
    edition = Edition(spark, history_root)
    records, pages = _pending(edition, records.where(F.col("feed") == "fire"))
    if pages.isEmpty():
        return False
    fetched = materialize(spark, feeds.typed_fetched_fire(records).select("incident_number", *WRITER, *feeds.FIRE_ATTRS), "fetched-incidents")
    touched = fetched.select("incident_number").distinct()
    edition.merge("fetched_incidents", fetched, touched.limit(0))
    known = edition.prepared("fetched_incidents").join(touched, "incident_number", "left_semi")
    versions = materialize(spark, feeds._version_history(known, "incident_number", feeds.FIRE_ATTRS), "incident-versions")
    edition.merge("versions", versions, touched)
    _note_pages(edition, records, pages)
    edition.publish()
    return True


def fire_attribute_history(spark: SparkSession, tables_root: str, history_root: str | None = None) -> DataFrame:
    """Versions of each fetched fire incident's attributes with the times they held, from a stored table.

    With ``history_root`` the history stored there is extended; only a first run creates it.
    """
    root = history_root or _own_folder(spark, "cityblotter_fire_history", tables_root)
    records = read_table(spark, tables_root, "feed_records")
    if history_root is None or "versions" not in Edition(spark, root):
        create_fire_history(spark, root, records.count())
    extend_stored_history(spark, root, records)
    return Edition(spark, root).table("versions")
