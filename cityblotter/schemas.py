"""Column layouts of the landed feeds, the staged feeds and the star tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed fire feed, in the feed's column order.
FIRE_COLUMNS = ["address", "type", "datetime", "latitude", "longitude", "report_location", "incident_number"]

# Landed crime feed, in header order. Positions 3..16 are the span a shifted row moves.
CRIME_COLUMNS = [
    "report_number", "offense_id", "offense_start_datetime", "report_datetime", "group_a_b",
    "crime_against_category", "offense_parent_group", "offense", "offense_code", "precinct", "sector",
    "beat", "mcpp", "_100_block_address", "longitude", "latitude", "offense_end_datetime",
]

COORD = T.DecimalType(25, 20)
TS = T.TimestampNTZType()

# Typed fire feed bound by position (names of the feed's header).
FIRE_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("datetime", TS),
    T.StructField("latitude", COORD),
    T.StructField("longitude", COORD),
    T.StructField("report_location", T.StringType()),
    T.StructField("incident_number", T.StringType()),
])

STAGED_FIRE_COLUMNS = ["address", "fire_type", "datetime", "latitude", "longitude", "report_location",
                       "incident_number", "incident_type"]

STAGED_CRIME_COLUMNS = [
    "report_number", "offense_id", "datetime", "report_datetime", "group_a_b", "crime_against_category",
    "offense_parent_group", "offense", "offense_code", "precinct", "sector", "beat", "mcpp", "address",
    "longitude", "latitude", "offense_end_datetime", "incident_type",
]

# The wide incident table: both feeds conformed, plus the containing polygon.
ALL_INCIDENTS_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("incident_type", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("fire_type", T.StringType()),
    T.StructField("report_location", T.StringType()),
    T.StructField("incident_number", T.StringType()),
    T.StructField("report_number", T.StringType()),
    T.StructField("offense_id", T.StringType()),
    T.StructField("datetime", TS),
    T.StructField("offense_end_datetime", TS),
    T.StructField("report_datetime", TS),
    T.StructField("group_a_b", T.StringType()),
    T.StructField("crime_against_category", T.StringType()),
    T.StructField("offense_parent_group", T.StringType()),
    T.StructField("offense", T.StringType()),
    T.StructField("offense_code", T.StringType()),
    T.StructField("precinct", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("beat", T.StringType()),
    T.StructField("mcpp", T.StringType()),
    T.StructField("longitude", COORD),
    T.StructField("latitude", COORD),
    T.StructField("geometry", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
])
ALL_INCIDENT_COLUMNS = ALL_INCIDENTS_SCHEMA.fieldNames()

FACT_COLUMNS = ["incident_id", "neighborhood_id", "date_id", "incident_type_id", "crime_detail_id",
                "fire_detail_id", "address", "longitude", "latitude"]
DIM_INCIDENT_TYPE_COLUMNS = ["incident_type_id", "incident_type"]
DIM_NEIGHBORHOOD_COLUMNS = ["neighborhood_id", "district", "neighborhood", "geometry"]
DIM_DATE_COLUMNS = ["date_id", "datetime", "year", "month", "day", "hour", "minute", "second", "day_of_week",
                    "week_of_year", "weekday_name", "month_name", "quarter"]
CRIME_DETAIL_ATTRIBUTES = ["report_number", "offense_id", "offense_end_datetime", "report_datetime", "group_a_b",
                           "crime_against_category", "offense_parent_group", "offense", "offense_code",
                           "precinct", "sector", "beat", "mcpp"]
DIM_CRIME_DETAILS_COLUMNS = ["crime_detail_id"] + CRIME_DETAIL_ATTRIBUTES
DIM_FIRE_DETAILS_COLUMNS = ["fire_detail_id", "fire_type", "report_location", "incident_number"]
