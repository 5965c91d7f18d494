"""Landed files: headered CSV feeds and GeoJSON polygon layers, picked by file suffix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# GeoJSON FeatureCollection as read: coordinates stay JSON text so Polygon and MultiPolygon can mix.
GEOJSON_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
    ]))),
])

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"'}
# An unquoted empty field is NULL and a quoted one empty text, so the NULL marker must be a text that no field holds.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "mode": "PERMISSIVE", "nullValue": "\u0000", "emptyValue": ""}


def scan_csv_text(spark: SparkSession, path: str, columns: list[str], multi_line: bool = False) -> DataFrame:
    """Headered CSV bound by position to ``columns``, every field as text (the header's names are ignored).

    Short rows are padded with NULL and extra fields dropped. Typing is left to the parsing functions so the
    same rules apply whatever the source format.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("enforceSchema", "true")
            .option("multiLine", str(multi_line).lower()).csv(path))


def scan_csv_raw(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Headered CSV with every column as text, named by the file's header."""
    return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)


def scan_geojson(spark: SparkSession, path: str, repartition: int | None = None) -> DataFrame:
    """A FeatureCollection (file or folder of files) as one row per feature.

    Columns match the stored neighborhood table: ``objectid``, ``l_hood``, ``s_hood``, ``s_hood_alt_name``,
    ``geometry_type`` and ``coordinates`` (JSON text). A multi-line JSON file is read by one task, so the
    features are optionally spread over ``repartition`` partitions.
    """
    raw = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", "true").json(path)
    feats = raw.select(F.inline("features"))
    props = F.col("properties")
    out = feats.select(
        props["OBJECTID"].try_cast("bigint").alias("objectid"),
        props["L_HOOD"].alias("l_hood"),
        props["S_HOOD"].alias("s_hood"),
        props["S_HOOD_ALT_NAME"].alias("s_hood_alt_name"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("coordinates"))
    return out.repartition(repartition) if repartition else out


def read_by_suffix(spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = False) -> DataFrame:
    """Pick the reader from the text after the last dot, case-sensitively.

    ``csv``: headered CSV, bound by position to ``columns`` when given, else named by its header;
    ``multi_line`` for fields that hold line feeds.
    ``geojson``: one row per feature. Anything else raises ``ValueError``.
    """
    suffix = path.rstrip("/").rsplit(".", 1)[-1] if "." in path else ""
    if suffix == "csv":
        return scan_csv_text(spark, path, columns, multi_line) if columns else scan_csv_raw(spark, path, multi_line)
    if suffix == "geojson":
        return scan_geojson(spark, path)
    raise ValueError(f"unsupported file type {suffix!r} for {path}")
