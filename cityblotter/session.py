"""Session helpers: shared settings and the durable scratch location."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "cityblotter", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster the session normally comes from the launcher; this helper is for local runs and tests.
    The session time zone is pinned to UTC so calendar functions never shift zone-less times.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the session has none: intermediate tables must live on storage every executor sees.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder before running this job")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(directory)
    return directory


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's intermediate table."""
    return os.path.join(checkpoint_root(spark), "cityblotter", f"{purpose}-{uuid.uuid4().hex[:12]}")


def warehouse_root(spark: SparkSession) -> str:
    """Where stored tables go by default: the session's SQL warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir")


def materialize(spark: SparkSession, df, purpose: str):
    """Write ``df`` once to a fresh folder under the shared checkpoint root and read it back.

    Cuts the lineage (a lost executor recomputes from the written copy, not from the raw inputs) and lets
    several jobs share one computation.
    """
    path = scratch_path(spark, purpose)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
