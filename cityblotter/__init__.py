"""cityblotter: turn landed public-safety incident feeds into an analytics-ready star schema on Spark.

Layers:

* ``functions`` -- column expressions (parsing, text normalisation, keys, calendar, geometry).
* ``sources`` -- readers for landed CSV, GeoJSON, Parquet tables and fetched JSON feed records; writers.
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks (repair, dedup, spatial join, ...).
* ``plans`` -- the named jobs: staging, star build, reports, audits, feed maintenance, models.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
