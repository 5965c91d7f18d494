"""Named jobs. Each public job takes ``(spark, tables_root)`` -- a folder of Parquet tables named
``fire_calls``, ``crime_offenses``, ``neighborhoods`` and ``feed_records`` -- and returns a DataFrame.
The DataFrame-level builders they compose are public too, for callers with other sources."""
