"""Readers and writers: landed files, Parquet tables, fetched feed records, stored star tables."""
