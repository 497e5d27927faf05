"""Readers and writers: declared-schema tables, CSV exports, partitioned Parquet, the live feed and log text."""
