"""Sinks for partitioned Parquet tables, keyed tables and Spark catalog tables."""
