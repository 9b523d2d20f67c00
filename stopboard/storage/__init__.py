"""Append, overwrite, merge and maintenance operations for Parquet tables in the Spark catalog."""
