"""Data sources: the departures service, record files and landed Parquet tables."""
