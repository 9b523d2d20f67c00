"""End-to-end jobs that ingest data into raw tables and build the downstream layers."""
