"""Data quality checks on the feed and the raw history, to run before relying on reports."""
