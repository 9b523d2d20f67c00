"""Row-level expressions for timestamps, JSON values, column names and text."""
