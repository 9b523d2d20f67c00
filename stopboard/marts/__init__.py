"""Punctuality and reliability data marts for dashboards."""
