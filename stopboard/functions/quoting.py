"""Quoting of literals and identifiers in generated Spark SQL."""

from __future__ import annotations


def literal(text: str) -> str:
    """Escape and quote `text`, which may be untrusted, as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    # Spark applies ${name} variable substitution before parsing, even inside string literals.
    return "'" + escaped.replace("${", "\\u0024{") + "'"


def identifier(name: str) -> str:
    """Quote `name` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
