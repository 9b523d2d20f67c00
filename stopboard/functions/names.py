"""Normalize JSON keys to SQL-safe table and column names: `line.transportMode` becomes `line__transport_mode`."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopboard.functions.quoting import literal

SEPARATOR = "__"
ARRAY_STEP = "[]"
ELEMENT_COLUMN = "value"

# Matches camelCase boundaries and unsafe characters, both of which are replaced with an underscore.
_SNAKE_CASE_PATTERN = r"(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9_]"


def column_name(keys: Sequence[str]) -> str:
    """Return the column name for a nested key path. `keys` is empty for a non-object array element."""
    return (
        re.sub(
            _SNAKE_CASE_PATTERN, "_", SEPARATOR.join(keys or [ELEMENT_COLUMN])
        ).lower()
        or "_"
    )


def type_conflict_column(column: str, value_type: str) -> str:
    """Return the column name for `value_type` values that conflict with the type of `column`."""
    return f"{column}{SEPARATOR}as_{value_type}"


def shadowed_column(column: str) -> str:
    """Return the column name for a payload field that collides with the metadata column `column`."""
    return f"{column}{SEPARATOR}in_payload"


def hash_keys(keys: Sequence[str]) -> str:
    """Return a short, stable hash that disambiguates key paths with the same normalized name."""
    return hashlib.sha256(ascii(keys).encode()).hexdigest()[:12]


def format_path(path: str) -> Column:
    """Format a path (an array of keys, with null as the array wildcard) for display: `/notices/[]/level`."""
    return F.expr(f"concat('/', array_join({path}, '/', '{ARRAY_STEP}'))")


def with_element_keys(path: str) -> Column:
    """Rewrite the path of a non-object value, treating each non-object array element as `{"value": element}`."""
    is_non_object_element = f"key IS NULL AND get({path}, place + 1) IS NULL"
    segments = (
        f"IF({is_non_object_element}, array(key, '{ELEMENT_COLUMN}'), array(key))"
    )
    return F.expr(f"flatten(transform({path}, (key, place) -> {segments}))")


def qualified_name(path: str) -> Column:
    """Return the combined table and column name for a path, such as `vehicle__cars__[]__car_no`."""
    underscored = f"regexp_replace(key, {literal(_SNAKE_CASE_PATTERN)}, '_')"
    keys = f"transform({path}, key -> translate({underscored}, '{ascii_uppercase}', '{ascii_lowercase}'))"
    joined = f"array_join({keys}, '{SEPARATOR}', '{ARRAY_STEP}')"
    empty_name_pattern = rf"(?<=\A|\]{SEPARATOR})\z"
    return F.expr(f"regexp_replace({joined}, {literal(empty_name_pattern)}, '_')")
