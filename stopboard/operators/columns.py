"""Column mapping and type resolution for flattening JSON values into a table."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from stopboard.functions import json, names
from stopboard.functions.quoting import identifier, literal

# Limit struct width, since the planning time for each field access is proportional to it.
_MEMBERS_PER_STRUCT = 100


@dataclass(frozen=True)
class Field:
    """A JSON path (`keys`) and value kind observed in a table, with its column name and value count."""

    keys: tuple[str, ...]
    kind: str
    column: str
    n_values: int
    # True if all non-null values at this path are of this kind and can be cast to it directly.
    is_alone: bool


def _json_type(kind: str) -> str:
    return (
        "string"
        if kind in json.TIME_PATTERNS
        else "decimal" if kind == "digits" else kind
    )


def resolve_target_columns(
    column: str,
    kind_counts: Mapping[str, int],
    existing_types: Mapping[str, str],
    reserved_names: Collection[str] = (),
    *,
    widen_longs: bool = True,
) -> dict[str, tuple[str, str]]:
    """Return the target column name and type for each value kind that maps to `column`.

    An existing column keeps its type, and an existing double column also accepts longs. A new column uses the most
    frequent type, with ties broken alphabetically; with `widen_longs`, longs mixed with doubles count as doubles.
    Incompatible values go to a type-conflict column `<column>__as_<type>`, whose name avoids the `reserved_names`
    used by other fields. A new string column that receives only one timestamp kind is stored as that timestamp type.
    Integers that overflow their decimal column are preserved in a separate string column.
    """
    if "digits" in kind_counts:
        kind_counts = {"decimal": 0, **kind_counts}
    should_widen = (
        widen_longs and column not in existing_types and "double" in kind_counts
    )
    json_types = {
        kind: "double" if should_widen and kind == "long" else _json_type(kind)
        for kind in kind_counts
    }

    def is_compatible(kind: str, name: str, column_type: str) -> bool:
        return column_type in (kind, json_types[kind]) or (
            name in existing_types and (kind, column_type) == ("long", "double")
        )

    def infer_column_type(json_type: str) -> str:
        kinds = [kind for kind in kind_counts if json_types[kind] == json_type]
        return kinds[0] if len(kinds) == 1 else json_type

    type_counts: Counter[str] = Counter()
    for kind, n_values in kind_counts.items():
        type_counts[json_types[kind]] += n_values
    main_type = existing_types.get(column) or infer_column_type(
        min(type_counts, key=lambda name: (-type_counts[name], name))
    )

    targets = {}
    for kind in kind_counts:
        name, column_type = column, main_type
        while not is_compatible(kind, name, column_type) or (
            name != column and name in reserved_names
        ):
            name = names.type_conflict_column(name, json_types[kind])
            column_type = existing_types.get(name) or (
                json_types[kind]
                if column in existing_types
                else infer_column_type(json_types[kind])
            )
        while kind == "digits" and (column_type != "string" or name in reserved_names):
            name = names.type_conflict_column(name, kind)
            column_type = existing_types.get(name, "string")
        targets[kind] = (name, column_type)
    return targets


def flatten(
    df: DataFrame,
    variant_col: str,
    fields: Sequence[Field],
    existing_types: Mapping[str, str],
    *,
    widen_longs: bool = True,
) -> DataFrame:
    """Flatten `variant_col` into the columns required by `fields`, plus all columns in `existing_types`.

    The other columns of `df` are treated as metadata and take precedence over payload fields with the same name.
    """
    metadata_cols = [name for name in df.columns if name != variant_col]
    scalar_fields = [
        field
        for field in fields
        if field.kind in json.COLUMN_TYPES and field.column not in metadata_cols
    ]
    counts_by_column: dict[str, Counter[str]] = defaultdict(Counter)
    for field in scalar_fields:
        counts_by_column[field.column][field.kind] += field.n_values
    targets = {
        column: resolve_target_columns(
            column,
            kind_counts,
            existing_types,
            counts_by_column.keys(),
            widen_longs=widen_longs,
        )
        for column, kind_counts in counts_by_column.items()
    }

    # Read single-kind paths directly as the target type. Read the rest as variants and type-check each value.
    read_types = {
        field.keys: (
            json.sql_type(targets[field.column][field.kind][1])
            if field.is_alone
            else "variant"
        )
        for field in scalar_fields
    }
    struct_exprs, field_exprs = [], {}
    for index, batch in enumerate(
        batched(sorted(read_types.items()), _MEMBERS_PER_STRUCT)
    ):
        struct_expr, batch_field_exprs = json.extract_fields(
            variant_col, dict(batch), f"_members_{index}"
        )
        struct_exprs.append(f"{struct_expr} AS _members_{index}")
        field_exprs |= batch_field_exprs
    source_exprs = {
        name: [f"CAST(NULL AS {json.sql_type(kind)})"]
        for name, kind in existing_types.items()
        if kind in json.COLUMN_TYPES and name not in metadata_cols
    }
    # When multiple paths map to the same column, the lowercase spelling takes precedence.
    for field in sorted(
        scalar_fields,
        key=lambda field: (field.column, [key.swapcase() for key in field.keys]),
    ):
        name, column_type = targets[field.column][field.kind]
        field_expr = field_exprs[field.keys]
        if field.kind == "digits":
            source_exprs.setdefault(
                targets[field.column]["decimal"][0],
                [f"CAST(NULL AS {json.sql_type('decimal')})"],
            )
        if not field.is_alone:
            use_source_kind = column_type == "double" or field.kind == "digits"
            field_expr = json.scalar(
                field_expr, (), field.kind if use_source_kind else column_type
            )
        source_exprs.setdefault(name, []).append(
            f"CAST({field_expr} AS {json.sql_type(column_type)})"
        )
    column_exprs = (
        f"coalesce({', '.join(dict.fromkeys(exprs))}) AS {identifier(name)}"
        for name, exprs in source_exprs.items()
    )
    return df.selectExpr(*metadata_cols, *struct_exprs).selectExpr(
        *metadata_cols, *column_exprs
    )


def declared_columns(variant_col: str, schema: StructType) -> dict[str, str]:
    """Return the SQL expression for each flattened column of a declared schema. Arrays and maps stay nested."""
    column_exprs: dict[str, str] = {}
    paths: dict[str, tuple[str, ...]] = {}
    for keys, data_type in _iter_leaf_fields(schema, ()):
        name = names.column_name(keys)
        if name in paths:
            raise ValueError(
                f"{'.'.join(paths[name])} and {'.'.join(keys)} would both be the column {name}"
            )
        paths[name] = keys
        column_exprs[name] = json.conform_to_type(variant_col, keys, data_type)
    return column_exprs


def declared_paths(schema: StructType) -> Iterator[json.Path]:
    """Yield the paths of the scalar and array fields in a record schema, including those in arrays of structs."""
    for keys, data_type in _iter_leaf_fields(schema, ()):
        yield keys
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            yield from (
                (*keys, None, *subpath)
                for subpath in declared_paths(data_type.elementType)
            )


def _iter_leaf_fields(
    schema: StructType, prefix: tuple[str, ...]
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name), field.dataType


def column_types(schema: StructType) -> dict[str, str]:
    """Map each column to its type name, as used by `resolve_target_columns`."""
    return {field.name: json.get_column_kind(field.dataType) for field in schema}


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> list[Column]:
    """Build expressions that read fields of `df` as `target_types`, regardless of their inferred types.

    Values come from the main column or a type-conflict column. Values of other types and missing fields become null.
    """
    existing_types = column_types(df.schema)
    columns = []
    for field, kind in target_types.items():
        sql_type = json.sql_type(kind)
        source_exprs = []
        for name in (field, names.type_conflict_column(field, _json_type(kind))):
            if existing_types.get(name) == kind:
                source_exprs.append(identifier(name))
            elif existing_types.get(name) == "string" and kind in json.TIME_PATTERNS:
                is_timestamp = (
                    f"{identifier(name)} RLIKE {literal(json.TIME_PATTERNS[kind])}"
                )
                source_exprs.append(
                    f"IF({is_timestamp}, CAST({identifier(name)} AS {sql_type}), NULL)"
                )
        columns.append(
            F.expr(
                f"coalesce({', '.join([*source_exprs, f'CAST(NULL AS {sql_type})'])})"
            ).alias(field)
        )
    return columns
