"""Normalise JSON records with an unknown schema into relational tables.

Nested objects are flattened into columns, arrays become child tables, and values of an unexpected type go to
type-conflict columns. `infer_layout` scans the records once and collects their schema to the driver. All later steps
use only projections and generators, with no shuffle unless a large batch is cached.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stopboard.functions import json, names
from stopboard.functions.quoting import literal
from stopboard.operators import census
from stopboard.operators.columns import Field, flatten
from stopboard.operators.execution import cached, evaluate_once, union_all

# Internal columns: the row's parsed JSON value, the record's colliding paths, and whether the record may produce
# child rows.
JSON_COLUMN = "_json"
COLLISIONS_COLUMN = "_colliding"
HAS_NESTED_COLUMN = "_nested"

# Target size of the raw JSON that each task parses and caches.
CACHED_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class NormalizationRules:
    """Options that control how records are normalised.

    A record is quarantined if it has a name collision, meaning two of its paths map to the same name.

    Attributes:
        child_tables: Explode arrays into child tables. If false, arrays are omitted.
        type_timestamps: Cast datetime strings to timestamps. If false, they remain strings.
        widen_longs: Widen longs to doubles when a new column has both. If false, treat them as a type conflict.
        keep_colliding: Load records with name collisions as well as quarantining them. The lowercase spelling takes
            precedence.
        only_scalars_collide: Ignore nulls and arrays when detecting collisions.
        keep_shadowed: Store a payload field named like a metadata column as `<name>__in_payload`. If false, drop it.
        pinned: Paths with exclusive use of their column or table name. Other spellings map to `<name>__alt_<tag>`.
        open_paths: Paths stored unflattened in a single variant column. Useful for objects with dynamic keys.
    """

    child_tables: bool = True
    type_timestamps: bool = True
    widen_longs: bool = True
    keep_colliding: bool = False
    only_scalars_collide: bool = False
    keep_shadowed: bool = True
    pinned: Collection[json.Path] = ()
    open_paths: Collection[json.Path] = ()


@dataclass(frozen=True)
class BatchLayout:
    """The inferred schema of a batch. Tables are identified by name suffix, which is empty for the root table."""

    rules: NormalizationRules
    fields: Mapping[str, Sequence[Field]]
    # Maps the path of each non-empty array to its child table, outermost first.
    arrays: Mapping[json.Path, str]
    # Groups of paths that map to the same name and occur together in at least one record.
    collisions: Sequence[Sequence[json.Path]]
    # Whether the batch may contain integers that exceed the maximum decimal precision.
    long_integers: bool = True
    # Total size of the raw JSON text.
    n_bytes: int = 0


def infer_layout(
    records: DataFrame,
    rules: NormalizationRules,
    only: Collection[json.Path] | None = None,
) -> BatchLayout:
    """Infer the schema of `records`, optionally restricted to the exact paths in `only`.

    The result is independent of row order and partitioning. One row per path and type is collected to the driver,
    or roughly one per output column.
    """
    values_df = census.explode_shapes(
        records, extra=[F.sum(F.octet_length("record")).alias("n_bytes")]
    )
    if only is not None:
        values_df = values_df.where(
            f"path IN ({', '.join(map(_path_literal, [(), *only]))})"
        )
    if not rules.type_timestamps:
        values_df = values_df.withColumn(
            "kind", F.expr("IF(json_type = 'string', json_type, kind)")
        )
    for path in map(_path_literal, rules.open_paths):
        is_variant = f"path = {path} AND kind <> 'null'"
        values_df = values_df.where(
            f"path = {path} OR slice(path, 1, size({path})) <> {path}"
        ).withColumns(
            {
                name: F.expr(f"IF({is_variant}, 'variant', {name})")
                for name in ("json_type", "kind")
            }
        )
    if rules.only_scalars_collide:
        values_df = values_df.withColumn(
            "json_type",
            F.expr("IF(json_type IN ('null', 'array'), 'object', json_type)"),
        )
    is_loadable = (
        F.lit(True)
        if rules.keep_colliding
        else ~F.max("clashes").over(Window.partitionBy("shape"))
    )
    path_stats = (
        census.with_column_names(values_df, inside_arrays=rules.child_tables)
        .withColumn("loaded", is_loadable)
        .groupBy("name", "path", "kind")
        .agg(
            F.expr("sum(IF(loaded, n_records, 0)) AS n_values"),
            F.max("clashes").alias("clashes"),
            F.expr("sum(IF(size(path) = 0, n_bytes, 0)) AS n_bytes"),
        )
        .collect()
    )
    covers_all_paths = only is None and not rules.open_paths and rules.child_tables
    return replace(
        _build_layout(path_stats, rules),
        long_integers=not covers_all_paths
        or any(row.kind == "digits" for row in path_stats),
        n_bytes=sum(row.n_bytes or 0 for row in path_stats),
    )


def _path_literal(path: json.Path) -> str:
    return f"CAST(array({', '.join('NULL' if key is None else literal(key) for key in path)}) AS ARRAY<STRING>)"


def _name(path: json.Path, pinned: Collection[json.Path]) -> str:
    """Return the column name for `path` within its table, avoiding pinned columns and their type-conflict columns."""
    array_path, keys = _split_at_last_array(path)
    name = names.column_name(keys)
    reserved = (
        names.column_name(pinned_keys)
        for parent, pinned_keys in map(_split_at_last_array, pinned)
        if parent == array_path
    )
    if path not in pinned and any(
        name == column or name.startswith(names.type_conflict_column(column, ""))
        for column in reserved
    ):
        return f"{name}{names.SEPARATOR}alt_{names.hash_keys(keys)}"
    return name


def _build_layout(path_stats: Sequence[Row], rules: NormalizationRules) -> BatchLayout:
    """Build a layout by grouping the per-path statistics by target table."""
    arrays: dict[json.Path, str] = {}
    collisions: dict[str, set[json.Path]] = defaultdict(set)
    field_counts: dict[tuple[str, tuple[str, ...], str], Counter[str]] = defaultdict(
        Counter
    )
    # Process shorter paths first so that an array's table is registered before its elements are visited.
    for row in sorted(
        path_stats, key=lambda row: (len(row.path), repr(row.path), row.kind)
    ):
        path = tuple(row.path)
        if row.clashes:
            collisions[row.name].add(path)
        if row.n_values and row.kind != "null":
            array_path, keys = _split_at_last_array(path)
            table, name = arrays[array_path] if array_path else "", _name(
                path, rules.pinned
            )
            field_counts[table, keys, name][row.kind] += row.n_values
            if row.kind == "array" and rules.child_tables:
                arrays[path] = table + names.SEPARATOR + name

    fields: dict[str, list[Field]] = defaultdict(list)
    for (table, keys, name), type_counts in field_counts.items():
        has_single_type = len(type_counts) == 1 and "digits" not in type_counts
        fields[table] += (
            Field(keys, kind, name, count, has_single_type)
            for kind, count in type_counts.items()
        )
    return BatchLayout(
        rules,
        dict(fields),
        arrays,
        [sorted(paths, key=repr) for paths in collisions.values()],
    )


def _split_at_last_array(path: json.Path) -> tuple[json.Path, tuple[str, ...]]:
    """Split `path` into the innermost enclosing array's path (empty if none) and the keys within its element."""
    if None not in path:
        return (), path
    split_index = len(path) - 1 - path[::-1].index(None)
    return path[:split_index], path[split_index + 1 :]


def parse_records(records: DataFrame, layout: BatchLayout) -> DataFrame:
    """Add columns for the parsed `record`, its colliding paths, and whether it may produce child rows.

    The child-row flag is derived from the raw text, so child-table jobs can skip records without parsing them.
    """
    flagged_df = records.withColumn(
        HAS_NESTED_COLUMN, F.expr(json.may_have_elements("record"))
    )
    parsed = evaluate_once(
        flagged_df,
        **{JSON_COLUMN: json.parse_valid("record", long_integers=layout.long_integers)},
    )
    return parsed.withColumn(COLLISIONS_COLUMN, _colliding_paths(layout))


def cache_parsed_records(
    records: DataFrame, layout: BatchLayout
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches the result of `parse_records`. Requires a `_row_id` column.

    JSON compresses so well that a single file split can expand to gigabytes of cache, so large batches are first
    range-partitioned by row ID according to their raw size. Row IDs increase over time, so each task in a
    date-partitioned write produces few files.
    """
    if (n_partitions := math.ceil(layout.n_bytes / CACHED_BYTES_PER_TASK)) > 1:
        parallelism = records.sparkSession.sparkContext.defaultParallelism
        records = records.repartitionByRange(max(n_partitions, parallelism), "_row_id")
    # The raw text is only needed again for quarantined records.
    return cached(
        parse_records(records, layout).withColumn(
            "record", F.when(F.size(COLLISIONS_COLUMN) > 0, F.col("record"))
        )
    )


def _colliding_paths(layout: BatchLayout) -> Column:
    ignored_types = (
        "'object', 'array', 'null'" if layout.rules.only_scalars_collide else "'object'"
    )
    can_collide = f"item -> {json.infer_type('item')} NOT IN ({ignored_types})"

    def path_if_present_sql(path: json.Path) -> str:
        path_text = "/" + "/".join(
            names.ARRAY_STEP if key is None else key for key in path
        )
        return f"IF(exists({json.get_values_at_path(JSON_COLUMN, path)}, {can_collide}), {literal(path_text)}, NULL)"

    if not layout.collisions:
        return F.expr("CAST(array() AS ARRAY<STRING>)")
    groups = ", ".join(
        f"array_compact(array({', '.join(map(path_if_present_sql, paths))}))"
        for paths in layout.collisions
    )
    return F.expr(f"flatten(filter(array({groups}), paths -> size(paths) > 1))")


def get_colliding_records(parsed: DataFrame) -> DataFrame:
    """Return the raw records that have name collisions, along with the colliding `paths`."""
    colliding_df = parsed.where(F.size(COLLISIONS_COLUMN) > 0).drop(
        JSON_COLUMN, HAS_NESTED_COLUMN
    )
    return colliding_df.withColumnRenamed(COLLISIONS_COLUMN, "paths").withColumn(
        "reason", F.lit("name_collision")
    )


def _get_loadable_records(parsed: DataFrame, layout: BatchLayout) -> DataFrame:
    loadable_df = (
        parsed
        if layout.rules.keep_colliding
        else parsed.where(F.size(COLLISIONS_COLUMN) == 0)
    )
    return loadable_df.drop("record", COLLISIONS_COLUMN, HAS_NESTED_COLUMN)


def explode_arrays(
    parsed: DataFrame, layout: BatchLayout, inherited_columns: Sequence[str]
) -> dict[json.Path, DataFrame]:
    """Explode each array into a DataFrame with one row per element, keyed by array path.

    Rows include `_row_id`, `_parent_id`, `_list_idx` and the `inherited_columns`. `_list_path` holds the element's
    index in each enclosing array, outermost first.
    """
    nested_df = _get_loadable_records(parsed.where(HAS_NESTED_COLUMN), layout)
    root_df = nested_df.withColumn("_list_path", F.expr("CAST(array() AS ARRAY<INT>)"))
    elements_by_path: dict[json.Path, DataFrame] = {}
    for path in layout.arrays:
        parent_path, keys = _split_at_last_array(path)
        exploded_df = (
            elements_by_path[parent_path] if parent_path else root_df
        ).selectExpr(
            *inherited_columns,
            "_list_path",
            "_row_id AS _parent_id",
            f"posexplode({json.get_array_elements(JSON_COLUMN, keys)}) AS (_list_idx, {JSON_COLUMN})",
        )
        elements_by_path[path] = exploded_df.withColumns(
            {
                "_row_id": F.concat_ws(
                    "-", "_parent_id", F.lit(names.hash_keys(keys)), "_list_idx"
                ),
                "_list_path": F.expr("array_append(_list_path, _list_idx)"),
            }
        )
    return elements_by_path


def normalize(
    parsed: DataFrame,
    layout: BatchLayout,
    table: str,
    get_stored_types: Callable[[str], Mapping[str, str]] = lambda table: {},
    inherited_columns: Sequence[str] = ("_load_id",),
) -> dict[str, DataFrame]:
    """Return DataFrames for the root `table` and all its child tables, keyed by table name.

    `get_stored_types` returns a table's existing column types. Child tables require `_row_id` on the records.
    """
    dfs_by_suffix: dict[str, list[DataFrame]] = defaultdict(
        list, {"": [_get_loadable_records(parsed, layout)]}
    )
    for path, elements_df in explode_arrays(parsed, layout, inherited_columns).items():
        dfs_by_suffix[layout.arrays[path]].append(elements_df.drop("_list_path"))
    tables = {}
    for suffix, dfs in dfs_by_suffix.items():
        name, fields = table + suffix, layout.fields.get(suffix, ())
        if layout.rules.keep_shadowed:
            aliases = {
                column: names.shadowed_column(column)
                for column in dfs[0].columns
                if column != JSON_COLUMN
            }
            fields = [
                replace(field, column=aliases.get(field.column, field.column))
                for field in fields
            ]
        tables[name] = flatten(
            union_all(dfs),
            JSON_COLUMN,
            fields,
            get_stored_types(name),
            widen_longs=layout.rules.widen_longs,
        )
    return tables


def list_elements(
    parsed: DataFrame, layout: BatchLayout, table: str, inherited_columns: Sequence[str]
) -> DataFrame:
    """Return array elements at every depth with their table, index path, child count and any string or long value."""
    empty_df = parsed.where("false").selectExpr(
        *inherited_columns,
        JSON_COLUMN,
        "'' AS table_name",
        "'' AS index_path",
        "0L AS n_children",
    )
    dfs = [empty_df]
    for path, elements_df in explode_arrays(parsed, layout, inherited_columns).items():
        child_arrays = [
            keys
            for parent_path, keys in map(_split_at_last_array, layout.arrays)
            if parent_path == path
        ]
        sizes = [
            f"coalesce(array_size({json.get_array_elements(JSON_COLUMN, keys)}), 0)"
            for keys in child_arrays
        ]
        dfs.append(
            elements_df.selectExpr(
                *inherited_columns,
                JSON_COLUMN,
                f"{literal(table + layout.arrays[path])} AS table_name",
                "concat_ws('/', CAST(_list_path AS ARRAY<STRING>)) AS index_path",
                f"{' + '.join(['0L', *sizes])} AS n_children",
            )
        )
    return union_all(dfs).selectExpr(
        f"* EXCEPT ({JSON_COLUMN})",
        f"{json.scalar(JSON_COLUMN, (), 'string')} AS text_value",
        f"{json.scalar(JSON_COLUMN, (), 'long')} AS long_value",
    )
