"""Schema inference for JSON records: paths, types, column name collisions and timestamp fields.

Traversing every value of a document is expensive, and a feed has a limited number of distinct structures (shapes).
Records are therefore grouped by a hash of their shape, using map-side aggregation, and only one sample record per
shape is traversed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stopboard.functions import json, names
from stopboard.functions.quoting import literal
from stopboard.functions.times import to_utc_ntz
from stopboard.operators.parsing import with_parsed_json
from stopboard.storage.scratch import materialize


def explode_shapes(
    records: DataFrame, group_cols: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per JSON value in each distinct `shape`, with the shape's record count in `n_records`.

    Each row has `path` (empty for the root), `json_type`, `kind` and the `extra` aggregates over the shape's
    records. The output is partitioned by shape, and each shape has only as many rows as a single record has values.
    """
    shape_hash = F.expr(f"sha2({json.mask_values('record')}, 256) AS outline")
    shapes = (
        records.groupBy(shape_hash, *group_cols)
        .agg(F.count("*").alias("n_records"), F.first("record").alias("record"), *extra)
        .selectExpr("unhex(outline) AS shape", "* EXCEPT (outline)")
        # The samples are small but expensive to process, so prevent Spark from coalescing them into one partition.
        .repartition(records.sparkSession.sparkContext.defaultParallelism, "shape")
    )
    values = with_parsed_json(shapes, "record", checked=True).selectExpr(
        "* EXCEPT (record, parsed)", f"inline({json.flatten_nodes('parsed', 'record')})"
    )
    return values.withColumn(
        "kind", F.expr(json.infer_kind("value", "json_type"))
    ).drop("value")


def with_column_names(values: DataFrame, *, inside_arrays: bool) -> DataFrame:
    """Add the flattened column `name` (null for objects) to the output of `explode_shapes`.

    Also adds `clashes`, which is true if another path in the same shape maps to that name.
    """
    if not inside_arrays:
        values = values.where("forall(path, key -> key IS NOT NULL)")
    name_window = Window.partitionBy("shape", "name")
    return (
        values.withColumn(
            "named_path",
            F.when(F.col("json_type") != "object", names.with_element_keys("path")),
        )
        .withColumn("name", names.qualified_name("named_path"))
        .withColumn(
            "clashes",
            ~F.min("named_path")
            .over(name_window)
            .eqNullSafe(F.max("named_path").over(name_window)),
        )
    )


def infer_schema(
    records: DataFrame, group_cols: Sequence[str] = (), *, with_root: bool = False
) -> DataFrame:
    """Count values (`n_values`) and records containing them (`n_records`) per `path` and `json_type`, at any depth.

    `with_root` adds a row with a null path that holds the total record count.
    """
    is_non_root = F.size("path") > 0
    shape_counts = (
        explode_shapes(records, group_cols)
        .where(is_non_root | with_root)
        .groupBy(
            "shape",
            *group_cols,
            F.when(is_non_root, names.format_path("path")).alias("path"),
            "json_type",
        )
        .agg(
            F.sum("n_records").alias("n_values"), F.max("n_records").alias("n_records")
        )
    )
    return shape_counts.groupBy(*group_cols, "path", "json_type").agg(
        F.sum("n_values").alias("n_values"), F.sum("n_records").alias("n_records")
    )


def name_collisions(records: DataFrame) -> DataFrame:
    """Find paths outside arrays that map to the same `column_name` as another path, across all records.

    `n_records` counts the records containing the path. `n_clashing` counts those that also contain a colliding
    path and so cannot be stored without data loss.
    """
    values = explode_shapes(
        records, extra=[F.min("record_id").alias("first_record_id")]
    )
    path_stats = materialize(
        with_column_names(values, inside_arrays=False)
        .where("name IS NOT NULL")
        .groupBy(
            F.col("name").alias("column_name"), names.format_path("path").alias("path")
        )
        .agg(
            F.sum("n_records").alias("n_records"),
            F.expr("sum(IF(clashes, n_records, 0)) AS n_clashing"),
            F.min("first_record_id").alias("first_record_id"),
        )
    )
    duplicate_names = path_stats.groupBy("column_name").count().where("count > 1")
    return path_stats.join(duplicate_names, "column_name", "left_semi")


def infer_timestamp_fields(records: DataFrame) -> DataFrame:
    """Return the ISO timestamp counts, inferred storage type and time range for each path with string values.

    A path is `timestamp_ntz` if all its strings are timestamps without a time zone, `timestamp` if all have one,
    and `string` otherwise. Casting is not a reliable check: Spark parses `'4711'` as a year and `'12:05'` as a time
    on the current date.
    """
    kind_counts = materialize(
        explode_shapes(records)
        .where("json_type = 'string'")
        .groupBy(
            F.col("path").alias("steps"),
            names.format_path("path").alias("path"),
            "kind",
        )
        .agg(F.sum("n_records").alias("n"))
    )
    field_stats = kind_counts.groupBy("path").agg(
        F.sum("n").alias("n_strings"),
        F.expr("sum(IF(kind = 'timestamp_ntz', n, 0)) AS n_plain"),
        F.expr("sum(IF(kind = 'timestamp', n, 0)) AS n_zoned"),
        F.expr("IF(min(kind) = max(kind), min(kind), 'string') AS stored_type"),
    )
    timestamp_fields = kind_counts.join(
        field_stats.where("stored_type <> 'string'"), "path", "left_semi"
    ).collect()
    return field_stats.join(
        _get_timestamp_ranges(records, timestamp_fields), "path", "left"
    )


def _get_timestamp_ranges(records: DataFrame, fields: Sequence[Row]) -> DataFrame:
    extract_exprs = [
        f"transform({json.get_values_at_path('value', tuple(field.steps))}, item -> "
        f"({literal(field.path)} AS path, '{field.kind}' AS kind, {json.scalar('item', (), 'string')} AS text))"
        for field in fields
    ]
    empty_array = (
        "CAST(array() AS ARRAY<STRUCT<path: STRING, kind: STRING, text: STRING>>)"
    )
    timestamp_strings = with_parsed_json(
        records, "record", "value", checked=True
    ).selectExpr(f"inline(concat({', '.join([empty_array, *extract_exprs])}))")
    utc_time = to_utc_ntz("CAST(text AS TIMESTAMP)")
    parsed_time = F.when(F.col("kind") == "timestamp", utc_time).otherwise(
        F.col("text").cast("timestamp_ntz")
    )
    return (
        timestamp_strings.select("path", parsed_time.alias("time"))
        .groupBy("path")
        .agg(F.min("time").alias("min_time"), F.max("time").alias("max_time"))
    )
