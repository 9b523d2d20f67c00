"""Backfill from directories of JSON Lines files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopboard.functions import json
from stopboard.functions.quoting import identifier
from stopboard.operators.columns import declared_columns
from stopboard.operators.execution import cached
from stopboard.operators.parsing import with_parsed_json
from stopboard.storage.table import Table

DATE_COLUMN = "extract_date"


def list_new_files(table: Table, file_column: str, input_dir: str) -> DataFrame:
    """List `path` and `file_name` for files in `input_dir` not yet in the table's `file_column`. No file is opened."""
    files_df = (
        table.spark.read.format("binaryFile")
        .load(input_dir)
        .selectExpr("path", "_metadata.file_path AS file_name")
    )
    return _exclude_loaded_files(files_df, table, file_column)


def _exclude_loaded_files(df: DataFrame, table: Table, file_column: str) -> DataFrame:
    if not table.exists() or file_column not in table.read().columns:
        return df
    return df.join(
        table.read().selectExpr(f"{file_column} AS file_name").distinct(),
        "file_name",
        "left_anti",
    )


def read_lines(files_df: DataFrame, input_dir: str) -> DataFrame:
    """The non-blank lines of plain or compressed `files` in `folder/extract_date=YYYY-MM-DD/`, with date and file."""
    spark = files_df.sparkSession
    # Spark needs the file list on the driver to plan a scan anyway. It treats paths as globs, so escape them.
    paths = [
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
        for (path,) in files_df.select("path").collect()
    ]
    if not paths:
        return spark.sql(
            f"SELECT '' AS line, DATE(NULL) AS {DATE_COLUMN}, '' AS file_name LIMIT 0"
        )
    lines_df = (
        spark.read.option("basePath", input_dir)
        .text(paths, lineSep="\n")
        .where(F.col("value").rlike(r"\S"))
    )
    date_expr = DATE_COLUMN if DATE_COLUMN in lines_df.columns else "NULL"
    return lines_df.selectExpr(
        "value AS line",
        f"CAST({date_expr} AS DATE) AS {DATE_COLUMN}",
        "_metadata.file_path AS file_name",
    )


def load_record_files(
    input_dir: str, schema: StructType, records_table: Table, rejected_table: Table
) -> None:
    """Append the JSON objects in `input_dir` to `records_table`, flattened by `schema` and partitioned by date.

    Fields that do not match their declared type become null. Lines that are not JSON objects go to `rejected_table`
    unchanged. Spark's JSON source is not used because it coerces types and expands top-level arrays into records.

    Each table skips files it has already loaded, so this is safe to rerun for new files or after an interruption.
    """
    lines_df = with_parsed_json(
        read_lines(list_new_files(records_table, "_file_name", input_dir), input_dir),
        "line",
    )
    fields = ", ".join(
        f"{sql} AS {identifier(name)}"
        for name, sql in declared_columns("parsed", schema).items()
    )
    parsed_df = lines_df.selectExpr(
        DATE_COLUMN,
        "file_name",
        f"struct({fields}) AS record",
        f"IF({json.is_object('parsed')}, NULL, line) AS line",
    )
    with cached(parsed_df):
        rejected_table.append(
            _exclude_loaded_files(
                parsed_df.where("line IS NOT NULL").drop("record"),
                rejected_table,
                "file_name",
            )
        )
        valid_df = parsed_df.where("line IS NULL").selectExpr(
            "record.*", "file_name AS _file_name", DATE_COLUMN
        )
        records_table.append(valid_df, DATE_COLUMN)
