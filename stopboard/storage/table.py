"""A versioned external Parquet table that supports append and replace using immutable data files.

A failed `mode("overwrite")` leaves a plain Parquet table empty, so replacements are written to a new directory
before the catalog is repointed. A small metadata file for each version is saved next to the data first.
That file is the commit point, and it lets a session without a persistent metastore re-register the table.
A table supports a single writer at a time and at most one partition column, of date or integer type.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from itertools import count
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopboard.functions.quoting import identifier, literal
from stopboard.storage.files import HadoopFileSystem

# Validation callback that receives the written data and raises to abort the commit.
Check = Callable[[DataFrame], None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_PROPERTY = "'stopboard.version'"


@dataclass(frozen=True)
class _Version:
    number: int
    # Directory of the data files added by this version; None for metadata-only changes such as adding columns.
    folder: str | None
    # Whether the files replace the whole table or only the partitions present in `folder`.
    whole: bool
    columns: str
    partition_by: str | None
    progress: dict[str, Any]
    title: str | None = None
    # DDL statement for a view or linked table.
    definition: str | None = None
    # For an append, whose files are staged in `folder` and then moved into the table: the last non-append version.
    appended_to: int | None = None


class Table:
    """Handle to the catalog table `name`, stored under `path`. The table may not exist yet.

    `full_name` is saved in the version metadata to preserve a name that had to be shortened.
    """

    def __init__(
        self,
        spark: SparkSession,
        fs: HadoopFileSystem,
        name: str,
        path: str,
        full_name: str | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.folder = path
        self._files = fs
        self._title = full_name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def kind(self) -> str | None:
        """Return the table type (VIEW, EXTERNAL or MANAGED), or None if it is not in the catalog."""
        return (
            self.spark.catalog.getTable(self.name).tableType if self.exists() else None
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def partition_column(self) -> str | None:
        latest = self._latest()
        return latest.partition_by if latest else None

    def saved_title(self) -> str | None:
        latest = self._latest()
        return latest.title if latest else None

    def definition(self) -> str | None:
        """Return the DDL saved by `save_definition`, unless data has since been written under this name."""
        latest = self._latest()
        return latest.definition if latest else None

    def save_definition(self, statement: str) -> None:
        """Record `statement` as the DDL of this view or linked table, which owns no data files."""
        if statement != self.definition():
            self._publish(
                self._latest(),
                None,
                StructType(),
                None,
                None,
                whole=True,
                definition=statement,
            )

    def progress(self) -> dict[str, Any]:
        """Return the most recently recorded `progress`, which is committed atomically with the data."""
        latest = self._latest()
        return latest.progress if latest else {}

    def append(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Append `df`, creating the table (partitioned by `partition_by`) if it does not exist.

        Columns are matched by name. New columns are added to the schema and read as null in existing rows; missing
        columns are filled with null. Existing files and column types are never modified.
        """
        latest = self._latest()
        if latest is None or latest.definition:
            if latest or self.exists():
                raise ValueError(
                    f"{self.name} is a view or a linked table, and cannot be appended to"
                )
            self.replace(df, partition_by)
            return
        self._add_columns(latest, df.schema)
        input_cols = set(df.columns)
        aligned_df = df.selectExpr(
            *(
                identifier(name) if name in input_cols else "NULL"
                for name in self.read().columns
            )
        )
        # A micro-batch DataFrame has its own session, which caches table metadata separately.
        df.sparkSession.catalog.refreshTable(self.name)
        aligned_df.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def append_with_progress(
        self, df: DataFrame, partition_by: str, progress: Mapping[str, Any]
    ) -> None:
        """Append `df` to its partitions, committing the data and `progress` atomically."""
        previous = self._latest()
        if previous is None:
            self.replace(df, partition_by, progress=progress)
            return
        if previous.partition_by != partition_by:
            raise ValueError(f"{self.name} is not partitioned by {partition_by}")
        self._move_in(previous)
        previous = self._add_columns(previous, df.schema)
        data_dir = self._write(df, partition_by, None)
        base_version = previous.appended_to or previous.number
        schema = self.read().schema
        version = self._publish(
            previous,
            data_dir,
            schema,
            partition_by,
            progress,
            whole=False,
            appended_to=base_version,
        )
        self._move_in(version)
        self._mark_registered(version)

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        check: Check | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the table with `df`, which may read from this table. A failed write leaves the old data intact."""
        previous = self._latest()
        table_type = self._unmanaged_kind()
        data_dir = self._write(df, partition_by, check)
        version = self._publish(
            previous, data_dir, df.schema, partition_by, progress, whole=True
        )
        same_schema = previous is not None and previous.columns == version.columns
        if (
            same_schema
            and not (partition_by or previous.partition_by)
            and table_type == "EXTERNAL"
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {literal(self._location(data_dir))}"
            )
            self._mark_registered(version)
        else:
            self._register([version])

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        values: Iterable[Any] = (),
        *,
        check: Check | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `values`, leaving the rest unchanged."""
        previous = self._latest()
        if previous is None:
            self.replace(df, partition_by, check=check, progress=progress)
            return
        if previous.partition_by != partition_by:
            raise ValueError(f"{self.name} is not partitioned by {partition_by}")
        previous = self._add_columns(previous, df.schema)
        data_dir = self._write(df, partition_by, check)
        for value in values:
            path_value = _NULL_PARTITION if value is None else value
            self._files.make_folder(
                f"{self._location(data_dir)}/{partition_by}={path_value}"
            )
        version = self._publish(
            previous, data_dir, self.read().schema, partition_by, progress, whole=False
        )
        partition_paths = self._partition_folders(data_dir)
        self._add_partitions(self.name, partition_by, partition_paths)
        for value, path in partition_paths.items():
            self.spark.sql(
                f"ALTER TABLE {self.name} {_partition_spec(partition_by, value)} SET LOCATION {literal(path)}"
            )
        self._mark_registered(version)

    def unregister(self) -> None:
        """Drop this table or view from the catalog, keeping its files."""
        if table_type := self._unmanaged_kind():
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.name}"
            )

    def restore(self) -> None:
        """Sync the catalog with the committed versions in a new session or after an interrupted write."""
        latest = self._latest()
        if latest is None or latest.definition:
            return
        version_sql = f"SHOW TBLPROPERTIES {self.name} ({_VERSION_PROPERTY})"
        if not self.exists() or self.spark.sql(version_sql).first().value != str(
            latest.number
        ):
            self._register(self._current_versions())
        if self._move_in(latest):
            self.spark.catalog.refreshTable(self.name)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed writes, for a retention job to delete once readers finish."""
        versions = self._current_versions()
        active_paths = set(self._current_partitions(versions).values())
        unused_paths = []
        for data_dir in self._files.names(f"{self.folder}/data"):
            partition_paths = set(self._partition_folders(data_dir).values())
            if partition_paths & active_paths or (
                versions and data_dir == versions[0].folder
            ):
                unused_paths.extend(sorted(partition_paths - active_paths))
            else:
                unused_paths.append(self._location(data_dir))
        return unused_paths

    def _unmanaged_kind(self) -> str | None:
        table_type = self.kind()
        if table_type == "MANAGED":
            raise ValueError(
                f"{self.name} is a managed table, and dropping it would delete its files"
            )
        return table_type

    def _write(
        self, df: DataFrame, partition_by: str | None, check: Check | None
    ) -> str:
        data_dir = uuid4().hex
        path = self._location(data_dir)
        df.write.parquet(path, partitionBy=partition_by)
        if check:
            check(self.spark.read.schema(df.schema).parquet(path))
        return data_dir

    def _move_in(self, version: _Version) -> bool:
        """Move an append's remaining staged files into their partitions. Return True if any were moved."""
        source_dirs = (
            self._partition_folders(version.folder) if version.appended_to else {}
        )
        staged_files = {
            value: names
            for value, source_dir in source_dirs.items()
            if (names := self._files.names(source_dir))
        }
        if staged_files:
            versions = self._current_versions()
            active_paths = self._current_partitions(versions)
            base_path = self._location(versions[0].folder)
            target_dirs = {
                value: active_paths.get(
                    value, f"{base_path}/{version.partition_by}={value}"
                )
                for value in staged_files
            }
            self._add_partitions(self.name, version.partition_by, target_dirs)
            for value, names in staged_files.items():
                self._files.make_folder(target_dirs[value])
                for name in names:
                    self._files.rename(
                        f"{source_dirs[value]}/{name}", f"{target_dirs[value]}/{name}"
                    )
        return bool(staged_files)

    def _add_columns(self, latest: _Version, schema: StructType) -> _Version:
        existing_fields = {field.name: field for field in self.read().schema}
        for field in schema:
            if (
                field.name in existing_fields
                and field.simpleString() != existing_fields[field.name].simpleString()
            ):
                raise TypeError(
                    f"{self.name} stores {existing_fields[field.name].simpleString()}, not {field.simpleString()}"
                )
        new_columns = StructType(
            [field for field in schema if field.name not in existing_fields]
        )
        if not new_columns.fields:
            return latest
        merged_schema = StructType([*existing_fields.values(), *new_columns])
        version = self._publish(
            latest, None, merged_schema, latest.partition_by, None, whole=False
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
        )
        self._mark_registered(version)
        return version

    def _publish(
        self,
        previous: _Version | None,
        data_dir: str | None,
        schema: StructType,
        partition_by: str | None,
        progress: Mapping[str, Any] | None,
        *,
        whole: bool,
        **extra_fields: Any,
    ) -> _Version:
        number = previous.number + 1 if previous else 1
        progress = progress or (previous.progress if previous else {})
        columns_ddl = schema.toNullable().toDDL()
        version = _Version(
            number,
            data_dir,
            whole,
            columns_ddl,
            partition_by,
            dict(progress),
            self._title,
            **extra_fields,
        )
        self._files.create_text(self._version_file(number), json.dumps(asdict(version)))
        return version

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/versions/{number:09d}.json"

    def _version(self, number: int) -> _Version:
        return _Version(**json.loads(self._files.read_text(self._version_file(number))))

    def _latest(self) -> _Version | None:
        # Version numbers are contiguous, so binary search finds the latest quickly even after many streaming commits.
        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._version(latest_number) if latest_number else None

    def _current_versions(self) -> list[_Version]:
        """Return the last full overwrite and all later versions, keeping only the last of any consecutive appends."""
        latest = self._latest()
        versions = [latest] if latest else []
        while versions and not versions[-1].whole:
            versions.append(
                self._version(versions[-1].appended_to or versions[-1].number - 1)
            )
        return versions[::-1]

    def _location(self, data_dir: str) -> str:
        return f"{self.folder}/data/{data_dir}"

    def _partition_folders(self, data_dir: str) -> dict[str, str]:
        path = self._location(data_dir)
        return {
            unquote(name.partition("=")[2]): f"{path}/{name}"
            for name in self._files.names(path)
            if "=" in name
        }

    def _current_partitions(self, versions: list[_Version]) -> dict[str, str]:
        partition_paths: dict[str, str] = {}
        for version in versions:
            if version.folder and not version.appended_to:
                partition_paths.update(self._partition_folders(version.folder))
        return partition_paths

    def _mark_registered(self, version: _Version) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_VERSION_PROPERTY} = '{version.number}')"
        )

    def _register(self, versions: list[_Version]) -> None:
        """Create the catalog entry. An existing entry is swapped out only once its replacement is complete."""
        partition_by = versions[0].partition_by
        name = f"{self.name}_{uuid4().hex[:8]}" if self.exists() else self.name
        partition_clause = (
            f"PARTITIONED BY ({identifier(partition_by)})" if partition_by else ""
        )
        location = literal(self._location(versions[0].folder))
        self.spark.sql(
            f"CREATE TABLE {name} ({versions[-1].columns}) USING parquet {partition_clause} LOCATION {location}"
        )
        if partition_by:
            self._add_partitions(name, partition_by, self._current_partitions(versions))
        if name != self.name:
            self.unregister()
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {self.name}")
        self._mark_registered(versions[-1])

    def _add_partitions(
        self, name: str, partition_by: str, partition_paths: Mapping[str, str]
    ) -> None:
        if partition_paths:
            clauses = (
                f"{_partition_spec(partition_by, value)} LOCATION {literal(path)}"
                for value, path in partition_paths.items()
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")


def _partition_spec(column: str, value: str) -> str:
    return f"PARTITION ({identifier(column)} = {'NULL' if value == _NULL_PARTITION else literal(value)})"
