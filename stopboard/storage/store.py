"""Table storage under a root directory, with one catalog schema per layer."""

from __future__ import annotations

import hashlib
import logging
import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stopboard.functions.names import SEPARATOR
from stopboard.functions.quoting import literal
from stopboard.session import apply_required_settings
from stopboard.storage.files import HadoopFileSystem
from stopboard.storage.scratch import new_scratch_path
from stopboard.storage.table import Table

log = logging.getLogger(__name__)

STAGING = "staging"
WAREHOUSE = "warehouse"
MART = "mart"

# Data flows through the layers in this order only.
LAYERS = (STAGING, WAREHOUSE, MART)

# The partition column of raw tables: the date of `_ingested_at`.
INGEST_DATE = "_ingest_date"

_NAME_PATTERN = re.compile(r"[a-z0-9_]+")
# Child table names derive from arbitrarily long payload keys, but metastores and file systems limit name length.
_MAX_NAME_LENGTH = 112


class Store:
    """The schemas `<prefix>staging`, `<prefix>warehouse` and `<prefix>mart`, with their files under `root`.

    Opening a store creates any missing schemas and registers the tables and views found under `root`. The prefix
    namespaces stores that share a catalog; a prefix already bound to another root directory is rejected.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        apply_required_settings(spark)
        self.spark = spark
        self.prefix = prefix
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)
        for layer in LAYERS:
            self._claim_schema(self.schema(layer), f"{self.root}/{layer}")
        tables = self.tables()
        for table in tables:
            table.restore()
        self._restore_definitions([table for table in tables if table.definition()])

    @classmethod
    def fresh(cls, spark: SparkSession) -> Store:
        """Create an empty, isolated store in the shared scratch directory for a one-off job."""
        return cls(
            spark, new_scratch_path(spark, "store"), prefix=f"run_{uuid4().hex[:12]}_"
        )

    def schema(self, layer: str) -> str:
        """Return the catalog schema name for a layer."""
        if layer not in LAYERS:
            raise ValueError(
                f"unknown layer {layer!r}; the layers are {', '.join(LAYERS)}"
            )
        return _validate_name(self.prefix + layer)

    def with_schemas(self, sql: str) -> str:
        """Replace the `{staging}`, `{warehouse}` and `{mart}` placeholders in `sql` with the store's schema names."""
        return re.sub(
            rf"\{{({'|'.join(LAYERS)})\}}", lambda layer: self.schema(layer[1]), sql
        )

    def table(self, layer: str, name: str) -> Table:
        short_name = _shorten_name(name)
        return Table(
            self.spark,
            self.files,
            f"{self.schema(layer)}.{short_name}",
            f"{self.root}/{layer}/{short_name}",
            name,
        )

    def table_names(self, layer: str) -> list[str]:
        """List the names of the tables and views stored in a layer."""
        names = filter(
            _NAME_PATTERN.fullmatch, self.files.names(f"{self.root}/{layer}")
        )
        return [
            (
                name
                if len(name) < _MAX_NAME_LENGTH
                else self.table(layer, name).saved_title() or name
            )
            for name in names
        ]

    def tables(self) -> list[Table]:
        """List the tables and views in all layers."""
        return [
            self.table(layer, name)
            for layer in LAYERS
            for name in self.table_names(layer)
        ]

    def family(self, layer: str, root: str) -> dict[str, Table]:
        """Return the table `root` and all its descendant tables, keyed by name."""
        names = (
            name
            for name in self.table_names(layer)
            if name == root or name.startswith(root + SEPARATOR)
        )
        return {
            name: table for name in names if (table := self.table(layer, name)).exists()
        }

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current contents of a table or view."""
        return self.table(layer, name).read()

    def save(
        self, layer: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with `df` and return the stored result."""
        table = self.table(layer, name)
        table.replace(df, partition_by)
        return table.read()

    def save_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a view with schema evolution. `query` may use the `with_schemas` placeholders."""
        self._define(
            layer,
            name,
            "CREATE OR REPLACE VIEW",
            f"WITH SCHEMA EVOLUTION AS {query}",
            check=query,
        )
        return self.read(layer, name)

    def link(self, layer: str, name: str, path: str, columns_ddl: str) -> None:
        """Register external Parquet files as a read-only table without copying them."""
        table = self.table(layer, name)
        location = literal(self.files.absolute(path))
        if not table.exists():
            self._define(
                layer,
                name,
                "CREATE TABLE IF NOT EXISTS",
                f"({columns_ddl}) USING parquet LOCATION {location}",
            )
        self.spark.catalog.refreshTable(table.name)

    def forget(self) -> None:
        """Drop all tables and views from the catalog, keeping their files. Reopening the store registers them again."""
        for table in self.tables():
            table.unregister()

    def _claim_schema(self, schema: str, location: str) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {literal(location)}"
        )
        if (
            actual_location := unquote(
                self.spark.catalog.getDatabase(schema).locationUri
            )
        ) != location:
            raise ValueError(
                f"the schema {schema} belongs to {actual_location}; open {self.root} with another prefix"
            )

    def _define(
        self,
        layer: str,
        name: str,
        command: str,
        clauses: str,
        check: str | None = None,
    ) -> None:
        table = self.table(layer, name)
        statement = f"{command} {{{layer}}}.{_shorten_name(name)} {clauses}"
        if check and table.kind() not in (None, "VIEW"):
            # Verify that Spark can resolve the query before dropping the table it replaces.
            self.spark.sql(self.with_schemas(check))
            table.unregister()
        self.spark.sql(self.with_schemas(statement))
        table.save_definition(statement)

    def _restore_definitions(self, pending_tables: list[Table]) -> None:
        """Replay saved DDL. Views may depend on each other, so retry failures until a pass makes no progress."""
        failures = {}
        for table in pending_tables:
            try:
                self.spark.sql(self.with_schemas(table.definition()))
            except AnalysisException as error:
                failures[table] = error
        if len(failures) < len(pending_tables):
            self._restore_definitions(list(failures))
        else:
            for table, error in failures.items():
                log.warning(
                    "%s cannot be restored, and needs a new build: %s",
                    table.name,
                    error,
                )


def with_ingest_date(df: DataFrame) -> DataFrame:
    """Add the ingest date partition column if it is missing."""
    return (
        df
        if INGEST_DATE in df.columns
        else df.withColumn(INGEST_DATE, df["_ingested_at"].cast("date"))
    )


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid name: use lower-case letters, digits and underscores"
        )
    return name


def _shorten_name(name: str) -> str:
    if len(_validate_name(name)) <= _MAX_NAME_LENGTH:
        return name
    return f"{name[: _MAX_NAME_LENGTH - 33]}_{hashlib.sha256(name.encode()).hexdigest()[:32]}"
