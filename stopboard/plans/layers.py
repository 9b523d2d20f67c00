"""Build models layer by layer, materializing each as a view or a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stopboard.storage.store import LAYERS, MART, STAGING, WAREHOUSE, Store

VIEW = "view"
TABLE = "table"

# Default materialization per layer. Individual models can override it.
MATERIALIZATION_POLICY = {STAGING: VIEW, WAREHOUSE: TABLE, MART: TABLE}


class BuildError(RuntimeError):
    """Raised when a model fails to build. Its existing table or view is left unchanged."""


@dataclass(frozen=True)
class Model:
    """A named query in a layer.

    `query` is either Spark SQL, with `{staging}`, `{warehouse}` and `{mart}` as placeholders for the store's schemas,
    or a function that takes the store and returns a DataFrame. Only SQL models can be materialized as views.
    """

    name: str
    layer: str
    query: str | Callable[[Store], DataFrame]
    materialized: str | None = None
    partition_by: str | None = None


def materialize_view(store: Store, model: Model) -> DataFrame:
    """Save the model as a view, so readers see appended rows and new columns without a rebuild."""
    if not isinstance(model.query, str):
        raise TypeError(f"{model.name} is to be a view, so its query must be SQL")
    return store.save_view(model.layer, model.name, model.query)


def materialize_table(store: Store, model: Model) -> DataFrame:
    """Overwrite the model's table with its query result. Existing rows are preserved if the write fails."""
    df = (
        store.spark.sql(store.with_schemas(model.query))
        if isinstance(model.query, str)
        else model.query(store)
    )
    return store.save(model.layer, model.name, df, model.partition_by)


def build_layers(
    store: Store,
    models: Sequence[Model],
    policy: Mapping[str, str] = MATERIALIZATION_POLICY,
    default: str = TABLE,
) -> dict[str, DataFrame]:
    """Build `models` in layer order, then list order, and return the materialized DataFrames by model name.

    A model's `materialized` setting overrides its layer's `policy`, which overrides `default`. The first failure
    aborts the build with a `BuildError`, since downstream models may depend on the failed one. Safe to rerun.
    """
    builders = {VIEW: materialize_view, TABLE: materialize_table}
    results = {}
    for model in sorted(models, key=lambda model: LAYERS.index(model.layer)):
        materialization = model.materialized or policy.get(model.layer, default)
        if materialization not in builders:
            raise ValueError(
                f"{model.name} can be a {VIEW} or a {TABLE}, not a {materialization}"
            )
        try:
            results[model.name] = builders[materialization](store, model)
        except Exception as error:
            raise BuildError(f"{model.layer}.{model.name} was not built") from error
    return results
