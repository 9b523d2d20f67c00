import pytest

from stopboard.plans import project
from stopboard.plans.layers import TABLE, VIEW, BuildError, Model, build_layers
from stopboard.storage.store import MART, STAGING, WAREHOUSE
from tests.rows import START, frame, create_raw_df, make_observation, values

MODELS = [
    Model("total", MART, "SELECT sum(n) AS n FROM {warehouse}.tripled"),
    Model(
        "doubled",
        WAREHOUSE,
        lambda store: store.read(STAGING, "numbers").selectExpr("2 * n AS n"),
    ),
    Model("tripled", WAREHOUSE, "SELECT 3 * n AS n FROM {warehouse}.doubled"),
    Model("numbers", STAGING, "SELECT explode(array(1, 2)) AS n"),
]


def get_table_kinds(store, models):
    return [store.table(model.layer, model.name).kind() for model in models]


def test_builds_models_idempotently_in_layer_order_with_default_materialization(store):
    for _ in range(2):
        assert values(build_layers(store, MODELS)["total"]) == [18]
        assert get_table_kinds(store, MODELS) == [
            "EXTERNAL",
            "EXTERNAL",
            "EXTERNAL",
            "VIEW",
        ]


def test_materialization_precedence_is_model_then_layer_then_default(store):
    models = [
        Model("a", STAGING, "SELECT 1 AS n"),
        Model("b", MART, "SELECT 1 AS n"),
        Model("c", MART, "SELECT 1 AS n", TABLE),
    ]
    build_layers(store, models, policy={MART: VIEW})
    assert get_table_kinds(store, models) == ["EXTERNAL", "VIEW", "EXTERNAL"]
    build_layers(store, models)
    assert get_table_kinds(store, models) == ["VIEW", "EXTERNAL", "EXTERNAL"]


@pytest.mark.parametrize(
    "broken",
    [
        Model("tripled", WAREHOUSE, "SELECT n DIV 0 AS n FROM {warehouse}.doubled"),
        Model("tripled", WAREHOUSE, "SELECT absent FROM {warehouse}.doubled", VIEW),
        Model(
            "tripled", WAREHOUSE, lambda store: store.read(WAREHOUSE, "doubled"), VIEW
        ),
    ],
)
def test_failed_build_raises_and_leaves_tables_unchanged(store, broken):
    build_layers(store, MODELS)
    with pytest.raises(BuildError, match="warehouse.tripled"):
        build_layers(store, [broken, Model("total", MART, "SELECT 0 AS n")])
    assert values(store.read(WAREHOUSE, "tripled")) == [6, 12]
    assert values(store.read(MART, "total")) == [18]


def test_staging_view_reflects_committed_appends_and_new_columns(spark, store):
    def commit_loads(*load_ids):
        entries = frame(
            spark,
            "load_id STRING, finished_at TIMESTAMP_NTZ",
            [(load_id, START) for load_id in load_ids],
        )
        store.table(STAGING, project.FEED.ledger).append(entries)

    raw_table = store.table(STAGING, project.FEED.table)
    raw_table.append(create_raw_df(spark, make_observation(0, 61)).drop("note"))
    commit_loads("001", "001")
    build_layers(store, [project.staged_departures()])
    raw_table.append(
        create_raw_df(spark, make_observation(5, -2, _load_id="002", note="new"))
    )
    assert values(store.read(STAGING, "stg_departures"), "delay_s", "note") == [
        (61, None)
    ]
    commit_loads("002")
    assert values(store.read(STAGING, "stg_departures"), "delay_s", "note") == [
        (-2, "new"),
        (61, None),
    ]
