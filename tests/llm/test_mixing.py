import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from stopboard.llm import mixing, queries
from stopboard.llm.mixing import WILDCARD, MixConfig
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    sort_rows,
)

COLUMNS = "doc_id BIGINT, domain STRING, lang STRING, source STRING, size BIGINT"


def compute_budgets(spark, available_tokens, **config_kwargs):
    docs_df = create_df(
        spark,
        (
            (doc_id, *path, size)
            for doc_id, (path, size) in enumerate(available_tokens.items())
        ),
        COLUMNS,
    )
    return {
        "".join(row.path): row.budget
        for row in mixing.build_mix_plan(
            docs_df, MixConfig(tokens="size", **config_kwargs)
        ).collect()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    available_tokens = {
        "aex": 10,
        "aey": 9_000,
        "afx": 9_000,
        "bex": 30,
        "bey": 40,
        "bfx": 9_000,
        "cex": 200,
    }
    budgets = compute_budgets(
        spark, available_tokens, total_tokens=1_400, weights={("a",): 2, ("c",): 5}
    )
    assert budgets == {
        "aex": 10,
        "aey": 390,
        "afx": 400,
        "bex": 30,
        "bey": 40,
        "bfx": 330,
        "cex": 200,
    }


def test_budgets_sum_to_total_and_zero_weight_gets_no_tokens(spark):
    available_tokens = dict.fromkeys(["aex", "aey", "aez", "afx", "bfx"], 1_000)
    budgets = compute_budgets(
        spark, available_tokens, total_tokens=101, weights={(WILDCARD, "f"): 0}
    )
    assert budgets == {"aex": 34, "aey": 34, "aez": 33, "afx": 0, "bfx": 0}


def test_budgets_are_capped_at_max_epochs(spark):
    assert compute_budgets(
        spark, {"aex": 5, "bex": 7}, total_tokens=10**15, max_epochs=3
    ) == {"aex": 15, "bex": 21}


def test_each_leaf_fills_budget_with_shortest_prefix_of_shuffled_epochs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["small", None]
    rows = [
        (
            i,
            rng.choice("ab"),
            rng.choice("eef"),
            rng.choice(sources),
            rng.randint(1, 60),
        )
        for i in range(1_500)
    ]
    docs_df = create_df(spark, rows, COLUMNS)
    config = MixConfig({("a",): 3}, max_epochs=3, tokens="size", seed=5)
    sort_keys = dict(
        docs_df.selectExpr(
            "doc_id", "transform(array(0, 1, 2), e -> xxhash64(5, e, doc_id))"
        ).collect()
    )
    candidates_by_leaf = defaultdict(list)
    expected = []
    for doc_id, *path, size in rows:
        candidates_by_leaf[tuple(path)] += [
            (epoch, sort_key % 2**64, doc_id, size)
            for epoch, sort_key in enumerate(sort_keys[doc_id])
        ]
    for leaf in mixing.build_mix_plan(docs_df, config).collect():
        remaining_budget = leaf.budget
        for epoch, _, doc_id, size in sorted(candidates_by_leaf[tuple(leaf.path)]):
            if remaining_budget > 0:
                expected.append((doc_id, epoch))
                remaining_budget -= size
    actual = (
        mixing.mix_documents(docs_df.repartition(3), config)
        .select("doc_id", "epoch")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(expected) and {
        epoch for _, epoch in actual
    } == {0, 1, 2}
    assert set(
        mixing.mix_documents(docs_df, replace(config, seed=6))
        .select("doc_id", "epoch")
        .collect()
    ) != set(actual)


def test_budget_cutoff_handles_duplicate_and_null_ids(spark):
    duplicate_id_rows = [(7, "a", "e", "x", 10)] * 300
    null_id_rows = [(None, "b", "e", "x", 1 + i % 10) for i in range(300)]
    unique_id_rows = [(i, "c", "e", "x", 10) for i in range(300)]
    docs_df = create_df(
        spark, duplicate_id_rows + null_id_rows + unique_id_rows, COLUMNS
    ).selectExpr("*", "map(1, 2) AS draw", "1 AS file")
    config = MixConfig(total_tokens=6_015, max_epochs=2, tokens="size")
    tokens_by_domain = Counter()
    actual = mixing.mix_documents(docs_df, config).collect()
    for row in actual:
        tokens_by_domain[row.domain] += row.size
    assert (
        tokens_by_domain["a"] == tokens_by_domain["c"] == 2_010
        and 2_005 <= tokens_by_domain["b"] < 2_015
    )
    assert sort_rows(
        mixing.mix_documents(docs_df.repartition(5), config).collect()
    ) == sort_rows(actual)


def test_mixing_preserves_edge_case_rows(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "'old' AS epoch", "IF(doc_id > 3, 's', NULL) AS source"
    )
    mixed_df = mixing.mix_documents(
        docs_df, MixConfig(levels=["source"], corpus_share=2, max_epochs=2)
    )
    expected = (
        (*row, epoch) for row in docs_df.drop("epoch").collect() for epoch in (0, 1)
    )
    assert sort_rows(mixed_df.collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix_documents(
        create_df(spark, [], COLUMNS), MixConfig(tokens="size")
    ).isEmpty()


@pytest.mark.parametrize(
    "weights", [{("a",): -1}, {("a",): float("nan")}, {("a", "b", "c", "d"): 1}]
)
def test_config_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)


def test_job_matches_domain_weights_without_python_udfs(spark, large_dir, capsys):
    mixed_df = queries.mixed_sources(spark, large_dir)
    tokens_by_domain = Counter()
    for row in mixed_df.collect():
        tokens_by_domain[row.domain] += row.n_tokens
    for domain, n_tokens in tokens_by_domain.items():
        assert 100 * n_tokens / tokens_by_domain.total() == pytest.approx(
            queries.TARGET_MIX.weights[domain,], abs=1
        )
    mixed_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
