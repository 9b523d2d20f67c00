import numpy as np
import pytest

from stopboard.llm import dimension_scan, neighbours, queries
from tests.comparison import assert_same_rows
from tests.llm.documents import create_df

COLUMNS = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k_indices, 1)
        )


def generate_clustered_vectors(n_rows, n_dims, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(30, n_dims))[rng.integers(30, size=n_rows)] + rng.normal(
        0, 0.4, (n_rows, n_dims)
    )
    return points * rng.uniform(0.7, 1.3, (n_rows, 1))


def test_partial_distances_prune_most_candidates_with_high_recall():
    points = generate_clustered_vectors(2_000, 128)
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(128, 128))).Q
    vectors = dimension_scan.Vectors.rotate(np.arange(len(points)), points, rotation)
    scores = points[:100] @ points.T
    score_thresholds = np.sort(scores)[:, -20]
    critical_ratios = dimension_scan.compute_critical_ratios(8, neighbours.SIGNIFICANCE)
    first_block_matches, _ = dimension_scan.prune_candidate_pairs(
        vectors[:100], vectors, score_thresholds, critical_ratios[:1]
    )
    query_indices, candidate_indices = dimension_scan.prune_candidate_pairs(
        vectors[:100], vectors, score_thresholds, critical_ratios
    )
    assert (
        len(first_block_matches) < 0.1 * scores.size
        and (
            scores[query_indices, candidate_indices] >= score_thresholds[query_indices]
        ).sum()
        > 0.99 * 2_000
    )


def test_scan_merges_top_k_across_blocks():
    points = generate_clustered_vectors(1_500, 32)
    points[::2] = points[0]
    vectors = dimension_scan.Vectors.rotate(np.arange(len(points)), points, np.eye(32))
    query_ids = np.arange(1_100)
    critical_ratios = dimension_scan.compute_critical_ratios(2, 0)
    probes = [(query_ids, vectors[start::3].first_copies(6)) for start in (2, 0, 1)]
    assert [len(block.ids) for _, block in probes] == [256] * 3
    actual = dimension_scan.scan_top_k(
        vectors[query_ids], probes, 5, np.full(len(query_ids), -np.inf), critical_ratios
    )
    expected = brute_force_knn(dict(enumerate(points)), query_ids, 5)
    assert list(zip(*actual)) == [
        (query_id, neighbour_id, score) for query_id, _, neighbour_id, score in expected
    ]


def test_clustered_vectors_need_few_probes_despite_duplicate_skew(spark):
    points = generate_clustered_vectors(3_000, 40)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = create_df(spark, vectors.items(), COLUMNS)
    index = neighbours.build_index(
        embeddings_df, 10, block_rows=200, shard_bytes=300 * 48 * 8
    )
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    assert index.quantiser.probes <= len(index.quantiser.centroids) / 3
    assert index.blocks.selectExpr(
        "sum(length(ids) / 8) = 3000 AND max(length(ids) / 8) < 260"
    ).first()[0]
    shard_sizes = (
        index.blocks.selectExpr("shard", "length(ids) / 8 AS n")
        .groupBy("shard")
        .sum("n")
        .collect()
    )
    assert (
        max(size for _, size in shard_sizes) < 360
        and (index.last_shards - index.first_shards).max() >= 3
    )
    exact_neighbours = neighbours.exact_search(index, queries_df, 10).collect()
    assert_same_rows(
        exact_neighbours, brute_force_knn(vectors, range(0, 3_000, 20), 10)
    )
    assert neighbours.measure_recall(index, queries_df, 10) >= 0.9


def test_search_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [1.0, 0.0],
        4: [-1e-200, 0.0],
        5: [1e100, 3.0],
        6: [2.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *(vectors | {6: [2.0]}).items(),
        (2, vectors[2]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = create_df(spark, rows, COLUMNS).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS score"
    )
    actual_df = neighbours.search(
        neighbours.build_index(embeddings_df, 20), embeddings_df, 20, part_rows=2
    )
    assert_same_rows(actual_df.collect(), brute_force_knn(vectors, vectors, 20))


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], COLUMNS)
    assert neighbours.search(neighbours.build_index(empty_df, 5), empty_df, 5).isEmpty()


def test_job_reaches_90_percent_recall_with_exact_scores(spark, large_dir):
    vectors = dict(
        spark.read.parquet(f"{large_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    expected_pairs = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id, _ in brute_force_knn(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    }
    actual = queries.nearest_embeddings(spark, large_dir).collect()
    assert len(actual) == len(expected_pairs) and len(
        {(row.query_id, row.vec_id) for row in actual} & expected_pairs
    ) >= 0.9 * len(expected_pairs)
    expected_scores = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-12)
