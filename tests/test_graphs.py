import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopboard.network import queries
from stopboard.operators.components import connected_components
from stopboard.operators.propagation import shortest_paths, pagerank
from stopboard.operators.proximity import EARTH_RADIUS_M, build_proximity_edges
from stopboard.warehouse.duckdb_sql import CALLS
from tests.comparison import connect
from tests.rows import frame, values

METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def find_connected_components(edges):
    """Return the connected components of `edges` as sets of nodes."""
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in components.values()
        }.values()
    }


def exact_pagerank(nodes, weights):
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        adjacency[node_index[dst], node_index[src]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def haversine_distance_m(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    hav = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1, hav)))


def test_connected_components_handles_long_chain_and_hub_with_small_blocks(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        }
    )
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(1500)] + [(-1, -n) for n in range(2, 700)]
    edges += [
        (rng.randrange(5000, 5600), rng.randrange(5600, 6200)) for _ in range(500)
    ]
    components_df = connected_components(
        frame(spark, "src BIGINT, dst BIGINT", [*edges, (9000, 9000), (None, 1)]),
        edges_per_block=40,
    )
    members = defaultdict(set)
    for node, component in values(components_df, "node", "component"):
        members[component].add(node)
    assert set(map(frozenset, members.values())) == find_connected_components(edges)
    assert components_df.count() == sum(map(len, members.values()))


def test_pagerank_converges_on_periodic_graph_with_dangling_nodes(spark):
    weights = (
        {(0, n): n for n in range(1, 30)}
        | {(n, 0): 1 for n in range(1, 28)}
        | {
            (40, 41): 1,
            (41, 40): 1,
            (42, 40): 1,
        }
    )
    nodes = list(range(45))
    scores_df = pagerank(
        frame(spark, "node INT", [(n,) for n in nodes]),
        frame(
            spark,
            "src INT, dst INT, weight INT",
            [(*edge, w) for edge, w in weights.items()],
        ),
    )
    assert dict(values(scores_df)) == pytest.approx(
        exact_pagerank(nodes, weights), rel=0.008
    )


def test_site_importance_matches_exact_pagerank(spark, odd_dir):
    with connect(odd_dir) as conn:
        sites = [
            site
            for (site,) in conn.sql(
                f"WITH {CALLS} SELECT DISTINCT site_id FROM departures"
            ).fetchall()
        ]
        edges = conn.sql(
            f"WITH {CALLS} SELECT site_id, next_call.site_id FROM calls WHERE site_id <> next_call.site_id"
        ).fetchall()
    scores_df = queries.site_importance(spark, odd_dir)
    assert dict(values(scores_df, "site_id", "score")) == pytest.approx(
        exact_pagerank(sites, Counter(edges)), rel=0.01
    )
    assert values(scores_df, "sum(score)") == [pytest.approx(1)]
    out_weights, in_weights = (Counter(endpoints) for endpoints in zip(*edges))
    assert values(scores_df, "site_id", "in_weight", "out_weight") == sorted(
        (site, in_weights[site], out_weights[site]) for site in sites
    )


def test_shortest_paths_prefers_lower_cost_over_fewer_hops(spark):
    edges = [(n, n + 1, 1) for n in range(20)] + [
        (0, 20, 100),
        (20, 21, 0),
        (21, 20, 0),
        (5, 5, 0),
        (30, 0, 1),
    ]
    distances_df = shortest_paths(
        frame(spark, "node INT, label INT", [(0, 0)]),
        frame(spark, "src INT, dst INT, cost INT", edges),
        F.expr("label + cost"),
    )
    assert values(distances_df) == [(n, n) for n in range(21)] + [(21, 20)]


def test_proximity_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(3)

    def generate_points(lat, lon, spread_m, count):
        return [
            (
                lat + rng.random() * spread_m / METRES_PER_DEGREE,
                lon + rng.random() * spread_m / METRES_PER_DEGREE,
            )
            for _ in range(count)
        ]

    points = generate_points(10, 10, 4000, 150) + [
        (0, 180),
        (0, -179.998),
        (90, 0),
        (89.998, 77),
        (-90, 5),
    ]
    # Pairs of dense clusters whose closest points fall just inside or just outside the distance threshold.
    for lat, gap_m in ((0.1, 285), (0.2, 298), (0.3, 300.1)):
        points += generate_points(lat, 45, 60, 60) + generate_points(
            lat, 45 + (60 + gap_m) / METRES_PER_DEGREE, 60, 60
        )
    points += [
        (1, 1),
        (1 + 299.999 / METRES_PER_DEGREE, 1),
        (2, 1),
        (2 + 300.001 / METRES_PER_DEGREE, 1),
    ]
    invalid = [(None, 0), (0, 180.001), (90.001, 0), (math.nan, 0)]
    df = frame(
        spark,
        "id INT, lat DOUBLE, lon DOUBLE",
        [(n, *point) for n, point in enumerate(points + invalid)],
    )

    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if haversine_distance_m(points[a], points[b]) <= 300
    ]
    assert find_connected_components(
        values(build_proximity_edges(df, 300))
    ) == find_connected_components(edges)


def test_proximity_edge_count_is_linear_for_identical_coordinates(spark):
    points_df = spark.range(50_000).selectExpr("id", "59.3D AS lat", "18D AS lon")
    assert build_proximity_edges(points_df, 300).count() == 49_999
