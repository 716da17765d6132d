"""Tests for generic operators against brute-force references, with low thresholds to split groups and graphs."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, lit

from stopwise.operators import blocks, polylines
from stopwise.operators.components import connected_components
from stopwise.operators.cut_nodes import find_articulation_points
from stopwise.operators.joins import balanced_join, tiled_skew_join
from stopwise.operators.nearest import nearest_points
from stopwise.operators.ordering import (
    with_running_aggregates,
    count_before,
    max_before,
    min_after,
    number_rows,
)
from stopwise.operators.page_rank import page_rank
from stopwise.operators.set_similarity import find_similar_sets
from stopwise.operators.shortest_paths import shortest_paths
from tests.support import brute_force
from tests.support.compare import collect_dicts, create_df, collect_sorted_tuples

POINT_SCHEMA = "id int, position struct<lat: double, lon: double>"


@pytest.fixture
def rng():
    return random.Random(5)


def generate_sparse_edges(rng, num_nodes, num_extra_edges):
    """Generate a random tree plus extra edges, without duplicates or self-loops."""
    tree_edges = {
        (rng.randrange(max(0, node - 4), node), node) for node in range(1, num_nodes)
    }
    extra_edges = {
        tuple(sorted(rng.sample(range(num_nodes), 2))) for _ in range(num_extra_edges)
    }
    return [(f"n{a}", f"n{b}") for a, b in sorted(tree_edges | extra_edges)]


def generate_points(rng, count, spread):
    """Generate points near the antimeridian, the North Pole and a mid-latitude location, with some duplicates."""
    points = []
    for lat, lon, lon_scale in itertools.islice(
        itertools.cycle([(-16, 180, 1), (89.99, 0, 3000), (51, 0, 1)]), count
    ):
        jittered_lon = lon + rng.uniform(-spread, spread) * lon_scale
        points.append(
            {
                "lat": min(90, lat + rng.uniform(-spread, spread)),
                "lon": (jittered_lon + 180) % 360 - 180,
            }
        )
    return list(enumerate(points + points[:5]))


def group_members(rows, group_cols, member_col):
    return sorted(
        sorted(row[member_col] for row in group)
        for group in brute_force.group_rows(rows, *group_cols).values()
    )


def test_running_aggregates_span_block_boundaries(spark, rng, tiny_groups):
    rows = [
        (key, position, rng.choice([None, rng.randrange(99)]))
        for key in "ab"
        for position in range(-9, 30, 2)
    ]
    aggregates = {
        "earlier": count_before(),
        "high": max_before(col("n")),
        "low": min_after(col("n")),
    }
    result_df = with_running_aggregates(
        create_df(spark, rows, "key string, place int, n int"),
        ["key"],
        "place",
        **aggregates,
    )
    assert result_df.count() == len(rows)
    for (
        key,
        position,
        _,
        preceding_count,
        preceding_max,
        following_min,
    ) in collect_sorted_tuples(result_df):
        preceding = [
            n
            for other_key, other_position, n in rows
            if other_key == key and other_position < position
        ]
        following = [
            n
            for other_key, other_position, n in rows
            if other_key == key and other_position > position
        ]
        assert preceding_count == len(preceding)
        assert preceding_max == max(set(preceding) - {None}, default=None)
        assert following_min == min(set(following) - {None}, default=None)


def test_rows_are_numbered_across_partitions(spark, rng, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n)
        for n in rng.sample(range(1000), 200)
    ]
    result = collect_dicts(
        number_rows(
            create_df(spark, rows, "key string, n int"), ["key"], [desc("n")], "number"
        )
    )
    for group in brute_force.group_rows(result, "key").values():
        assert [
            row["number"] for row in sorted(group, key=lambda row: -row["n"])
        ] == list(range(1, len(group) + 1))


def test_tiled_skew_join_matches_plain_join(spark, rng, tiny_groups):
    left_df = create_df(
        spark,
        [(rng.choice(["hot", "hot", "left", None]), n % 20) for n in range(60)],
        "key string, a int",
    )
    right_df = create_df(
        spark,
        [(rng.choice(["hot", "right", None]), n) for n in range(40)],
        "key string, b int",
    )
    assert collect_sorted_tuples(
        tiled_skew_join(left_df, right_df, ["key"])
    ) == collect_sorted_tuples(left_df.join(right_df, "key"))


def test_balanced_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        balanced_join(
            spark.range(3), spark.range(3).selectExpr("CAST(id AS INT) AS id"), ["id"]
        )


def test_connected_components_with_long_chain_and_shared_node_ids(
    spark, rng, tiny_graphs
):
    chain = list(
        itertools.pairwise(f"n{number}" for number in rng.sample(range(150), 150))
    )
    graphs = {"chain": chain, "pieces": rng.sample(chain, 60)}
    edge_rows = [(graph, *edge) for graph, edges in graphs.items() for edge in edges]
    result = collect_dicts(
        connected_components(
            create_df(spark, edge_rows, "graph string, src string, dst string")
        )
    )
    for graph, edges in graphs.items():
        expected = brute_force.pieces({node for edge in edges for node in edge}, edges)
        members = [row for row in result if row["graph"] == graph]
        assert group_members(members, ["component"], "node") == sorted(
            map(sorted, expected)
        )


def test_shortest_paths_across_blocks(spark, rng, tiny_graphs):
    graphs = {
        "large": generate_sparse_edges(rng, 30, 12),
        "small": generate_sparse_edges(rng, 6, 2),
        "bare": [],
    }
    edge_rows = [
        (graph, *endpoints, rng.choice([0, 1, 5, 20]), index // 6)
        for graph, edges in graphs.items()
        for index, edge in enumerate(edges)
        for endpoints in (edge, edge[::-1])
    ]
    result_df = shortest_paths(
        create_df(
            spark,
            edge_rows,
            "graph string, src string, dst string, cost int, locality int",
        ),
        create_df(
            spark,
            [(graph, "n3", 10) for graph in graphs],
            "graph string, node string, cost int",
        ),
        count_steps=True,
    )
    reference_edges = [
        ((graph, src), (graph, dst), cost) for graph, src, dst, cost, _ in edge_rows
    ]
    sources = {(graph, "n3"): (10, 0) for graph in graphs}
    expected = brute_force.relax_edges(
        sources, reference_edges, lambda label, cost: (label[0] + cost, label[1] + 1)
    )
    assert collect_sorted_tuples(result_df.drop("via")) == sorted(
        (*node, *label) for node, label in expected.items()
    )


def test_page_rank_across_blocks(spark, rng, tiny_graphs):
    nodes = [f"n{number}" for number in range(25)]
    graphs = {
        "large": {
            *generate_sparse_edges(rng, 24, 8),
            *(("n0", node) for node in nodes[1:12]),
        },
        "ring": {("n0", "n1"), ("n1", "n2"), ("n2", "n0"), ("n2", "n3")},
    }
    edge_rows = [
        (graph, src, dst, int(src[1:]) // 8)
        for graph, edges in graphs.items()
        for src, dst in edges
    ]
    result_df = page_rank(
        create_df(spark, itertools.product(graphs, nodes), "graph string, node string"),
        create_df(
            spark, edge_rows, "graph string, src string, dst string, locality int"
        ),
    )
    scores = {
        (graph, node): score
        for graph, node, _, score in collect_sorted_tuples(result_df)
    }
    expected = {
        graph: brute_force.page_ranks(nodes, edges) for graph, edges in graphs.items()
    }
    assert scores == pytest.approx(
        {(graph, node): expected[graph][node] for graph in graphs for node in nodes},
        rel=1e-8,
    )


def test_articulation_points_within_and_across_blocks(spark, rng, tiny_graphs):
    graphs = {
        "large": [*generate_sparse_edges(rng, 26, 4), ("x", "y"), ("y", "z")],
        "small": generate_sparse_edges(rng, 8, 1),
    }
    edge_rows = [
        (graph, *edge, index // 8)
        for graph, edges in graphs.items()
        for index, edge in enumerate(edges)
    ]
    result_df = find_articulation_points(
        create_df(
            spark, edge_rows, "graph string, src string, dst string, locality int"
        )
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (graph, node, sum(sizes) + 1, len(sizes), max(sizes))
        for graph, edges in graphs.items()
        for node, sizes in brute_force.cuts(edges).items()
    )


def test_nearest_points_for_nearby_and_distant_queries(spark, rng, tiny_groups):
    points = generate_points(rng, 150, 0.005)[:150]
    queries = [*generate_points(rng, 30, 0.008), (99, {"lat": -60.0, "lon": -70.0})]
    input_dfs = (
        create_df(spark, rows, POINT_SCHEMA).withColumn("key", lit(1))
        for rows in (queries, points)
    )
    result_df = nearest_points(*input_dfs, ["key"]).selectExpr(
        "id", "point.id AS nearest"
    )
    assert collect_sorted_tuples(result_df) == [
        (
            query_id,
            min(points, key=lambda point: brute_force.metres(position, point[1]))[0],
        )
        for query_id, position in queries
    ]


def test_similar_sets_match_brute_force(spark, rng, tiny_groups):
    sets = {
        set_id: {0, *rng.sample(range(12), rng.randint(1, 8))} for set_id in range(40)
    }
    members_df = create_df(
        spark,
        [(set_id, item) for set_id in sets for item in [0, *sets[set_id]]],
        "owner int, item int",
    )
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 3
        and 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert (
        collect_sorted_tuples(
            find_similar_sets(members_df, Fraction(3, 5), min_size=3),
            "a",
            "b",
            "shared",
        )
        == expected
    )


def test_graph_partitioning_follows_topology_regardless_of_ids(spark, rng, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_EDGES", 100)
    chain = itertools.pairwise(f"n{number}" for number in rng.sample(range(401), 401))
    edge_rows = [
        ("chain", *edge, index // 10 * 7919 % 1000) for index, edge in enumerate(chain)
    ]
    partitioned = blocks.Blocks.of(
        create_df(
            spark, edge_rows, "graph string, src string, dst string, locality int"
        )
    )
    assert collect_sorted_tuples(partitioned.cut.groupBy("block").count()) == [
        (block, 100) for block in range(4)
    ]
    # With random assignment, about 75% of the 39 nodes shared between localities would be boundary nodes.
    assert partitioned.gates.count() <= 14


def get_retained_indices(
    spark, lines: dict[str, list[tuple]], tolerance: float
) -> dict[str, list[int]]:
    points = [
        (key, index, *map(float, point))
        for key, line in lines.items()
        for index, point in enumerate(line)
    ]
    points_df = create_df(spark, points, "key string, number int, x double, y double")
    retained = collect_sorted_tuples(
        polylines.simplify(points_df, ["key"], "number", tolerance), "key", "number"
    )
    return {
        key: [index for other_key, index in retained if other_key == key]
        for key in lines
    }


def test_long_straight_line_simplifies_to_endpoints(spark):
    assert get_retained_indices(
        spark, {"line": [(n, 2 * n) for n in range(50_000)]}, 0.5
    ) == {"line": [0, 49_999]}


def test_simplification_is_independent_of_task_size(spark, rng, monkeypatch):
    walk = list(
        zip(
            *(
                itertools.accumulate(rng.uniform(-1, 1.2) for _ in range(120))
                for _ in "xy"
            )
        )
    )
    zigzag = [(3 * n, n % 2 * 9) for n in range(60)]
    lines = {
        "walk": walk,
        "loop": [*walk[:50], walk[0]],
        "zigzag": zigzag,
        "dot": [(0, 0)],
    }
    assert len(
        get_retained_indices(spark, lines, 1.0)["walk"]
    ) == brute_force.douglas_peucker_count(walk, 1.0)
    monkeypatch.setattr(polylines, "FREE_LEVELS", 2)
    single_task_result = get_retained_indices(spark, lines, 1.0)
    monkeypatch.setattr(polylines, "SEGMENT_POINTS", 25)
    assert get_retained_indices(spark, lines, 1.0) == single_task_result
    assert (single_task_result["zigzag"], single_task_result["dot"]) == (
        list(range(60)),
        [0],
    )
