"""Articulation points (nodes whose removal disconnects a graph) and the sizes of the resulting components.

Depth-first search cannot be parallelised across tasks, so this uses the Tarjan-Vishkin algorithm (1985) on a
BFS tree. The number of joins is logarithmic in the tree's depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from stopwise.operators.components import (
    NODE_KEYS,
    connected_components,
    with_component,
)
from stopwise.operators.joins import balanced_join
from stopwise.operators.shortest_paths import shortest_paths
from stopwise.workspace import materialize, release


def _build_ancestor_tables(tree: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables. Table k maps each node to its `ancestor` 2 ** k levels up, if it has one."""
    ancestor_tables = []
    ancestors = tree.filter("via IS NOT NULL").selectExpr(*NODE_KEYS, "via AS ancestor")
    while not ancestors.isEmpty():
        ancestor_tables.append(ancestors)
        first_hop = ancestors.withColumnRenamed("ancestor", "middle")
        second_hop = ancestors.withColumnRenamed("node", "middle")
        ancestors = materialize(
            balanced_join(first_hop, second_hop, ["graph", "middle"]).drop("middle")
        )
    return ancestor_tables


def _find_non_tree_edges(
    edges: DataFrame, tree: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Return the non-tree edges, each with `low`, the depth of its endpoints' lowest common ancestor (LCA)."""
    for endpoint in ("src", "dst"):
        tree_nodes = tree.selectExpr(
            "graph",
            f"node AS {endpoint}",
            f"via AS {endpoint}_via",
            f"steps AS {endpoint}_depth",
        )
        edges = balanced_join(edges, tree_nodes, ["graph", endpoint])
    # In a BFS tree, the endpoints of an edge are at most one level apart.
    lca_state = edges.filter("src_via != dst AND dst_via != src").selectExpr(
        "graph",
        "src",
        "dst",
        "if(src_depth > dst_depth, src_via, src) AS a",
        "if(dst_depth > src_depth, dst_via, dst) AS b",
        "least(src_depth, dst_depth) AS depth",
    )
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        for side in "ab":
            side_ancestors = ancestors.selectExpr(
                "graph", f"node AS {side}", f"ancestor AS above_{side}"
            )
            lca_state = balanced_join(
                lca_state, side_ancestors, ["graph", side], "left"
            )
        lca_state = materialize(
            lca_state.selectExpr(
                "graph",
                "src",
                "dst",
                "if(above_a != above_b, above_a, a) AS a",
                "if(above_a != above_b, above_b, b) AS b",
                f"if(above_a != above_b, depth - {2**level}, depth) AS depth",
            )
        )
    return lca_state.selectExpr("graph", "src", "dst", "depth - 1 AS low")


def _aggregate_subtrees(
    tree: DataFrame, non_tree_edges: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Add each subtree's `size` and `low`, the minimum depth reached by a cycle through that subtree."""

    def aggregate_by_node(partials: DataFrame) -> DataFrame:
        return materialize(
            partials.groupBy(*NODE_KEYS).agg(
                F.sum("size").alias("size"), F.min("low").alias("low")
            )
        )

    initial_stats = tree.selectExpr(*NODE_KEYS, "1L AS size", "steps AS low")
    stats = aggregate_by_node(
        initial_stats.union(
            non_tree_edges.selectExpr("graph", "explode(array(src, dst))", "0L", "low")
        )
    )
    for ancestors in ancestor_tables:
        stats, previous = (
            aggregate_by_node(
                stats.union(
                    stats.join(ancestors, NODE_KEYS).select(
                        "graph", "ancestor", "size", "low"
                    )
                )
            ),
            stats,
        )
        release(previous)
    return tree.join(stats, NODE_KEYS)


def _find_detached_subtrees(edges: DataFrame) -> DataFrame:
    """Return one row per component that removing `node` disconnects from the tree's root, with its size as `piece`."""
    components = materialize(connected_components(edges))
    component_sizes = components.groupBy("graph", "component").agg(
        count("*").alias("component_size")
    )
    bidirectional_edges = edges.union(
        edges.select("graph", "dst", "src", "locality")
    ).withColumn("cost", lit(1))
    roots = component_sizes.selectExpr("graph", "component AS node", "0 AS cost")
    tree = materialize(shortest_paths(bidirectional_edges, roots, count_steps=True))
    ancestor_tables = _build_ancestor_tables(tree)
    non_tree_edges = _find_non_tree_edges(edges, tree, ancestor_tables)
    subtrees = _aggregate_subtrees(tree, non_tree_edges, ancestor_tables)
    release(*ancestor_tables[1:])

    # Each node represents its parent edge. Edges on a common cycle share a biconnected component (`ring`).
    cycle_edges = subtrees.filter("low < steps - 1").select("graph", "node", "via")
    biconnected_components = connected_components(
        materialize(non_tree_edges.drop("low").union(cycle_edges))
    )
    labelled_tree = materialize(
        with_component(subtrees, biconnected_components).withColumnRenamed(
            "component", "ring"
        )
    )
    children = labelled_tree.selectExpr(
        "graph", "via AS node", "ring AS child_ring", "size"
    )
    return (
        balanced_join(children, labelled_tree.select(*NODE_KEYS, "ring"), NODE_KEYS)
        .filter("child_ring != ring")
        .groupBy(*NODE_KEYS, "child_ring")
        .agg(F.sum("size").alias("piece"))
        .join(components, NODE_KEYS)
        .transform(balanced_join, component_sizes, ["graph", "component"])
        .select(*NODE_KEYS, "component_size", "piece")
    )


def find_articulation_points(edges: DataFrame) -> DataFrame:
    """Find the nodes whose removal disconnects their component.

    Each row has the original `component_size`, the number of resulting components (`pieces`) and the
    size of the largest one (`largest_piece`).

    `edges` has columns graph, src, dst and locality, with each undirected edge listed once and no self-loops.
    """
    detached_subtrees = _find_detached_subtrees(
        materialize(edges.select("graph", "src", "dst", "locality"))
    )
    remaining_size = col("component_size") - 1 - F.sum("piece")
    return (
        detached_subtrees.groupBy(*NODE_KEYS, "component_size")
        .agg(
            (count("*") + (remaining_size > 0).cast("int")).alias("pieces"),
            greatest(F.max("piece"), remaining_size).alias("largest_piece"),
        )
        .filter("pieces > 1")
    )
