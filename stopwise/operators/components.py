"""Connected components by iterative graph contraction.

Graph operators process many graphs at once, given as edges (`graph`, `src`, `dst`) of non-null strings.
Node names are scoped to their graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, first, lit, row_number, xxhash64

from stopwise.operators.joins import balanced_join
from stopwise.workspace import materialize

NODE_KEYS = ["graph", "node"]

# Maximum number of edges that a task contracts at once.
CHUNK_EDGES = 1_000_000


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup Arrow batches into batches of at most `size` rows."""
    buffer, remaining = [], size
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.concat_batches([*buffer, batch.slice(0, remaining)])
            buffer, remaining, batch = [], size, batch.slice(remaining)
        buffer.append(batch)
        remaining -= batch.num_rows
    if remaining < size:
        yield pa.concat_batches(buffer)


def _min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Convert a chunk of edges to one row per node, pointing to the lowest-ranked node it is connected to."""
    graphs = pa.concat_arrays([edges["graph"], edges["graph"]])
    names = pa.concat_arrays([edges["src"], edges["dst"]])
    ranks = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    graph_codes, name_codes = (
        np.asarray(column.dictionary_encode().indices, np.int64)
        for column in (graphs, names)
    )
    _, first_rows, node_ids = np.unique(
        graph_codes << 32 | name_codes, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_rows])
    src, dst = np.split(np.argsort(rank_order)[node_ids], 2)
    node_rows = first_rows[rank_order]
    root_rows = node_rows[_min_component_labels(src, dst, len(node_rows))]
    return pa.record_batch(
        {
            "graph": graphs.take(node_rows),
            "node": names.take(node_rows),
            "root": names.take(root_rows),
        }
    )


def _contract(
    edges: DataFrame, num_edges: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Label each node with a member of its component, and return the labels and the contracted graph between them."""
    chunk_size = CHUNK_EDGES
    # A node has one row for each chunk that it appears in.
    rank_window = Window.partitionBy(*NODE_KEYS).orderBy(
        xxhash64(lit(seed), "root"), "root"
    )
    star_edges = materialize(
        edges.select("graph", "src", "dst")
        .repartitionByRange("graph", "src", "dst")
        # Keep chunks full, because every chunk boundary leaves edges for another pass.
        .coalesce(num_edges // chunk_size + 1)
        # A total order ensures that a retried task produces identical chunks.
        .sortWithinPartitions("graph", "src", "dst")
        .withColumns(
            {
                f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
                for endpoint in ("src", "dst")
            }
        )
        .mapInArrow(
            lambda batches: map(_to_star_edges, _rebatch(batches, chunk_size)),
            "graph string, node string, root string",
        )
        .withColumns(
            {
                "label": first("root").over(rank_window),
                "place": row_number().over(rank_window),
            }
        )
    )
    contracted_edges = star_edges.filter("root != label").selectExpr(
        "graph", "label AS src", "root AS dst"
    )
    return star_edges.filter("place = 1").select(*NODE_KEYS, "label"), contracted_edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with its `component`, named after an arbitrary member. Direction is ignored.

    Tasks contract bounded chunks of edges. Nodes that appear in several chunks produce cross-chunk edges,
    which form the next, smaller graph. Ranks are reseeded on each pass, so the number of passes grows with the
    logarithm of a component's size and not with its diameter. `edges` should be cheap to recompute or materialized.
    """
    levels = []
    while (num_edges := edges.count()) or not levels:
        labels, edges = _contract(
            edges.distinct() if levels else edges, num_edges, seed=len(levels)
        )
        levels.append(labels)
    labels = levels.pop()
    for finer_labels in reversed(levels):
        label_mapping = labels.selectExpr("graph", "node AS label", "label AS merged")
        relabelled = balanced_join(
            finer_labels, label_mapping, ["graph", "label"], "left"
        )
        labels = relabelled.select(
            *NODE_KEYS, coalesce("merged", "label").alias("label")
        )
    return labels.withColumnRenamed("label", "component")


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component` to each node row. An isolated node is its own component."""
    return balanced_join(nodes, components, NODE_KEYS, "left").withColumn(
        "component", coalesce("component", "node")
    )
