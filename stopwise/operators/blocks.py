"""Graph partitioning into bounded-size blocks, for algorithms that propagate values along edges.

Each task propagates values to convergence within its block. Only values that reach a boundary node, one
with outgoing edges in another block, are sent on as messages, and passes repeat until none are sent.
Partitioning preserves locality, so boundary nodes are few, and a graph that fits in one block has none.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, xxhash64

from stopwise.operators.components import NODE_KEYS
from stopwise.operators.joins import balanced_join
from stopwise.operators.ordering import number_rows
from stopwise.workspace import materialize, release, spread_by

BLOCK_KEYS = ["graph", "block"]

# Maximum number of edges per block.
BLOCK_EDGES = 500_000

Solver = Callable[[pa.Table, pa.Table], pa.Table]


def factorize_nodes(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode node columns together, returning the distinct names and each column's indices into them."""
    names = pa.chunked_array(
        [chunk for column in columns for chunk in column.chunks], columns[0].type
    )
    encoded = names.combine_chunks().dictionary_encode()
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy(), np.cumsum([len(column) for column in columns[:-1]])
    )


def _find_boundary_nodes(node_regions: DataFrame, level: int) -> DataFrame:
    """Filter (graph, node, region) rows to nodes in multiple regions, adding the minimum hash `rank` of those regions."""
    rank = xxhash64(lit(level), "region")
    node_ranks = node_regions.groupBy(*NODE_KEYS).agg(
        F.min(rank).alias("rank"), F.max(rank).alias("other_rank")
    )
    return materialize(
        balanced_join(
            node_regions.distinct(),
            node_ranks.filter("rank != other_rank").drop("other_rank"),
            NODE_KEYS,
        )
    )


def _with_regions(edges: DataFrame) -> DataFrame:
    """Add `regions`, the hierarchy of regions containing each edge, from the coarsest down to its locality.

    At each level, every region merges into the lowest-ranked adjacent region, until none are adjacent.
    Sorting by this array therefore keeps neighbouring edges together at every level.
    """
    region_keys, levels = ["graph", "region"], []
    region_edges = edges.withColumn("region", col("locality").cast("long"))
    boundary_nodes = _find_boundary_nodes(
        region_edges.selectExpr("graph", "explode(array(src, dst)) AS node", "region"),
        0,
    )
    while not boundary_nodes.isEmpty():
        levels.append(
            materialize(
                boundary_nodes.groupBy(*region_keys).agg(F.min("rank").alias("parent"))
            )
        )
        merged = balanced_join(boundary_nodes, levels[-1], region_keys).selectExpr(
            *NODE_KEYS, "parent AS region"
        )
        boundary_nodes, previous = (
            _find_boundary_nodes(merged, len(levels)),
            boundary_nodes,
        )
        release(previous)
    paths = region_edges.selectExpr(*region_keys, "array(region) AS regions").limit(0)
    for level in reversed(levels):
        parent_paths = balanced_join(
            level,
            paths.withColumnRenamed("region", "parent"),
            ["graph", "parent"],
            "left",
        )
        paths = parent_paths.selectExpr(
            *region_keys,
            "array_append(coalesce(regions, array(parent)), region) AS regions",
        )
    return balanced_join(region_edges, paths, region_keys, "left").withColumn(
        "regions", coalesce("regions", array("region"))
    )


@dataclass(frozen=True)
class Blocks:
    """Directed edges, each assigned to a `block`.

    `whole` holds the graphs that fit entirely in block 0, and `cut` holds those split across blocks.
    For split graphs, `exits` maps each node to the blocks containing its outgoing edges, and `gates` is
    the subset of `exits` for boundary nodes, which appear in more than one block.
    """

    whole: DataFrame
    cut: DataFrame
    exits: DataFrame
    gates: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> "Blocks":
        """Partition `edges`, which should be materialized, into blocks.

        Edges that share a `locality` value should be close together in the graph, such as those of one trip.
        """
        large_graphs = materialize(
            edges.groupBy("graph").count().filter(col("count") > BLOCK_EDGES)
        )
        columns = edges.drop("locality").columns
        unsplit_edges = balanced_join(
            edges, large_graphs, ["graph"], "left_anti"
        ).selectExpr(*columns, "0L AS block")
        if large_graphs.isEmpty():
            empty_nodes = unsplit_edges.selectExpr(*BLOCK_KEYS, "src AS node").limit(0)
            return cls(unsplit_edges, unsplit_edges.limit(0), empty_nodes, empty_nodes)
        region_edges = _with_regions(
            balanced_join(edges, large_graphs, ["graph"], "left_semi")
        )
        numbered = number_rows(
            region_edges, ["graph"], ["regions", "src", xxhash64(*columns)], "place"
        )
        split_edges = materialize(
            numbered.selectExpr(*columns, f"(place - 1) DIV {BLOCK_EDGES} AS block")
        )
        blocks_by_node = split_edges.selectExpr(
            *BLOCK_KEYS, "explode(array(src, dst)) AS node"
        ).groupBy(*NODE_KEYS)
        boundary_nodes = blocks_by_node.agg(
            (F.min("block") != F.max("block")).alias("is_shared")
        ).filter("is_shared")
        src_blocks = split_edges.selectExpr(*BLOCK_KEYS, "src AS node").distinct()
        return cls(
            unsplit_edges,
            split_edges,
            src_blocks,
            materialize(
                balanced_join(src_blocks, boundary_nodes, NODE_KEYS, "left_semi")
            ),
        )

    def first_pass(self, values: DataFrame, solver: Solver, schema: str) -> DataFrame:
        """Run `solver(values, edges)` on every block with an outgoing edge from a node in `values`.

        Returns the materialized results with `graph` and `block` columns added.
        """
        seeds = balanced_join(values, self.exits, NODE_KEYS, "left").fillna(
            {"block": 0}
        )
        return _solve_blocks(seeds, self.whole.unionByName(self.cut), solver, schema)

    def at_gates(self, values: DataFrame) -> DataFrame:
        """Return the rows for boundary nodes, once per block in which the node has outgoing edges."""
        return balanced_join(values, self.gates, NODE_KEYS)

    def next_pass(
        self,
        messages: DataFrame,
        solver: Solver,
        schema: str,
        memory: DataFrame | None = None,
    ) -> DataFrame:
        """Run `solver` as in `first_pass`, but only on blocks that received `messages` at their boundary nodes.

        Each of those blocks also receives its rows of `memory`, the state carried over from earlier passes.
        """
        active_blocks = messages.select(*BLOCK_KEYS).distinct()
        if memory is not None:
            messages = messages.unionByName(
                memory.join(active_blocks, BLOCK_KEYS, "left_semi")
            )
        return _solve_blocks(
            messages,
            self.cut.join(active_blocks, BLOCK_KEYS, "left_semi"),
            solver,
            schema,
        )


def _solve_blocks(
    seeds: DataFrame, edges: DataFrame, solver: Solver, schema: str
) -> DataFrame:
    def solve_block(
        key: tuple, block_seeds: pa.Table, block_edges: pa.Table
    ) -> pa.Table:
        result = solver(block_seeds, block_edges)
        for name, value in zip(BLOCK_KEYS, key):
            result = result.append_column(name, pa.repeat(value, result.num_rows))
        return result

    # Seeds may share lineage with the edges. Re-alias them, as cogroup needs distinct column references on each side.
    seeds = seeds.toDF(*seeds.columns)
    cogrouped = (
        spread_by(seeds, *BLOCK_KEYS)
        .groupBy(*BLOCK_KEYS)
        .cogroup(spread_by(edges, *BLOCK_KEYS).groupBy(*BLOCK_KEYS))
    )
    return materialize(
        cogrouped.applyInArrow(solve_block, f"{schema}, graph string, block bigint")
    )
