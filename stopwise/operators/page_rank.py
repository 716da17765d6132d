"""PageRank over many graphs at once, iterated to convergence."""

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stopwise.operators.blocks import Blocks, factorize_nodes
from stopwise.operators.components import NODE_KEYS
from stopwise.operators.joins import balanced_join
from stopwise.workspace import materialize, release, union_materialized

log = logging.getLogger(__name__)

# Every node starts with a mass of 1, so these bound the relative error of a score.
TOLERANCE = 1e-9
_BLOCK_TOLERANCE = 1e-13


def _propagate_mass(seeds: pa.Table, links: pa.Table) -> pa.Table:
    """Propagate mass within one block until it decays below tolerance or reaches a node with links in other blocks."""
    names, (src, dst, seed_indices) = factorize_nodes(
        links["src"], links["dst"], seeds["node"]
    )
    weights = links["share"].to_numpy()
    is_local = np.zeros(len(names), bool)
    is_local[src] = np.bincount(src)[src] == links["out_links"].to_numpy()

    residual = np.bincount(seed_indices, seeds["waiting"].to_numpy(), len(names))
    received = np.zeros(len(names))
    while residual.max() > _BLOCK_TOLERANCE:
        incoming = np.bincount(dst, residual[src] * weights, len(names))
        received += incoming
        residual = incoming * is_local
    return pa.table({"node": names, "mass": received, "waiting": received * ~is_local})


def _propagate_to_boundary(seeds: pa.Table, links: pa.Table) -> pa.Table:
    return (
        _propagate_mass(seeds, links)
        .filter(pc.field("waiting") > 0)
        .drop_columns("mass")
    )


def _compute_received_mass(blocks: Blocks, nodes: DataFrame) -> DataFrame:
    """Return partial `mass` rows that sum to the total mass each node receives.

    Propagation is linear, so intermediate passes only track mass between boundary nodes. The mass received
    inside the blocks is computed once at the end, from the total that passed through each boundary node.
    """
    schema = "node string, mass double, waiting double"
    first_result = pass_result = blocks.first_pass(
        nodes.withColumn("waiting", lit(1.0)), _propagate_mass, schema
    )
    messages_by_pass = []
    while True:
        residuals = (
            pass_result.filter("waiting > 0")
            .groupBy(*NODE_KEYS)
            .agg(F.sum("waiting").alias("waiting"))
        )
        messages_by_pass.append(
            materialize(blocks.at_gates(residuals.filter(col("waiting") > TOLERANCE)))
        )
        if pass_result is not first_result:
            release(pass_result)
        if messages_by_pass[-1].isEmpty():
            break
        pass_result = blocks.next_pass(
            messages_by_pass[-1], _propagate_to_boundary, "node string, waiting double"
        )
    log.debug("Mass settled after %d passes", len(messages_by_pass))
    final_result = blocks.next_pass(
        union_materialized(messages_by_pass), _propagate_mass, schema
    )
    release(*messages_by_pass)
    return first_result.union(final_result).select(*NODE_KEYS, "mass")


def page_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each node's out-degree (`out_links`) and PageRank `score`. Scores sum to 1 within each graph.

    Nodes and links (graph, src, dst, locality) must be distinct. A dangling node distributes its score
    evenly across its graph. That scales all of the graph's scores by the same factor, so dangling mass
    is dropped and the scores are normalised once at the end.
    """
    out_degrees = links.groupBy("graph", "src").agg(
        count("*").alias("out_links"), F.min("locality").alias("locality")
    )
    edges = balanced_join(
        links.select("graph", "src", "dst"), out_degrees, ["graph", "src"]
    )
    blocks = Blocks.of(
        materialize(edges.withColumn("share", damping / col("out_links")))
    )
    contributions = _compute_received_mass(blocks, nodes).union(
        nodes.selectExpr(*NODE_KEYS, "1D")
    )
    masses = contributions.groupBy(*NODE_KEYS).agg(F.sum("mass").alias("mass"))
    return (
        balanced_join(
            masses, masses.groupBy("graph").agg(F.sum("mass").alias("total")), ["graph"]
        )
        .join(out_degrees.withColumnRenamed("src", "node"), NODE_KEYS, "left")
        .selectExpr(
            *NODE_KEYS, "coalesce(out_links, 0) AS out_links", "mass / total AS score"
        )
    )
