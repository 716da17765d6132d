"""Multi-source shortest paths over static and time-dependent (timetabled) edges."""

import heapq
import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from stopwise.operators.blocks import BLOCK_KEYS, Blocks, factorize_nodes
from stopwise.operators.components import NODE_KEYS
from stopwise.workspace import materialize, release, union_materialized

log = logging.getLogger(__name__)

# An edge can be entered at first_entry + n * period, up to last_entry. These defaults allow entry at any time.
_UNBOUNDED_TIME_WINDOW = {"first_entry": -(2**60), "last_entry": 2**60, "period": 1}

_UNREACHED = (2**62, 0)
_LABEL_COLUMNS = ["node", "cost", "steps", "via"]
_LABEL_SCHEMA = "node string, cost bigint, steps bigint, via string, is_own boolean"


def _run_block_dijkstra(step: int, labels: pa.Table, edges: pa.Table) -> pa.Table:
    """Run Dijkstra on one block, seeded with the `is_new` labels that improve on known ones. Return the improved labels."""
    node_ids, (src, dst, label_nodes) = factorize_nodes(
        edges["src"], edges["dst"], labels["node"]
    )
    src_order = np.argsort(src)
    offsets = np.searchsorted(src[src_order], np.arange(len(node_ids) + 1))
    adjacency = np.column_stack(
        [
            dst,
            *(edges[column].to_numpy() for column in ("cost", *_UNBOUNDED_TIME_WINDOW)),
        ]
    )[src_order]

    costs, step_counts, is_new = (
        labels[column].to_numpy() for column in ("cost", "steps", "is_new")
    )
    label_order = np.lexsort((is_new, step_counts, costs))
    best_rows = label_order[np.unique(label_nodes[label_order], return_index=True)[1]]
    best = dict(
        zip(
            label_nodes[best_rows].tolist(),
            zip(costs[best_rows].tolist(), step_counts[best_rows].tolist()),
        )
    )
    seed_rows = best_rows[is_new[best_rows]]
    predecessors = {}
    queue = sorted((*best[node], node) for node in label_nodes[seed_rows].tolist())
    while queue:
        cost, steps, node = heapq.heappop(queue)
        if best[node] < (cost, steps):
            continue
        for neighbor, edge_cost, first_entry, last_entry, period in adjacency[
            offsets[node] : offsets[node + 1]
        ].tolist():
            entry_time = max(first_entry, cost + (first_entry - cost) % period)
            label = (entry_time + edge_cost, steps + step)
            if entry_time <= last_entry and label < best.get(neighbor, _UNREACHED):
                best[neighbor], predecessors[neighbor] = label, node
                heapq.heappush(queue, (*label, neighbor))

    nodes, via_nodes = (
        node_ids.take(pa.array(list(codes), pa.int64()))
        for codes in (predecessors, predecessors.values())
    )
    costs, step_counts = (
        pa.array([best[node][i] for node in predecessors], pa.int64()) for i in range(2)
    )
    local_labels = pa.table([nodes, costs, step_counts, via_nodes], _LABEL_COLUMNS)
    improved = pa.concat_tables(
        [
            local_labels,
            labels.select(_LABEL_COLUMNS).take(seed_rows).cast(local_labels.schema),
        ]
    )
    return improved.append_column(
        "is_own", pa.array(np.arange(len(improved)) < len(local_labels))
    )


def _relax_until_converged(step: int, blocks: Blocks, sources: DataFrame) -> DataFrame:
    """Return every label that was an improvement in its block in any pass. Each pass writes only its own improvements."""
    relax_block = partial(_run_block_dijkstra, step)
    seeds = sources.selectExpr(
        *NODE_KEYS,
        "bigint(cost) AS cost",
        "0L AS steps",
        "string(NULL) AS via",
        "true AS is_new"
    )
    passes = [blocks.first_pass(seeds, relax_block, _LABEL_SCHEMA)]
    while True:
        updates = blocks.at_gates(
            passes[-1].filter("is_own").withColumnRenamed("block", "sender")
        ).filter("block != sender")
        messages = materialize(
            updates.selectExpr(*BLOCK_KEYS, *_LABEL_COLUMNS, "true AS is_new")
        )
        if messages.isEmpty():
            log.debug("Paths settled after %d passes", len(passes))
            return union_materialized(passes)
        known_labels = union_materialized(passes).selectExpr(
            *BLOCK_KEYS, *_LABEL_COLUMNS, "false AS is_new"
        )
        passes.append(
            blocks.next_pass(messages, relax_block, _LABEL_SCHEMA, memory=known_labels)
        )
        release(messages)


def shortest_paths(
    edges: DataFrame, sources: DataFrame, count_steps: bool = False
) -> DataFrame:
    """Return the minimum `cost` of each reachable node and its predecessor, `via`.

    `edges` has graph, src, dst, a non-negative `cost` and `locality`; it should be materialized or cheap
    to recompute. An edge with first_entry, last_entry and period can be entered only at those times.
    `sources` is unique on graph and node and holds the initial `cost`; `via` is null at a source.
    `count_steps` adds the fewest `steps` among minimum-cost paths, which can need more passes on a large graph.
    """
    time_window_cols = {
        column: (
            coalesce(column, lit(default)) if column in edges.columns else lit(default)
        )
        for column, default in _UNBOUNDED_TIME_WINDOW.items()
    }
    updates = _relax_until_converged(
        int(count_steps), Blocks.of(edges.withColumns(time_window_cols)), sources
    )
    labels = (
        updates.groupBy(*NODE_KEYS)
        .agg(F.min(struct("cost", "steps", "via")).alias("label"))
        .select(*NODE_KEYS, "label.*")
    )
    return labels if count_steps else labels.drop("steps")
