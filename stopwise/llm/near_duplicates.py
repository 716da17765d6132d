"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets are first collapsed into one node. Nodes that match on a band share
a bucket. A cluster of near duplicates produces largely the same bucket in every band, so those buckets are
merged into one pool. A pool's nodes are compared in tiles of bounded size, where pairs are pruned by
signature. Text is joined only for nodes in a surviving pair, once per tile, and each tile emits only the
edges of a spanning forest. Candidate pairs are never materialized as rows.

A pool too large for one tile is first split into overlapping slices, which connects a large cluster of
near duplicates in linear time. Every member outside the pool's largest component is then compared with
all members of other components, so slicing loses no connectivity.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from stopwise.llm.batches import (
    MAX_SLICE_BYTES,
    to_binary_array,
    to_list_array,
    flatten_text_bytes,
    make_batch_mapper,
    lengths_to_offsets,
    make_text_udf,
    concat_ranges,
    slice_by_weight,
)
from stopwise.llm.minhash import MinHashConfig, prune_candidate_pairs
from stopwise.llm.tables import pack_rows, document_key, materialize_step, unpack_rows
from stopwise.operators.components import connected_components
from stopwise.operators.joins import balanced_join
from stopwise.workspace import compute_task_count

# Target nodes per pool slice. A long text counts as one node per NODE_BYTES, which bounds a tile's text size.
SLICE_NODES = 512
NODE_BYTES = 8192

# One in this many nodes is replicated to its parent slice, so the slices of a large pool overlap as a tree.
_PROBE_WEIGHT_DIVISOR = 16
_PAIR_BATCH_SIZE = 100_000
_TILE_MEMBERS_PER_TASK = 2_500
_POOL_KEYS = ["pivot", "bucket"]


def _compute_sketches(texts: pa.Array, similarity: MinHashConfig) -> pa.Array:
    shingle_sets = similarity.shingle_sets(texts)
    signatures = similarity.signatures(shingle_sets).ravel()
    fields = {
        "n_shingles": pa.array(
            [len(shingles) for shingles in shingle_sets], pa.int64()
        ),
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        ),
        "signature": to_binary_array(
            signatures, np.arange(len(shingle_sets) + 1) * similarity.signature_size
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _flatten_tile_members(batch: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened members of a batch of tiles and each tile's offset into them."""
    return batch["members"].flatten(), lengths_to_offsets(
        batch["members"].value_lengths().to_numpy()
    )


def _prune_tile_pairs(
    batch: pa.RecordBatch, bounds: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    """Prune pairs by signature and emit a row for each member that is in a surviving pair.

    Within a tile, each query member (`asks`) is paired with every target member (`answers`) of higher
    `rank`. The `partners` column holds the positions (`place`) of a member's surviving targets.
    """
    members, offsets = _flatten_tile_members(batch)
    tile_index = np.repeat(np.arange(len(batch)), np.diff(offsets))
    queries, targets = (
        np.flatnonzero(members.field(role).to_numpy(False))
        for role in ("asks", "answers")
    )
    query_offsets = np.searchsorted(queries, offsets)
    target_offsets = np.searchsorted(targets, offsets)
    signatures = flatten_text_bytes(members.field("signature"))[0].reshape(
        len(members), -1
    )
    rank = members.field("rank").to_numpy()
    target_counts = np.diff(target_offsets)
    for tiles in slice_by_weight(
        np.diff(query_offsets) * target_counts, _PAIR_BATCH_SIZE
    ):
        left = queries[query_offsets[tiles.start] : query_offsets[tiles.stop]]
        right = targets[
            concat_ranges(
                target_offsets[tile_index[left]], target_counts[tile_index[left]]
            )
        ]
        pairs = np.column_stack(
            [np.repeat(left, target_counts[tile_index[left]]), right]
        )
        left, right = prune_candidate_pairs(
            signatures, pairs[rank[pairs[:, 0]] < rank[right]], bounds
        ).T
        survivors = np.union1d(left, right)
        yield pa.record_batch(
            {
                "tile": batch["tile"].take(tile_index[survivors]),
                "node": members.field("node").take(survivors),
                "place": survivors.astype(np.int32),
                "partners": to_list_array(
                    right.astype(np.int32),
                    np.append(np.searchsorted(left, survivors), len(left)),
                ),
            }
        )


def _verify_candidates(
    batch: pa.RecordBatch, similarity: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    members, offsets = _flatten_tile_members(batch)
    nodes = members.field("node").to_numpy()
    positions = members.field("place").to_numpy()
    texts = members.field("text")
    partners = members.field("partners")
    for tiles in slice_by_weight(
        np.add.reduceat(pc.binary_length(texts).to_numpy(), offsets[:-1]),
        MAX_SLICE_BYTES,
    ):
        base_offset, edges = offsets[tiles.start], []
        shingle_sets = similarity.shingle_sets(texts[base_offset : offsets[tiles.stop]])
        for start, end in zip(offsets[tiles], offsets[1:][tiles]):
            candidates = [
                np.searchsorted(positions[start:end], targets.values.to_numpy())
                for targets in partners[start:end]
            ]
            tile_edges = similarity.spanning_links(
                shingle_sets[start - base_offset : end - base_offset], candidates
            )
            edges += [
                (nodes[start + src], nodes[start + dst]) for src, dst in tile_edges
            ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
        )


def _find_verified_edges(
    tile_members: DataFrame, candidates: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the verified edges within each tile, given member rows (`tile`, `node`, `rank`, `asks`, `answers`)."""
    num_partitions = compute_task_count(
        tile_members.sparkSession, tile_members.count(), _TILE_MEMBERS_PER_TASK
    )

    def group_by_tile(df: DataFrame, *member_cols: str) -> DataFrame:
        members = sort_array(collect_list(struct(*member_cols))).alias("members")
        return df.repartition(num_partitions, "tile").groupBy("tile").agg(members)

    prune = make_batch_mapper(
        partial(_prune_tile_pairs, bounds=similarity.pruning_bounds())
    )
    with_signatures = group_by_tile(
        tile_members.join(candidates, "node"),
        "node",
        "rank",
        "asks",
        "answers",
        "signature",
    )
    survivors = with_signatures.mapInArrow(
        prune, "tile string, node long, place int, partners array<int>"
    )
    with_texts = group_by_tile(
        survivors.join(candidates, "node"), "place", "node", "partners", "text"
    )
    return materialize_step(
        with_texts.mapInArrow(
            make_batch_mapper(partial(_verify_candidates, similarity=similarity)),
            "src long, dst long",
        )
    )


def _find_shared_buckets(nodes: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return a row per node and non-singleton LSH `bucket`, with the bucket's total node weight (`mass`)."""
    band_size = similarity.band_values
    banded = nodes.withColumn(
        "band", explode(lit(list(range(similarity.bands))))
    ).select(
        "node",
        "weight",
        xxhash64(
            "band", substring("signature", col("band") * band_size + 1, band_size)
        ).alias("bucket"),
    )
    bucket_sizes = banded.groupBy("bucket").agg(
        count("*").alias("nodes"), F.sum("weight").alias("mass")
    )
    return balanced_join(
        banded, bucket_sizes.filter("nodes > 1").drop("nodes"), ["bucket"]
    )


def _assign_pools(buckets: DataFrame) -> DataFrame:
    """Return a row per node and pool, with the pool's number of `slices`. Buckets are never split across pools.

    A bucket's `pivot` is its most central member: the one with the largest total bucket weight over all bands
    (`company`). Buckets with the same pivot are merged into one pool, unless they overlap so little that
    keeping them separate produces fewer pairs.
    """
    centrality = F.sum("mass").over(Window.partitionBy("node"))
    pivot = F.max(struct("company", "node"))["node"].alias("pivot")
    pivots = buckets.withColumn("company", centrality).groupBy("bucket").agg(pivot)
    members = materialize_step(
        balanced_join(buckets, pivots, ["bucket"])
        .groupBy("pivot", "node", "weight")
        .agg(
            collect_list(struct("bucket", "mass")).alias("apart"),
            F.sum("mass").alias("company"),
        )
    )
    merged_pools = (
        members.groupBy("pivot")
        .agg(
            F.sum("weight").alias("mass"),
            expr("sum(double(company) * weight) AS pairs_apart"),
        )
        .filter((col("mass") <= SLICE_NODES) | (F.pow("mass", 2) <= col("pairs_apart")))
        .selectExpr("pivot", "array(struct(0L AS bucket, mass)) AS together")
    )
    pools = balanced_join(members, merged_pools, ["pivot"], "left")
    pools = pools.select(
        "pivot", "node", "weight", inline(coalesce("together", "apart"))
    )
    return pools.withColumn("slices", ceil(col("mass") / SLICE_NODES)).drop("mass")


def _hash_to_slice(slice_count_col: str) -> Column:
    return pmod(xxhash64("node", *_POOL_KEYS), slice_count_col)


def _all_slice_ids(slice_count_col: str) -> Column:
    return sequence(lit(0), col(slice_count_col) - 1)


def _build_intra_slice_tiles(pools: DataFrame) -> DataFrame:
    """Build one all-pairs tile per slice. The pivot is replicated to every slice of its pool."""
    slice_id = _hash_to_slice("slices")
    copy_to_parent = (slice_id > 0) & (
        pmod(xxhash64(*_POOL_KEYS, "node"), lit(_PROBE_WEIGHT_DIVISOR)) == 0
    )
    slice_ids = (
        when(col("node") == col("pivot"), _all_slice_ids("slices"))
        .when(copy_to_parent, array(slice_id, shiftright(slice_id, 1)))
        .otherwise(array(slice_id))
    )
    return (
        pools.withColumn("slice", explode(slice_ids))
        .select(
            concat_ws(":", *_POOL_KEYS, "slice").alias("tile"),
            "node",
            col("node").alias("rank"),
        )
        .withColumns({"asks": lit(True), "answers": lit(True)})
    )


def _build_cross_slice_tiles(large_pools: DataFrame, labels: DataFrame) -> DataFrame:
    """Build tiles that pair the members outside each pool's largest component with all members of the pool."""
    members = large_pools.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    component_weights = members.groupBy(*_POOL_KEYS, "label").agg(
        F.sum("weight").alias("weight")
    )
    pool_stats = component_weights.groupBy(*_POOL_KEYS).agg(
        F.max(struct("weight", "label"))["label"].alias("core"),
        ceil((F.sum("weight") - F.max("weight")) / SLICE_NODES).alias("outer_slices"),
    )
    members = materialize_step(
        balanced_join(members, pool_stats.filter("outer_slices > 0"), _POOL_KEYS)
    )

    def assign_tiles(df: DataFrame, is_query: bool) -> DataFrame:
        hashed_axis, replicated_axis = (
            ("outer_slices", "slices") if is_query else ("slices", "outer_slices")
        )
        tile_coords = {
            hashed_axis: _hash_to_slice(hashed_axis),
            replicated_axis: col("other"),
        }
        return df.withColumn("other", explode(_all_slice_ids(replicated_axis))).select(
            concat_ws(
                ":", *_POOL_KEYS, tile_coords["outer_slices"], tile_coords["slices"]
            ).alias("tile"),
            "node",
            when(col("label") != col("core"), col("label"))
            .otherwise(np.iinfo(np.int64).max)
            .alias("rank"),
            lit(is_query).alias("asks"),
            lit(not is_query).alias("answers"),
        )

    return assign_tiles(members.filter("label != core"), is_query=True).union(
        assign_tiles(members, is_query=False)
    )


def _label_components(edges: DataFrame) -> DataFrame:
    graph_edges = edges.selectExpr(
        "'' AS graph", "string(src) AS src", "string(dst) AS dst"
    )
    return materialize_step(
        connected_components(graph_edges).selectExpr(
            "bigint(node) AS node", "bigint(component) AS label"
        )
    )


def _cluster_nodes(
    nodes: DataFrame, docs: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the connected component `label` of each node, omitting singletons."""
    pools = materialize_step(
        _assign_pools(materialize_step(_find_shared_buckets(nodes, similarity)))
    )
    texts = docs.select(document_key().alias("key"), "text")
    candidates = materialize_step(
        nodes.join(pools, "node", "left_semi")
        .join(texts, "key")
        .dropDuplicates(["key"])
    )
    edges = _find_verified_edges(
        _build_intra_slice_tiles(pools), candidates, similarity
    )
    labels = _label_components(edges)
    large_pools = pools.filter("slices > 1")
    if large_pools.isEmpty():
        return labels
    cross_slice_edges = _find_verified_edges(
        _build_cross_slice_tiles(large_pools, labels), candidates, similarity
    )
    return (
        labels
        if cross_slice_edges.isEmpty()
        else _label_components(edges.union(cross_slice_edges))
    )


def _assign_duplicate_clusters(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    sketch_udf = make_text_udf(
        partial(_compute_sketches, similarity=similarity),
        "n_shingles long, digest binary, signature binary",
    )
    weight = least(ceil(octet_length("text") / NODE_BYTES), lit(SLICE_NODES // 2))
    with_sketches = docs.select(
        document_key().alias("key"),
        weight.alias("weight"),
        sketch_udf("text").alias("sketch"),
    )
    sketches = materialize_step(with_sketches.select("key", "weight", "sketch.*"))
    nodes = materialize_step(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("key.doc_id").alias("first_id"),
            F.min(struct("key", "weight", "signature")).alias("sample"),
        )
        .select(
            "digest",
            "first_id",
            "sample.*",
            monotonically_increasing_id().alias("node"),
        )
    )
    labelled = nodes.join(
        _cluster_nodes(nodes, docs, similarity), "node", "left"
    ).select("digest", "first_id", coalesce("label", "node").alias("label"))
    with_min_ids = balanced_join(
        labelled,
        labelled.groupBy("label").agg(F.min("first_id").alias("least_id")),
        ["label"],
    )
    component_id = coalesce("least_id", "key.doc_id")
    result_cols = component_id.alias("component_id"), component_id.eqNullSafe(
        col("key.doc_id")
    ).alias("kept")
    return balanced_join(sketches, with_min_ids, ["digest"], "left").select(
        "key", "n_shingles", *result_cols
    )


def near_duplicate_clusters(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if the row has that id.

    A null or blank text has no shingles and matches nothing. A row with a null id is matched like any
    other, but is kept only if its component has no non-null id. Rows that share an id are clustered
    independently by their own text.
    """
    return _assign_duplicate_clusters(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the original rows that `near_duplicate_clusters` marks as `kept`, deduplicated by id and text."""
    kept = _assign_duplicate_clusters(docs, similarity).filter("kept")
    return unpack_rows(
        pack_rows(docs, key=document_key())
        .join(kept, "key", "left_semi")
        .dropDuplicates(["key"])
    )
