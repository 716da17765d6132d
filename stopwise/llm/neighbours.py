"""Approximate nearest neighbour search by inner product, using a sharded LSH forest.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each shard builds
its own forest. Every query block is searched against every shard, which emits only the top-k matches per query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from stopwise.llm.prefix_forest import Forest, ForestSearch, generate_hyperplanes
from stopwise.llm.tables import materialize_step
from stopwise.operators.joins import balanced_join
from stopwise.workspace import spread_by

# Approximate number of vectors and queries per task. Shards shrink, down to the minimum, to make use of idle cores.
SHARD_VECTORS = 16_384
MIN_SHARD_VECTORS = 1024
BLOCK_QUERIES = 8192

_QUERY_BATCH_SIZE = 256
_INDEX_ARRAY_DTYPES = {
    "ids": np.int64,
    "vectors": np.float64,
    "strings": np.uint64,
    "rows": np.int32,
}
_INDEX_SCHEMA = f"dimensions long, shard long, trees long, seed long, {', '.join(f'{name} binary' for name in _INDEX_ARRAY_DTYPES)}"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "bigint(size(embedding)) AS dimensions"
    )


def _assign_buckets(
    vectors: DataFrame, name: str, num_buckets: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with a hash bucket in column `name`, and the bucket count (`lots`) per dimensionality."""
    bucket_counts = materialize_step(
        vectors.groupBy("dimensions").agg(num_buckets.alias("lots"))
    )
    bucketed = balanced_join(vectors, bucket_counts, ["dimensions"]).withColumn(
        name, pmod(xxhash64("vec_id"), "lots")
    )
    return bucketed.drop("lots"), bucket_counts


def _replicate_across_buckets(
    rows: DataFrame, bucket_counts: DataFrame, name: str
) -> DataFrame:
    bucket_id = explode(sequence(lit(0), col("lots") - 1))
    return balanced_join(rows, bucket_counts, ["dimensions"]).select(
        *rows.columns, bucket_id.alias(name)
    )


def _to_embedding_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    ids = rows["vec_id"].to_numpy()
    vectors = (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(ids), -1)
    )
    order = np.lexsort([*vectors.T[::-1], ids])
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, vectors[order[first_indices]]


def build_index(vectors: DataFrame, trees: int = 128, seed: int = 0) -> DataFrame:
    """Index every valid (`vec_id`, `embedding`) row. The result has one row per shard and can be saved as Parquet.

    A row is skipped if its id or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensionality are indexed separately. Duplicate ids keep only
    their lexicographically smallest vector.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        dimensions = rows["dimensions"][0].as_py()
        shard = rows["shard"][0].as_py()
        forest = Forest.grow(
            *_to_embedding_matrix(rows), generate_hyperplanes(dimensions, trees, seed)
        )
        metadata = {
            "dimensions": dimensions,
            "shard": shard,
            "trees": trees,
            "seed": seed,
        }
        return pa.Table.from_pylist(
            [
                metadata
                | {
                    name: getattr(forest, name).tobytes()
                    for name in _INDEX_ARRAY_DTYPES
                }
            ]
        )

    parallelism = lit(vectors.sparkSession.sparkContext.defaultParallelism)
    num_vectors = count("*")
    num_shards = greatest(
        ceil(num_vectors / SHARD_VECTORS),
        least(parallelism, ceil(num_vectors / MIN_SHARD_VECTORS)),
    )
    sharded, _ = _assign_buckets(_filter_valid_vectors(vectors), "shard", num_shards)
    return materialize_step(
        spread_by(sharded, "dimensions", "shard")
        .groupBy("dimensions", "shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, miss_probability: float
) -> pa.Table:
    dimensions, trees, seed = (
        shard[name][0].as_py() for name in ("dimensions", "trees", "seed")
    )
    ids, vectors, hash_codes, rows = (
        np.frombuffer(shard[name][0].as_buffer(), dtype)
        for name, dtype in _INDEX_ARRAY_DTYPES.items()
    )
    forest = Forest(
        ids,
        vectors.reshape(-1, dimensions),
        hash_codes.reshape(trees, -1),
        rows.reshape(trees, -1),
    )
    hyperplanes = generate_hyperplanes(dimensions, trees, seed)
    results = []
    query_ids, queries = _to_embedding_matrix(block)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        results += ForestSearch(
            forest, hyperplanes, query_ids[batch], queries[batch], k
        ).run(miss_probability)
    matches, scores = zip(*results)
    repeated_query_ids = np.repeat(query_ids, [len(match_ids) for match_ids in matches])
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(matches),
            "score": np.concatenate(scores),
        }
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, miss_probability: float = 0.05
) -> DataFrame:
    """Return each query's approximate top `k` by inner product as (`query_id`, 1-based `rank`, `vec_id`, `score`).

    Queries follow the same schema and validation rules as the input to `build_index`. A query matches only
    vectors of the same dimensionality, and never its own id. Scores are exact, in double precision, and ties
    go to the smaller id. A true neighbour is missed with probability at most `miss_probability`; at 0 the
    search is exhaustive.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    bucketed_queries, block_counts = _assign_buckets(
        _filter_valid_vectors(queries), "block", ceil(count("*") / BLOCK_QUERIES)
    )
    shard_counts = materialize_step(
        index.groupBy("dimensions").agg((F.max("shard") + 1).alias("lots"))
    )
    group_keys = ["dimensions", "shard", "block"]

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        return _search_shard(shard, block, k, miss_probability)

    matches = (
        spread_by(_replicate_across_buckets(index, block_counts, "block"), *group_keys)
        .groupBy(*group_keys)
        .cogroup(
            spread_by(
                _replicate_across_buckets(bucketed_queries, shard_counts, "shard"),
                *group_keys,
            ).groupBy(*group_keys)
        )
        .applyInArrow(search_group, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
