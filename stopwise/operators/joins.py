"""Equi-joins and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stopwise.workspace import materialize, spread_by

TILE_ROWS = 512


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return `left.join(right, keys, how)`, planned so that adaptive query execution can always split a hot key.

    Spark splits a skewed partition only if both sides are shuffled for the join itself and nothing
    downstream relies on that shuffle. The most common case, joining rows to an aggregate on the same key,
    does not qualify and sends the whole key to one task. Adding a hash of the keys to the join keys forces
    a dedicated shuffle and lets the sort compare integers. A small side is still broadcast.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Join keys must have the same type on both sides: {', '.join(mismatched_keys)}"
        )
    left, right = (
        df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _key_hash")
        for df in (left, right)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def with_salt(rows: DataFrame, keys: Sequence[str], bucket_size: int) -> DataFrame:
    """Add a `salt` that hashes each non-null key's distinct rows by content into buckets of about `bucket_size` rows."""
    bucket_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / bucket_size).alias("_lots")
    )
    # Materialize the few hot keys so that Spark knows they are small enough to broadcast and avoids shuffling the rows.
    hot_keys = materialize(bucket_counts.filter("_lots > 1"))
    salt = pmod(xxhash64(*rows.columns), coalesce("_lots", lit(1))).alias("salt")
    return (
        balanced_join(rows, hot_keys, keys, "left")
        .dropna(subset=list(keys))
        .select(*rows.columns, salt)
    )


def tiled_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> DataFrame:
    """Inner-join two DataFrames, distributing the matches of keys that are hot on both sides across many tasks.

    Spark's built-in skew handling is based on input bytes, so it misses keys with few rows but a large
    many-to-many fan-out. Each side of a hot key is salted into buckets of about TILE_ROWS rows, and
    every pair of buckets becomes a separate join key. `row_weight` is the number of ordinary rows that one
    row counts as. Both inputs are read twice, so they should be cheap to recompute or materialized.
    """
    tile_size = max(1, TILE_ROWS // row_weight)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    hot_keys = (
        tagged_keys.groupBy(*keys)
        .agg(
            ceil(count_if("_left") / tile_size).alias("_rows"),
            ceil(count_if(~col("_left")) / tile_size).alias("_columns"),
        )
        .filter("_rows > 1 OR _columns > 1")
    )
    if hot_keys.isEmpty():
        return spread_by(left, *keys).join(right, list(keys))
    hot_keys = materialize(hot_keys)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_tile_counts = balanced_join(df, hot_keys, keys, "left").fillna(
            1, ["_rows", "_columns"]
        )
        salt = pmod(xxhash64(*df.columns), greatest(f"{salt_col}s", lit(1)))
        replica_ids = sequence(lit(0), col(f"{replica_col}s") - 1)
        tiles = with_tile_counts.filter("_rows > 0 AND _columns > 0").select(
            *df.columns, salt.alias(salt_col), explode(replica_ids).alias(replica_col)
        )
        return spread_by(tiles, *keys, "_row", "_column")

    joined = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), [*keys, "_row", "_column"]
    )
    return joined.drop("_row", "_column")
