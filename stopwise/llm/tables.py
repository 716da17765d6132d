"""Helpers for reading corpus tables and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from stopwise.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_step(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage and let Spark clean up its shuffle files right afterwards."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def document_key(*extra_columns: str) -> Column:
    """Build a null-safe document join key, with a content hash to distinguish texts that share an id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text", *extra_columns).alias("content"),
    )


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `row` struct and add `columns` alongside it, avoiding column name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct created by `pack_rows`, adding or replacing `columns`."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
