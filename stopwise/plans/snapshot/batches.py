"""Batch selection from the load history.

The current batch is the maximum batch id per feed, computed separately for each table. Load timestamps
are ignored, and a table missing from the latest delivery falls back to an earlier batch.
"""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, row_number, struct

from stopwise.operators.joins import balanced_join
from stopwise.schema import BATCH_KEY, FEED_COL, Tables
from stopwise.sources.tables import read_history, union_all
from stopwise.workspace import materialize

TABLE_BATCH_KEY = ["table_name", *BATCH_KEY]

# Always true, but nondeterministic, which stops Spark from pushing downstream filters below the join.
_OPTIMIZER_BARRIER = "spark_partition_id() >= 0"

_LINEAGE_COLS = ["_category", "_batch_id"]


def rename_lineage_columns(raw_df: DataFrame) -> DataFrame:
    """Rename the raw feed and batch lineage columns to their output names."""
    return raw_df.withColumnsRenamed({"_category": FEED_COL, "_batch_id": "batch_id"})


def select_lineage(history: Tables) -> DataFrame:
    """Select the table name, feed, batch id and `_loaded_at` of every raw row. No other columns are read."""
    return union_all(
        raw_df.selectExpr(
            f"'{table}' AS table_name",
            f"_category AS {FEED_COL}",
            "_batch_id AS batch_id",
            "_loaded_at",
        )
        for table, raw_df in history.items()
    )


def count_batch_rows(history: Tables) -> DataFrame:
    """Return the `row_count` per table, feed and batch."""
    return (
        select_lineage(history)
        .groupBy(*TABLE_BATCH_KEY)
        .agg(count("*").alias("row_count"))
    )


def newest(batches: DataFrame) -> DataFrame:
    """Return the maximum batch id per table and feed."""
    return batches.groupBy("table_name", FEED_COL).agg(
        F.max("batch_id").alias("batch_id")
    )


def get_current_batches(history: Tables) -> DataFrame:
    """Return the current batch id per table and feed."""
    # Reference the counts, or Spark would take the max directly over the raw rows, which sorts them all for strings.
    return newest(count_batch_rows(history).filter("row_count > 0"))


def number_batches(raw_df: DataFrame) -> DataFrame:
    """Return a table's batches with a 1-based `batch_number` per feed and the `next_batch_id`."""
    feed_window = Window.partitionBy(FEED_COL).orderBy("batch_id")
    batches = rename_lineage_columns(raw_df).select(*BATCH_KEY).distinct()
    return batches.withColumns(
        {
            "batch_number": row_number().over(feed_window),
            "next_batch_id": lead("batch_id").over(feed_window),
        }
    )


def filter_to_batches(history: Tables, batches: DataFrame) -> Tables:
    """Filter each table to the (table_name, source_category, batch_id) keys in `batches`.

    The keys are materialized before the join, so Spark broadcasts them only if their actual size allows. The
    minimum batch id is pushed down to the Parquet reader, which skips all earlier history. Downstream
    operations, such as validation and casting, never run on superseded rows.
    """
    observation = Observation()
    batch_keys = batches.selectExpr(
        "table_name", f"{FEED_COL} AS _category", "batch_id AS _batch_id"
    )
    materialized_keys = materialize(
        batch_keys.observe(observation, F.min("_batch_id").alias("oldest"))
    )
    is_recent = col("_batch_id") >= (observation.get["oldest"] or "")

    def filter_table(table: str) -> DataFrame:
        table_keys = materialized_keys.filter(col("table_name") == table)
        return balanced_join(
            history[table].filter(is_recent), table_keys, _LINEAGE_COLS, "left_semi"
        ).filter(_OPTIMIZER_BARRIER)

    return {
        table: filter_table(table).select(*raw_df.columns)
        for table, raw_df in history.items()
    }


def get_current_rows(history: Tables) -> Tables:
    """Return the raw rows of each table's current batches."""
    return filter_to_batches(history, get_current_batches(history))


def describe_snapshot(history: Tables) -> DataFrame:
    """Summarize the current batch and superseded rows per feed and table, flagging fallbacks to older batches."""
    current_batch = F.max(struct("batch_id", "row_count"))
    table_stats = (
        count_batch_rows(history)
        .groupBy(FEED_COL, "table_name")
        .agg(
            current_batch["batch_id"].alias("batch_id"),
            current_batch["row_count"].alias("row_count"),
            (F.sum("row_count") - current_batch["row_count"]).alias("superseded_rows"),
            count("*").alias("batch_count"),
        )
    )
    return table_stats.withColumn(
        "is_fallback",
        col("batch_id") < F.max("batch_id").over(Window.partitionBy(FEED_COL)),
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batch each table is served from, to identify feeds with stale tables."""
    return describe_snapshot(read_history(spark, data_dir))
