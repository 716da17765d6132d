"""Alerts on row count anomalies between loads, computed from a stream of raw rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when
from pyspark.sql.streaming import StreamingQuery

from stopwise.plans.snapshot.batches import rename_lineage_columns
from stopwise.schema import BATCH_KEY, FEED_COL
from stopwise.sources.tables import stream_raw
from stopwise.streaming.runner import start
from stopwise.streaming.stores import FeedStore
from stopwise.workspace import resolve_output_folder

MIN_SIZE_PERCENT = 70
MAX_SIZE_PERCENT = 130

_STATUS_SCHEMA = f"{FEED_COL} string, batch_id string, row_count bigint, previous_rows bigint, status string"


def check_batch_sizes(batch_sizes: DataFrame) -> DataFrame:
    """Compare each batch's `row_count` with that of the feed's previous batch, ordered by batch ID."""
    row_count = col("row_count")
    previous_count = col("previous_rows")
    status = (
        when(previous_count.isNull(), "first")
        .when(row_count * 100 < previous_count * MIN_SIZE_PERCENT, "shrunk")
        .when(row_count * 100 > previous_count * MAX_SIZE_PERCENT, "swollen")
        .otherwise("steady")
    )
    window = Window.partitionBy(FEED_COL).orderBy("batch_id")
    return batch_sizes.withColumn(
        "previous_rows", lag(row_count).over(window)
    ).withColumn("status", status)


def _status_store(spark: SparkSession, root: str) -> FeedStore:
    return FeedStore(spark, f"{root}/load_status", _STATUS_SCHEMA)


def read_load_statuses(spark: SparkSession, root: str) -> DataFrame:
    return _status_store(spark, root).read()


def _recompute_statuses(stored: DataFrame, grown: DataFrame) -> DataFrame:
    batch_sizes = (
        stored.select(*grown.columns)
        .union(grown)
        .groupBy(*BATCH_KEY)
        .agg(F.max("row_count").alias("row_count"))
    )
    return check_batch_sizes(batch_sizes)


def start_load_alerts(
    raw: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a status for every batch, recomputing only the feeds that received new rows.

    The state is one counter per batch, so arbitrarily late rows can still correct a status.
    """
    batch_sizes = (
        rename_lineage_columns(raw)
        .groupBy(*BATCH_KEY)
        .agg(count("*").alias("row_count"))
    )
    store = _status_store(raw.sparkSession, root)
    return start(
        batch_sizes,
        root,
        lambda grown, epoch_id: store.merge(epoch_id, grown, _recompute_statuses),
        interval,
        mode="update",
    )


def stream_load_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream stop times and flag batches with anomalous row counts, such as truncated files and duplicate loads."""
    root = resolve_output_folder(spark, "stream_load_alerts", output_dir)
    raw = stream_raw(spark, data_dir, "stop_times")
    start_load_alerts(raw, root).awaitTermination()
    return read_load_statuses(spark, root)
