"""Shared streaming helpers for deduplication, state store configuration and triggers."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopwise.workspace import materialize, short_lived_scratch

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _deduplicate_arrow_batches(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, so that a heavily duplicated key does not skew the shuffle.

    A batch query partially aggregates before its shuffle, but streaming deduplication has no such step.
    """

    def keep_first_per_key(batch: pa.RecordBatch) -> pa.RecordBatch:
        indexed_keys = pa.table(batch.select(key_cols)).append_column(
            "place", pa.array(np.arange(batch.num_rows))
        )
        first_indices = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
            [("place", "min")]
        )
        return batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(lambda batches: map(keep_first_per_key, batches), df.schema)


def deduplicate_requests(
    requests: DataFrame, key_cols: Sequence[str], horizon: str | None = None
) -> DataFrame:
    """Deduplicate a request stream on `key_cols`.

    By default every key stays in state, which is exact for any arrival order. If rows are known to arrive within
    some delay of their `logged_at`, such as "3 days", pass it as `horizon` to bound the state with a watermark.
    """
    requests = _deduplicate_arrow_batches(requests, key_cols)
    if horizon is None:
        return requests.dropDuplicates(list(key_cols))
    return requests.withWatermark("logged_at", horizon).dropDuplicatesWithinWatermark(
        list(key_cols)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in the block, unless the session configures another."""
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream: DataFrame,
    root: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `handler(batch_df, epoch_id)` for each micro-batch.

    `interval` is the trigger interval; without one, the query processes the available input and stops.
    A restart can replay the last micro-batch with the same epoch ID, so `handler` must be idempotent.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # Materialize first, so stateful operators run once and later steps use the session's adaptive query execution.
        with short_lived_scratch(spark):
            handler(materialize(batch_df, reader=spark), epoch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    with _use_rocksdb_state_store(spark):
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
