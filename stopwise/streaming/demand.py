"""Streaming counts of board requests and viewers per station and 15-minute window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from stopwise.functions.keys import composite_key_sql
from stopwise.schema import FEED_COL, REQUEST_SCHEMA, STATION_KEY
from stopwise.sources.tables import stream_requests
from stopwise.streaming.runner import deduplicate_requests, start
from stopwise.streaming.stores import BatchLog
from stopwise.workspace import resolve_output_folder

WINDOW = "15 minutes"
LATE_AFTER_SECONDS = 3600


def is_late() -> Column:
    """Return whether a request was logged too long after its event time, regardless of arrival order."""
    return (
        unix_micros("logged_at") - unix_micros("as_of") > LATE_AFTER_SECONDS * 1_000_000
    )


def late_requests(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, f"{root}/late_requests", REQUEST_SCHEMA)


def _sum_increments(increments: DataFrame) -> DataFrame:
    by_window = increments.groupBy(*STATION_KEY, "window_start")
    return by_window.agg(
        F.sum("requests").alias("requests"), F.sum("viewers").alias("viewers")
    )


def _open_increment_log(spark: SparkSession, root: str) -> BatchLog:
    schema = f"{FEED_COL} string, stop_id string, window_start timestamp, requests bigint, viewers bigint"
    return BatchLog(spark, f"{root}/demand_increments", schema, fold=_sum_increments)


def read_stored_demand(spark: SparkSession, root: str) -> DataFrame:
    """Read the current counts, including those of windows that are still open."""
    return _sum_increments(_open_increment_log(spark, root).read())


def start_demand_stream(
    requests: DataFrame,
    root: str,
    interval: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Count requests and exact distinct viewers per station and window, writing late requests to a separate log.

    Each request is expanded into two events: the request itself, and its viewer's visit to the station in that
    window. After deduplication, both counts are additive, so a busy station needs no aggregation state.
    """
    late_log = late_requests(requests.sparkSession, root)
    increment_log = _open_increment_log(requests.sparkSession, root)
    windowed = requests.withColumns(
        {"window_start": window("as_of", WINDOW)["start"], "is_late": is_late()}
    )
    visit_key_sql = f"concat(unix_seconds(window_start), ' ', {composite_key_sql('category', 'stop_id')})"
    stack_sql = f"stack(2, request_id, NULL, if(is_late, NULL, viewer_id), {visit_key_sql}) AS (id, visit)"
    events = windowed.selectExpr("*", stack_sql).filter("id IS NOT NULL")

    def process_batch(new_events: DataFrame, epoch_id: int) -> None:
        late_log.write(epoch_id, new_events.filter("is_late").select(*requests.columns))
        by_window = new_events.filter("NOT is_late").groupBy(
            col("category").alias(FEED_COL), "stop_id", "window_start"
        )
        counts = by_window.agg(
            count_if(isnull("visit")).alias("requests"), count("visit").alias("viewers")
        )
        increment_log.write(epoch_id, counts)

    return start(
        deduplicate_requests(events, ["id", "visit"], horizon),
        root,
        process_batch,
        interval,
    )


def stream_station_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the request log into 15-minute demand counts per station, to track where riders are waiting."""
    root = resolve_output_folder(spark, "stream_station_demand", output_dir)
    requests = stream_requests(spark, data_dir)
    start_demand_stream(requests, root).awaitTermination()
    return read_stored_demand(spark, root)
