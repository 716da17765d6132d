"""Streaming sessionization of board polls, per device and station.

Requests may arrive out of order, and a single request can merge two old sessions, so no watermark is
used to close sessions. They are stored as a changelog, in which each micro-batch retracts the sessions
that it extends and inserts the merged ones.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from stopwise.schema import FEED_COL, STATION_KEY
from stopwise.sources.tables import stream_requests
from stopwise.streaming.demand import is_late
from stopwise.streaming.runner import deduplicate_requests, start
from stopwise.streaming.stores import BatchLog
from stopwise.workspace import materialize, resolve_output_folder

GAP_SECONDS = 90

_GAP_MICROS = GAP_SECONDS * 1_000_000
_SESSION_KEY = ["viewer_id", *STATION_KEY]
_SESSION_COLUMNS = [*_SESSION_KEY, "started_at", "ended_at", "requests"]


def _compact_changes(changes: DataFrame) -> DataFrame:
    """Return the net change per session, dropping inserts and retractions that cancel out."""
    return (
        changes.groupBy(*_SESSION_COLUMNS)
        .agg(F.sum("change").cast("int").alias("change"))
        .filter("change != 0")
    )


def _session_changelog(spark: SparkSession, root: str) -> BatchLog:
    schema = (
        f"viewer_id bigint, {FEED_COL} string, stop_id string, started_at timestamp, ended_at timestamp,"
        " requests bigint, change int"
    )
    return BatchLog(spark, f"{root}/session_changes", schema, fold=_compact_changes)


def _get_current_sessions(changes: DataFrame) -> DataFrame:
    return _compact_changes(changes).filter("change > 0").drop("change")


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Read the current sessions, including those that are still open."""
    return _get_current_sessions(_session_changelog(spark, root).read())


def _aggregate_request_spans(requests: DataFrame) -> DataFrame:
    """Pre-aggregate requests into time buckets to reduce the rows from high-volume devices.

    A bucket is one session gap long, so its requests always belong to the same session.
    """
    time_bucket = floor(unix_seconds("as_of") / GAP_SECONDS)
    by_bucket = requests.withColumnRenamed("category", FEED_COL).groupBy(
        *_SESSION_KEY, time_bucket
    )
    return by_bucket.agg(
        F.min("as_of").alias("started_at"),
        F.max("as_of").alias("ended_at"),
        count("*").alias("requests"),
    ).select(*_SESSION_COLUMNS)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans of the same viewer and station that overlap or are at most GAP_SECONDS apart."""
    window = Window.partitionBy(*_SESSION_KEY).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap",
            unix_micros("started_at") - unix_micros(max_previous_end) > _GAP_MICROS,
        )
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy(*_SESSION_KEY, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
        )
        .select(*_SESSION_COLUMNS)
    )


def start_viewer_sessions(
    requests: DataFrame,
    root: str,
    interval: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Keep viewer sessions up to date, excluding late requests and those without a `viewer_id`."""
    changelog = _session_changelog(requests.sparkSession, root)

    def update_sessions(new_requests: DataFrame, epoch_id: int) -> None:
        earliest, latest = new_requests.agg(
            unix_micros(F.min("as_of")), unix_micros(F.max("as_of"))
        ).first()
        if earliest is None:
            return
        # Only sessions within one gap of this micro-batch's time range can change; predicate pushdown skips the rest.
        candidates = changelog.before(epoch_id).filter(
            f"ended_at >= timestamp_micros({earliest - _GAP_MICROS})"
            f" AND started_at <= timestamp_micros({latest + _GAP_MICROS})"
        )
        spans = _aggregate_request_spans(new_requests)
        affected = materialize(
            _get_current_sessions(
                candidates.join(
                    spans.select(*_SESSION_KEY).distinct(), _SESSION_KEY, "left_semi"
                )
            )
        )
        merged = merge_spans(affected.unionByName(spans))
        changelog.write(
            epoch_id,
            merged.withColumn("change", lit(1)).union(
                affected.withColumn("change", lit(-1))
            ),
        )

    eligible_requests = requests.filter(col("viewer_id").isNotNull() & ~is_late())
    return start(
        deduplicate_requests(eligible_requests, ["request_id"], horizon),
        root,
        update_sessions,
        interval,
    )


def stream_viewer_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the request log into viewing sessions, to count visits rather than individual board polls."""
    root = resolve_output_folder(spark, "stream_viewer_sessions", output_dir)
    requests = stream_requests(spark, data_dir)
    start_viewer_sessions(requests, root).awaitTermination()
    return read_sessions(spark, root)
