"""Departure boards computed from a stream of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopwise.plans.boards.candidates import (
    BOARD_TABLES,
    BoardSchedule,
    build_board_schedule,
)
from stopwise.plans.boards.lookup import board_rows, localize_requests
from stopwise.plans.boards.requests import select_request_params
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import Tables
from stopwise.sources.tables import stream_requests
from stopwise.streaming.runner import deduplicate_requests, start
from stopwise.streaming.stores import BatchLog
from stopwise.workspace import materialize, resolve_output_folder, run_concurrently

_RESPONSE_SCHEMA = (
    "request_id bigint, position int, route_id string, line_short_name string, line_long_name string,"
    " color string, headsign string, scheduled_time string, minutes_away bigint"
)


def open_response_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, f"{root}/answers", _RESPONSE_SCHEMA)


def start_board_stream(
    requests: DataFrame,
    tables: Tables,
    root: str,
    interval: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Start a stream that responds to each request once, based on event time rather than processing time.

    The schedule is joined and materialized once at startup; restart the stream to serve a newer one.
    """
    response_log = open_response_log(requests.sparkSession, root)
    schedule = BoardSchedule(
        *run_concurrently(
            requests.sparkSession, materialize, build_board_schedule(tables)
        )
    )

    def write_responses(new_requests: DataFrame, epoch_id: int) -> None:
        # The micro-batch is already materialized and deduplicated.
        response_log.write(epoch_id, board_rows(schedule, new_requests))

    projected = (
        requests.drop("viewer_id")
        if horizon
        else requests.drop("viewer_id", "logged_at")
    )
    return start(
        localize_requests(
            select_request_params(
                deduplicate_requests(projected, ["request_id"], horizon)
            )
        ),
        root,
        write_responses,
        interval,
    )


def stream_boards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the request log, in which open boards poll every 30 seconds, and return the stored responses."""
    root = resolve_output_folder(spark, "stream_boards", output_dir)
    requests = stream_requests(spark, data_dir)
    start_board_stream(
        requests, read_current(spark, data_dir, *BOARD_TABLES), root
    ).awaitTermination()
    return open_response_log(spark, root).read()
