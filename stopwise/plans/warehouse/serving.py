"""Warehouse queries for rider-facing applications. Passing a feed restricts every scan to that feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, isnull, lit, when

from stopwise import defaults
from stopwise.functions.clock import to_local_datetime
from stopwise.functions.keys import nulls_last
from stopwise.operators.joins import balanced_join
from stopwise.plans.boards.candidates import (
    BOARD_TABLES,
    build_board_schedule,
    boards_at,
)
from stopwise.plans.boards.lookup import attach_boards, localize
from stopwise.plans.boards.requests import (
    document_fields,
    select_request_params,
    station_names,
)
from stopwise.plans.catalog.lines import LINE_DETAIL_COLUMNS, LINE_SORT_COLUMNS
from stopwise.plans.catalog.stations import STATION_DETAIL_COLUMNS, STATION_SORT_COLUMNS
from stopwise.plans.warehouse.gold import Gold
from stopwise.plans.warehouse.refresh import rebuild_serving_layer
from stopwise.plans.warehouse.silver import Silver
from stopwise.schema import FEED_COL, REQUEST_SCHEMA, STATION_KEY, Tables
from stopwise.sources import files
from stopwise.sources.sinks import write_json
from stopwise.sources.tables import read_requests
from stopwise.workspace import resolve_output_folder


def open_serving_layer(spark: SparkSession, warehouse_dir: str) -> Gold:
    """Open the serving layer of an existing warehouse without building tables or reading raw history."""
    if not files.list_names(warehouse_dir) & {"bronze", "gold"}:
        raise FileNotFoundError(
            f"There is no warehouse in {warehouse_dir}; run refresh first."
        )
    return Gold(Silver(spark, f"{warehouse_dir}/silver"), f"{warehouse_dir}/gold")


def _filter_by_feed(df: DataFrame, feed: str | None) -> DataFrame:
    return df if feed is None else df.filter(col(FEED_COL) == feed)


def query_lines(gold: Gold, feed: str | None = None) -> DataFrame:
    """Return lines with their station counts, ordered by feed, mode and short name."""
    lines = _filter_by_feed(gold.lines(), feed).select(
        FEED_COL, *LINE_DETAIL_COLUMNS, "num_stations"
    )
    return lines.orderBy(FEED_COL, *nulls_last(LINE_SORT_COLUMNS))


def query_stations(
    gold: Gold, feed: str | None = None, route_id: str | None = None
) -> DataFrame:
    """Return stations ordered by feed and name, optionally filtered to one line."""
    stations = _filter_by_feed(gold.stations(), feed).select(
        FEED_COL, *STATION_DETAIL_COLUMNS, "route_ids"
    )
    if route_id:
        stations = stations.filter(array_contains("route_ids", route_id))
    return stations.orderBy(FEED_COL, *nulls_last(STATION_SORT_COLUMNS))


def _read_board_tables(gold: Gold, feed: str | None) -> Tables:
    """Read the stored stations, routes and calendar, plus the source tables of the departures view."""
    tables = {
        **gold.silver.read(*(set(BOARD_TABLES) - {"stops"})),
        "stops": gold.stations(),
    }
    return {name: _filter_by_feed(df, feed) for name, df in tables.items()}


def query_board(
    gold: Gold,
    stop_id: str,
    moment: datetime,
    feed: str | None = None,
    limit: int = defaults.DEFAULT_BOARD_LIMIT,
) -> DataFrame:
    """Return a station's next departures as flat rows. Raises `UnknownStation` if no feed lists the station."""
    return boards_at(
        build_board_schedule(_read_board_tables(gold, feed)), moment, limit, stop_id
    ).orderBy(FEED_COL, "position")


def query_documents(
    gold: Gold, request_log: DataFrame, feed: str | None = None
) -> DataFrame:
    """Return a response document per distinct request, or nulls with a `status` of 'unknown_station' or 'bad_limit'.

    Results match the departures view, but only runs that can appear in a response are expanded.
    """
    tables = _read_board_tables(gold, feed)
    stations = station_names(tables["stops"]).withColumn("is_served", lit(True))
    requests = localize(
        balanced_join(select_request_params(request_log), stations, STATION_KEY, "left")
    )
    status = (
        when(isnull("is_served"), "unknown_station")
        .when(col("length") < 0, "bad_limit")
        .otherwise("ok")
    )
    fields = (
        when(status == "ok", value).alias(name)
        for name, value in document_fields().items()
    )
    return attach_boards(build_board_schedule(tables), requests).select(
        "request_id", *STATION_KEY, status.alias("status"), *fields
    )


def query_document(
    gold: Gold,
    feed: str,
    stop_id: str,
    moment: datetime,
    limit: int = defaults.DEFAULT_BOARD_LIMIT,
) -> DataFrame:
    """Return the response document for one station, with request ID 0. A naive `moment` is treated as local time."""
    request = (
        0,
        feed,
        stop_id,
        to_local_datetime(moment, defaults.LOCAL_TIMEZONE),
        limit,
        None,
        None,
    )
    return query_documents(
        gold, gold.spark.createDataFrame([request], REQUEST_SCHEMA), feed
    )


def warehouse_boards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
    feed: str | None = None,
    stop_id: str | None = None,
    moment: datetime = defaults.LOCAL_QUERY_TIME,
    limit: int = defaults.DEFAULT_BOARD_LIMIT,
) -> DataFrame:
    """Query the warehouse and write one JSON document per board request, with its response or an error status.

    The warehouse is built first unless `warehouse_dir` is given. If `feed` and `stop_id` are given, only
    that station is queried, using `moment` and `limit`, and the request log is ignored.
    """
    if (feed is None) != (stop_id is None):
        raise ValueError("A station is named by both its feed and its stop id.")
    folder = resolve_output_folder(spark, "warehouse_boards", output_dir)
    gold = (
        open_serving_layer(spark, warehouse_dir)
        if warehouse_dir
        else rebuild_serving_layer(spark, data_dir, folder)[0]
    )
    if stop_id is None:
        return write_json(
            query_documents(gold, read_requests(spark, data_dir)),
            f"{folder}/boards",
            compressed=True,
        )
    return write_json(
        query_document(gold, feed, stop_id, moment, limit), f"{folder}/boards"
    )
