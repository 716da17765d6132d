"""Jobs that process the board request log. Requests delivered more than once are deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from stopwise import defaults
from stopwise.functions.clock import is_iana_timezone, format_hhmmss
from stopwise.operators.joins import balanced_join
from stopwise.plans.boards.candidates import (
    BOARD_TABLES,
    BoardSchedule,
    build_board_schedule,
)
from stopwise.plans.boards.lookup import (
    attach_boards,
    board_entries,
    board_rows,
    localize_requests,
    localize,
    display_fields,
)
from stopwise.plans.snapshot.batches import rename_lineage_columns
from stopwise.plans.snapshot.typed_tables import read_current, read_current_table
from stopwise.schema import FEED_COL, STATION_KEY, Tables
from stopwise.sources.sinks import quarantine_rows, write_json
from stopwise.sources.tables import read_raw, read_requests
from stopwise.workspace import materialize, resolve_output_folder

SCHEDULE_NOTE = "These times come from the published schedule and are not live."
SHORT_WAIT_SECONDS = 600


def select_request_params(request_log: DataFrame) -> DataFrame:
    """Select the request log columns that determine a board, renaming `category` to the standard feed column."""
    return request_log.select(
        "request_id", col("category").alias(FEED_COL), "stop_id", "as_of", "row_limit"
    )


def refused_requests(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the invalid requests with a rejection `reason`: 'unknown_station' or 'negative_limit'."""
    requested, known = (df.select(*STATION_KEY).distinct() for df in (requests, stops))
    # Materialize so Spark can broadcast the unknown stations when their actual size allows, without shuffling requests.
    unknown = materialize(
        requested.join(known, STATION_KEY, "left_anti").withColumn(
            "is_unknown", lit(True)
        )
    )
    is_unknown = col("is_unknown") | isnull(FEED_COL) | isnull("stop_id")
    reason = when(is_unknown, "unknown_station").when(
        col("row_limit") < 0, "negative_limit"
    )
    flagged = balanced_join(requests, unknown, STATION_KEY, "left").select(
        *requests.columns, reason.alias("reason")
    )
    return flagged.filter("reason IS NOT NULL")


def answer(
    schedule: BoardSchedule, requests: DataFrame, zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Return each request's board as rows, using only the service on the request's local date."""
    return board_rows(schedule, localize(requests, zone))


def build_overnight_boards(
    schedule: BoardSchedule, requests: DataFrame, zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Build each request's board with wall-clock times, including the previous service date's after-midnight runs."""
    return board_entries(schedule, localize(requests, zone), days_back=1).select(
        "request_id",
        "position",
        *display_fields(col("departure"), wall_clock=True),
        date_sub("local_date", "departure.days_back").alias("service_date"),
    )


def build_boards_in_feed_timezones(
    tables: Tables, requests: DataFrame, fallback_zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Build each request's board in its feed's time zone: the lexicographically first valid `agency_timezone`."""
    # Materialize so Spark knows this lookup is small regardless of history size, and does not shuffle requests by feed.
    feed_timezones = materialize(
        tables["agency"]
        .filter(is_iana_timezone(col("agency_timezone")))
        .groupBy(FEED_COL)
        .agg(F.min("agency_timezone").alias("time_zone"))
    )
    with_timezone = balanced_join(requests, feed_timezones, [FEED_COL], "left").fillna(
        {"time_zone": fallback_zone}
    )
    return board_rows(
        build_board_schedule(tables),
        localize(with_timezone, col("time_zone")),
        "time_zone",
    )


def station_names(stops: DataFrame) -> DataFrame:
    """Return one row per station with its lexicographically first name."""
    return stops.groupBy(*STATION_KEY).agg(F.min("name").alias("name"))


def document_fields() -> dict[str, Column]:
    """Return the column expressions of a board document, for a request with its `board` and station `name`."""
    return {
        "name": col("name"),
        "source": lit("scheduled"),
        "note": lit(SCHEDULE_NOTE),
        "server_time": format_hhmmss(col("now")),
        "departures": transform(
            "board", lambda departure: struct(*display_fields(departure))
        ),
    }


def build_board_documents(
    tables: Tables, requests: DataFrame, zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Build one nested record per valid request, with the station, the local time and an array of departures."""
    localized_requests = localize(
        balanced_join(requests, station_names(tables["stops"]), STATION_KEY), zone
    )
    boards = attach_boards(
        build_board_schedule(tables), localized_requests.filter("length >= 0")
    )
    return boards.select(
        "request_id",
        *STATION_KEY,
        *(value.alias(name) for name, value in document_fields().items()),
    )


def waits_by_station(
    schedule: BoardSchedule, requests: DataFrame, zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Aggregate the wait from each request to the next departure per known station, ignoring the requested `row_limit`."""
    boards = attach_boards(
        schedule, localize(requests.withColumn("row_limit", lit(1)), zone)
    )
    wait_seconds = expr("get(board, 0).seconds - now")
    wait_stats = boards.groupBy(*STATION_KEY).agg(
        count("*").alias("requests"),
        count_if(wait_seconds.isNull()).alias("empty_boards"),
        count_if(wait_seconds <= SHORT_WAIT_SECONDS).alias("within_ten_minutes"),
        avg(wait_seconds).alias("mean_wait_seconds"),
        F.max(wait_seconds).alias("max_wait_seconds"),
    )
    return wait_stats.join(schedule.stations, STATION_KEY)


def diagnose_unknown_stations(
    requests: DataFrame, stops: DataFrame, raw_stops: DataFrame
) -> DataFrame:
    """Return the requests for stations missing from the current `stops`, with a `reason` derived from the load history."""
    stop_history = rename_lineage_columns(raw_stops)
    stations = stop_history.select(
        *STATION_KEY, lit("not_current").alias("station_reason")
    ).distinct()
    feeds = stop_history.select(
        FEED_COL, lit("never_listed").alias("feed_reason")
    ).distinct()
    unmatched = balanced_join(
        requests.drop("row_limit"),
        stops.select(*STATION_KEY).distinct(),
        STATION_KEY,
        "left_anti",
    )
    reason = coalesce("station_reason", "feed_reason", lit("unknown_feed"))
    return (
        balanced_join(unmatched.distinct(), stations, STATION_KEY, "left")
        .transform(balanced_join, feeds, [FEED_COL], "left")
        .select("request_id", *STATION_KEY, "as_of", reason.alias("reason"))
    )


def _read_inputs(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> tuple[Tables, DataFrame]:
    return read_current(
        spark, data_dir, *BOARD_TABLES, *extra_tables
    ), select_request_params(read_requests(spark, data_dir))


def departure_boards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a board for each request's station, time and limit, and quarantine invalid requests."""
    tables, requests = _read_inputs(spark, data_dir)
    folder = resolve_output_folder(spark, "departure_boards", output_dir)
    unique_requests = materialize(requests.distinct())
    quarantine_rows(
        refused_requests(unique_requests, tables["stops"]),
        f"{folder}/refused_requests",
        "unanswerable requests",
    )
    return board_rows(build_board_schedule(tables), localize_requests(unique_requests))


def overnight_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build boards that include overnight service, so a request at 00:05 also gets the previous day's 24:10 run."""
    tables, requests = _read_inputs(spark, data_dir)
    return build_overnight_boards(build_board_schedule(tables), requests)


def agency_time_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's board in its feed's time zone; a single fixed offset would be hours off for feeds elsewhere."""
    return build_boards_in_feed_timezones(*_read_inputs(spark, data_dir, "agency"))


def board_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one display-ready JSON document per request, with a note that its times are scheduled and not live."""
    folder = resolve_output_folder(spark, "board_documents", output_dir)
    return write_json(
        build_board_documents(*_read_inputs(spark, data_dir)),
        f"{folder}/boards",
        compressed=True,
    )


def request_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wait times and empty boards per station, measured at the times riders actually made requests."""
    tables, requests = _read_inputs(spark, data_dir)
    return waits_by_station(build_board_schedule(tables), requests)


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requests for unknown stations, distinguishing removed stations from mistyped stations and feeds."""
    requests = select_request_params(read_requests(spark, data_dir))
    return diagnose_unknown_stations(
        requests,
        read_current_table(spark, data_dir, "stops"),
        read_raw(spark, data_dir, "stops"),
    )
