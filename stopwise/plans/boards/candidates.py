"""Candidate departures for boards, and the boards of all stations at a single query time.

A board shows a departure once for every combination of source rows that produces it, so duplicate trips,
frequency bands, routes and calendar rows duplicate it. Duplicates are carried as a count, `copies`, to
avoid join fan-out.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    rint,
    row_number,
    sequence,
)

from stopwise import defaults
from stopwise.functions.clock import (
    format_hhmm,
    to_local_datetime,
    seconds_after_midnight,
)
from stopwise.functions.keys import nulls_last
from stopwise.operators.joins import balanced_join
from stopwise.plans.schedule.bands import (
    SERIES_COLS,
    first_run_at_or_after,
    build_run_series,
    explode_runs_between,
    shift_series,
)
from stopwise.plans.schedule.calls import compute_trip_extents
from stopwise.plans.schedule.services import (
    PERIOD_COLS,
    covers_date,
    build_service_periods,
)
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import (
    FEED_COL,
    LINE_KEY,
    SERVICE_KEY,
    STATION_KEY,
    TRIP_KEY,
    Tables,
)

BOARD_TABLES = ("routes", "stops", "trips", "stop_times", "frequencies", "calendar")

# Columns displayed for each departure, in addition to its time.
DISPLAY_COLUMNS = ["route_id", "line_short_name", "line_long_name", "color", "headsign"]

# Sort order for departures at the same second.
TIE_BREAK_COLUMNS = [
    "route_id",
    "trip_id",
    "stop_sequence",
    "headsign",
    "line_short_name",
    "line_long_name",
    "color",
]


class UnknownStation(LookupError):
    """Raised when a board is requested for a station that is not in any feed."""


class BoardSchedule(NamedTuple):
    """The schedule data needed to build departure boards.

    `stations` holds the distinct stations and `periods` each feed's distinct service periods.
    `trip_series` holds each trip's series of run start times with their line, period and `copies`, and `visits`
    its stop times that have an arrival time. The two are joined only for the requested stops.
    """

    stations: DataFrame
    periods: DataFrame
    trip_series: DataFrame
    visits: DataFrame

    def series_at(self, visits: DataFrame) -> DataFrame:
        """Return the departure series for a subset of `visits`, preserving any extra columns on it."""
        # Force a sort-merge join by trip. With a broadcast join, the other side's few tasks would generate all the runs.
        stop_series = balanced_join(self.trip_series, visits.hint("merge"), TRIP_KEY)
        return shift_series(stop_series, col("arrival_seconds") - col("origin_seconds"))


def _deduplicate_with_count(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").cast("double").alias(count_col))


def build_board_schedule(tables: Tables) -> BoardSchedule:
    """Join the typed BOARD_TABLES into a `BoardSchedule`."""
    routes = tables["routes"].selectExpr(
        *LINE_KEY,
        "short_name AS line_short_name",
        "long_name AS line_long_name",
        "color",
    )
    periods = build_service_periods(tables["calendar"])
    # Joins that widen or fan out the trip rows come last.
    trip_series = (
        _deduplicate_with_count(
            tables["trips"].select(*TRIP_KEY, "route_id", "service_id", "headsign"),
            "trip_rows",
        )
        .transform(balanced_join, compute_trip_extents(tables["stop_times"]), TRIP_KEY)
        .transform(
            balanced_join,
            _deduplicate_with_count(periods, "calendar_rows"),
            SERVICE_KEY,
        )
        .transform(
            balanced_join, _deduplicate_with_count(routes, "route_rows"), LINE_KEY
        )
        .transform(
            balanced_join,
            _deduplicate_with_count(
                build_run_series(tables["frequencies"]), "band_rows"
            ),
            TRIP_KEY,
        )
        .withColumn(
            "copies", expr("trip_rows * route_rows * calendar_rows * band_rows")
        )
    )
    timed_stops = tables["stop_times"].filter("arrival_seconds IS NOT NULL")
    return BoardSchedule(
        tables["stops"].select(*STATION_KEY).distinct(),
        periods.select(FEED_COL, *PERIOD_COLS).distinct(),
        trip_series.select(
            *TRIP_KEY,
            "origin_seconds",
            *SERIES_COLS,
            *DISPLAY_COLUMNS,
            *PERIOD_COLS,
            "copies",
        ),
        timed_stops.select(*TRIP_KEY, "stop_id", "stop_sequence", "arrival_seconds"),
    )


def expand_upcoming_departures(
    series: DataFrame, earliest: Column, latest: Column, limit: Column
) -> DataFrame:
    """Explode series into the departures, as `seconds`, that a board of up to `limit` rows can show during a time range.

    Each series yields its runs within the range plus the next `limit`. The rest of its day is never generated.
    """
    horizon = first_run_at_or_after(latest) + (limit - 1) * col("headway_secs")
    copy_numbers = sequence(lit(1), least("copies", limit).cast("int"))
    return series.withColumn("copy", explode(copy_numbers)).withColumn(
        "seconds", explode_runs_between(earliest, horizon)
    )


def time_fields(
    seconds: Column, now: Column, display_seconds: Column | None = None
) -> list[Column]:
    """Return a departure's `scheduled_time` and `minutes_away` columns. Minutes are rounded half to even."""
    return [
        format_hhmm(seconds if display_seconds is None else display_seconds).alias(
            "scheduled_time"
        ),
        rint((seconds - now) / 60).cast("long").alias("minutes_away"),
    ]


def boards_at(
    schedule: BoardSchedule,
    query_time: datetime,
    limit: int = defaults.DEFAULT_BOARD_LIMIT,
    stop_id: str | None = None,
) -> DataFrame:
    """Return the boards at `query_time` for all known stations, or those matching `stop_id`. Naive times are local."""
    if limit < 0:
        raise ValueError(f"A board cannot have {limit} rows.")
    query_time = to_local_datetime(query_time, defaults.LOCAL_TIMEZONE)
    stations, series = schedule.stations, schedule.series_at(schedule.visits).filter(
        covers_date(lit(query_time.date()))
    )
    if stop_id is not None:
        stations, series = (
            df.filter(col("stop_id") == stop_id) for df in (stations, series)
        )
        if stations.isEmpty():
            raise UnknownStation(f"No feed lists a station {stop_id!r}.")
    now = lit(seconds_after_midnight(query_time))
    # A constant limit lets each task keep only its top `limit` rows per station before the shuffle.
    station_window = Window.partitionBy(*STATION_KEY).orderBy(
        "seconds", *nulls_last(TIE_BREAK_COLUMNS)
    )
    return (
        expand_upcoming_departures(
            balanced_join(series, stations, STATION_KEY), now, now, lit(limit)
        )
        .withColumn("position", row_number().over(station_window))
        .filter(col("position") <= limit)
        .select(
            *STATION_KEY,
            "position",
            *DISPLAY_COLUMNS,
            *time_fields(col("seconds"), now),
        )
    )


def next_departures(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = defaults.LOCAL_QUERY_TIME,
    limit: int = defaults.DEFAULT_BOARD_LIMIT,
    stop_id: str | None = None,
) -> DataFrame:
    """Return the next departures at every station, or at one, using only the service on the local date of `moment`."""
    return boards_at(
        build_board_schedule(read_current(spark, data_dir, *BOARD_TABLES)),
        moment,
        limit,
        stop_id,
    )
