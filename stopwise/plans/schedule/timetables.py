"""Build timetables with one row per run and stop."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, min_by

from stopwise import defaults
from stopwise.functions.clock import service_time_to_timestamp
from stopwise.operators.joins import balanced_join
from stopwise.plans.schedule.bands import (
    collect_distinct_runs,
    explode_runs,
    report_bad_headways,
    build_run_series,
    shift_series,
)
from stopwise.plans.schedule.calls import deduplicate_calls, compute_trip_extents
from stopwise.plans.schedule.services import with_service_dates
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import FEED_COL, TRIP_KEY, Tables
from stopwise.sources import files
from stopwise.sources.sinks import replace_partitions, write_table
from stopwise.workspace import resolve_output_folder, spread_by

TIMETABLE_TABLES = ("trips", "stop_times", "frequencies", "calendar")


def join_series_to_stops(trip_series: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Join each run series to every stop time of its trip, adding the stop's `offset_seconds`."""
    stop_arrivals = stop_times.select(
        *TRIP_KEY, "stop_id", "stop_sequence", "arrival_seconds"
    )
    timed_series = balanced_join(
        trip_series, compute_trip_extents(stop_times), TRIP_KEY
    )
    # Force a sort-merge join to shuffle both sides by trip. Broadcasting one side would leave the other's few tasks to explode all runs.
    return balanced_join(
        timed_series, stop_arrivals.hint("merge"), TRIP_KEY
    ).selectExpr(
        *trip_series.columns,
        "stop_id",
        "stop_sequence",
        "arrival_seconds - origin_seconds AS offset_seconds",
    )


def build_departure_series(trip_series: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Build the series of times at which each band serves each stop. Stops without an arrival time are dropped."""
    stop_series = join_series_to_stops(trip_series, stop_times).filter(
        "offset_seconds IS NOT NULL"
    )
    return shift_series(stop_series, col("offset_seconds"))


def expand_departures(tables: Tables, end_inclusive: bool = True) -> DataFrame:
    """Return one row per run, trip row and stop time, timed at the run's origin plus the stop's offset.

    Times are based on arrivals, last stops are included, and nothing is deduplicated. `predicted_seconds`
    is null where the stop has no arrival time.
    """
    trip_series = balanced_join(
        tables["trips"],
        build_run_series(tables["frequencies"], end_inclusive),
        TRIP_KEY,
    )
    runs = join_series_to_stops(trip_series, tables["stop_times"]).withColumn(
        "run_origin", explode_runs()
    )
    return runs.selectExpr(
        *TRIP_KEY,
        "route_id",
        "service_id",
        "direction_id",
        "headsign",
        "stop_id",
        "stop_sequence",
        "run_origin + offset_seconds AS predicted_seconds",
    )


def build_dated_departures(
    tables: Tables,
    first_day: date,
    last_day: date,
    timezone: str = defaults.LOCAL_TIMEZONE,
) -> DataFrame:
    """Build timestamped departures for each service date. Departures after midnight keep their original service date."""
    trips = with_service_dates(tables, first_day, last_day)
    departures = (
        build_departure_series(
            balanced_join(trips, build_run_series(tables["frequencies"]), TRIP_KEY),
            tables["stop_times"],
        )
        .transform(spread_by, *TRIP_KEY, "stop_sequence", "first_seconds")
        .withColumn("service_date", explode("service_dates"))
        .withColumn("seconds", explode_runs())
    )
    return departures.select(
        FEED_COL,
        "service_date",
        "trip_id",
        "route_id",
        "direction_id",
        "headsign",
        "stop_id",
        "stop_sequence",
        service_time_to_timestamp("service_date", col("seconds"), timezone).alias(
            "departs_at"
        ),
    )


def overwrite_service_dates(
    departures: DataFrame, path: str, first_day: date, last_day: date
) -> DataFrame:
    """Overwrite a timetable's `service_date` partitions for a period, and return the stored rows for that period."""
    target_partitions = [
        f"{path}/service_date={first_day + timedelta(day_offset)}"
        for day_offset in range((last_day - first_day).days + 1)
    ]
    old_files_by_partition = {
        partition: files.list_names(partition) for partition in target_partitions
    }
    replace_partitions(departures, path, "service_date")
    # Partitions for dates that no longer have any service were not overwritten, so clear their stale rows explicitly.
    for partition, old_files in old_files_by_partition.items():
        if old_files & files.list_names(partition):
            write_table(departures.drop("service_date").limit(0), partition)
    stored_departures = departures.sparkSession.read.schema(departures.schema).parquet(
        path
    )
    return stored_departures.filter(
        col("service_date").between(first_day, last_day)
    ).select(*departures.columns)


def compute_trip_starts(calls: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Compute each trip's first departure (`base`), its `kind` and its run `starts` (null if it has no runs).

    A trip with headway bands runs at their distinct start times, with band ends exclusive. Any other trip
    runs once, at its scheduled times. Trips with no departure times are excluded.
    """
    first_departures = (
        calls.filter("departure_seconds IS NOT NULL")
        .groupBy(*TRIP_KEY)
        .agg(min_by("departure_seconds", "stop_sequence").cast("long").alias("base"))
    )
    headway_trips = frequencies.select(
        *TRIP_KEY, lit("headway").alias("kind")
    ).distinct()
    return (
        first_departures.join(headway_trips, TRIP_KEY, "left")
        .join(collect_distinct_runs(frequencies, end_inclusive=False), TRIP_KEY, "left")
        .selectExpr(
            *TRIP_KEY,
            "base",
            "coalesce(kind, 'fixed') AS kind",
            "nvl2(kind, run_origins, array(base)) AS starts",
        )
    )


def expand_all_trips(stop_times: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Expand headway and fixed-time trips into one row per call and run from `compute_trip_starts`, using departure times."""
    calls = deduplicate_calls(stop_times)
    trips = balanced_join(calls, compute_trip_starts(calls, frequencies), TRIP_KEY)
    runs = trips.withColumn("run_start_seconds", explode("starts"))
    return runs.selectExpr(
        *TRIP_KEY,
        "run_start_seconds",
        "stop_sequence",
        "stop_id",
        "kind",
        "run_start_seconds + departure_seconds - base AS departure_seconds",
    )


def scheduled_departures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand template trips and their bands into individual departures, and report invalid headways."""
    tables = read_current(spark, data_dir, "trips", "stop_times", "frequencies")
    report_bad_headways(
        tables["frequencies"],
        resolve_output_folder(spark, "scheduled_departures", output_dir),
    )
    return expand_departures(tables)


def dated_timetable(
    spark: SparkSession,
    data_dir: str,
    period: tuple[date, date] = defaults.TIMETABLE_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a period's timestamped departures, partitioned by service date. Other partitions are left unchanged."""
    departures = build_dated_departures(
        read_current(spark, data_dir, *TIMETABLE_TABLES), *period
    )
    return overwrite_service_dates(
        departures,
        f"{resolve_output_folder(spark, 'dated_timetable', output_dir)}/timetable",
        *period,
    )


def complete_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a combined timetable of headway and fixed-time trips, without duplicate runs at band boundaries."""
    return expand_all_trips(
        **read_current(spark, data_dir, "stop_times", "frequencies")
    )
