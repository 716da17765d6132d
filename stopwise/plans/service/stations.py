"""Station-level metrics for a service day: service span, hourly departures, headways and transfer waits.

Each group's distinct times are collected into one sorted array. Partial aggregation deduplicates them before
the shuffle, and array size is bounded by the number of valid clock times, regardless of the station's row count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_set,
    count,
    desc,
    explode_outer,
    expr,
    greatest,
    inline,
    percentile_approx,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from stopwise import defaults
from stopwise.functions.clock import hour_of, format_hhmm
from stopwise.operators.joins import balanced_join, tiled_skew_join
from stopwise.plans.schedule.bands import (
    collect_distinct_runs,
    explode_runs,
    build_run_series,
)
from stopwise.plans.schedule.calls import compute_trip_extents
from stopwise.plans.schedule.services import running_trips
from stopwise.plans.schedule.timetables import TIMETABLE_TABLES, build_departure_series
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import FEED_COL, STATION_KEY, TRIP_KEY, Tables
from stopwise.workspace import materialize

MIN_TRANSFER_SECONDS = 120
MAX_TRANSFER_SECONDS = 3600

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_PLATFORM_KEY = [*STATION_KEY, "route_id", "direction_id"]


def build_trip_visits(tables: Tables, trips: DataFrame) -> DataFrame:
    """Expand `trips` to one row per station with an arrival time, with the distinct `times` of all runs there.

    Runs are joined last and times are computed within each row, so neither is shuffled per station.
    """
    timed_stops = tables["stop_times"].filter(
        "stop_id IS NOT NULL AND arrival_seconds IS NOT NULL"
    )
    visits = timed_stops.groupBy(*STATION_KEY, "trip_id").agg(
        collect_set("arrival_seconds").alias("arrivals")
    )
    runs = collect_distinct_runs(tables["frequencies"]).join(
        compute_trip_extents(tables["stop_times"]), TRIP_KEY
    )
    merge_sql = "(times, arrival) -> array_union(times, transform(run_origins, run -> run + arrival - origin_seconds))"
    times_sql = (
        f"aggregate(arrivals, CAST(array() AS array<bigint>), {merge_sql}) AS times"
    )
    trip_visits = balanced_join(
        visits.hint("merge"), balanced_join(trips, runs, TRIP_KEY), TRIP_KEY
    )
    return trip_visits.selectExpr(*trips.columns, "stop_id", times_sql)


def _collect_departure_times(
    tables: Tables, day: date, group_cols: Sequence[str]
) -> DataFrame:
    """Collect each group's distinct departure times on `day` into a sorted `times` array."""
    trips = (
        running_trips(tables, day)
        .filter("route_id IS NOT NULL")
        .select(*TRIP_KEY, "route_id", "direction_id")
    )
    trip_series = balanced_join(
        trips.distinct(), build_run_series(tables["frequencies"]).distinct(), TRIP_KEY
    )
    series = build_departure_series(trip_series, tables["stop_times"]).filter(
        "stop_id IS NOT NULL"
    )
    return (
        series.withColumn("time", explode_runs())
        .groupBy(*group_cols)
        .agg(sort_array(collect_set("time")).alias("times"))
    )


def _gaps() -> Column:
    """Return the differences between consecutive elements of `times`."""
    return expr(
        "transform(slice(times, 2, size(times) - 1), (time, place) -> time - times[place])"
    )


def compute_service_span(tables: Tables, day: date) -> DataFrame:
    """Compute the first and last departure and the count of distinct times per station, line and direction."""
    first_departure = array_min("times")
    last_departure = array_max("times")
    return _collect_departure_times(tables, day, _PLATFORM_KEY).select(
        *_PLATFORM_KEY,
        first_departure.alias("first_seconds"),
        last_departure.alias("last_seconds"),
        format_hhmm(first_departure).alias("first_time"),
        format_hhmm(last_departure).alias("last_time"),
        size("times").cast("long").alias("departures"),
    )


def count_hourly_departures(tables: Tables, day: date) -> DataFrame:
    """Count distinct departures and lines per station for each hour with service, and flag the peak hour.

    Individual departures are aggregated before the shuffle. A trip on several lines counts under its lowest route id.
    """
    trip_lines = running_trips(tables, day).select(*TRIP_KEY, "route_id").distinct()
    trips = balanced_join(
        trip_lines,
        trip_lines.groupBy(*TRIP_KEY).agg(F.min("route_id").alias("first_line")),
        TRIP_KEY,
    )
    hourly_counts = (
        build_trip_visits(tables, trips)
        .withColumn("seconds", explode_outer("times"))
        .groupBy(
            *STATION_KEY, hour_of(col("seconds")).alias("service_hour"), "route_id"
        )
        .agg(expr("count_if(route_id <=> first_line) AS departures"))
        .groupBy(*STATION_KEY, "service_hour")
        .agg(
            F.sum("departures").alias("departures"),
            count("route_id").alias("line_count"),
        )
    )
    peak_window = Window.partitionBy(*STATION_KEY).orderBy(
        desc("departures"), "service_hour"
    )
    return hourly_counts.withColumn("is_peak", row_number().over(peak_window) == 1)


def compute_headways(tables: Tables, day: date) -> DataFrame:
    """Compute headway statistics per station, line and direction.

    A rider arriving at a random time is more likely to arrive during a long headway, so the expected wait is
    the sum of squared headways divided by twice the sum of headways.
    """
    headways = (
        _collect_departure_times(tables, day, _PLATFORM_KEY)
        .filter("size(times) > 1")
        .withColumn("lengths", sort_array(_gaps()))
    )
    return headways.selectExpr(
        *_PLATFORM_KEY,
        "CAST(size(lengths) AS BIGINT) AS gaps",
        "array_min(lengths) AS min_gap_seconds",
        "array_max(lengths) AS max_gap_seconds",
        "(lengths[(size(lengths) - 1) div 2] + lengths[size(lengths) div 2]) / 2 AS median_gap_seconds",
        "aggregate(lengths, 0L, (total, gap) -> total + gap * gap) / (2 * (array_max(times) - times[0]))"
        " AS expected_wait_seconds",
    )


def estimate_headway_quantiles(tables: Tables, day: date) -> DataFrame:
    """Compute approximate headway quantiles per feed, grouped by the hour in which each headway starts."""
    headways = _collect_departure_times(tables, day, _PLATFORM_KEY).select(
        FEED_COL, inline(arrays_zip("times", _gaps().alias("gap")))
    )
    quantiles = percentile_approx("gap", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        headways.filter("gap IS NOT NULL")
        .groupBy(FEED_COL, hour_of(col("times")).alias("service_hour"))
        .agg(count("*").alias("gaps"), quantiles.alias("at"))
        .selectExpr(
            "* EXCEPT (at)",
            "at[0] AS p50_seconds",
            "at[1] AS p90_seconds",
            "at[2] AS p99_seconds",
        )
    )


def compute_transfer_waits(tables: Tables, day: date) -> DataFrame:
    """Compute waits from one line's arrivals to another's next departure, per station and ordered pair of lines.

    The two time arrays are merged and scanned in a single pass, which avoids joining individual times.
    """
    line_times = materialize(
        _collect_departure_times(tables, day, [*STATION_KEY, "route_id"])
    )
    arrivals = line_times.selectExpr(
        *STATION_KEY, "route_id AS from_route_id", "times AS arriving"
    )
    departures = line_times.selectExpr(
        *STATION_KEY, "route_id AS to_route_id", "times AS leaving"
    )
    # Encode events as 2 * seconds, +1 for departures, so a descending sort puts a departure before a tied ready event.
    ready_events_sql = (
        f"transform(arriving, time -> 2 * (time + {MIN_TRANSFER_SECONDS}))"
    )
    events_sql = f"sort_array(concat({ready_events_sql}, transform(leaving, time -> 2 * time + 1)), false)"
    acc_schema = "struct<next: bigint, count: bigint, total: bigint, longest: bigint>"

    def accumulate_waits(acc: Column, event: Column) -> Column:
        event_seconds = shiftright(event, 1)
        wait = acc["next"] - event_seconds + MIN_TRANSFER_SECONDS
        updated_acc = struct(
            acc["next"],
            acc["count"] + 1,
            acc["total"] + wait,
            greatest(acc["longest"], wait),
        )
        return (
            when(event % 2 == 1, acc.withField("next", event_seconds))
            .when(wait <= MAX_TRANSFER_SECONDS, updated_acc.cast(acc_schema))
            .otherwise(acc)
        )

    initial_acc = expr("struct(NULL, 0, 0, NULL)").cast(acc_schema)
    return (
        tiled_skew_join(arrivals, departures, STATION_KEY, row_weight=8)
        .filter("from_route_id != to_route_id")
        .withColumn("waits", aggregate(expr(events_sql), initial_acc, accumulate_waits))
        .selectExpr(
            *STATION_KEY,
            "from_route_id",
            "to_route_id",
            "CAST(size(arriving) AS BIGINT) AS arrivals",
            "waits.count AS connections",
            "try_divide(waits.total, waits.count) AS mean_wait_seconds",
            "waits.longest AS max_wait_seconds",
        )
    )


def station_service_span(
    spark: SparkSession, data_dir: str, day: date = defaults.SERVICE_DAY
) -> DataFrame:
    """Report the first and last departure times for each platform."""
    return compute_service_span(read_current(spark, data_dir, *TIMETABLE_TABLES), day)


def station_hourly_departures(
    spark: SparkSession, data_dir: str, day: date = defaults.SERVICE_DAY
) -> DataFrame:
    """Report hourly departure counts per station to identify peak and off-peak hours."""
    return count_hourly_departures(
        read_current(spark, data_dir, *TIMETABLE_TABLES), day
    )


def station_headways(
    spark: SparkSession, data_dir: str, day: date = defaults.SERVICE_DAY
) -> DataFrame:
    """Report service frequency and regularity per platform, including the expected wait for a random arrival."""
    return compute_headways(read_current(spark, data_dir, *TIMETABLE_TABLES), day)


def approx_headway_quantiles(
    spark: SparkSession, data_dir: str, day: date = defaults.SERVICE_DAY
) -> DataFrame:
    """Estimate p50, p90 and p99 headways per feed and hour without a full sort of each feed's headways."""
    return estimate_headway_quantiles(
        read_current(spark, data_dir, *TIMETABLE_TABLES), day
    )


def transfer_waits(
    spark: SparkSession, data_dir: str, day: date = defaults.SERVICE_DAY
) -> DataFrame:
    """Report wait times between lines at shared stations, for transfers of two minutes to one hour."""
    return compute_transfer_waits(read_current(spark, data_dir, *TIMETABLE_TABLES), day)
