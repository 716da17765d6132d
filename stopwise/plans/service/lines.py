"""Service metrics per line: run counts, vehicle time, peak vehicles and vehicle kilometres.

A line's runs are its distinct (trip, origin) pairs, so duplicate rows and runs shared by adjacent bands count once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    grouping_id,
    lit,
    max_by,
    size,
    struct,
)

from stopwise import defaults
from stopwise.operators.joins import balanced_join
from stopwise.plans.geography.shapes import compute_shape_lengths
from stopwise.plans.schedule.bands import collect_distinct_runs
from stopwise.plans.schedule.calls import compute_trip_extents
from stopwise.plans.schedule.services import running_trips, with_service_dates
from stopwise.plans.schedule.timetables import TIMETABLE_TABLES
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import FEED_COL, LINE_KEY, SHAPE_KEY, TRIP_KEY, Tables


def compute_daily_service(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Compute run counts and vehicle time per line and date in a period. Runs are aggregated per trip before joining dates."""
    trip_dates = (
        with_service_dates(tables, first_day, last_day)
        .filter("route_id IS NOT NULL")
        .withColumn("service_date", explode("service_dates"))
        .groupBy(*TRIP_KEY, "route_id")
        .agg(collect_set("service_date").alias("dates"))
    )
    trip_runs = collect_distinct_runs(tables["frequencies"]).selectExpr(
        *TRIP_KEY,
        "size(run_origins) AS runs",
        "array_min(run_origins) AS first",
        "array_max(run_origins) AS last"
    )
    trip_totals = trip_runs.join(
        compute_trip_extents(tables["stop_times"]).filter("duration IS NOT NULL"),
        TRIP_KEY,
    )
    return (
        balanced_join(trip_dates, trip_totals, TRIP_KEY)
        .withColumn("service_date", explode("dates"))
        .groupBy(*LINE_KEY, "service_date")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum(col("runs").cast("long") * col("duration")).alias("vehicle_seconds"),
            F.min("first").alias("first_start_seconds"),
            F.max(col("last") + col("duration")).alias("last_end_seconds"),
        )
    )


def compute_fleet_peaks(tables: Tables, day: date) -> DataFrame:
    """Compute each line's maximum number of concurrent runs and the first second at which it is reached.

    Start and end events are pre-aggregated, so each line's running sum covers at most one row per second.
    """
    trips = running_trips(tables, day).select(*TRIP_KEY, "route_id").dropna().distinct()
    runs = collect_distinct_runs(tables["frequencies"]).join(
        compute_trip_extents(tables["stop_times"]).filter("duration > 0"), TRIP_KEY
    )
    vehicle_deltas = (
        balanced_join(trips, runs, TRIP_KEY)
        .withColumn("origin", explode("run_origins"))
        .selectExpr(
            *LINE_KEY, "stack(2, origin, 1, origin + duration, -1) AS (second, change)"
        )
        .groupBy(*LINE_KEY, "second")
        .agg(F.sum("change").alias("change"))
    )
    vehicle_counts = vehicle_deltas.withColumn(
        "vehicles",
        F.sum("change").over(Window.partitionBy(*LINE_KEY).orderBy("second")),
    )
    return vehicle_counts.groupBy(*LINE_KEY).agg(
        F.max("vehicles").alias("peak_vehicles"),
        max_by("second", struct("vehicles", -col("second"))).alias("peak_seconds"),
    )


def compute_distance_rollup(tables: Tables, day: date) -> DataFrame:
    """Roll up a day's runs and kilometres by line, mode, feed and overall. Runs without a shape count as unmeasured."""
    trips = (
        running_trips(tables, day)
        .filter("route_id IS NOT NULL")
        .groupBy(*TRIP_KEY, "route_id")
    )
    trip_runs = collect_distinct_runs(tables["frequencies"]).select(
        *TRIP_KEY, size("run_origins").alias("runs")
    )
    modes = tables["routes"].groupBy(*LINE_KEY).agg(F.min("mode").alias("mode"))
    shape_runs = (
        trips.agg(F.min("shape_id").alias("shape_id"))
        .transform(balanced_join, trip_runs, TRIP_KEY)
        .groupBy(*LINE_KEY, "shape_id")
        .agg(F.sum("runs").alias("runs"))
        .transform(
            balanced_join, compute_shape_lengths(tables["shapes"]), SHAPE_KEY, "left"
        )
        .transform(balanced_join, modes, LINE_KEY, "left")
        .fillna({"mode": "unknown"})
    )
    rollup_level = element_at(
        lit(["line", "mode", "feed", "all"]), bit_count(grouping_id()) + 1
    )
    totals = shape_runs.rollup(FEED_COL, "mode", "route_id").agg(
        rollup_level.alias("level"),
        F.sum("runs").alias("runs"),
        expr("sum(if(length_m IS NULL, runs, 0))").alias("unmeasured_runs"),
        expr("sum(runs * coalesce(length_m, 0D)) / 1000").alias("vehicle_km"),
    )
    return totals.select(
        "level", FEED_COL, "mode", "route_id", "runs", "unmeasured_runs", "vehicle_km"
    )


def line_daily_service(
    spark: SparkSession,
    data_dir: str,
    period: tuple[date, date] = defaults.REPORT_MONTH,
) -> DataFrame:
    """Report each line's scheduled runs and vehicle time by date, as a basis for cost estimates."""
    return compute_daily_service(
        read_current(spark, data_dir, *TIMETABLE_TABLES), *period
    )


def peak_vehicles(
    spark: SparkSession, data_dir: str, day: date = defaults.SERVICE_DAY
) -> DataFrame:
    """Compute each line's peak number of concurrent runs, a lower bound on its fleet size."""
    return compute_fleet_peaks(read_current(spark, data_dir, *TIMETABLE_TABLES), day)


def vehicle_km_rollup(
    spark: SparkSession, data_dir: str, day: date = defaults.SERVICE_DAY
) -> DataFrame:
    """Roll up a day's vehicle kilometres from individual lines to a grand total, for operating statistics."""
    return compute_distance_rollup(
        read_current(
            spark, data_dir, "routes", "trips", "calendar", "frequencies", "shapes"
        ),
        day,
    )
