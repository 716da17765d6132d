"""Scheduled vehicle positions at a point in time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lead, lit, max_by, min_by

from stopwise import defaults
from stopwise.functions.clock import to_local_datetime, seconds_after_midnight
from stopwise.operators.joins import balanced_join
from stopwise.plans.geography.stations import with_positions
from stopwise.plans.schedule.bands import explode_runs_between
from stopwise.plans.schedule.calls import get_timed_calls
from stopwise.plans.schedule.services import get_run_series_for_day
from stopwise.plans.schedule.timetables import TIMETABLE_TABLES
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import TRIP_KEY, Tables


def _build_trip_segments(stop_times: DataFrame) -> DataFrame:
    """Split each trip into segments between consecutive distinct time offsets, with the stop at each end."""
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("offset_seconds")
    stops_by_offset = (
        get_timed_calls(stop_times)
        .groupBy(*TRIP_KEY, "offset_seconds")
        .agg(
            min_by("stop_id", "stop_sequence").alias("first_stop_id"),
            max_by("stop_id", "stop_sequence").alias("last_stop_id"),
        )
    )
    return stops_by_offset.withColumns(
        {
            "next_offset": lead("offset_seconds").over(trip_window),
            "next_stop_id": lead("first_stop_id").over(trip_window),
        }
    ).filter("next_offset IS NOT NULL")


def interpolate_vehicle_positions(tables: Tables, moment: datetime) -> DataFrame:
    """Linearly interpolate each active run's position between its previous and next stop at a given local time."""
    moment = to_local_datetime(moment, defaults.LOCAL_TIMEZONE)
    query_seconds = lit(seconds_after_midnight(moment))
    series = get_run_series_for_day(tables, moment.date()).filter(
        col("first_seconds") <= query_seconds
    )
    run_origins = explode_runs_between(
        query_seconds - col("next_offset") + 1, query_seconds - col("offset_seconds")
    )
    progress = (query_seconds - expr("run_origin_seconds + offset_seconds")) / expr(
        "next_offset - offset_seconds"
    )
    active_runs = (
        balanced_join(series, _build_trip_segments(tables["stop_times"]), TRIP_KEY)
        .withColumn("run_origin_seconds", run_origins)
        .select(
            *TRIP_KEY,
            "run_origin_seconds",
            "last_stop_id",
            "next_stop_id",
            progress.alias("progress"),
        )
        .distinct()
    )
    position_exprs = (
        f"last_position.{axis} + progress * (next_position.{axis} - last_position.{axis}) AS {axis}"
        for axis in ("lat", "lon")
    )
    return with_positions(active_runs, tables["stops"], "last", "next").selectExpr(
        *active_runs.columns, *position_exprs
    )


def scheduled_vehicle_positions(
    spark: SparkSession, data_dir: str, moment: datetime = defaults.LOCAL_QUERY_TIME
) -> DataFrame:
    """Return every vehicle's scheduled position at `moment`, for mapping feeds without real-time positions."""
    return interpolate_vehicle_positions(
        read_current(spark, data_dir, "stops", *TIMETABLE_TABLES), moment
    )
