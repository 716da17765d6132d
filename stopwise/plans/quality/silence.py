"""Diagnose why a listed station has no departures for an entire day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnull, lit, when

from stopwise import defaults
from stopwise.operators.joins import balanced_join
from stopwise.plans.boards.candidates import BOARD_TABLES
from stopwise.plans.schedule.bands import build_run_series
from stopwise.plans.schedule.services import covers_date, build_service_periods
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import LINE_KEY, SERVICE_KEY, STATION_KEY, TRIP_KEY, Tables

# Reasons a departure can be excluded from a board, in the order they are checked.
REASONS = [
    "no_stop_time",
    "no_arrival",
    "unknown_trip",
    "no_runs",
    "unknown_route",
    "no_service",
]


def _flag_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a flag column that is true where the join keys have a match in `others`, and null otherwise."""
    return balanced_join(
        rows, others.select(*keys, lit(True).alias(flag)).distinct(), keys, "left"
    )


def diagnose_missing_departures(tables: Tables, day: date) -> DataFrame:
    """Return listed stations with no departures on a date, with the `reason` from the stop time passing the most checks."""
    trip_checks_passed = (
        when(isnull("has_runs"), REASONS.index("no_runs"))
        .when(isnull("has_route"), REASONS.index("unknown_route"))
        .when(isnull("has_service"), REASONS.index("no_service"))
        .otherwise(len(REASONS))
    )
    trips = (
        _flag_matches(
            tables["trips"],
            build_run_series(tables["frequencies"]),
            TRIP_KEY,
            "has_runs",
        )
        .transform(_flag_matches, tables["routes"], LINE_KEY, "has_route")
        .transform(
            _flag_matches,
            build_service_periods(tables["calendar"]).filter(covers_date(lit(day))),
            SERVICE_KEY,
            "has_service",
        )
        .groupBy(*TRIP_KEY)
        .agg(F.max(trip_checks_passed).alias("passed"))
    )
    checks_passed = (
        when(isnull("arrival_seconds"), REASONS.index("no_arrival"))
        .when(isnull("passed"), REASONS.index("unknown_trip"))
        .otherwise(col("passed"))
    )
    stop_times_by_station = balanced_join(
        tables["stop_times"], trips, TRIP_KEY, "left"
    ).groupBy(*STATION_KEY)
    stations = (
        tables["stops"]
        .filter("stop_id IS NOT NULL")
        .groupBy(*STATION_KEY)
        .agg(F.min("name").alias("name"))
    )
    return (
        stations.join(
            stop_times_by_station.agg(
                count("*").alias("stop_times"), F.max(checks_passed).alias("passed")
            ),
            STATION_KEY,
            "left",
        )
        .fillna(0)
        .select(
            *STATION_KEY,
            "name",
            "stop_times",
            get(lit(REASONS), "passed").alias("reason")
        )
        .filter("reason IS NOT NULL")
    )


def silent_stations(
    spark: SparkSession, data_dir: str, day: date = defaults.SERVICE_DAY
) -> DataFrame:
    """Find stations with no departures all day, distinguishing non-service days from feed errors."""
    return diagnose_missing_departures(
        read_current(spark, data_dir, *BOARD_TABLES), day
    )
