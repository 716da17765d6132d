"""Scheduled traffic volume on each link between adjacent stations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, struct

from stopwise import defaults
from stopwise.operators.joins import balanced_join
from stopwise.plans.network.links import LINK_KEY
from stopwise.plans.schedule.bands import collect_distinct_runs
from stopwise.plans.schedule.calls import build_trip_hops
from stopwise.plans.schedule.services import running_trips
from stopwise.plans.schedule.timetables import TIMETABLE_TABLES
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import TRIP_KEY, Tables


def compute_link_traffic(tables: Tables, day: date) -> DataFrame:
    """Compute each directed link's `runs` on a date, its line count and the line with the most runs.

    A trip with multiple rows is counted once, under its lowest `route_id`.
    """
    trip_lines = (
        running_trips(tables, day)
        .groupBy(*TRIP_KEY)
        .agg(F.min("route_id").alias("route_id"))
        .dropna()
    )
    trip_runs = trip_lines.join(
        collect_distinct_runs(tables["frequencies"]).select(
            *TRIP_KEY, size("run_origins").alias("runs")
        ),
        TRIP_KEY,
    )
    return (
        balanced_join(
            build_trip_hops(tables["stop_times"]).filter("from_stop_id != to_stop_id"),
            trip_runs,
            TRIP_KEY,
        )
        .groupBy(*LINK_KEY, "route_id")
        .agg(F.sum("runs").alias("line_runs"))
        .groupBy(*LINK_KEY)
        .agg(
            F.sum("line_runs").alias("runs"),
            count("*").alias("line_count"),
            F.min(struct(-col("line_runs"), "route_id"))["route_id"].alias(
                "main_route_id"
            ),
            (F.max("line_runs") / F.sum("line_runs")).alias("main_share"),
        )
    )


def link_traffic(
    spark: SparkSession, data_dir: str, day: date = defaults.SERVICE_DAY
) -> DataFrame:
    """Count a day's runs over every link, for flow maps and to find the corridors that several lines share."""
    return compute_link_traffic(read_current(spark, data_dir, *TIMETABLE_TABLES), day)
