"""Departure board demand compared with scheduled service at each station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    size,
    sort_array,
    try_divide,
)

from stopwise import defaults
from stopwise.functions.clock import local_date
from stopwise.operators.joins import balanced_join
from stopwise.plans.schedule.services import covers_date, build_service_periods
from stopwise.plans.schedule.timetables import TIMETABLE_TABLES
from stopwise.plans.service.stations import build_trip_visits
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import FEED_COL, SERVICE_KEY, STATION_KEY, TRIP_KEY, Tables
from stopwise.sources.tables import read_requests
from stopwise.workspace import materialize


def _count_daily_departures(tables: Tables, feed_dates: DataFrame) -> DataFrame:
    """Count distinct (trip, time) pairs per station on the given dates, pre-aggregating trips with the same dates."""
    periods = balanced_join(
        build_service_periods(tables["calendar"]).distinct(), feed_dates, [FEED_COL]
    )
    active_services = (
        periods.filter(covers_date(col("local_date")))
        .select(*SERVICE_KEY, "local_date")
        .distinct()
    )
    active_trips = balanced_join(
        tables["trips"].select(*TRIP_KEY, "service_id").distinct(),
        active_services,
        SERVICE_KEY,
    )
    trip_dates = active_trips.groupBy(*TRIP_KEY).agg(
        sort_array(collect_set("local_date")).alias("dates")
    )
    return (
        build_trip_visits(tables, trip_dates)
        .groupBy(*STATION_KEY, "dates")
        .agg(F.sum(size("times")).alias("departures"))
        .withColumn("local_date", explode("dates"))
        .groupBy(*STATION_KEY, "local_date")
        .agg(F.sum("departures").alias("departures"))
    )


def compare_with_supply(
    tables: Tables, request_log: DataFrame, zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Count distinct `viewers` and `departures` for each known station and local date with requests.

    Departures are deduplicated by trip and time in seconds.
    """
    daily_requests = request_log.groupBy(
        col("category").alias(FEED_COL),
        "stop_id",
        local_date("as_of", zone).alias("local_date"),
    )
    known_stations = tables["stops"].select(*STATION_KEY).distinct()
    demand = materialize(
        daily_requests.agg(count_distinct("viewer_id").alias("viewers")).join(
            known_stations, STATION_KEY
        )
    )
    supply = _count_daily_departures(
        tables, demand.select(FEED_COL, "local_date").distinct()
    )
    return (
        demand.join(supply, [*STATION_KEY, "local_date"], "left")
        .fillna({"departures": 0})
        .withColumn("viewers_per_departure", try_divide("viewers", "departures"))
    )


def demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily board viewers with its departures, to find stations where service lags demand."""
    tables = read_current(spark, data_dir, "stops", *TIMETABLE_TABLES)
    return compare_with_supply(tables, read_requests(spark, data_dir))
