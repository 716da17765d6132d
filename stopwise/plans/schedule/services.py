"""Determine the dates on which each service runs.

A calendar row covers a date if the date is within its inclusive date range and the matching weekday flag is set.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from stopwise import defaults
from stopwise.operators.joins import balanced_join
from stopwise.plans.schedule.bands import build_run_series
from stopwise.plans.snapshot.typed_tables import read_current_table
from stopwise.schema import SERVICE_KEY, TRIP_KEY, WEEKDAYS, Tables

PERIOD_COLS = ["start_date", "end_date", "weekdays"]


def build_service_periods(calendar: DataFrame) -> DataFrame:
    """Return calendar rows with their seven weekday flags packed into a `weekdays` bitmask, with Monday as bit 0."""
    bitmask_sql = " + ".join(
        f"if({weekday}, {1 << bit_index}, 0)"
        for bit_index, weekday in enumerate(WEEKDAYS)
    )
    periods = calendar.filter("start_date <= end_date")
    return periods.selectExpr(
        *SERVICE_KEY, "start_date", "end_date", f"{bitmask_sql} AS weekdays"
    )


def covers_date(day: Column) -> Column:
    """Return a predicate that checks whether a row from `build_service_periods` covers a date."""
    return day.between(col("start_date"), col("end_date")) & (
        getbit("weekdays", F.weekday(day)) == 1
    )


def service_dates(calendar: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return one row per service and active `service_date` in a period, with the count of matching calendar rows."""
    start = greatest("start_date", lit(first_day))
    end = least("end_date", lit(last_day))
    epoch_days = when(start <= end, sequence(unix_date(start), unix_date(end)))
    return (
        build_service_periods(calendar)
        .withColumn("day_number", explode(epoch_days))
        .withColumn("service_date", date_from_unix_date("day_number"))
        .filter(covers_date(col("service_date")) & col("service_id").isNotNull())
        .groupBy(*SERVICE_KEY, "service_date")
        .agg(count("*").alias("calendar_rows"))
    )


def with_service_dates(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Return the trip rows active in a period, each with an array of its `service_dates` in that period."""
    active_dates = service_dates(tables["calendar"], first_day, last_day)
    dates_by_service = active_dates.groupBy(*SERVICE_KEY).agg(
        collect_list("service_date").alias("service_dates")
    )
    return balanced_join(tables["trips"], dates_by_service, SERVICE_KEY)


def running_trips(tables: Tables, day: date) -> DataFrame:
    """Return the trip rows whose service is active on a date."""
    services = (
        build_service_periods(tables["calendar"])
        .filter(covers_date(lit(day)))
        .select(*SERVICE_KEY)
        .distinct()
    )
    return balanced_join(tables["trips"], services, SERVICE_KEY)


def get_run_series_for_day(tables: Tables, day: date) -> DataFrame:
    """Return the distinct series of run start times for the trips active on a date."""
    trips = running_trips(tables, day).select(*TRIP_KEY).distinct()
    return balanced_join(
        build_run_series(tables["frequencies"]).distinct(), trips, TRIP_KEY
    )


def active_services(
    spark: SparkSession,
    data_dir: str,
    period: tuple[date, date] = defaults.CALENDAR_YEAR,
) -> DataFrame:
    """List the dates in a period on which each service runs; `weekday` is 0 for Monday."""
    active_dates = service_dates(
        read_current_table(spark, data_dir, "calendar"), *period
    )
    return active_dates.select(
        *SERVICE_KEY,
        "service_date",
        F.weekday("service_date").alias("weekday"),
        "calendar_rows",
    )
