"""Freshness and expiry checks for each feed's calendar."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, datediff, greatest, lit, when

from stopwise import defaults
from stopwise.functions.clock import local_date
from stopwise.plans.schedule.services import covers_date, build_service_periods
from stopwise.plans.snapshot.batches import get_current_rows, rename_lineage_columns
from stopwise.plans.snapshot.typed_tables import conform
from stopwise.schema import BATCH_KEY, FEED_COL, WEEKDAYS
from stopwise.sources.tables import read_history

WARNING_DAYS = 14


def compute_calendar_freshness(
    raw_calendar: DataFrame, today: date, timezone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Return the age, last service date and expiry status of each feed's current calendar batch."""
    load_date = local_date(F.max("_loaded_at"), timezone)
    batch_ages = (
        rename_lineage_columns(raw_calendar)
        .groupBy(*BATCH_KEY)
        .agg(datediff(lit(today), load_date).alias("age_days"))
    )
    # Service repeats weekly, so a row's last service date, if any, falls in the final week of its period.
    last_week = (date_sub("end_date", offset) for offset in range(len(WEEKDAYS)))
    last_covered_date = greatest(*(when(covers_date(day), day) for day in last_week))
    periods = build_service_periods(conform("calendar", raw_calendar))
    last_service_dates = periods.groupBy(FEED_COL).agg(
        F.max(last_covered_date).alias("last_service_date")
    )

    days_left = datediff("last_service_date", lit(today))
    status = (
        when(days_left.isNull(), "no_service")
        .when(days_left < 0, "expired")
        .when(days_left <= WARNING_DAYS, "expiring")
        .otherwise("ok")
    )
    return batch_ages.join(last_service_dates, FEED_COL, "left").withColumns(
        {"days_left": days_left, "status": status}
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, today: date = defaults.REPORT_DAY
) -> DataFrame:
    """Flag feeds whose published service has expired or expires soon, which would leave departure boards empty."""
    return compute_calendar_freshness(
        get_current_rows(read_history(spark, data_dir, "calendar"))["calendar"], today
    )
