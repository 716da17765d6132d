"""A week-ahead forecast of hourly board requests.

Weekday and weekend hourly profiles are pooled across all feeds and scaled to each feed's volume.
Each hour is then adjusted by the feed's own counts, with sparse counts shrunk towards the global profile.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    expr,
    inline,
    least,
    lit,
    weekday,
    zeroifnull,
)

from stopwise import defaults
from stopwise.functions.clock import hour_of, local_date, local_second_of_day
from stopwise.schema import FEED_COL
from stopwise.sources.tables import read_requests
from stopwise.workspace import materialize

HORIZON_DAYS = 7

# Half-life of the exponential decay applied to training weights.
HALF_LIFE_DAYS = 28

# Prior strength: the request count at which a feed's own hourly data and the global profile have equal weight.
# It is high because an open board polls repeatedly, so requests come in bursts.
PRIOR_REQUESTS = 100.0

_HOURS = range(24)
_SATURDAY = 5


def _is_weekend(day: Column | str) -> Column:
    return weekday(day) >= _SATURDAY


def _global_hourly_profile(training: DataFrame, first_day: date) -> Column:
    """Build a literal array of the forecast hours, each with its `share` of all training requests.

    `days` is the weighted number of training days of that type (weekday or weekend). Collects at most 48 rows.
    """
    dates = training.select("is_weekend", "local_date", "weight").distinct()
    weighted_days = dates.groupBy("is_weekend").agg(F.sum("weight").alias("days"))
    hourly_totals = training.groupBy("is_weekend", "local_hour").agg(
        F.sum("weighted").alias("total")
    )
    profile = {
        (row.is_weekend, row.local_hour): row
        for row in hourly_totals.join(weighted_days, "is_weekend").collect()
    }
    observed_day_types = {is_weekend for is_weekend, _ in profile}
    grand_total = sum(row.total for row in profile.values())

    def build_struct_sql(day: date, hour: int) -> str:
        is_weekend = day.weekday() >= _SATURDAY
        day_type = is_weekend if is_weekend in observed_day_types else not is_weekend
        row = profile.get((day_type, hour))
        share, days = (row.total / grand_total, row.days) if row else (0.0, 1.0)
        time_fields = f"DATE '{day}' AS local_date, {hour} AS local_hour, {day_type} AS is_weekend"
        return f"struct({time_fields}, {share}D AS share, {days}D AS days)"

    horizon = (first_day + timedelta(offset) for offset in range(HORIZON_DAYS))
    return expr(
        f"array({', '.join(build_struct_sql(day, hour) for day in horizon for hour in _HOURS)})"
    )


def forecast_requests(
    request_log: DataFrame, first_day: date, zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Return predicted and actual hourly requests per feed for the week from `first_day`, trained on earlier data."""
    feed_hour_key = [FEED_COL, "local_date", "local_hour"]
    hourly_counts = materialize(
        request_log.groupBy(
            col("category").alias(FEED_COL),
            local_date("as_of", zone).alias("local_date"),
            hour_of(local_second_of_day("as_of", zone)).alias("local_hour"),
        ).agg(count_distinct("request_id").alias("actual_requests"))
    )
    half_lives = least(
        datediff(lit(first_day), "local_date") / HALF_LIFE_DAYS, lit(100)
    )
    training = (
        hourly_counts.filter(col("local_date") < first_day)
        .withColumns(
            {"is_weekend": _is_weekend("local_date"), "weight": F.pow(0.5, half_lives)}
        )
        .withColumn("weighted", col("weight") * col("actual_requests"))
    )
    feed_hourly_totals = training.groupBy(FEED_COL, "is_weekend", "local_hour").agg(
        F.sum("weighted").alias("seen")
    )
    expected = col("feed_total") * col("share")
    correction = (zeroifnull("seen") + PRIOR_REQUESTS) / (expected + PRIOR_REQUESTS)
    return (
        training.groupBy(FEED_COL)
        .agg(F.sum("weighted").alias("feed_total"))
        .select("*", inline(_global_hourly_profile(training, first_day)))
        .join(feed_hourly_totals, [FEED_COL, "is_weekend", "local_hour"], "left")
        .join(hourly_counts, feed_hour_key, "left")
        .select(
            *feed_hour_key,
            zeroifnull("actual_requests").alias("actual_requests"),
            (expected / col("days") * correction).alias("predicted_requests"),
        )
    )


def board_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = defaults.FORECAST_START
) -> DataFrame:
    """Forecast each feed's hourly board requests for a week, alongside actuals, to plan serving capacity."""
    return forecast_requests(read_requests(spark, data_dir), first_day)
