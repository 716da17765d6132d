"""Rebuild headway bands so that each run appears exactly once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lag, lead, lit

from stopwise.functions.clock import format_hhmmss
from stopwise.plans.schedule.bands import collect_distinct_runs
from stopwise.plans.snapshot.typed_tables import read_current_table
from stopwise.schema import TRIP_KEY

# A single-run band still needs a headway; any positive value works.
SINGLE_RUN_HEADWAY_SECONDS = 3600


def rebuild_bands(frequencies: DataFrame) -> DataFrame:
    """Group each trip's distinct runs into disjoint bands, using the typed frequencies schema.

    A run's headway is the gap to the next run, or to the previous run for the last one. Consecutive
    runs with the same headway form one band. A trip has at most one run per second.
    """
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("origin")
    origin = col("origin")
    headway = col("headway_secs")
    gaps = lead(origin).over(trip_window) - origin, origin - lag(origin).over(
        trip_window
    )
    start = F.min(origin).cast("int")
    end = F.max(origin).cast("int")
    return (
        collect_distinct_runs(frequencies)
        .select(*TRIP_KEY, explode("run_origins").alias("origin"))
        .withColumn(
            "headway_secs", coalesce(*gaps, lit(SINGLE_RUN_HEADWAY_SECONDS)).cast("int")
        )
        .withColumn("is_new", headway != lag(headway).over(trip_window))
        .withColumn("band", count_if("is_new").over(trip_window))
        .groupBy(*TRIP_KEY, "band")
        .agg(
            format_hhmmss(start).alias("start_time"),
            format_hhmmss(end).alias("end_time"),
            F.min(headway).alias("headway_secs"),
            start.alias("start_seconds"),
            end.alias("end_seconds"),
        )
        .drop("band")
    )


def repaired_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a replacement frequencies table with the same service and no duplicate departures."""
    return rebuild_bands(read_current_table(spark, data_dir, "frequencies"))
