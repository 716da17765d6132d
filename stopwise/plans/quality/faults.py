"""Detect headway bands and hops that are well formed but logically invalid."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    expr,
    lead,
    try_divide,
    when,
)

from stopwise.operators.joins import balanced_join
from stopwise.plans.geography.stations import with_distance
from stopwise.plans.schedule.calls import build_trip_hops
from stopwise.plans.snapshot.typed_tables import read_current, read_current_table
from stopwise.schema import TRIP_KEY

MAX_SPEED_KMH = 200

_BAND_KEY = [*TRIP_KEY, "start_seconds", "end_seconds", "headway_secs"]
_IS_VALID_BAND = "headway_secs > 0 AND start_seconds <= end_seconds"

# Maps each band fault to the SQL predicate that detects it.
_BAND_FAULTS = {
    "incomplete": "start_seconds IS NULL OR end_seconds IS NULL OR headway_secs IS NULL",
    "bad_headway": "headway_secs <= 0",
    "reversed": "end_seconds < start_seconds",
    "repeated": "copies > 1",
    "overlap": f"""{_IS_VALID_BAND} AND (
        earlier_end > start_seconds OR next_start < end_seconds OR (lasting_bands > 1 AND start_seconds < end_seconds)
    )""",
    "double_run": f"""{_IS_VALID_BAND} AND try_mod(end_seconds - start_seconds, headway_secs) = 0
        AND bands_from_end > if(start_seconds = end_seconds, 1, 0)""",
}


def find_band_faults(frequencies: DataFrame) -> DataFrame:
    """Return one row per distinct band and fault.

    To avoid pairwise comparison of bands, a window over each trip's distinct start times provides the
    latest end time of the earlier bands and the start time of the next one.
    """
    bands = (
        frequencies.filter("trip_id IS NOT NULL")
        .groupBy(*_BAND_KEY)
        .agg(count("*").alias("copies"))
    )
    stats_by_start = (
        bands.filter(_IS_VALID_BAND)
        .groupBy(*TRIP_KEY, "start_seconds")
        .agg(
            count("*").alias("bands"),
            count_if(expr("start_seconds < end_seconds")).alias("lasting_bands"),
            F.max("end_seconds").alias("latest_end"),
        )
    )
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("start_seconds")
    neighbour_bounds = stats_by_start.select(
        *TRIP_KEY,
        "start_seconds",
        "lasting_bands",
        F.max("latest_end")
        .over(trip_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier_end"),
        lead("start_seconds").over(trip_window).alias("next_start"),
    )
    successors = stats_by_start.selectExpr(
        *TRIP_KEY, "start_seconds AS end_seconds", "bands AS bands_from_end"
    )
    faults = array(
        *(when(expr(predicate), fault) for fault, predicate in _BAND_FAULTS.items())
    )
    return (
        balanced_join(bands, neighbour_bounds, [*TRIP_KEY, "start_seconds"], "left")
        .transform(balanced_join, successors, [*TRIP_KEY, "end_seconds"], "left")
        .select(*_BAND_KEY, explode(faults).alias("fault"))
        .filter("fault IS NOT NULL")
    )


def find_hop_faults(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return hops with a negative duration, a zero duration between different stops, or a speed above MAX_SPEED_KMH."""
    fault = (
        when(expr("hop_seconds < 0"), "backwards")
        .when(expr("hop_seconds = 0 AND from_stop_id != to_stop_id"), "instant")
        .when(try_divide("distance_m", "hop_seconds") * 3.6 > MAX_SPEED_KMH, "too_fast")
    )
    return (
        with_distance(build_trip_hops(stop_times), stops)
        .select(
            *TRIP_KEY,
            "stop_sequence",
            "from_stop_id",
            "to_stop_id",
            "hop_seconds",
            "distance_m",
            fault.alias("fault"),
        )
        .filter("fault IS NOT NULL")
    )


def band_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check headway bands for errors that cause gaps or duplicates on departure boards."""
    return find_band_faults(read_current_table(spark, data_dir, "frequencies"))


def hop_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive stops whose times or coordinates indicate a data entry error."""
    return find_hop_faults(**read_current(spark, data_dir, "stops", "stop_times"))
