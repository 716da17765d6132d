"""Nearest wheelchair-accessible alternatives to inaccessible stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.operators.nearest import nearest_points
from stopwise.plans.catalog.stations import resolve_station_accessibility
from stopwise.plans.geography.stations import TIE_M, station_positions
from stopwise.plans.snapshot.typed_tables import read_current_table
from stopwise.schema import FEED_COL, STATION_KEY
from stopwise.workspace import materialize


def find_accessible_alternatives(stops: DataFrame) -> DataFrame:
    """Match each inaccessible station to the nearest accessible one in its feed, breaking ties by lowest id.

    There is no distance limit. `accessible_stop_id` and `distance_m` are null if the station has no position
    or its feed has no accessible station with a position.
    """
    stations = materialize(
        resolve_station_accessibility(stops).join(station_positions(stops), STATION_KEY)
    )
    inaccessible = stations.filter("NOT accessible").drop("accessible")
    candidates = (
        stations.filter("accessible")
        .dropna()
        .groupBy(FEED_COL, "position")
        .agg(F.min("stop_id").alias("stop_id"))
    )
    nearest = nearest_points(
        inaccessible.dropna(), candidates, [FEED_COL], TIE_M
    ).groupBy(*STATION_KEY)
    matches = nearest.agg(
        F.min("point.stop_id").alias("accessible_stop_id"),
        F.min("distance_m").alias("distance_m"),
    )
    return inaccessible.drop("position").join(matches, STATION_KEY, "left")


def nearest_accessible_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest accessible alternative to each inaccessible station, to show where a lift would help most."""
    return find_accessible_alternatives(read_current_table(spark, data_dir, "stops"))
