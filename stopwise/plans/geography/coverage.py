"""Service coverage on a latitude/longitude grid: cells within walking distance of a served station."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
)

from stopwise import defaults
from stopwise.functions.geo import EARTH_RADIUS_M, distance_m
from stopwise.operators.joins import balanced_join
from stopwise.plans.geography.stations import station_positions
from stopwise.plans.schedule.calls import deduplicate_calls
from stopwise.plans.schedule.services import running_trips
from stopwise.plans.schedule.timetables import TIMETABLE_TABLES, compute_trip_starts
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import FEED_COL, STATION_KEY, TRIP_KEY, Tables
from stopwise.workspace import materialize

CELL_DEGREES = 0.002
COVERAGE_RADIUS_M = 400.0

_CELL_KEY = ["lat_index", "lon_index"]
_LON_CELL_COUNT = round(360 / CELL_DEGREES)

# Added to the radius when generating candidates, so that floating-point error cannot drop a boundary cell.
_DISTANCE_MARGIN_M = 1.0


def _cell_centre(index_col: str) -> Column:
    return (col(index_col) + 0.5) * CELL_DEGREES


def _explode_cell_indexes(degrees: Column, margin: Column | float) -> Column:
    """Explode the cell indexes that cover a margin around a coordinate, capped at a 360-degree span."""
    first_index = floor((degrees - margin) / CELL_DEGREES)
    return explode(
        sequence(
            first_index,
            least(
                floor((degrees + margin) / CELL_DEGREES),
                first_index + _LON_CELL_COUNT - 1,
            ),
        )
    )


def find_cells_within_radius(
    stations: DataFrame, radius_m: float = COVERAGE_RADIUS_M
) -> DataFrame:
    """Expand each row to one row per cell centred within `radius_m` of its `position`, adding `distance_m`.

    The width of each grid row is derived from the haversine formula, so it stays accurate near the poles.
    """
    angular_radius = (radius_m + _DISTANCE_MARGIN_M) / EARTH_RADIUS_M
    lat = col("position.lat")
    max_lon_term = math.sin(angular_radius / 2) ** 2 - F.pow(
        sin(radians(_cell_centre("lat_index") - lat) / 2), 2
    )
    haversine = max_lon_term / (
        cos(radians(lat)) * cos(radians(_cell_centre("lat_index")))
    )
    half_width = F.degrees(2 * asin(sqrt(least(haversine, lit(1.0)))))
    centre = struct(
        _cell_centre("lat_index").alias("lat"), _cell_centre("lon_index").alias("lon")
    )
    return (
        stations.withColumn(
            "lat_index", _explode_cell_indexes(lat, math.degrees(angular_radius))
        )
        .filter((F.abs(_cell_centre("lat_index")) < 90) & (max_lon_term >= 0))
        .withColumn("unwrapped", _explode_cell_indexes(col("position.lon"), half_width))
        .withColumn(
            "lon_index",
            pmod(col("unwrapped") + _LON_CELL_COUNT // 2, _LON_CELL_COUNT)
            - _LON_CELL_COUNT // 2,
        )
        .withColumn("distance_m", distance_m(col("position"), centre))
        .filter(col("distance_m") <= radius_m)
        .select(
            *stations.drop("position").columns,
            *(col(index_col).cast("int") for index_col in _CELL_KEY),
            "distance_m"
        )
    )


def compute_coverage(
    tables: Tables, day: date, radius_m: float = COVERAGE_RADIUS_M
) -> DataFrame:
    """Count stations, feeds and distinct runs for each cell within `radius_m` of a station served on `day`.

    All runs of a trip serve the same stations, so run counts are summed over distinct trips without exploding runs.
    """
    calls = materialize(deduplicate_calls(tables["stop_times"]))
    run_counts = (
        compute_trip_starts(calls, tables["frequencies"])
        .selectExpr(*TRIP_KEY, "array_size(starts) AS runs")
        .filter("runs > 0")
    )
    active_trips = run_counts.join(
        running_trips(tables, day).select(*TRIP_KEY).distinct(), TRIP_KEY
    )
    visits = materialize(
        balanced_join(calls, active_trips, TRIP_KEY)
        .select(*STATION_KEY, "trip_id", "runs")
        .distinct()
    )
    served_stations = (
        station_positions(tables["stops"])
        .dropna()
        .join(visits.select(*STATION_KEY).distinct(), STATION_KEY)
    )
    station_cells = materialize(find_cells_within_radius(served_stations, radius_m))
    cell_stats = station_cells.groupBy(*_CELL_KEY).agg(
        count("*").alias("stations"),
        count_distinct(FEED_COL).alias("feeds"),
        F.min("distance_m").alias("nearest_m"),
    )
    cell_trips = (
        balanced_join(visits, station_cells, STATION_KEY)
        .select(*_CELL_KEY, *TRIP_KEY, "runs")
        .distinct()
    )
    cell_runs = cell_trips.groupBy(*_CELL_KEY).agg(F.sum("runs").alias("runs"))
    return cell_stats.join(cell_runs, _CELL_KEY).select(
        *_CELL_KEY, "stations", "feeds", "runs", "nearest_m"
    )


def service_coverage(
    spark: SparkSession,
    data_dir: str,
    day: date = defaults.SERVICE_DAY,
    radius_m: float = COVERAGE_RADIUS_M,
) -> DataFrame:
    """Return the grid cells within walking distance of a served station, with daily run counts across all feeds."""
    return compute_coverage(
        read_current(spark, data_dir, "stops", *TIMETABLE_TABLES), day, radius_m
    )
