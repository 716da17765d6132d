"""Station catalogs per feed and per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    count_if,
    explode,
    sort_array,
    try_divide,
)

from stopwise.functions.keys import nulls_last
from stopwise.operators.joins import balanced_join
from stopwise.operators.ordering import number_rows
from stopwise.plans.snapshot.typed_tables import read_current_table
from stopwise.schema import FEED_COL, LINE_KEY, STATION_KEY
from stopwise.sources.sinks import write_json
from stopwise.workspace import resolve_output_folder

STATION_DETAIL_COLUMNS = [
    "stop_id",
    "name",
    "lat",
    "lon",
    "mode",
    "wheelchair_accessible",
    "status",
]
STATION_SORT_COLUMNS = [
    "name",
    "stop_id",
    "lat",
    "lon",
    "mode",
    "wheelchair_accessible",
    "status",
]


def build_station_table(stops: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Aggregate each stop's per-line rows into one row with sorted `route_ids`.

    Rows are grouped by all detail columns, so a stop with conflicting rows appears once per variant.
    """
    grouped_stops = stops.groupBy(FEED_COL, *STATION_DETAIL_COLUMNS, *keep)
    stations = grouped_stops.agg(
        sort_array(collect_set("primary_route_id")).alias("route_ids")
    )
    return stations.select(FEED_COL, *STATION_DETAIL_COLUMNS, "route_ids", *keep)


def _rank_by_name(stations: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    ranked = number_rows(
        stations, partition_cols, nulls_last(STATION_SORT_COLUMNS), "list_position"
    )
    return ranked.withColumn("list_position", col("list_position").cast("int"))


def list_stations(stations: DataFrame) -> DataFrame:
    """Add each station's `list_position` within its feed, ordered by name."""
    return _rank_by_name(stations, [FEED_COL])


def list_line_stations(stations: DataFrame, route_id: str | None = None) -> DataFrame:
    """List each line's stations in name order, filtered to `route_id` unless it is None or empty."""
    line_stations = stations.withColumn("route_id", explode("route_ids"))
    route_filter = col("route_id") == route_id if route_id else col("route_id") != ""
    return _rank_by_name(line_stations.filter(route_filter), LINE_KEY).select(
        *LINE_KEY, "list_position", *STATION_DETAIL_COLUMNS, "route_ids"
    )


def resolve_station_accessibility(stops: DataFrame) -> DataFrame:
    """Resolve each station's wheelchair `accessible` flag: false if any row is false, null if all are null."""
    return stops.groupBy(*STATION_KEY).agg(
        bool_and("wheelchair_accessible").alias("accessible")
    )


def accessibility_by_line(stops: DataFrame) -> DataFrame:
    """Count each line's stations by wheelchair accessibility."""
    line_stations = (
        stops.selectExpr(*STATION_KEY, "primary_route_id AS route_id")
        .dropna()
        .distinct()
    )
    accessible = col("accessible")
    return (
        balanced_join(line_stations, resolve_station_accessibility(stops), STATION_KEY)
        .groupBy(*LINE_KEY)
        .agg(
            count("*").alias("stations"),
            count_if(accessible).alias("accessible_stations"),
            count_if(~accessible).alias("inaccessible_stations"),
            count_if(accessible.isNull()).alias("unknown_stations"),
            try_divide(count_if(accessible), count(accessible)).alias(
                "accessible_share"
            ),
        )
    )


def station_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the station list as JSON for a rider-facing application, with one entry per interchange."""
    stations = list_stations(
        build_station_table(read_current_table(spark, data_dir, "stops"))
    )
    return write_json(
        stations,
        f"{resolve_output_folder(spark, 'station_catalog', output_dir)}/stations",
    )


def stations_on_line(
    spark: SparkSession, data_dir: str, route_id: str | None = None
) -> DataFrame:
    """List the stations of one or all lines in name order. An interchange appears under each of its lines."""
    return list_line_stations(
        build_station_table(read_current_table(spark, data_dir, "stops")), route_id
    )


def line_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wheelchair accessibility per line, including the number of stations where it is unknown."""
    return accessibility_by_line(read_current_table(spark, data_dir, "stops"))
