"""The serving (gold) layer: two small persisted dimension tables, and a view for the large departures dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from stopwise.operators.joins import balanced_join
from stopwise.plans.catalog.lines import build_line_table
from stopwise.plans.catalog.stations import build_station_table
from stopwise.plans.schedule.timetables import expand_departures
from stopwise.plans.warehouse.silver import Silver, get_published_batches
from stopwise.schema import FEED_COL
from stopwise.sources.feed_tables import FeedTable
from stopwise.workspace import run_concurrently

DEPARTURES_VIEW = "scheduled_departures"

_LINE_SCHEMA = (
    f"{FEED_COL} string, route_id string, short_name string, long_name string, mode string, color string,"
    " text_color string, status string, num_stations bigint, routes_batch_id string, stop_times_batch_id string"
)
STATION_SCHEMA = (
    f"{FEED_COL} string, stop_id string, name string, lat double, lon double, mode string,"
    " wheelchair_accessible boolean, status string, route_ids array<string>"
)


class Gold:
    """Serving tables under one root directory, built from the silver layer. Each row records its source batch ids."""

    def __init__(self, silver: Silver, root: str):
        self.spark = silver.spark
        self.silver = silver
        self.root = root
        self._lines = FeedTable(self.spark, f"{root}/dim_lines", _LINE_SCHEMA)
        self._stations = FeedTable(
            self.spark,
            f"{root}/dim_stations",
            f"{STATION_SCHEMA}, stops_batch_id string",
        )

    def lines(self) -> DataFrame:
        return self._lines.read()

    def stations(self) -> DataFrame:
        return self._stations.read()

    def offer_departures(self) -> DataFrame:
        """Register and return a temp view of the served feeds' departures, based on the current silver tables."""
        silver_tables = self.silver.read("trips", "stop_times", "frequencies")
        served_trips = balanced_join(
            silver_tables["trips"],
            self.lines().select(FEED_COL).distinct(),
            [FEED_COL],
            "left_semi",
        )
        departures = expand_departures({**silver_tables, "trips": served_trips})
        departures.createOrReplaceTempView(DEPARTURES_VIEW)
        return self.spark.table(DEPARTURES_VIEW)

    def replace(self, checks: DataFrame, keep_others: bool = True) -> None:
        """Overwrite the dimension rows of feeds that passed validation, using their stored silver tables.

        Other feeds keep their existing rows, or are removed if `keep_others` is false (a full rebuild).
        """
        batches = {
            name: get_published_batches(checks, name)
            for name in ("routes", "stop_times", "stops")
        }
        silver_tables = self.silver.read(*batches)
        routes, stop_times, stops = (
            silver_tables[name].join(batches[name], FEED_COL, "left_semi")
            for name in batches
        )
        dimensions = {
            self._lines: (
                build_line_table(routes, stop_times),
                ["routes", "stop_times"],
            ),
            self._stations: (build_station_table(stops), ["stops"]),
        }

        def write_dimension(dimension: FeedTable) -> None:
            df, source_tables = dimensions[dimension]
            lineage_cols = (
                col("tables")[table]["batch_id"].alias(f"{table}_batch_id")
                for table in source_tables
            )
            with_lineage = balanced_join(
                df, checks.select(FEED_COL, *lineage_cols), [FEED_COL]
            )
            dimension.replace(with_lineage, batches[source_tables[0]], keep_others)

        run_concurrently(self.spark, write_dimension, dimensions)

    def row_counts(self) -> DataFrame:
        """Count the lines, stations and scheduled departures of each served feed."""
        gold_tables = {
            "line": self.lines(),
            "station": self.stations(),
            "departure": self.offer_departures(),
        }
        line_counts, station_counts, departure_counts = (
            df.groupBy(FEED_COL).agg(count("*").alias(f"{name}_count"))
            for name, df in gold_tables.items()
        )
        return (
            line_counts.join(station_counts, FEED_COL, "full")
            .join(departure_counts, FEED_COL, "full")
            .fillna(0)
        )
