"""The line catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, zeroifnull

from stopwise.functions.keys import nulls_last
from stopwise.operators.joins import balanced_join
from stopwise.operators.ordering import number_rows
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import FEED_COL
from stopwise.sources.sinks import write_json
from stopwise.workspace import resolve_output_folder

LINE_DETAIL_COLUMNS = [
    "route_id",
    "short_name",
    "long_name",
    "mode",
    "color",
    "text_color",
    "status",
]
LINE_SORT_COLUMNS = [
    "mode",
    "short_name",
    "route_id",
    "long_name",
    "color",
    "text_color",
    "status",
]


def build_line_table(
    routes: DataFrame, stop_times: DataFrame, match_on: str = "short_name"
) -> DataFrame:
    """Return the distinct line records with `num_stations`, the count of distinct stops in each line's stop times.

    In most feeds, stop times reference a line by its short name; pass `match_on="route_id"` for the others.
    """
    stop_times_by_line = stop_times.groupBy(FEED_COL, col("route_id").alias(match_on))
    counts = stop_times_by_line.agg(count_distinct("stop_id").alias("num_stations"))
    lines = balanced_join(
        routes.select(FEED_COL, *LINE_DETAIL_COLUMNS).distinct(),
        counts,
        [FEED_COL, match_on],
        "left",
    )
    return lines.select(
        FEED_COL, *LINE_DETAIL_COLUMNS, zeroifnull("num_stations").alias("num_stations")
    )


def list_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `list_position` within its feed, ordered by mode, then short name."""
    numbered = number_rows(
        lines, [FEED_COL], nulls_last(LINE_SORT_COLUMNS), "list_position"
    )
    return numbered.withColumn("list_position", col("list_position").cast("int"))


def line_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the rider-facing line catalog as JSON, with names, colours, station counts and list positions."""
    lines = list_lines(
        build_line_table(**read_current(spark, data_dir, "routes", "stop_times"))
    )
    return write_json(
        lines, f"{resolve_output_folder(spark, 'line_catalog', output_dir)}/lines"
    )
