"""Typed (silver) versions of the feed tables.

Rows with any malformed value are dropped. Nulls, duplicate rows and duplicate keys are preserved, and
string values are never modified.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from stopwise.functions.typed import is_well_formed, cast_value_sql
from stopwise.plans.snapshot.batches import get_current_rows, rename_lineage_columns
from stopwise.schema import FEED_COL, TABLES, Tables
from stopwise.sources.sinks import quarantine_rows
from stopwise.sources.tables import read_history
from stopwise.workspace import resolve_output_folder


def is_valid_row(table: str) -> Column:
    """Return a predicate that is true when every typed value in a raw row is well formed."""
    predicates = (
        is_well_formed(column, kind) for column, kind in TABLES[table].kinds.items()
    )
    return expr(" AND ".join(predicates) or "true")


def conform(table: str, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop malformed rows, then cast and rename columns. `keep` lists passthrough columns, such as batch_id."""
    cast_exprs = [
        f"{cast_value_sql(field.source, field.kind)} AS {field.name}"
        for field in TABLES[table].fields
    ]
    return (
        rename_lineage_columns(raw_df)
        .filter(is_valid_row(table))
        .selectExpr(FEED_COL, *keep, *cast_exprs)
    )


def read_current(spark: SparkSession, data_dir: str, *tables: str) -> Tables:
    """Read the given tables (all eight by default), typed and filtered to each feed's current batch."""
    return {
        table: conform(table, raw_df)
        for table, raw_df in get_current_rows(
            read_history(spark, data_dir, *tables)
        ).items()
    }


def read_current_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table, typed and filtered to each feed's current batch."""
    return read_current(spark, data_dir, table)[table]


def _build_silver_table(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None
) -> DataFrame:
    """Build the current typed table and quarantine malformed rows, unmodified, in `malformed_<table>`."""
    raw_df = get_current_rows(read_history(spark, data_dir, table))[table]
    folder = resolve_output_folder(spark, f"silver_{table}", output_dir)
    quarantine_rows(
        raw_df.filter(~is_valid_row(table)),
        f"{folder}/malformed_{table}",
        f"malformed {table} rows",
    )
    return conform(table, raw_df)


def silver_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's current agencies. No columns are cast, so no rows are ever dropped."""
    return read_current_table(spark, data_dir, "agency")


def silver_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each feed's current lines, with names, colours and mode. Malformed rows are quarantined."""
    return _build_silver_table(spark, data_dir, "routes", output_dir)


def silver_stops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each feed's current stops, once per line, with coordinates. Malformed rows are quarantined."""
    return _build_silver_table(spark, data_dir, "stops", output_dir)


def silver_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current service calendars, with weekday flags and dates. Malformed rows are quarantined."""
    return _build_silver_table(spark, data_dir, "calendar", output_dir)


def silver_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each feed's current trips, with line, service and direction. Malformed rows are quarantined."""
    return _build_silver_table(spark, data_dir, "trips", output_dir)


def silver_stop_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current stop times, as both strings and seconds. Malformed rows are quarantined."""
    return _build_silver_table(spark, data_dir, "stop_times", output_dir)


def silver_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current headway bands, with times as both strings and seconds. Malformed rows are quarantined."""
    return _build_silver_table(spark, data_dir, "frequencies", output_dir)


def silver_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current route shape points. Malformed rows are quarantined."""
    return _build_silver_table(spark, data_dir, "shapes", output_dir)
