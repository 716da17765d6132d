"""Checks for orphaned foreign keys, duplicate keys and inconsistent station counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit

from stopwise.operators.joins import balanced_join
from stopwise.plans.history.loads import count_row_copies
from stopwise.plans.snapshot.batches import get_current_rows
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import FEED_COL, LINE_KEY, TABLES, TRIP_KEY, Tables
from stopwise.sources.tables import read_history, union_all
from stopwise.workspace import materialize

# (child table, raw foreign key column, parent table, typed parent column)
FOREIGN_KEYS = (
    ("routes", "agency_id", "agency", "agency_id"),
    ("stops", "route_id", "routes", "route_id"),
    ("trips", "route_id", "routes", "route_id"),
    ("trips", "service_id", "calendar", "service_id"),
    ("trips", "shape_id", "shapes", "shape_id"),
    ("stop_times", "trip_id", "trips", "trip_id"),
    ("stop_times", "stop_id", "stops", "stop_id"),
    ("stop_times", "route_id", "routes", "short_name"),
    ("frequencies", "trip_id", "trips", "trip_id"),
)


def _extract_key_values(table_name: str, df: DataFrame) -> DataFrame:
    """Return every id that a table references or defines, tagged with the corresponding foreign key."""
    typed_names = {field.source: field.name for field in TABLES[table_name].fields}
    references = [
        (child, column, typed_names[column], False)
        for child, column, _, _ in FOREIGN_KEYS
        if child == table_name
    ]
    definitions = [
        (child, column, parent_col, True)
        for child, column, parent, parent_col in FOREIGN_KEYS
        if parent == table_name
    ]
    structs_sql = ", ".join(
        f"struct('{child}' AS table_name, '{column}' AS column_name, {value_col} AS missing_value, {is_definition} AS is_offer)"
        for child, column, value_col, is_definition in references + definitions
    )
    return df.selectExpr(FEED_COL, f"inline(array({structs_sql}))")


def find_orphans(tables: Tables) -> DataFrame:
    """Find ids that are referenced but not defined within their feed, using one scan per table and a single shuffle."""
    return (
        union_all(
            _extract_key_values(table_name, df) for table_name, df in tables.items()
        )
        .filter("missing_value IS NOT NULL")
        .groupBy(FEED_COL, "table_name", "column_name", "missing_value")
        .agg(count("*").alias("row_count"), bool_or("is_offer").alias("is_offered"))
        .filter("NOT is_offered")
        .drop("is_offered")
    )


def find_duplicates(raw_tables: Tables) -> DataFrame:
    """Find duplicate natural keys in the raw tables, with the number of distinct rows per key as `variants`."""

    def add_key_columns(table: str, raw_df: DataFrame) -> DataFrame:
        first_key, second_key, *_ = *map(col, TABLES[table].key), lit("")
        return raw_df.dropna(subset=TABLES[table].key).withColumns(
            {"key_1": first_key, "key_2": second_key}
        )

    row_counts = count_row_copies(
        {table: add_key_columns(table, raw_df) for table, raw_df in raw_tables.items()},
        "key_1",
        "key_2",
    )
    return (
        row_counts.groupBy(FEED_COL, "table_name", "key_1", "key_2")
        .agg(F.sum("copies").alias("row_count"), count("*").alias("variants"))
        .filter("row_count > 1")
    )


def reconcile_station_counts(tables: Tables) -> DataFrame:
    """Count each line's stations via four join paths, and flag whether the three main counts agree."""
    routes = tables["routes"].filter("route_id IS NOT NULL")
    stop_times = tables["stop_times"]
    # Lines with a single short name reuse that name's count, which avoids join fan-out when many lines share it.
    lines = routes.groupBy(*LINE_KEY).agg(
        expr("if(min(short_name) = max(short_name), min(short_name), NULL) AS name")
    )
    aliases = balanced_join(
        routes.select(*LINE_KEY, "short_name").distinct(),
        lines.filter("name IS NULL"),
        LINE_KEY,
    )
    stops_by_label = materialize(
        stop_times.selectExpr(FEED_COL, "route_id AS short_name", "stop_id").distinct()
    )
    trips = tables["trips"].select(*TRIP_KEY, "route_id").distinct()
    stops_by_path = {
        "by_label": stops_by_label.withColumnRenamed("short_name", "route_id"),
        "by_aliases": balanced_join(stops_by_label, aliases, [FEED_COL, "short_name"]),
        "by_trips": balanced_join(stop_times.drop("route_id"), trips, TRIP_KEY),
        "by_stop_list": tables["stops"].withColumnRenamed(
            "primary_route_id", "route_id"
        ),
    }
    counts = materialize(
        union_all(
            df.selectExpr(*LINE_KEY, "stop_id", f"'{join_path}' AS way")
            for join_path, df in stops_by_path.items()
        )
        .dropna()
        .distinct()
        .groupBy(*LINE_KEY)
        .agg(
            *(
                count_if(col("way") == join_path).alias(join_path)
                for join_path in stops_by_path
            )
        )
    )
    name_counts = counts.selectExpr(FEED_COL, "route_id AS name", "by_label AS by_name")
    return (
        balanced_join(
            lines.join(counts, LINE_KEY, "left"),
            name_counts,
            [FEED_COL, "name"],
            "left",
        )
        .fillna(0)
        .selectExpr(
            *LINE_KEY,
            "by_name + by_aliases AS by_short_name",
            "by_label AS by_route_id",
            "by_trips",
            "by_stop_list",
        )
        .withColumn(
            "agrees", expr("by_short_name = by_trips AND by_trips = by_stop_list")
        )
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign key values, whose rows are silently dropped by joins."""
    return find_orphans(read_current(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the current batches, which cause silent fan-out in joins."""
    return find_duplicates(get_current_rows(read_history(spark, data_dir)))


def line_station_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog's station counts, which are wrong when stop times don't reference lines by short name."""
    return reconcile_station_counts(
        read_current(spark, data_dir, "routes", "stops", "trips", "stop_times")
    )
