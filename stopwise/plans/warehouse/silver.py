"""Silver layer: six typed dimension tables and two typed fact tables, fully overwritten per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    map_from_entries,
    struct,
    when,
)

from stopwise.plans.snapshot.batches import (
    TABLE_BATCH_KEY,
    filter_to_batches,
    rename_lineage_columns,
)
from stopwise.plans.snapshot.typed_tables import conform, is_valid_row
from stopwise.schema import BATCH_KEY, FEED_COL, TABLES, Tables
from stopwise.sources.feed_tables import FeedTable
from stopwise.sources.tables import stack_tables
from stopwise.workspace import run_concurrently

CHECK_SCHEMA = (
    f"{FEED_COL} string, status string,"
    " tables map<string, struct<batch_id: string, source_rows: bigint, malformed_rows: bigint>>"
)


def check_feeds(current_tables: Tables, counted: DataFrame | None = None) -> DataFrame:
    """Validate the current raw batches, returning one row per feed with its `status` and per-table metrics in `tables`.

    Publishing is all-or-nothing per feed, because an incomplete timetable would silently give wrong results.
    `counted` holds the `get_batch_metrics` output for additional current batches that an earlier check already read.
    """
    flagged_tables = {
        table: rename_lineage_columns(raw_df).select(
            *BATCH_KEY, (~is_valid_row(table)).alias("is_malformed")
        )
        for table, raw_df in current_tables.items()
    }
    by_batch = stack_tables(flagged_tables).groupBy(*TABLE_BATCH_KEY)
    metrics = by_batch.agg(
        count("*").alias("source_rows"),
        count_if("is_malformed").alias("malformed_rows"),
    )
    if counted is not None:
        metrics = metrics.union(counted.select(*metrics.columns))
    status = (
        when(count("*") < len(TABLES), "missing_table")
        .when(F.sum("malformed_rows") > 0, "malformed")
        .otherwise("published")
    )
    entries = collect_list(
        struct("table_name", struct("batch_id", "source_rows", "malformed_rows"))
    )
    return metrics.groupBy(FEED_COL).agg(
        status.alias("status"), map_from_entries(entries).alias("tables")
    )


def get_batch_metrics(checks: DataFrame) -> DataFrame:
    """Return `source_rows` and `malformed_rows` for each distinct table batch in `checks`."""
    table_metrics = checks.select(
        FEED_COL, explode("tables").alias("table_name", "figures")
    )
    return table_metrics.select("table_name", FEED_COL, "figures.*").dropDuplicates(
        TABLE_BATCH_KEY
    )


def get_published_batches(checks: DataFrame, table: str) -> DataFrame:
    """Return the given table's `batch_id` and `row_count` for each feed that passed validation."""
    metrics = col("tables")[table]
    batch_cols = metrics["batch_id"].alias("batch_id"), metrics["source_rows"].alias(
        "row_count"
    )
    return checks.filter("status = 'published'").select(FEED_COL, *batch_cols)


class Silver:
    """Reads and writes the typed tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, *names: str) -> Tables:
        """Read the named tables (all eight by default) as currently stored, for use with any stopwise transformation."""
        names = names or tuple(TABLES)
        return dict(
            zip(
                names,
                run_concurrently(self.spark, FeedTable.read, map(self._table, names)),
            )
        )

    def replace(self, history: Tables, checks: DataFrame) -> None:
        """Overwrite the feeds that passed validation in every table, using the validated batches."""
        published = checks.filter("status = 'published'").select(
            FEED_COL, explode("tables").alias("table_name", "figures")
        )
        raw_tables = filter_to_batches(
            history, published.select("table_name", FEED_COL, "figures.batch_id")
        )

        def write_typed_table(name: str) -> None:
            self._table(name).replace(
                conform(name, raw_tables[name]), get_published_batches(checks, name)
            )

        run_concurrently(self.spark, write_typed_table, TABLES)

    def row_counts(self) -> DataFrame:
        """Count the stored rows per feed and table as `written_rows`."""
        stored_rows = stack_tables(
            {name: df.select(FEED_COL) for name, df in self.read().items()}
        )
        return stored_rows.groupBy(FEED_COL, "table_name").agg(
            count("*").alias("written_rows")
        )

    def _table(self, name: str) -> FeedTable:
        return FeedTable(
            self.spark,
            f"{self.root}/{TABLES[name].typed_name}",
            TABLES[name].typed_schema,
        )
