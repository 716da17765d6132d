"""Per-batch load audits and differences between consecutive batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    row_number,
)

from stopwise.functions.clock import format_batch_id
from stopwise.operators.joins import balanced_join
from stopwise.plans.snapshot.batches import (
    TABLE_BATCH_KEY,
    count_batch_rows,
    select_lineage,
    rename_lineage_columns,
)
from stopwise.schema import BATCH_KEY, FEED_COL, TABLES, Tables
from stopwise.sources.tables import read_history, stack_tables
from stopwise.workspace import materialize

# Number of consecutive batches compared with their predecessors in a single row of counts.
PAGE_BATCHES = 12

_TABLE_FEED_KEY = ["table_name", FEED_COL]
_CONTENT_COLS = [
    f"field_{index}"
    for index in range(max(len(table.columns) for table in TABLES.values()))
]


def _union_with_common_schema(history: Tables, *keep: str) -> DataFrame:
    """Union all tables under a common schema, so that they share a shuffle."""

    def pad_columns(table: str, raw: DataFrame) -> DataFrame:
        columns = [
            *TABLES[table].columns,
            *["CAST(NULL AS STRING)"] * len(_CONTENT_COLS),
        ]
        fields = (
            f"{column} AS {field}" for field, column in zip(_CONTENT_COLS, columns)
        )
        return rename_lineage_columns(raw).selectExpr(*BATCH_KEY, *keep, *fields)

    return stack_tables(
        {table: pad_columns(table, raw) for table, raw in history.items()}
    )


def count_row_copies(history: Tables, *keep: str) -> DataFrame:
    """Count the `copies` of each distinct row per table and batch. `keep` lists extra columns to group by."""
    rows = _union_with_common_schema(history, *keep)
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def audit_loads(history: Tables) -> DataFrame:
    """Count each batch's rows, distinct rows and loads, and flag batches first loaded after a newer one."""
    newest_first_window = Window.partitionBy(*_TABLE_FEED_KEY).orderBy(desc("batch_id"))
    loads = (
        select_lineage(history)
        .groupBy(*TABLE_BATCH_KEY)
        .agg(
            count_distinct("_loaded_at").alias("loads"),
            F.min("_loaded_at").alias("first_load"),
        )
        .select(
            *TABLE_BATCH_KEY,
            "loads",
            format_batch_id("first_load").alias("first_load_id"),
            (F.min("first_load").over(newest_first_window) < col("first_load")).alias(
                "loaded_late"
            ),
        )
    )
    batches = count_row_copies(history).groupBy(*TABLE_BATCH_KEY)
    return batches.agg(
        F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
    ).join(loads, TABLE_BATCH_KEY)


def _count_unchanged_rows(history: Tables, batches: DataFrame) -> DataFrame:
    """Count the `kept_rows` that each numbered batch shares with the previous batch, in a single shuffle.

    Batches are assigned to pages that overlap by one batch, and each distinct row's counts are pivoted into
    one column per batch in the page. A row that never changes therefore aggregates to one row per page.
    """
    page_expr = f"batch_number div {PAGE_BATCHES}"
    slot_expr = f"batch_number % {PAGE_BATCHES}"
    page_slots = batches.selectExpr(
        *TABLE_BATCH_KEY,
        f"stack(2, {page_expr}, {slot_expr}, {page_expr} - 1, {slot_expr} + {PAGE_BATCHES}) AS (page, slot)",
    ).filter(col("slot") <= PAGE_BATCHES)
    count_exprs = (
        expr(f"count_if(slot = {slot}) AS copies_{slot}")
        for slot in range(PAGE_BATCHES + 1)
    )
    shared_counts_sql = ", ".join(
        f"sum(least(copies_{slot}, copies_{slot + 1}))" for slot in range(PAGE_BATCHES)
    )
    return (
        balanced_join(_union_with_common_schema(history), page_slots, TABLE_BATCH_KEY)
        .groupBy(*_TABLE_FEED_KEY, "page", *_CONTENT_COLS)
        .agg(*count_exprs)
        .groupBy(*_TABLE_FEED_KEY, "page")
        .agg(expr(f"array({shared_counts_sql}) AS shared"))
        .selectExpr(*_TABLE_FEED_KEY, "page", "posexplode(shared) AS (slot, kept_rows)")
        .selectExpr(
            *_TABLE_FEED_KEY,
            f"page * {PAGE_BATCHES} + slot + 1 AS batch_number",
            "kept_rows",
        )
    )


def compare_batches(history: Tables) -> DataFrame:
    """Count each batch's added, removed and unchanged rows relative to the previous batch, including duplicates."""
    batch_window = Window.partitionBy(*_TABLE_FEED_KEY).orderBy("batch_id")
    batches = materialize(
        count_batch_rows(history).withColumns(
            {
                "batch_number": row_number().over(batch_window),
                "previous_batch_id": lag("batch_id").over(batch_window),
                "previous_rows": lag("row_count", 1, 0).over(batch_window),
            }
        )
    )
    return batches.join(
        _count_unchanged_rows(history, batches), [*_TABLE_FEED_KEY, "batch_number"]
    ).selectExpr(
        *TABLE_BATCH_KEY,
        "previous_batch_id",
        "row_count - kept_rows AS added_rows",
        "previous_rows - kept_rows AS removed_rows",
        "kept_rows",
        "row_count = kept_rows AND previous_rows = kept_rows AS unchanged",
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per table and batch, identifying duplicate and out-of-order loads."""
    return audit_loads(read_history(spark, data_dir))


def batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each batch changed, to distinguish real updates from redeliveries and truncated files."""
    return compare_batches(read_history(spark, data_dir))
