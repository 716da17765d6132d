"""Report raw values that fail strict type validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from stopwise.functions.typed import is_well_formed
from stopwise.operators.joins import balanced_join
from stopwise.plans.snapshot.batches import (
    TABLE_BATCH_KEY,
    get_current_batches,
    rename_lineage_columns,
)
from stopwise.plans.snapshot.typed_tables import is_valid_row
from stopwise.schema import BATCH_KEY, TABLES, Tables
from stopwise.sources.tables import read_history, stack_tables


def _malformed_value_sql(column: str, expected_type: str) -> str:
    error_struct = f"struct('{column}' AS column_name, {column} AS raw_value, '{expected_type}' AS expected_type)"
    return f"if({is_well_formed(column, expected_type)}, NULL, {error_struct})"


def _extract_malformed_values(table_name: str, raw_df: DataFrame) -> DataFrame:
    error_exprs = ", ".join(
        _malformed_value_sql(column, expected_type)
        for column, expected_type in TABLES[table_name].kinds.items()
    )
    invalid_rows = rename_lineage_columns(raw_df).filter(~is_valid_row(table_name))
    return invalid_rows.selectExpr(
        *BATCH_KEY, f"inline(array_compact(array({error_exprs})))"
    )


def find_malformed(history: Tables) -> DataFrame:
    """Return the malformed values in each batch, with their row counts and a flag marking the current batch."""
    malformed = stack_tables(
        {
            table_name: _extract_malformed_values(table_name, raw_df)
            for table_name, raw_df in history.items()
        }
    )
    value_counts = malformed.groupBy(*malformed.columns).agg(
        count("*").alias("row_count")
    )
    current_batches = get_current_batches(history).withColumn("in_latest", lit(True))
    return balanced_join(value_counts, current_batches, TABLE_BATCH_KEY, "left").fillna(
        {"in_latest": False}
    )


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value in the load history that fails type validation, exactly as stored, for the publisher to fix."""
    return find_malformed(
        read_history(
            spark, data_dir, *(name for name, table in TABLES.items() if table.kinds)
        )
    )
