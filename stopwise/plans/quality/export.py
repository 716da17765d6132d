"""Export cleaned feeds without malformed, duplicate or orphaned rows."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from stopwise.functions.typed import cast_value_sql
from stopwise.operators.joins import balanced_join
from stopwise.plans.snapshot.batches import (
    get_current_batches,
    filter_to_batches,
    rename_lineage_columns,
)
from stopwise.plans.snapshot.typed_tables import is_valid_row
from stopwise.schema import FEED_COL, TABLES, Tables
from stopwise.sources.archives import write_archives
from stopwise.sources.deliveries import stage_deliveries
from stopwise.sources.sinks import quarantine_rows
from stopwise.sources.tables import read_history, stack_tables
from stopwise.workspace import materialize, resolve_output_folder, run_concurrently

# Maps each child table to the parent tables whose valid rows it must reference by key. Listed in dependency order.
REFERENCES = {
    "trips": ("routes", "calendar"),
    "stop_times": ("trips", "stops"),
    "frequencies": ("trips",),
}

# A stop need not belong to a line.
_NULLABLE_FOREIGN_KEYS = {("stops", "route_id")}


def _validate_rows(table: str, raw_df: DataFrame) -> DataFrame:
    """Return distinct rows with a `copies` count and a rejection `reason`, which is null for each key's first valid row."""
    table_spec = TABLES[table]
    is_valid = col("is_sound")
    blanks_as_null = {
        name: when(~is_valid | (col(name) != ""), col(name))
        for name in table_spec.columns
    }
    typed_key = {
        name: expr(cast_value_sql(name, table_spec.kinds.get(name, "text")))
        for name in table_spec.key
    }
    has_null_key = reduce(
        or_,
        (
            isnull(name)
            for name in table_spec.key
            if (table, name) not in _NULLABLE_FOREIGN_KEYS
        ),
    )
    distinct_rows = materialize(
        rename_lineage_columns(raw_df)
        .withColumn("is_sound", is_valid_row(table))
        .withColumns(blanks_as_null)
        .groupBy(
            FEED_COL,
            *table_spec.columns,
            when(~is_valid, "malformed").when(has_null_key, "null_key").alias("reason"),
        )
        .agg(count("*").alias("copies"))
    ).withColumn(
        "key", struct(*(value.alias(name) for name, value in typed_key.items()))
    )
    # Duplicate keys are rare. Detect them by hash so that only the conflicting rows are shuffled in full.
    valid_rows = distinct_rows.filter("reason IS NULL").withColumn(
        "digest", xxhash64(FEED_COL, "key")
    )
    duplicate_hashes = materialize(
        valid_rows.groupBy("digest").count().filter("count > 1").select("digest")
    )
    conflicting_rows = balanced_join(
        valid_rows, duplicate_hashes, ["digest"], "left_semi"
    )
    nulls_last_order = struct(
        *(part for name in table_spec.columns for part in (isnull(name), col(name)))
    )
    first_per_key = materialize(
        conflicting_rows.groupBy(FEED_COL, "key").agg(
            F.min(nulls_last_order).alias("first")
        )
    )
    reason = coalesce(
        "reason", when(nulls_last_order != col("first"), "repeated_key")
    ).alias("reason")
    joined = balanced_join(distinct_rows, first_per_key, [FEED_COL, "key"], "left")
    return materialize(joined.select(FEED_COL, *table_spec.columns, "copies", reason))


def _validate_foreign_key(
    child_df: DataFrame, parent_table: str, parent_df: DataFrame
) -> DataFrame:
    """Set a rejection `reason` on orphaned rows, joining them to the few missing ids rather than to all parent ids."""
    key_col = TABLES[parent_table].key[0]
    referenced_ids, valid_ids = (
        df.select(FEED_COL, key_col).distinct()
        for df in (child_df, parent_df.filter("reason IS NULL"))
    )
    missing_ids = materialize(
        referenced_ids.join(valid_ids, [FEED_COL, key_col], "left_anti").withColumn(
            "is_unknown", lit(True)
        )
    )
    reason = coalesce(
        "reason", when(isnull(key_col) | col("is_unknown"), f"unknown_{key_col}")
    )
    return (
        balanced_join(child_df, missing_ids, [FEED_COL, key_col], "left")
        .withColumn("reason", reason)
        .select(*child_df.columns)
    )


def _stack_as_field_arrays(tables: Tables, *extra_cols: str) -> DataFrame:
    fields = {table: array(*TABLES[table].columns).alias("fields") for table in tables}
    stacked = stack_tables(
        {
            table: df.select(FEED_COL, fields[table], *extra_cols)
            for table, df in tables.items()
        }
    )
    return stacked.select(FEED_COL, "table_name", "fields", *extra_cols)


def clean_tables(raw_tables: Tables) -> tuple[Tables, DataFrame]:
    """Split the eight raw tables into valid rows, as strings, and rejected rows with a `reason` and `copies` count.

    Keys are compared after casting, and deduplication keeps the row that sorts first by its raw columns.
    Rejections cascade to referencing rows, so cleaning is idempotent.
    """
    spark = raw_tables["stops"].sparkSession
    validated = dict(
        zip(
            TABLES,
            run_concurrently(
                spark, lambda table: _validate_rows(table, raw_tables[table]), TABLES
            ),
        )
    )
    for table, parents in REFERENCES.items():
        checked = reduce(
            lambda df, parent: _validate_foreign_key(df, parent, validated[parent]),
            parents,
            validated[table],
        )
        validated[table] = materialize(checked)
    valid_tables = {
        table: df.filter("reason IS NULL").drop("reason", "copies")
        for table, df in validated.items()
    }
    rejection_cols = {
        "reason": expr("coalesce(reason, 'repeated_key')"),
        "copies": expr("copies - int(reason IS NULL)"),
    }
    return valid_tables, _stack_as_field_arrays(
        validated, "reason", "copies"
    ).withColumns(rejection_cols).filter("copies > 0")


def clean_feed_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each feed's valid rows as a loadable archive, and return the records read back from the archives."""
    folder = resolve_output_folder(spark, "clean_feed_export", output_dir)
    history = read_history(spark, data_dir)
    batches = materialize(get_current_batches(history))
    valid_tables, rejected_rows = clean_tables(filter_to_batches(history, batches))
    quarantine_rows(
        rejected_rows, f"{folder}/dropped_rows", "different rows that are not exported"
    )
    latest_batches = batches.groupBy(FEED_COL).agg(F.max("batch_id").alias("batch_id"))
    exported = stage_deliveries(
        write_archives(latest_batches, valid_tables, f"{folder}/export")
    )
    return _stack_as_field_arrays(
        {table: rename_lineage_columns(exported.table(table)) for table in TABLES}
    )
