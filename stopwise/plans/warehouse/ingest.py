"""Jobs that land downloaded archives and ingest them into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    map_keys,
    sha2,
)

from stopwise.plans.snapshot.batches import TABLE_BATCH_KEY, rename_lineage_columns
from stopwise.plans.warehouse.bronze import Bronze
from stopwise.schema import BATCH_KEY, FEED_COL, TABLES, Tables
from stopwise.sources.deliveries import filter_archives, validate_deliveries
from stopwise.sources.landing import land_archives, list_deliveries
from stopwise.sources.tables import read_downloads, stack_tables
from stopwise.workspace import resolve_output_folder, repartition_small_scan


def land_downloads(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Copy the downloaded archives in `data_dir` to `folder`/landing and return that path."""
    land_archives(filter_archives(read_downloads(spark, data_dir)), f"{folder}/landing")
    return f"{folder}/landing"


def describe_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's size and checksum, flagging the latest per feed and duplicates of the previous one."""
    feed_window = Window.partitionBy(FEED_COL).orderBy("batch_id")
    return archives.select(
        *BATCH_KEY, "size_bytes", sha2("delivery", 256).alias("sha256")
    ).withColumns(
        {
            "is_newest": lead("batch_id").over(feed_window).isNull(),
            "same_as_previous": lag("sha256")
            .over(feed_window)
            .eqNullSafe(col("sha256")),
        }
    )


def summarize_stored_batches(bronze: Bronze) -> DataFrame:
    """Count rows and null fields per batch by scanning the stored tables, and flag batches appended by a load."""

    def build_row_stats(table: str) -> DataFrame:
        null_count_sql = " + ".join(
            f"CAST({column} IS NULL AS INT)" for column in TABLES[table].columns
        )
        adopted_df, appended_df = (
            rename_lineage_columns(df)
            for df in (bronze.adopted(table), bronze.appended(table))
        )
        combined_df = adopted_df.withColumn("is_new", lit(False)).union(
            appended_df.withColumn("is_new", lit(True))
        )
        return combined_df.selectExpr(
            *BATCH_KEY, f"{null_count_sql} AS nulls", "is_new"
        )

    return (
        stack_tables({table: build_row_stats(table) for table in TABLES})
        .groupBy(*TABLE_BATCH_KEY)
        .agg(
            count("*").alias("row_count"),
            F.sum("nulls").alias("null_fields"),
            bool_or("is_new").alias("is_new"),
        )
    )


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Validate the archives in `downloads` and return them as deliveries with `status` and `records`."""
    return validate_deliveries(repartition_small_scan(filter_archives(downloads)))


def _open_bronze(
    spark: SparkSession, folder: str, history_dir: str | None = None
) -> Bronze:
    bronze = Bronze(spark, f"{folder}/warehouse/bronze")
    bronze.create(history_dir)
    return bronze


def ingest_folders(
    spark: SparkSession, folders_dir: str, output_dir: str | None = None
) -> Tables:
    """Ingest FEED/BATCH folders of CSV files into the eight raw tables and return the stored rows.

    Each file is parsed using its own header. Missing and unrecognized files are skipped.
    """
    bronze = _open_bronze(
        spark, resolve_output_folder(spark, "ingest_folders", output_dir)
    )
    bronze.load(list_deliveries(spark, folders_dir, unpacked=True))
    return {
        name: rename_lineage_columns(bronze.appended(name)).select(
            *BATCH_KEY, *TABLES[name].columns
        )
        for name in TABLES
    }


def archive_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land exact copies of the downloaded archives so any load can be replayed, and report which are unchanged."""
    land_downloads(
        spark, data_dir, resolve_output_folder(spark, "archive_landing", output_dir)
    )
    return describe_archives(filter_archives(read_downloads(spark, data_dir)))


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's validation status and, for valid archives, the missing tables and total row count."""
    return validate_downloads(read_downloads(spark, data_dir)).select(
        *BATCH_KEY,
        "status",
        array_except(lit(sorted(TABLES)), map_keys("records")).alias("absent_tables"),
        expr("aggregate(map_values(records), 0L, (total, rows) -> total + rows)").alias(
            "data_rows"
        ),
    )


def feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the landed archives into the eight raw tables and return every stored row with its fields as an array."""
    folder = resolve_output_folder(spark, "feed_ingest", output_dir)
    bronze = _open_bronze(spark, folder)
    bronze.load(list_deliveries(spark, land_downloads(spark, data_dir, folder)))
    packed_tables = {
        table: rename_lineage_columns(raw_df).select(
            *BATCH_KEY, array(*TABLES[table].columns).alias("fields")
        )
        for table, raw_df in bronze.history().items()
    }
    return stack_tables(packed_tables).select(*BATCH_KEY, "table_name", "fields")


def bronze_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the landed archives to the history and summarize the stored batches.

    The load runs twice to simulate a retry, so the counts also show that it is idempotent.
    """
    folder = resolve_output_folder(spark, "bronze_append", output_dir)
    bronze = _open_bronze(spark, folder, data_dir)
    landing_dir = land_downloads(spark, data_dir, folder)
    for _ in range(2):
        bronze.load(list_deliveries(spark, landing_dir))
    return summarize_stored_batches(bronze)
