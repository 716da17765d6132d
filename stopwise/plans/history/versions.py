"""Compaction of repeated snapshots into batch ranges."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    xxhash64,
)

from stopwise.operators.joins import balanced_join
from stopwise.plans.catalog.stations import STATION_DETAIL_COLUMNS
from stopwise.plans.snapshot.batches import number_batches, rename_lineage_columns
from stopwise.plans.snapshot.typed_tables import conform
from stopwise.schema import BATCH_KEY, FEED_COL, TABLES
from stopwise.sources.sinks import write_table
from stopwise.sources.tables import read_raw
from stopwise.workspace import materialize, resolve_output_folder


def merge_consecutive_batches(
    batch_rows: DataFrame, content_cols: Sequence[str], batches: DataFrame
) -> DataFrame:
    """Merge identical rows in consecutive batches into one row per batch range (gaps and islands).

    Input rows must be distinct within each batch. The result has `first_batch_id`, `last_batch_id` and
    `next_batch_id`, the first batch after the range.
    """
    # The leading hash does not affect grouping; it lets sorts compare integers instead of wide rows.
    group_cols = ["digest", FEED_COL, *content_cols]
    numbered = balanced_join(batch_rows, batches, BATCH_KEY).withColumn(
        "digest", xxhash64(FEED_COL, *content_cols)
    )
    batches_missed = col("batch_number") - row_number().over(
        Window.partitionBy(*group_cols).orderBy("batch_number")
    )
    return (
        numbered.withColumn("batches_missed", batches_missed)
        .groupBy(*group_cols, "batches_missed")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            max_by("next_batch_id", "batch_number").alias("next_batch_id"),
        )
        .drop("digest", "batches_missed")
    )


def build_station_versions(raw_stops: DataFrame) -> DataFrame:
    """Build SCD Type 2 station versions, each valid from batch `valid_from` until batch `valid_to` (exclusive)."""
    stops = conform("stops", raw_stops, keep=["batch_id"]).filter("stop_id IS NOT NULL")
    batch_rows = stops.select(*BATCH_KEY, *STATION_DETAIL_COLUMNS).distinct()
    return merge_consecutive_batches(
        batch_rows, STATION_DETAIL_COLUMNS, materialize(number_batches(raw_stops))
    ).selectExpr(
        FEED_COL,
        *STATION_DETAIL_COLUMNS,
        "first_batch_id AS valid_from",
        "next_batch_id AS valid_to",
        "next_batch_id IS NULL AS is_current",
    )


def _preaggregate_duplicates(df: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct row per Arrow batch, so that heavily duplicated rows do not skew the shuffle."""
    columns = df.columns

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns({"count_all": "copies"}).select(
                [*columns, "copies"]
            ).to_batches()

    return df.mapInArrow(
        count_duplicates, df.selectExpr("*", "CAST(NULL AS BIGINT) AS copies").schema
    )


def compact_history(table: str, raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Compact a raw table into distinct rows, each with its `copies` per batch and the batch range with that count."""
    columns = TABLES[table].columns
    # Partition by content to co-locate a row's batches, so counting, sorting and merging share a single shuffle.
    partitioned = _preaggregate_duplicates(
        rename_lineage_columns(raw).select(*BATCH_KEY, *columns)
    ).repartition(FEED_COL, *columns)
    batch_rows = partitioned.groupBy(*BATCH_KEY, *columns).agg(
        F.sum("copies").alias("copies")
    )
    return merge_consecutive_batches(batch_rows, [*columns, "copies"], batches).drop(
        "next_batch_id"
    )


def restore_batches(compacted: DataFrame, batches: DataFrame) -> DataFrame:
    """Restore the rows of each given (source_category, batch_id) from `compact_history` output, without load times."""
    columns = compacted.drop(
        FEED_COL, "copies", "first_batch_id", "last_batch_id"
    ).columns
    return (
        balanced_join(compacted, batches.select(*BATCH_KEY), [FEED_COL])
        .filter("batch_id BETWEEN first_batch_id AND last_batch_id")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(*BATCH_KEY, *columns)
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station version with its validity range, for point-in-time lookups of names and locations."""
    return build_station_versions(read_raw(spark, data_dir, "stops"))


def stop_time_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the stop-time history as batch ranges, with the list of batches needed to restore any of them."""
    raw = read_raw(spark, data_dir, "stop_times")
    folder = resolve_output_folder(spark, "stop_time_compaction", output_dir)
    batches = write_table(number_batches(raw), f"{folder}/stop_time_batches")
    return write_table(
        compact_history("stop_times", raw, batches), f"{folder}/stop_time_ranges"
    )
