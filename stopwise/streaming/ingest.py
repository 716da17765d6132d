"""Continuous ingestion of archives from the landing folder into the warehouse."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopwise.operators.joins import balanced_join
from stopwise.plans.snapshot.batches import count_batch_rows
from stopwise.plans.warehouse.ingest import land_downloads
from stopwise.plans.warehouse.refresh import Warehouse
from stopwise.schema import FEED_COL
from stopwise.sources.landing import list_deliveries, stream_archives
from stopwise.streaming.runner import start
from stopwise.workspace import resolve_output_folder

SWEEP_EVERY = 100


def start_ingest_stream(
    warehouse: Warehouse,
    landing_dir: str,
    root: str,
    interval: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch a landing folder and ingest each new archive. The warehouse's ledgers make replays idempotent.

    Spark emits no row for an empty file, which must still be recorded as rejected. The folder is therefore
    scanned for empty files at startup, on any empty micro-batch, and every SWEEP_EVERY micro-batches.
    """
    batch_counter = count()

    def ingest_archives(archives: DataFrame, _epoch_id: int) -> None:
        if next(batch_counter) % SWEEP_EVERY == 0 or archives.isEmpty():
            archives = archives.unionByName(
                list_deliveries(warehouse.spark, landing_dir).filter("size_bytes = 0")
            )
        warehouse.take_in(archives)

    return start(
        stream_archives(warehouse.spark, landing_dir, files_per_trigger),
        root,
        ingest_archives,
        interval,
    )


def get_current_lines(warehouse: Warehouse) -> DataFrame:
    """Return the gold lines of feeds whose latest batch passed validation, with each feed's bronze row count."""
    feed_sizes = (
        count_batch_rows(warehouse.bronze.history())
        .groupBy(FEED_COL)
        .agg(F.sum("row_count").alias("bronze_rows"))
    )
    published = warehouse.feed_states().filter("status = 'published'")
    return balanced_join(
        warehouse.gold.lines(),
        feed_sizes.join(published, FEED_COL, "left_semi"),
        [FEED_COL],
    )


def stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed archives into a warehouse, each exactly once, and return the up-to-date lines."""
    folder = resolve_output_folder(spark, "stream_ingest", output_dir)
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    start_ingest_stream(
        warehouse, land_downloads(spark, data_dir, folder), folder
    ).awaitTermination()
    return get_current_lines(warehouse)
