"""Incremental updates to the station catalog from a stream of raw stop rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer
from pyspark.sql.streaming import StreamingQuery

from stopwise.operators.joins import balanced_join
from stopwise.plans.catalog.stations import build_station_table
from stopwise.plans.snapshot.batches import rename_lineage_columns
from stopwise.plans.snapshot.typed_tables import conform
from stopwise.plans.warehouse.gold import STATION_SCHEMA
from stopwise.schema import BATCH_KEY, FEED_COL
from stopwise.sources.tables import stream_raw
from stopwise.streaming.runner import start
from stopwise.streaming.stores import FeedStore
from stopwise.workspace import resolve_output_folder

# Besides its stations, each feed has a sentinel row that records its latest batch, even one with no valid rows.
_IS_STATION = "route_ids IS NOT NULL"


def _catalog_store(spark: SparkSession, root: str) -> FeedStore:
    return FeedStore(spark, f"{root}/stations", f"{STATION_SCHEMA}, batch_id string")


def read_station_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Read the current catalog, including each row's source batch ID."""
    return _catalog_store(spark, root).read().filter(_IS_STATION)


def _merge_latest_stations(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge stored stations with new stop rows, keeping only each feed's latest batch.

    The stored stations already summarize that batch's earlier rows, so no log of raw rows is needed.
    """
    batches = stored.select(*BATCH_KEY).union(arrived.select(*BATCH_KEY)).distinct()
    latest_batches = batches.groupBy(FEED_COL).agg(F.max("batch_id").alias("batch_id"))
    existing_stops = (
        stored.filter(_IS_STATION)
        .withColumn("primary_route_id", explode_outer("route_ids"))
        .drop("route_ids")
    )
    stops = balanced_join(
        conform("stops", arrived, keep=["batch_id"]).unionByName(existing_stops),
        latest_batches,
        BATCH_KEY,
    )
    return build_station_table(stops, ["batch_id"]).unionByName(
        latest_batches, allowMissingColumns=True
    )


def start_station_catalog(
    raw_stops: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Rewrite a feed's stations whenever it receives new rows. Rows from older batches have no effect."""
    catalog = _catalog_store(raw_stops.sparkSession, root)
    stops = rename_lineage_columns(raw_stops).drop("geometry", "search")
    return start(
        stops,
        root,
        lambda arrived, epoch_id: catalog.merge(
            epoch_id, arrived, _merge_latest_stations
        ),
        interval,
    )


def stream_station_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stop history into a station table that holds each feed's latest batch, and return it."""
    root = resolve_output_folder(spark, "stream_station_catalog", output_dir)
    raw_stops = stream_raw(spark, data_dir, "stops")
    start_station_catalog(raw_stops, root).awaitTermination()
    return read_station_catalog(spark, root)
