"""Point-in-time replay of past requests against the schedule that was loaded when they were made.

A feed version (`edition`) is a time interval in which none of the feed's tables changes batch. Each version
that covers a request is assigned a surrogate ID and then treated as a separate feed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, monotonically_increasing_id, when

from stopwise import defaults
from stopwise.functions.clock import local_date
from stopwise.operators.joins import balanced_join
from stopwise.plans.boards.candidates import BOARD_TABLES, build_board_schedule
from stopwise.plans.boards.lookup import board_rows, localize
from stopwise.plans.boards.requests import select_request_params
from stopwise.plans.snapshot.batches import (
    TABLE_BATCH_KEY,
    filter_to_batches,
    select_lineage,
)
from stopwise.plans.snapshot.typed_tables import conform
from stopwise.schema import BATCH_KEY, FEED_COL, Tables
from stopwise.sources.tables import read_history, read_requests
from stopwise.workspace import materialize


def build_feed_versions(history: Tables) -> DataFrame:
    """Return each feed's versions with `valid_from`, `valid_to` and one batch ID column per table.

    A batch is available from its first load, and each table uses the highest available batch ID. A feed has no
    version until every table has a batch.
    """
    first_loads = (
        select_lineage(history)
        .groupBy(*TABLE_BATCH_KEY)
        .agg(F.min("_loaded_at").alias("known_at"))
    )
    load_window = Window.partitionBy(FEED_COL).orderBy("known_at")
    active_batches = [
        F.max(when(col("table_name") == table, col("batch_id"))).over(load_window)
        for table in history
    ]
    return (
        first_loads.select(
            FEED_COL,
            "known_at",
            *(batch.alias(table) for table, batch in zip(history, active_batches)),
        )
        .dropna()
        .groupBy(FEED_COL, *history)
        .agg(F.min("known_at").alias("valid_from"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(Window.partitionBy(FEED_COL).orderBy("valid_from")),
        )
    )


def _feed_versions_by_day(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the versions valid on each `utc_date` with requests, so a request is compared only with those."""
    day = col("utc_date")
    overlaps = day.between(
        local_date("valid_from", "UTC"), coalesce(local_date("valid_to", "UTC"), day)
    )
    daily_versions = (
        requests.select(FEED_COL, "utc_date")
        .distinct()
        .join(versions, FEED_COL)
        .filter(overlaps)
    )
    # Materialize so Spark can broadcast the versions when their actual size allows, avoiding a shuffle of the requests.
    return materialize(
        daily_versions.select(
            FEED_COL, "utc_date", "valid_from", "valid_to", "edition", "stop_times"
        )
    )


def replay_requests(
    history: Tables, requests: DataFrame, zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Build each request's board from the feed version valid at its `as_of`, with the source stop_times batch ID."""
    dated_requests = requests.withColumn("utc_date", local_date("as_of", "UTC"))
    versions = materialize(
        build_feed_versions(history).withColumn(
            "edition", monotonically_increasing_id()
        )
    )
    versioned_requests = (
        balanced_join(
            dated_requests,
            _feed_versions_by_day(versions, dated_requests),
            [FEED_COL, "utc_date"],
        )
        .filter("as_of >= valid_from AND (valid_to IS NULL OR as_of < valid_to)")
        .selectExpr(
            *requests.drop(FEED_COL).columns,
            f"edition AS {FEED_COL}",
            "stop_times AS stop_times_batch_id",
        )
        .transform(localize, zone)
    )
    requested_versions = versions.join(
        versioned_requests.selectExpr(f"{FEED_COL} AS edition").distinct(), "edition"
    )
    version_batches = materialize(
        requested_versions.unpivot(
            [FEED_COL, "edition"], list(history), "table_name", "batch_id"
        )
    )
    tables = {
        table: conform(table, raw, keep=["batch_id"])
        .transform(
            balanced_join, version_batches.filter(col("table_name") == table), BATCH_KEY
        )
        .withColumn(FEED_COL, col("edition"))
        for table, raw in filter_to_batches(
            history, version_batches.drop("edition").distinct()
        ).items()
    }
    return board_rows(
        build_board_schedule(tables), versioned_requests, "stop_times_batch_id"
    )


def boards_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each board as it was shown at request time, which may differ from the current schedule."""
    return replay_requests(
        read_history(spark, data_dir, *BOARD_TABLES),
        select_request_params(read_requests(spark, data_dir)),
    )
