"""Warehouse orchestration and refresh jobs.

Each stage derives its pending work from persisted state, so a refresh can be interrupted at any point and rerun.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    isnull,
    lit,
    max_by,
    try_element_at,
    when,
)

from stopwise.operators.joins import balanced_join
from stopwise.plans.snapshot.batches import (
    TABLE_BATCH_KEY,
    get_current_rows,
    filter_to_batches,
)
from stopwise.plans.warehouse.bronze import ADOPTED_LOAD_ID, Bronze
from stopwise.plans.warehouse.gold import Gold
from stopwise.plans.warehouse.ingest import land_downloads
from stopwise.plans.warehouse.silver import (
    CHECK_SCHEMA,
    Silver,
    get_batch_metrics,
    check_feeds,
)
from stopwise.schema import FEED_COL, TABLES
from stopwise.sources.landing import list_deliveries
from stopwise.sources.tables import read_history, read_stored, union_all
from stopwise.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


class Warehouse:
    """Bronze, silver and gold layers under one root, with a log of the checks that gate promotion from bronze.

    Bronze is append-only, so a feed's row count, `bronze_rows`, identifies the version that a check validated.
    """

    def __init__(self, spark: SparkSession, root: str, history_dir: str | None = None):
        """Open the warehouse. If it does not exist, create it, seeded from `history_dir` if given."""
        self.spark = spark
        self.bronze = Bronze(spark, f"{root}/bronze")
        self.silver = Silver(spark, f"{root}/silver")
        self.gold = Gold(self.silver, f"{root}/gold")
        self._check_log = f"{root}/checks"
        self.bronze.create(history_dir)

    def checks(self) -> DataFrame:
        """Read all logged check results."""
        return read_stored(
            self.spark, self._check_log, f"{CHECK_SCHEMA}, bronze_rows bigint"
        )

    def feed_states(self) -> DataFrame:
        """Return each feed's latest `status` and its published version, `served_rows` (null if never published)."""
        return (
            self.checks()
            .groupBy(FEED_COL)
            .agg(
                max_by("status", "bronze_rows").alias("status"),
                F.max(when(col("status") == "published", col("bronze_rows"))).alias(
                    "served_rows"
                ),
            )
        )

    def problems(self) -> DataFrame:
        """Return rejected archives and rejected feeds with their `status`. Feed rows have a null batch id."""
        rejected_feeds = (
            self.feed_states().filter("status != 'published'").drop("served_rows")
        )
        return self.bronze.rejected().unionByName(
            rejected_feeds, allowMissingColumns=True
        )

    def publish(self) -> None:
        """Validate feeds with new bronze rows, and replace the silver and gold rows of those that pass.

        Rejected feeds keep their existing rows. Checks are logged last, so an interrupted run is redone on retry.
        Stored batches are immutable, so fallback batches are validated from their logged metrics.
        """
        inventory = self.bronze.inventory()
        feed_row_counts = inventory.groupBy(FEED_COL).agg(
            F.sum("row_count").alias("bronze_rows")
        )
        pending_feeds = feed_row_counts.join(
            self.checks(), [FEED_COL, "bronze_rows"], "left_anti"
        )
        if pending_feeds.isEmpty():
            return
        batches = materialize(
            inventory.join(pending_feeds, FEED_COL, "left_semi")
            .groupBy("table_name", FEED_COL)
            .agg(
                F.max("batch_id").alias("batch_id"),
                max_by("load", "batch_id").alias("load"),
            )
            .join(get_batch_metrics(self.checks()), TABLE_BATCH_KEY, "left")
        )
        is_new = isnull("source_rows")
        loads = dict(batches.groupBy("load").agg(bool_or(is_new)).collect())
        unchecked_tables = self.bronze.history(
            [load_id for load_id, has_new in loads.items() if has_new]
        )
        check_results = check_feeds(
            filter_to_batches(unchecked_tables, batches.filter(is_new)),
            counted=batches.filter(~is_new),
        )
        checks = materialize(check_results.join(pending_feeds, FEED_COL))
        self.silver.replace(self.bronze.history(loads), checks)
        self.gold.replace(checks)
        checks.write.mode("append").parquet(self._check_log)

    def take_in(self, deliveries: DataFrame, allow_missing: bool = False) -> None:
        """Ingest new deliveries and publish the affected feeds."""
        # Complete any interrupted publish first; it would stay partially applied if the new batch were rejected.
        self.publish()
        self.bronze.load(deliveries, allow_missing)
        self.publish()

    def summary(self) -> DataFrame:
        """Return summary counts: rows per stored table, rejected archives per reason and feeds per status."""
        count_dfs = [
            self.bronze.inventory().selectExpr(
                "'bronze rows' AS subject", "table_name AS item", "row_count AS n"
            ),
            self.gold.lines().selectExpr(
                "'gold rows' AS subject", "'lines' AS item", "1 AS n"
            ),
            self.gold.stations().selectExpr(
                "'gold rows' AS subject", "'stations' AS item", "1 AS n"
            ),
            self.bronze.rejected().selectExpr(
                "'rejected archives' AS subject", "status AS item", "1 AS n"
            ),
            self.feed_states().selectExpr(
                "'feeds' AS subject", "status AS item", "1 AS n"
            ),
        ]
        return (
            union_all(count_dfs)
            .groupBy("subject", "item")
            .agg(F.sum("n").alias("total"))
        )


def refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    feeds: Sequence[str] | None = None,
    unpacked: bool = False,
    allow_missing: bool = False,
) -> Warehouse:
    """Refresh a warehouse from a landing folder for the given feeds (all by default), and log summary counts.

    The folder contains FEED/BATCH.zip archives or, if `unpacked`, FEED/BATCH folders of CSV files.
    `allow_missing` accepts files with missing schema columns and fills those columns with nulls.
    """
    deliveries = list_deliveries(spark, landing_dir, feeds, unpacked)
    if feeds is not None:
        missing_feeds = set(feeds) - {
            row[FEED_COL] for row in deliveries.select(FEED_COL).distinct().collect()
        }
        if missing_feeds:
            raise FileNotFoundError(
                f"No archive has landed in {landing_dir} for: {', '.join(sorted(missing_feeds))}"
            )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.take_in(deliveries, allow_missing)
    warehouse.gold.offer_departures()
    for subject, item, total in sorted(warehouse.summary().collect()):
        is_rejection = subject in ("rejected archives", "feeds") and item != "published"
        log.log(
            logging.WARNING if is_rejection else logging.INFO,
            "%s, %s: %d",
            subject,
            item,
            total,
        )
    return warehouse


def _rebuild_silver(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[Silver, DataFrame]:
    """Rebuild the silver layer from the history in `data_dir` and return it with the per-feed check results."""
    history = read_history(spark, data_dir)
    checks = materialize(check_feeds(get_current_rows(history)))
    silver = Silver(spark, f"{folder}/warehouse/silver")
    silver.replace(history, checks)
    return silver, checks


def silver_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver tables of every complete, well-formed feed, and report metrics per feed and table."""
    silver, checks = _rebuild_silver(
        spark, data_dir, resolve_output_folder(spark, "silver_rebuild", output_dir)
    )
    return (
        checks.withColumn("table_name", explode(lit(list(TABLES))))
        .withColumn("figures", try_element_at("tables", "table_name"))
        .join(silver.row_counts(), [FEED_COL, "table_name"], "left")
        # A rejected feed may still have rows from an earlier run, but this run wrote none.
        .selectExpr(
            FEED_COL,
            "table_name",
            "figures.*",
            "status",
            "if(status = 'published', written_rows, 0) written_rows",
        )
        .fillna(0)
    )


def rebuild_serving_layer(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[Gold, DataFrame]:
    """Rebuild the gold layer with only the publishable feeds in `data_dir` and return it with the check results."""
    silver, checks = _rebuild_silver(spark, data_dir, folder)
    gold = Gold(silver, f"{folder}/warehouse/gold")
    gold.replace(checks, keep_others=False)
    return gold, checks


def gold_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the gold layer for every publishable feed, and count its lines, stations and departures."""
    gold, checks = rebuild_serving_layer(
        spark, data_dir, resolve_output_folder(spark, "gold_build", output_dir)
    )
    return (
        checks.filter("status = 'published'")
        .select(FEED_COL)
        .join(gold.row_counts(), FEED_COL, "left")
        .fillna(0)
    )


def feed_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the downloaded archives through all warehouse layers and return the gold lines table."""
    folder = resolve_output_folder(spark, "feed_refresh", output_dir)
    return refresh(
        spark, land_downloads(spark, data_dir, folder), f"{folder}/warehouse"
    ).gold.lines()


def incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the downloaded archives into a warehouse built from the history, updating only the affected feeds.

    Returns the gold stations table, with `refreshed` flagging the feeds that the archives replaced or inserted.
    """
    folder = resolve_output_folder(spark, "incremental_refresh", output_dir)
    Bronze(spark, f"{folder}/warehouse/bronze").create(history_dir=data_dir)
    warehouse = refresh(
        spark, land_downloads(spark, data_dir, folder), f"{folder}/warehouse"
    )
    adopted_by_feed = (
        warehouse.bronze.inventory()
        .filter(col("load") == ADOPTED_LOAD_ID)
        .groupBy(FEED_COL)
    )
    feed_states = warehouse.feed_states().join(
        adopted_by_feed.agg(F.sum("row_count").alias("old_rows")), FEED_COL, "left"
    )
    refresh_flags = feed_states.selectExpr(
        FEED_COL, "served_rows > zeroifnull(old_rows) AS refreshed"
    )
    return balanced_join(warehouse.gold.stations(), refresh_flags, [FEED_COL])
