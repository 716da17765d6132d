"""The append-only raw (bronze) layer.

Each load writes a new partition to every table, followed by a commit marker under `commits`. Readers
see only committed loads, so a partial load has no effect, and existing data is never rewritten.
Two metadata tables accompany the eight raw tables: `inventory` (stored batches) and `verdicts` (delivery statuses).
The inventory records each batch's load id, so loads containing only superseded batches are never read again.
"""

import io
import uuid
from collections.abc import Collection
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, max_by

from stopwise.plans.snapshot.batches import (
    TABLE_BATCH_KEY,
    count_batch_rows,
    filter_to_batches,
)
from stopwise.schema import BATCH_KEY, FEED_COL, TABLES, Tables
from stopwise.sources import files
from stopwise.sources.deliveries import stage_deliveries
from stopwise.sources.tables import empty_table, read_history, read_raw
from stopwise.workspace import materialize, run_concurrently

# Load id assigned to batches that predate the first load.
ADOPTED_LOAD_ID = "adopted"

_SCHEMAS = {
    **{name: table.raw_schema for name, table in TABLES.items()},
    "inventory": f"table_name string, {FEED_COL} string, batch_id string, row_count bigint, load string",
    "verdicts": f"{FEED_COL} string, batch_id string, size_bytes bigint, status string, judged_at timestamp",
}


def _generate_load_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"


def _build_empty_parquet(table: str) -> io.BytesIO:
    """Build an empty in-memory Parquet file with a raw table's schema."""
    string_fields = dict.fromkeys(
        [*TABLES[table].columns, "_category", "_batch_id"], pa.string()
    )
    buffer = io.BytesIO()
    pq.write_table(
        pa.schema(
            {**string_fields, "_loaded_at": pa.timestamp("us", "UTC")}
        ).empty_table(),
        buffer,
    )
    return io.BytesIO(buffer.getvalue())


class Bronze:
    """Raw tables stored under one root directory. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def create(self, history_dir: str | None = None) -> None:
        """Create the tables if they do not exist. History in `history_dir` is registered in place, not copied."""
        if self._committed():
            return
        for table in TABLES:
            files.publish_file(
                f"{self._folder(table, 'none')}/columns.parquet",
                _build_empty_parquet(table),
            )
        files.write_note(f"{self.root}/adopted_history", history_dir or "")
        if history_dir:
            batch_counts = count_batch_rows(read_history(self.spark, history_dir))
            self._commit(
                _generate_load_id(),
                {"inventory": batch_counts.withColumn("load", lit(ADOPTED_LOAD_ID))},
            )

    def appended(
        self, table: str, load_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Read the rows appended to a raw or metadata table by the given loads (all committed loads by default)."""
        written_ids = {
            name.removeprefix("load=")
            for name in files.list_names(f"{self.root}/{table}")
        }
        selected_ids = written_ids.intersection(
            self._committed() if load_ids is None else load_ids
        )
        if not selected_ids:
            return empty_table(self.spark, _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).parquet(
            *(self._folder(table, load_id) for load_id in selected_ids)
        )

    def adopted(self, table: str) -> DataFrame:
        """Read the rows of a table that predate the first load."""
        history_dir = self._history_dir()
        return (
            read_raw(self.spark, history_dir, table)
            if history_dir
            else empty_table(self.spark, _SCHEMAS[table])
        )

    def history(self, load_ids: Collection[str] | None = None) -> Tables:
        """Read all eight raw tables. If `load_ids` is given, other loads are pruned without listing their files."""
        tables = {table: self.appended(table, load_ids) for table in TABLES}
        if self._history_dir() and (load_ids is None or ADOPTED_LOAD_ID in load_ids):
            return {
                table: self.adopted(table).unionByName(df)
                for table, df in tables.items()
            }
        return tables

    def inventory(self) -> DataFrame:
        """Return the `row_count` and `load` of each table's stored batches without scanning the raw data."""
        return self.appended("inventory")

    def rejected(self) -> DataFrame:
        """Return the deliveries rejected on their latest load attempt, with the reason in `status`."""
        latest_statuses = (
            self.appended("verdicts")
            .groupBy(*BATCH_KEY)
            .agg(max_by("status", "judged_at").alias("status"))
        )
        return latest_statuses.filter("status != 'ok'")

    def load(self, deliveries: DataFrame, allow_missing: bool = False) -> None:
        """Append new, valid deliveries, skipping any batch that a table already contains.

        `allow_missing` fills missing columns with nulls and retries deliveries previously rejected for lacking them.
        """
        processed = self.appended("verdicts")
        if allow_missing:
            processed = processed.filter("status != 'missing_column'")
        pending = materialize(
            deliveries.join(processed, [*BATCH_KEY, "size_bytes"], "left_anti")
        )
        if pending.isEmpty():
            return
        staged = stage_deliveries(pending, allow_missing)
        load_id = _generate_load_id()
        now = lit(datetime.now(UTC))
        batch_counts = staged.verdicts().select(
            *BATCH_KEY, explode("records").alias("table_name", "row_count")
        )
        new_batches = batch_counts.filter("row_count > 0").join(
            self.inventory(), TABLE_BATCH_KEY, "left_anti"
        )
        staged_tables = {
            table: staged.table(table).withColumn("_loaded_at", now) for table in TABLES
        }
        metadata_tables = {
            "inventory": new_batches.select(
                *TABLE_BATCH_KEY, "row_count", lit(load_id).alias("load")
            ),
            "verdicts": staged.verdicts().select(
                *BATCH_KEY, "size_bytes", "status", now.alias("judged_at")
            ),
        }
        self._commit(
            load_id,
            {**filter_to_batches(staged_tables, new_batches), **metadata_tables},
        )

    def _committed(self) -> set[str]:
        return {
            name
            for name in files.list_names(f"{self.root}/commits")
            if not name.endswith(".tmp")
        }

    def _commit(self, load_id: str, tables: Tables) -> None:
        run_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet(self._folder(name, load_id)),
            tables,
        )
        files.publish_file(f"{self.root}/commits/{load_id}", io.BytesIO())

    def _folder(self, table: str, load_id: str) -> str:
        return f"{self.root}/{table}/load={load_id}"

    def _history_dir(self) -> str:
        return files.read_text_or_empty(f"{self.root}/adopted_history")
