"""Stored tables that support overwriting entire feeds without rewriting other feeds' files.

Writing a few feeds creates one partition per feed. With many feeds, creating small files would dominate the write,
so they share the files of a single load under `TABLE_shared`. An index there maps each of these feeds to its
load, and an atomically replaced state file points to the current index.
"""

import json
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stopwise.operators.joins import balanced_join
from stopwise.schema import FEED_COL
from stopwise.sources import files
from stopwise.sources.sinks import (
    ROWS_PER_FILE,
    replace_feeds,
    replace_partitions,
    write_table,
)
from stopwise.sources.tables import empty_table, read_by_feed

# Maximum number of per-feed partitions created by one write.
OWN_PARTITIONS = 64

_INDEX_SCHEMA = f"{FEED_COL} string, load int"


class FeedTable:
    """A table stored at a given path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._shared = f"{path}_shared"

    def read(self) -> DataFrame:
        """Read the current rows of all feeds."""
        partitioned_rows = read_by_feed(self.spark, self.path, self.schema)
        state = self._state()
        if not state["loads"]:
            return partitioned_rows
        reader = self.spark.read.schema(f"{self.schema}, load int").option(
            "basePath", f"{self._shared}/rows"
        )
        load_rows = reader.parquet(*map(self._folder, state["loads"]))
        index = self._index(state)
        shared_rows = balanced_join(
            load_rows, index, [FEED_COL, "load"], "left_semi"
        ).drop("load")
        return (
            balanced_join(partitioned_rows, index, [FEED_COL], "left_anti")
            .unionByName(shared_rows)
            .select(*partitioned_rows.columns)
        )

    def replace(
        self, rows: DataFrame, sizes: DataFrame, keep_others: bool = True
    ) -> None:
        """Overwrite the feeds in `sizes` (each with an estimated `row_count`). Drop other feeds unless `keep_others`."""
        state = self._state()
        retained_index = (
            self._index(state)
            .join(sizes, FEED_COL, "left_anti")
            .filter(lit(keep_others))
        )
        if sizes.count() <= OWN_PARTITIONS:
            replace_feeds(rows, self.path, sizes, keep_others)
            if state["loads"]:
                self._commit(retained_index, state)
            return
        # A load's ID and directory can be reused once no feed references it.
        load_id = next(
            candidate_id
            for candidate_id in count()
            if candidate_id not in state["loads"]
        )
        rows.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            self._folder(load_id)
        )
        self._commit(retained_index.union(sizes.select(FEED_COL, lit(load_id))), state)
        if not keep_others and files.exists(self.path):
            replace_partitions(
                empty_table(self.spark, self.schema),
                self.path,
                FEED_COL,
                keep_others=False,
            )

    def _state(self) -> dict:
        state_json = files.read_text_or_empty(f"{self._shared}/current")
        return json.loads(state_json) if state_json else {"index": 0, "loads": []}

    def _index(self, state: dict) -> DataFrame:
        if not state["loads"]:
            return empty_table(self.spark, _INDEX_SCHEMA)
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self._shared}/index_{state['index']}"
        )

    def _commit(self, index: DataFrame, state: dict) -> None:
        inactive_slot = 1 - state["index"]
        stored_index = write_table(index, f"{self._shared}/index_{inactive_slot}")
        load_ids = sorted(
            row.load for row in stored_index.select("load").distinct().collect()
        )
        files.write_note(
            f"{self._shared}/current",
            json.dumps({"index": inactive_slot, "loads": load_ids}),
        )

    def _folder(self, load_id: int) -> str:
        return f"{self._shared}/rows/load={load_id}"
