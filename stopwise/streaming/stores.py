"""The two table types used as streaming sinks. Both are idempotent and stay fast as micro-batches accumulate."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stopwise.schema import FEED_COL
from stopwise.sources import files
from stopwise.sources.sinks import replace_feeds
from stopwise.sources.tables import empty_table, read_by_feed
from stopwise.workspace import materialize

# Number of log segments that are compacted into one.
FAN_IN = 16


def _plan_segments(end: int) -> list[range]:
    """Split the micro-batches before `end` into ranges whose lengths are powers of FAN_IN, longest first."""
    segments, length = [], 1
    while end:
        while end % (length * FAN_IN):
            segments.insert(0, range(end - length, end))
            end -= length
        length *= FAN_IN
    return segments


class BatchLog:
    """A table to which each micro-batch appends a segment. A replayed micro-batch overwrites only its own rows.

    Completed segments are compacted in tiers of FAN_IN, so a reader opens only a few dozen regardless of
    the number of micro-batches. `fold` may aggregate the compacted rows into a smaller, equivalent set.
    Superseded segments are no longer read, but are retained for readers that still have them open.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fold = fold or (lambda rows: rows)

    def write(self, number: int, rows: DataFrame) -> None:
        self._compact(number)
        rows.write.mode("overwrite").parquet(self._folder(range(number, number + 1)))
        files.write_note(f"{self.path}/last_micro_batch", str(number))

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        last_id = files.read_text_or_empty(f"{self.path}/last_micro_batch")
        return self._rows_of(
            [*_plan_segments(int(last_id)), range(int(last_id), int(last_id) + 1)]
            if last_id
            else []
        )

    def before(self, number: int) -> DataFrame:
        """Read the rows of all micro-batches before `number`, the one currently being processed."""
        self._compact(number)
        return self._rows_of(_plan_segments(number))

    def _compact(self, number: int) -> None:
        """Write the compacted segment ending before `number`, if due. Earlier micro-batches cannot be replayed."""
        if number and number % FAN_IN == 0:
            target = _plan_segments(number)[-1]
            marker_path = f"{self._folder(target)}/_merged"
            if not files.exists(marker_path):
                sources = [
                    segment
                    for segment in _plan_segments(number - 1)
                    if segment.start in target
                ] + [range(number - 1, number)]
                self.fold(self._rows_of(sources)).hint("rebalance").write.mode(
                    "overwrite"
                ).parquet(self._folder(target))
                files.write_note(marker_path, "")

    def _rows_of(self, segments: list[range]) -> DataFrame:
        if not segments:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, segments))

    def _folder(self, segment: range) -> str:
        return f"{self.path}/{segment[0]}-{segment[-1]}"


class FeedStore:
    """A table partitioned by feed, in which a micro-batch reads and rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        return read_by_feed(self.spark, self.path, self.schema)

    def merge(
        self,
        number: int,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the feeds in `updates` with `merge_fn(their stored rows, updates)`.

        `merge_fn` must return at least one row per feed. The result is written to a journal first, and a replay
        copies it from there because the original rows may already be partially overwritten.
        """
        journal_path = f"{self.path}_journal/rows"
        marker_path = f"{self.path}_journal/micro_batch"
        if files.read_text_or_empty(marker_path) != str(number):
            # The filter on this side of the join enables dynamic partition pruning, which skips the other feeds.
            affected_feeds = materialize(updates.groupBy(FEED_COL).count()).filter(
                "count > 0"
            )
            merge_fn(
                self.read().join(affected_feeds, FEED_COL, "left_semi"), updates
            ).write.mode("overwrite").parquet(journal_path)
            files.write_note(marker_path, str(number))
        rows = self.spark.read.schema(self.schema).parquet(journal_path)
        replace_feeds(
            rows, self.path, rows.groupBy(FEED_COL).agg(count("*").alias("row_count"))
        )
