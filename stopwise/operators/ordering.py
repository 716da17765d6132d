"""Window calculations that never require a whole group to fit in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from stopwise.workspace import materialize

# A block covers 2 ** BLOCK_BITS consecutive values of the order column.
BLOCK_BITS = 14


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding (or all following) rows of a group, with a function to merge partial results."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False

    def frame(self, keys: Sequence[str], order: str) -> WindowSpec:
        window = Window.partitionBy(*keys).orderBy(
            desc(order) if self.backwards else order
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, giving 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum non-null value over the preceding rows.

    For a struct whose first field is the order column, this is the nearest preceding value.
    """
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum non-null value over the following rows.

    For a struct whose first field is the order column, this is the nearest following value.
    """
    return RunningAggregate(value, F.min, least, backwards=True)


def get_block_id(order: str) -> Column:
    """Return the block id for each value of an integer column."""
    # A non-nullable block id keeps the plans of both branches identical, so Spark reuses the shuffle.
    return coalesce(shiftright(order, BLOCK_BITS), lit(0))


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column per running aggregate. Keys must be non-null, and `order` must be an integer unique in its group.

    Groups are split into blocks by the value of `order`. One window runs within each block and a second runs
    over one summary row per block, so both are bounded by the integer range rather than by data volume.
    """
    # The leading hash does not affect grouping; it lets sorts compare integers instead of keys with common prefixes.
    group_keys = ["_key_hash", *keys]
    block_keys = [*group_keys, "_block"]
    partitioned = rows.withColumns(
        {"_key_hash": xxhash64(*keys), "_block": get_block_id(order)}
    ).repartition(*block_keys)
    within_block = partitioned.withColumns(
        {
            name: agg.fold(agg.value).over(agg.frame(block_keys, order))
            for name, agg in aggregates.items()
        }
    )
    block_totals = partitioned.groupBy(*block_keys).agg(
        *(agg.fold(agg.value).alias(name) for name, agg in aggregates.items())
    )
    running_totals = struct(
        *(
            agg.fold(col(name)).over(agg.frame(group_keys, "_block")).alias(name)
            for name, agg in aggregates.items()
        )
    )
    across_blocks = block_totals.select(
        *block_keys, running_totals.alias("_far")
    ).filter(reduce(or_, (col("_far")[name].isNotNull() for name in aggregates)))
    merged_cols = {
        name: agg.merge(col(name), col("_far")[name])
        for name, agg in aggregates.items()
    }
    return (
        within_block.join(across_blocks, block_keys, "left")
        .withColumns(merged_cols)
        .select(*rows.columns, *aggregates)
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1 by the given sort order, like `row_number`. Null keys also form groups.

    The rows are range-partitioned and sorted, so a large group spans many partitions. A row's number is
    its position in the group within its partition, plus the group's row count in all preceding partitions.
    """
    sort_cols = [*keys, *order]
    sorted_rows = materialize(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    ).withColumn("_group", struct(*keys))
    partition_stats = sorted_rows.groupBy("_group", "_part").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_part")
    )
    offsets = partition_stats.select(
        "_group", "_part", (cumulative_count - col("_last")).alias("_shift")
    )
    return sorted_rows.join(offsets, ["_group", "_part"]).select(
        *rows.columns, expr("_serial + _shift").alias(name)
    )
