"""Derive offsets, ordered calls and hops between consecutive calls from each trip's stop times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from stopwise.operators.joins import balanced_join
from stopwise.operators.ordering import (
    get_block_id,
    with_running_aggregates,
    count_before,
    max_before,
    min_after,
)
from stopwise.plans.snapshot.typed_tables import read_current_table
from stopwise.schema import FEED_COL, TRIP_KEY
from stopwise.workspace import materialize

# Greater than any valid clock time, so that null times sort last.
_NULL_TIME_SENTINEL = 2**31 - 1


def compute_trip_extents(stop_times: DataFrame) -> DataFrame:
    """Compute each trip's `origin_seconds` (earliest arrival, regardless of stop sequence) and `duration`."""
    earliest = F.min("arrival_seconds")
    latest = F.max("arrival_seconds")
    stop_times_by_trip = stop_times.filter("trip_id IS NOT NULL").groupBy(*TRIP_KEY)
    return stop_times_by_trip.agg(
        earliest.alias("origin_seconds"), (latest - earliest).alias("duration")
    )


def with_offsets(df: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add `offset_seconds`, the time from the trip's origin to each row's arrival."""
    origins = compute_trip_extents(stop_times).drop("duration")
    offset_sql = "arrival_seconds - origin_seconds AS offset_seconds"
    return balanced_join(df, origins, TRIP_KEY).selectExpr(*df.columns, offset_sql)


def deduplicate_calls(
    stop_times: DataFrame, trip_key: Sequence[str] = tuple(TRIP_KEY)
) -> DataFrame:
    """Deduplicate calls by trip and stop sequence, keeping the first by arrival, departure and stop ID."""
    first_call = F.min(
        struct(
            coalesce("arrival_seconds", lit(_NULL_TIME_SENTINEL)).alias("arrival"),
            coalesce("departure_seconds", lit(_NULL_TIME_SENTINEL)).alias("departure"),
            "stop_id",
        )
    )
    return (
        stop_times.filter(
            "trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL"
        )
        .groupBy(*trip_key, "stop_sequence")
        .agg(first_call.alias("call"))
        .selectExpr(
            *trip_key,
            "stop_sequence",
            "call.stop_id",
            f"nullif(call.arrival, {_NULL_TIME_SENTINEL}) AS arrival_seconds",
            f"nullif(call.departure, {_NULL_TIME_SENTINEL}) AS departure_seconds",
        )
    )


def number_calls(
    stop_times: DataFrame, trip_key: Sequence[str] = tuple(TRIP_KEY)
) -> DataFrame:
    """Return calls with `place`, a zero-based index within the trip that ignores gaps in the stop sequence."""
    return with_running_aggregates(
        deduplicate_calls(stop_times, trip_key),
        trip_key,
        "stop_sequence",
        place=count_before(),
    )


def get_timed_calls(stop_times: DataFrame) -> DataFrame:
    """Return the calls that have an arrival time, with `offset_seconds` in place of their times."""
    calls = with_offsets(
        deduplicate_calls(stop_times).filter("arrival_seconds IS NOT NULL"), stop_times
    )
    return calls.select(*TRIP_KEY, "stop_sequence", "stop_id", "offset_seconds")


def build_calls_with_hops(stop_times: DataFrame) -> DataFrame:
    """Return every call with its outgoing hop. `to_stop_id` is null for a trip's last call."""
    next_call = min_after(
        struct("stop_sequence", "stop_id", "arrival_seconds", "departure_seconds")
    )
    return with_running_aggregates(
        deduplicate_calls(stop_times), TRIP_KEY, "stop_sequence", following=next_call
    ).selectExpr(
        *TRIP_KEY,
        "stop_sequence",
        "stop_id AS from_stop_id",
        "following.stop_id AS to_stop_id",
        "following.arrival_seconds - departure_seconds AS hop_seconds",
        "departure_seconds - arrival_seconds AS dwell_seconds",
    )


def build_trip_hops(stop_times: DataFrame) -> DataFrame:
    """Return the hops between consecutive calls. `hop_seconds` is the time from one departure to the next arrival."""
    return build_calls_with_hops(stop_times).filter("to_stop_id IS NOT NULL")


def find_adjacent_stops(
    stop_times: DataFrame, trip_key: Sequence[str] = tuple(TRIP_KEY)
) -> DataFrame:
    """Return each feed's stop pairs connected by a hop in either direction, with `from_stop_id` < `to_stop_id`.

    Stop times are shuffled once, by trip and block. Only the boundary rows of multi-block trips need a second pass.
    """
    is_valid_call = (
        "trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL"
    )
    time_sort_cols = (
        asc_nulls_last(column) for column in ("arrival_seconds", "departure_seconds")
    )
    block_window = Window.partitionBy(*trip_key, "block").orderBy("stop_sequence")
    dedup_window = Window.partitionBy(*trip_key, "block").orderBy(
        "stop_sequence", *time_sort_cols, "stop_id"
    )
    is_boundary = isnull("previous") | isnull("next")
    pair_cols = least("stop_id", "previous").alias("from_stop_id"), greatest(
        "stop_id", "previous"
    ).alias("to_stop_id")
    within_block_pairs = materialize(
        stop_times.filter(is_valid_call)
        .withColumn("block", get_block_id("stop_sequence"))
        .repartition(*TRIP_KEY, "block")
        .withColumn(
            "is_rival",
            lag("stop_sequence").over(dedup_window).eqNullSafe(col("stop_sequence")),
        )
        .filter("NOT is_rival")
        .withColumns(
            {
                "previous": lag("stop_id").over(block_window),
                "next": lead("stop_id").over(block_window),
            }
        )
        .select(
            FEED_COL,
            *pair_cols,
            when(
                is_boundary, struct(*trip_key, "block", "stop_sequence", "stop_id")
            ).alias("end"),
        )
    )
    previous_boundary = lag(struct("block", "stop_id")).over(
        Window.partitionBy(*trip_key).orderBy("stop_sequence")
    )
    boundary_calls = within_block_pairs.filter("end IS NOT NULL").select("end.*")
    long_trips = materialize(
        boundary_calls.filter("block != 0").select(*trip_key).distinct()
    )
    block_transitions = (
        balanced_join(boundary_calls, long_trips, trip_key)
        .withColumn("before", previous_boundary)
        .filter("before.block < block")
    )
    cross_block_pairs = block_transitions.withColumn(
        "previous", col("before.stop_id")
    ).select(FEED_COL, *pair_cols)
    return (
        within_block_pairs.drop("end")
        .union(cross_block_pairs)
        .filter("from_stop_id != to_stop_id")
        .distinct()
    )


def interpolate_arrivals(stop_times: DataFrame) -> DataFrame:
    """Return all calls, linearly interpolating missing arrival times between the nearest known ones."""
    known_arrival = when(
        col("arrival_seconds").isNotNull(),
        struct("place", col("arrival_seconds").alias("time")),
    )
    calls = materialize(number_calls(stop_times).drop("departure_seconds"))
    calls_with_bounds = with_running_aggregates(
        calls,
        TRIP_KEY,
        "stop_sequence",
        before=max_before(known_arrival),
        after=min_after(known_arrival),
    )
    interpolation_sql = "before.time + floor((after.time - before.time) * (place - before.place) / (after.place - before.place))"
    basis = (
        when(col("arrival_seconds").isNotNull(), "given")
        .when(expr(interpolation_sql).isNotNull(), "interpolated")
        .otherwise("unknown")
    )
    arrival = coalesce("arrival_seconds", expr(interpolation_sql).cast("int"))
    return calls_with_bounds.select(
        *TRIP_KEY,
        "stop_sequence",
        "stop_id",
        arrival.alias("arrival_seconds"),
        basis.alias("basis"),
    )


def stop_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stop times to offsets from the trip's start, so the trip can serve as a template for any run."""
    stop_times = read_current_table(spark, data_dir, "stop_times")
    return with_offsets(stop_times, stop_times).select(
        *TRIP_KEY,
        "stop_id",
        "stop_sequence",
        "route_id",
        "direction_id",
        "offset_seconds",
    )


def interpolated_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing arrivals between timed stops, since a stop without an arrival never appears on a board."""
    return interpolate_arrivals(read_current_table(spark, data_dir, "stop_times"))
