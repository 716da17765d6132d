"""Timetable and service level changes between consecutive published batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size, struct, when

from stopwise.operators.joins import balanced_join
from stopwise.plans.schedule.bands import collect_distinct_runs
from stopwise.plans.schedule.calls import number_calls
from stopwise.plans.snapshot.batches import number_batches, filter_to_batches
from stopwise.plans.snapshot.typed_tables import conform
from stopwise.schema import BATCH_KEY, FEED_COL, TRIP_KEY
from stopwise.sources.tables import read_raw
from stopwise.workspace import materialize, repartition_small_scan


def compare_timetables(raw_stop_times: DataFrame) -> DataFrame:
    """Return the trips that differ between each feed's two latest batches, comparing calls in travel order."""
    batch_pairs = materialize(
        number_batches(raw_stop_times)
        .filter("next_batch_id IS NOT NULL")
        .groupBy(FEED_COL)
        .agg(
            F.max("batch_id").alias("old_batch_id"),
            F.max("next_batch_id").alias("new_batch_id"),
        )
    )
    selected_batches = batch_pairs.selectExpr(
        "'stop_times' AS table_name",
        FEED_COL,
        "explode(array(old_batch_id, new_batch_id)) AS batch_id",
    )
    stop_times = conform(
        "stop_times",
        filter_to_batches({"stop_times": raw_stop_times}, selected_batches)[
            "stop_times"
        ],
        keep=["batch_id"],
    )

    comparison_key = [*TRIP_KEY, "old_batch_id", "new_batch_id"]
    call = struct("stop_id", "arrival_seconds", "departure_seconds")
    aligned_calls = (
        number_calls(stop_times, [*TRIP_KEY, "batch_id"])
        .transform(balanced_join, batch_pairs, [FEED_COL])
        .groupBy(*comparison_key, "place")
        .agg(
            *(
                F.max(when(expr(f"batch_id = {version}_batch_id"), call)).alias(version)
                for version in ("old", "new")
            )
        )
    )
    change_type = (
        when(count("old") == 0, "added")
        .when(count("new") == 0, "removed")
        .when(expr("bool_or(old.stop_id IS DISTINCT FROM new.stop_id)"), "rerouted")
        .when(expr("bool_or(old != new)"), "retimed")
    )
    max_shift = expr("max(abs(new.arrival_seconds - old.arrival_seconds))")
    return (
        aligned_calls.groupBy(*comparison_key)
        .agg(
            change_type.alias("change"),
            count("old").alias("old_calls"),
            count("new").alias("new_calls"),
            when(change_type == "retimed", max_shift).alias("max_shift_seconds"),
        )
        .filter("change IS NOT NULL")
    )


def count_runs_by_batch(raw_trips: DataFrame, raw_frequencies: DataFrame) -> DataFrame:
    """Count each line's distinct runs per frequencies batch, alongside the previous batch's count.

    Each frequencies batch is matched to the latest trips batch at or before it (an as-of join).
    """
    frequency_batches = number_batches(raw_frequencies)
    trip_batches = number_batches(raw_trips).selectExpr(
        *BATCH_KEY, "batch_id AS trips_batch_id"
    )
    batch_pairs = materialize(
        frequency_batches.unionByName(trip_batches, allowMissingColumns=True)
        .withColumn(
            "trips_batch_id",
            F.max("trips_batch_id").over(
                Window.partitionBy(FEED_COL).orderBy("batch_id")
            ),
        )
        .filter("batch_number IS NOT NULL")
    )
    frequencies = conform(
        "frequencies", repartition_small_scan(raw_frequencies), keep=["batch_id"]
    )
    trip_runs = collect_distinct_runs(frequencies, trip=[*TRIP_KEY, "batch_id"])
    trips = conform("trips", raw_trips, keep=["batch_id"]).selectExpr(
        *TRIP_KEY, "batch_id AS trips_batch_id", "route_id"
    )
    line_runs = (
        trip_runs.select(*TRIP_KEY, "batch_id", size("run_origins").alias("runs"))
        .transform(balanced_join, batch_pairs, BATCH_KEY)
        .transform(
            balanced_join, trips.dropna().distinct(), [*TRIP_KEY, "trips_batch_id"]
        )
        .groupBy(*BATCH_KEY, "next_batch_id", "route_id")
        .agg(F.sum("runs").alias("total"))
    )
    # Emit each count twice: as `runs` for its own batch and as `previous_runs` for the next batch.
    stacked_counts = line_runs.selectExpr(
        FEED_COL,
        "route_id",
        "stack(2, batch_id, total, 0L, next_batch_id, 0L, total) AS (batch_id, runs, previous_runs)",
    )
    return (
        stacked_counts.groupBy(*BATCH_KEY, "route_id")
        .agg(F.sum("runs").alias("runs"), F.sum("previous_runs").alias("previous_runs"))
        .transform(balanced_join, batch_pairs, BATCH_KEY)
        .withColumn(
            "previous_runs", when(col("batch_number") > 1, col("previous_runs"))
        )
        .selectExpr(
            *BATCH_KEY,
            "route_id",
            "runs",
            "previous_runs",
            "runs - previous_runs AS change",
        )
    )


def trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips added, removed, rerouted or retimed in each feed's latest timetable."""
    return compare_timetables(read_raw(spark, data_dir, "stop_times"))


def service_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's run counts between consecutive batches to detect service cuts."""
    return count_runs_by_batch(
        read_raw(spark, data_dir, "trips"), read_raw(spark, data_dir, "frequencies")
    )
