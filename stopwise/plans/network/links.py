"""Links between adjacent stations, stop patterns of lines, and direct rides without transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    lit,
    median,
    sort_array,
    struct,
    when,
)

from stopwise.operators.joins import balanced_join, tiled_skew_join
from stopwise.operators.ordering import number_rows
from stopwise.plans.geography.stations import with_distance
from stopwise.plans.schedule.calls import (
    number_calls,
    deduplicate_calls,
    build_trip_hops,
)
from stopwise.plans.snapshot.typed_tables import read_current, read_current_table
from stopwise.schema import FEED_COL, LINE_KEY, TRIP_KEY
from stopwise.workspace import materialize, spread_by

LINK_KEY = [FEED_COL, "from_stop_id", "to_stop_id"]

# Long trips are split into sections of this many calls.
SECTION_CALLS = 128


def compute_link_stats(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the trip count, non-negative run time statistics and distance for each ordered pair of adjacent stops."""
    # The median keeps one counter per distinct value, so its buffer does not grow with a link's trip count.
    valid_seconds = when(col("hop_seconds") >= 0, col("hop_seconds"))
    links = (
        build_trip_hops(stop_times)
        .groupBy(*LINK_KEY)
        .agg(
            count_distinct("trip_id").alias("trips"),
            F.min(valid_seconds).alias("min_seconds"),
            median(valid_seconds).alias("median_seconds"),
            F.max(valid_seconds).alias("max_seconds"),
        )
    )
    return with_distance(links, stops)


def rank_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Rank the distinct stop patterns of each line and direction by trip count."""
    direction_key = [*LINE_KEY, "direction_id"]
    ordered_stop_ids = sort_array(collect_list(struct("stop_sequence", "stop_id")))[
        "stop_id"
    ]
    patterns = (
        deduplicate_calls(stop_times)
        .groupBy(*TRIP_KEY)
        .agg(ordered_stop_ids.alias("stop_ids"))
        .transform(
            balanced_join,
            trips.filter("route_id IS NOT NULL")
            .select(*direction_key, "trip_id")
            .distinct(),
            TRIP_KEY,
        )
        .groupBy(*direction_key, "stop_ids")
        .agg(count("*").alias("trips"), F.min("trip_id").alias("first_trip_id"))
    )
    return number_rows(
        patterns, direction_key, [desc("trips"), "first_trip_id"], "pattern_rank"
    ).select(
        *direction_key,
        col("pattern_rank").cast("int"),
        "stop_ids",
        "trips",
        "first_trip_id",
    )


def _aggregate_rides_by_trip(call_lists: DataFrame) -> DataFrame:
    """Pair each row's `early` calls with its later `calls`, aggregating so a looping trip counts each stop pair once."""
    ride_seconds = expr("finish.arrival - start.departure")
    return (
        call_lists.withColumn("start", explode("early"))
        .withColumn("finish", explode("calls"))
        .filter(
            "start.place < finish.place AND start.stop_id != finish.stop_id AND start.departure <= finish.arrival"
        )
        .groupBy(
            *TRIP_KEY,
            "trips",
            expr("start.stop_id AS from_stop_id"),
            expr("finish.stop_id AS to_stop_id"),
        )
        .agg(
            F.min(ride_seconds).alias("min_seconds"),
            F.max(ride_seconds).alias("max_seconds"),
            F.min(expr("finish.place - start.place")).cast("int").alias("min_hops"),
        )
    )


def compute_direct_rides(stop_times: DataFrame) -> DataFrame:
    """Return the trip count, ride time range and minimum hop count for each ordered pair of stops on a common trip.

    Typical trips fit in one section. Those differing only in start time are deduplicated, and counted in `trips`,
    before their calls are paired. The sections of longer trips are paired by a tiled join across many tasks.
    """
    call = expr(
        "struct(place, stop_id, arrival_seconds AS arrival, departure_seconds AS departure)"
    )
    sections = materialize(
        number_calls(stop_times)
        .groupBy(*TRIP_KEY, floor(col("place") / SECTION_CALLS).alias("section"))
        .agg(sort_array(collect_list(call)).alias("calls"))
    )
    is_whole_trip = expr(f"section = 0 AND size(calls) < {SECTION_CALLS}")
    relative_call_sql = "struct(c.place, c.stop_id, c.arrival - base AS arrival, c.departure - base AS departure)"
    templates = (
        sections.filter(is_whole_trip)
        .withColumn("base", array_min("calls.departure"))
        .groupBy(FEED_COL, expr(f"transform(calls, c -> {relative_call_sql}) AS early"))
        .agg(F.min("trip_id").alias("trip_id"), count("*").alias("trips"))
    )
    short_trips = spread_by(templates, *TRIP_KEY).withColumn("calls", col("early"))

    long_trip_sections = sections.filter(~is_whole_trip).withColumn("trips", lit(1))
    section_pairs = tiled_skew_join(
        long_trip_sections.selectExpr(*TRIP_KEY, "section AS first", "calls AS early"),
        long_trip_sections,
        TRIP_KEY,
        SECTION_CALLS,
    )
    rides = _aggregate_rides_by_trip(short_trips).union(
        _aggregate_rides_by_trip(section_pairs.filter("first <= section"))
    )
    return rides.groupBy(*LINK_KEY).agg(
        F.sum("trips").alias("trips"),
        F.min("min_seconds").alias("min_seconds"),
        F.max("max_seconds").alias("max_seconds"),
        F.min("min_hops").alias("min_hops"),
    )


def network_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips into network edges, each with its distance and its minimum, median and maximum run time."""
    return compute_link_stats(**read_current(spark, data_dir, "stops", "stop_times"))


def stop_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive stop patterns for line diagrams, ranked to distinguish the main route from short turns and detours."""
    return rank_patterns(**read_current(spark, data_dir, "trips", "stop_times"))


def direct_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station-to-station travel times without transfers, for posters and quick lookups."""
    return compute_direct_rides(read_current_table(spark, data_dir, "stop_times"))
