"""Station reachability from each feed's hub. Each metric is a shortest path in a graph built for that metric."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from stopwise import defaults
from stopwise.functions.clock import to_local_datetime, seconds_after_midnight
from stopwise.operators.components import NODE_KEYS
from stopwise.operators.joins import balanced_join
from stopwise.operators.ordering import (
    with_running_aggregates,
    max_before,
    min_after,
    sum_before,
)
from stopwise.operators.shortest_paths import shortest_paths
from stopwise.plans.network.structure import (
    NODE_TO_STATION_EXPRS,
    TRIP_LOCALITY_EXPR,
    StopGraph,
)
from stopwise.plans.schedule.bands import shift_series
from stopwise.plans.schedule.calls import deduplicate_calls, compute_trip_extents
from stopwise.plans.schedule.services import get_run_series_for_day
from stopwise.plans.schedule.timetables import TIMETABLE_TABLES
from stopwise.plans.snapshot.typed_tables import read_current, read_current_table
from stopwise.schema import FEED_COL, TRIP_KEY, Tables
from stopwise.workspace import materialize

# Distinguishes stop nodes from in-vehicle nodes.
_STOP_NODE_PREFIX = "stop "


def find_hubs(links: DataFrame) -> DataFrame:
    """Return each graph's `node` with links (graph, src, dst) to the most other nodes, breaking ties by lowest ID."""
    degrees = (
        links.filter("src != dst")
        .groupBy("graph", "src")
        .agg(count_distinct("dst").alias("degree"))
    )
    return materialize(
        degrees.groupBy("graph").agg(
            F.min(struct(-col("degree"), "src"))["src"].alias("node")
        )
    )


def _with_hub(df: DataFrame, hubs: DataFrame) -> DataFrame:
    return balanced_join(df, hubs.withColumnRenamed("node", "hub_stop_id"), ["graph"])


def _build_linked_calls(stop_times: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (calls, hubs). Each call includes the next call (`following`) and the previous call with an arrival (`before`)."""
    call = struct("stop_sequence", "stop_id", "arrival_seconds")
    aggregates = {
        "following": min_after(call),
        "before": max_before(when(isnotnull("arrival_seconds"), call)),
    }
    linked_calls = with_running_aggregates(
        deduplicate_calls(stop_times).drop("departure_seconds"),
        TRIP_KEY,
        "stop_sequence",
        **aggregates,
    )
    calls = materialize(linked_calls).selectExpr(
        "*",
        f"{FEED_COL} AS graph",
        f"{TRIP_LOCALITY_EXPR} AS locality",
        f"concat('{_STOP_NODE_PREFIX}', stop_id) AS stop",
    )
    return calls, find_hubs(
        calls.selectExpr("graph", "stop_id AS src", "following.stop_id AS dst")
    )


def _compute_stop_costs(
    edges: DataFrame, hubs: DataFrame, start_cost: int
) -> DataFrame:
    """Return the minimum `cost` from the hub to each reachable stop, with the unprefixed stop ID as `node`."""
    sources = hubs.selectExpr(
        "graph", f"concat('{_STOP_NODE_PREFIX}', node) AS node", f"{start_cost} AS cost"
    )
    stops = shortest_paths(edges, sources).filter(
        col("node").startswith(_STOP_NODE_PREFIX)
    )
    return stops.selectExpr(
        "graph", f"substr(node, {len(_STOP_NODE_PREFIX) + 1}) AS node", "cost"
    )


def compute_min_rides(stop_times: DataFrame) -> DataFrame:
    """Compute the minimum number of rides from the hub to each stop, or null if the stop is unreachable.

    Both calls and stops are nodes. Boarding costs 1, while staying on board or alighting costs 0,
    so the graph grows linearly rather than quadratically with the number of calls.
    """
    calls, hubs = _build_linked_calls(stop_times)
    call_node, next_call_node = (
        f"concat({sequence_col}, ' of ', trip_id)"
        for sequence_col in ("stop_sequence", "following.stop_sequence")
    )
    edges = calls.selectExpr(
        "graph",
        "locality",
        f"stack(3, stop, {call_node}, 1, {call_node}, stop, 0, {call_node}, {next_call_node}, 0) AS (src, dst, cost)",
    )
    stops = _with_hub(calls.selectExpr("graph", "stop_id AS node").distinct(), hubs)
    ride_counts = stops.join(
        _compute_stop_costs(edges.dropna(), hubs, 0), NODE_KEYS, "left"
    )
    return ride_counts.selectExpr(
        *NODE_TO_STATION_EXPRS, "hub_stop_id", "CAST(cost AS INT) AS rides"
    )


def compute_min_running_times(stop_times: DataFrame) -> DataFrame:
    """Compute the minimum total hop time from the hub to each reachable stop, and the fewest hops that achieve it."""
    links = StopGraph(stop_times).links
    hubs = find_hubs(links)
    edges = links.withColumnRenamed("seconds", "cost").dropna()
    reachable_stops = shortest_paths(
        edges, hubs.withColumn("cost", lit(0)), count_steps=True
    )
    return _with_hub(reachable_stops, hubs).selectExpr(
        *NODE_TO_STATION_EXPRS,
        "hub_stop_id",
        "cost AS ride_seconds",
        "CAST(steps AS INT) AS hops",
    )


def _index_non_monotonic_calls(timed_calls: DataFrame) -> DataFrame:
    """Map the calls of trips with non-monotonic arrival times to auxiliary graph nodes.

    Such a trip splits into non-decreasing segments, and a rider may stay on board from one segment to
    any later one as long as the arrival is not earlier than the boarding. The segments are bisected
    recursively, and each split gets a chain (`ladder`) with one node (`rung`) per arrival time. Calls in
    the first half enter the chain and calls in the second half exit it. This covers every such ride
    without a self-join of the calls.
    """
    flagged_calls = timed_calls.withColumn(
        "setback", expr("if(before.arrival_seconds > arrival_seconds, 1, 0)")
    )
    non_monotonic_trips = (
        flagged_calls.filter("setback = 1")
        .groupBy(*TRIP_KEY)
        .agg(count("*").alias("setbacks"))
    )
    calls = balanced_join(
        flagged_calls.drop("before", "following"), non_monotonic_trips, TRIP_KEY
    )
    chain_id = expr(
        "concat_ws(' ', level, shiftright(earlier + setback, level + 1), trip_id) AS ladder"
    )
    is_exit = expr("getbit(earlier + setback, level) = 1 AS steps_off")
    indexed_calls = materialize(
        with_running_aggregates(
            calls, TRIP_KEY, "stop_sequence", earlier=sum_before(col("setback"))
        )
        .withColumn("level", explode(expr("sequence(0, length(bin(setbacks)) - 1)")))
        .select(*TRIP_KEY, "graph", "stop", "arrival_seconds", chain_id, is_exit)
        .distinct()
    )
    return indexed_calls.withColumn(
        "rung", expr("concat(arrival_seconds, ' on ', ladder)")
    )


def _build_timetable_edges(calls: DataFrame, tables: Tables, day: date) -> DataFrame:
    """Build time-dependent edges for a day's rides. An edge leaving a stop is available when a run of its trip is there."""
    timed_calls = calls.filter("arrival_seconds IS NOT NULL")
    indexed_calls = _index_non_monotonic_calls(timed_calls)
    chain_calls = indexed_calls.withColumn("locality", xxhash64("ladder"))
    hops = timed_calls.filter("before.arrival_seconds <= arrival_seconds").selectExpr(
        *TRIP_KEY,
        "locality",
        f"concat('{_STOP_NODE_PREFIX}', before.stop_id) AS src",
        "stop AS dst",
        "arrival_seconds - before.arrival_seconds AS cost",
        "before.arrival_seconds",
    )
    entry_edges = chain_calls.filter("NOT steps_off").selectExpr(
        *TRIP_KEY, "locality", "stop", "rung", "0", "arrival_seconds"
    )
    timed_series = balanced_join(
        get_run_series_for_day(tables, day),
        compute_trip_extents(tables["stop_times"]),
        TRIP_KEY,
    )
    boardings = balanced_join(hops.union(entry_edges), timed_series, TRIP_KEY)
    scheduled_edges = shift_series(
        boardings, expr("arrival_seconds - origin_seconds")
    ).selectExpr(
        f"{FEED_COL} AS graph",
        "src",
        "dst",
        "cost",
        "locality",
        "first_seconds AS first_entry",
        "last_seconds AS last_entry",
        "headway_secs AS period",
    )

    next_node = lead(struct("rung", "arrival_seconds"))
    chain_edges = (
        indexed_calls.select("graph", "ladder", "rung", "arrival_seconds")
        .distinct()
        .withColumn(
            "above",
            next_node.over(
                Window.partitionBy("graph", "ladder").orderBy("arrival_seconds")
            ),
        )
        .filter("above IS NOT NULL")
        .selectExpr(
            "graph",
            "rung",
            "above.rung",
            "above.arrival_seconds - arrival_seconds",
            "xxhash64(ladder)",
        )
    )
    exit_edges = chain_calls.filter("steps_off").selectExpr(
        "graph", "rung AS src", "stop AS dst", "0 AS cost", "locality"
    )
    return scheduled_edges.unionByName(
        exit_edges.union(chain_edges), allowMissingColumns=True
    )


def find_earliest_arrivals(tables: Tables, moment: datetime) -> DataFrame:
    """Find the earliest arrival at each stop for a rider starting at the hub at the given local time."""
    moment = to_local_datetime(moment, defaults.LOCAL_TIMEZONE)
    start_seconds = seconds_after_midnight(moment)
    calls, hubs = _build_linked_calls(tables["stop_times"])
    edges = _build_timetable_edges(calls, tables, moment.date()).filter(
        f"last_entry IS NULL OR last_entry >= {start_seconds}"
    )
    return _with_hub(
        _compute_stop_costs(materialize(edges), hubs, start_seconds), hubs
    ).selectExpr(
        *NODE_TO_STATION_EXPRS,
        "hub_stop_id",
        "cost AS arrival_seconds",
        f"cost - {start_seconds} AS travel_seconds",
    )


def find_latest_departures(tables: Tables, deadline: datetime) -> DataFrame:
    """Find the latest departure from each stop that reaches the hub by a local-time deadline.

    This runs the earliest-arrival search with edges reversed and times negated.
    """
    deadline = to_local_datetime(deadline, defaults.LOCAL_TIMEZONE)
    deadline_seconds = seconds_after_midnight(deadline)
    calls, hubs = _build_linked_calls(tables["stop_times"])
    edges = _build_timetable_edges(calls, tables, deadline.date()).filter(
        f"first_entry IS NULL OR first_entry <= {deadline_seconds}"
    )
    # Edges entering an auxiliary chain have zero cost, so when reversed they are still available exactly when a run is at the stop.
    reversed_edges = edges.selectExpr(
        "graph",
        "dst AS src",
        "src AS dst",
        "cost",
        "locality",
        "period",
        "-last_entry - cost AS first_entry",
        "-first_entry - cost AS last_entry",
    )
    return _with_hub(
        _compute_stop_costs(materialize(reversed_edges), hubs, -deadline_seconds), hubs
    ).selectExpr(
        *NODE_TO_STATION_EXPRS,
        "hub_stop_id",
        "-cost AS departure_seconds",
        f"cost + {deadline_seconds} AS lead_seconds",
    )


def fewest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minimum rides from each feed's hub to its stations, since transfers matter more to riders than travel time."""
    return compute_min_rides(read_current_table(spark, data_dir, "stop_times"))


def shortest_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the travel time from each feed's hub to its stations, excluding waits, as a lower bound for any timetable."""
    return compute_min_running_times(read_current_table(spark, data_dir, "stop_times"))


def earliest_arrivals(
    spark: SparkSession, data_dir: str, moment: datetime = defaults.LOCAL_QUERY_TIME
) -> DataFrame:
    """Find the earliest arrival at every station when leaving its feed's hub at the given time, including waits."""
    return find_earliest_arrivals(
        read_current(spark, data_dir, *TIMETABLE_TABLES), moment
    )


def last_connections(
    spark: SparkSession, data_dir: str, deadline: datetime = defaults.LOCAL_DEADLINE
) -> DataFrame:
    """Find the last departure from every station that reaches the feed's hub by a deadline, allowing transfers."""
    return find_latest_departures(
        read_current(spark, data_dir, *TIMETABLE_TABLES), deadline
    )
