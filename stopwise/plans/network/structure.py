"""Graph analysis of each feed's network: connected components, PageRank and articulation points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct

from stopwise.operators.components import connected_components, with_component
from stopwise.operators.cut_nodes import find_articulation_points
from stopwise.operators.joins import balanced_join
from stopwise.operators.page_rank import page_rank
from stopwise.plans.schedule.calls import build_calls_with_hops
from stopwise.plans.snapshot.typed_tables import read_current_table
from stopwise.schema import FEED_COL
from stopwise.workspace import materialize

NODE_TO_STATION_EXPRS = [f"graph AS {FEED_COL}", "node AS stop_id"]

# The smallest partitioning unit of a large graph is the edges of one trip, or of one section of a very long trip.
TRIP_LOCALITY_EXPR = "xxhash64(trip_id, shiftright(stop_sequence, 14))"


class StopGraph:
    """One graph per feed, whose nodes are the stops with at least one call and whose edges are hops."""

    def __init__(self, stop_times: DataFrame):
        self._moves = materialize(
            build_calls_with_hops(stop_times)
            .selectExpr(
                f"{FEED_COL} AS graph",
                "from_stop_id AS src",
                "to_stop_id AS dst",
                "if(hop_seconds >= 0, hop_seconds, NULL) AS seconds",
                f"{TRIP_LOCALITY_EXPR} AS locality",
            )
            .groupBy("graph", "src", "dst")
            .agg(F.min("seconds").alias("seconds"), F.min("locality").alias("locality"))
        )

    @property
    def nodes(self) -> DataFrame:
        return self._moves.selectExpr("graph", "src AS node").distinct()

    @property
    def links(self) -> DataFrame:
        """Directed edges, excluding self-loops, with their minimum non-negative run time in `seconds`."""
        return self._moves.filter("src != dst")


def label_network_components(stop_times: DataFrame) -> DataFrame:
    """Label each stop with its connected component, identified by its smallest stop id, and flag each feed's largest."""
    graph = StopGraph(stop_times)
    members = materialize(
        with_component(graph.nodes, connected_components(graph.links))
    )
    components = members.groupBy("graph", "component").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    largest_component_id = F.min(struct(-col("component_size"), "component_id"))[
        "component_id"
    ]
    components_with_main_id = balanced_join(
        components,
        components.groupBy("graph").agg(largest_component_id.alias("main_id")),
        ["graph"],
    )
    return balanced_join(
        members, components_with_main_id, ["graph", "component"]
    ).selectExpr(
        *NODE_TO_STATION_EXPRS,
        "component_id",
        "component_size",
        "component_id = main_id AS is_main",
    )


def rank_stations(stop_times: DataFrame) -> DataFrame:
    """Compute each stop's PageRank within its feed, over unweighted directed links."""
    graph = StopGraph(stop_times)
    return page_rank(graph.nodes, graph.links).selectExpr(
        *NODE_TO_STATION_EXPRS, "out_links", "score"
    )


def find_critical_stops(stop_times: DataFrame) -> DataFrame:
    """Find articulation points and count the stops that removing each disconnects from the largest remaining component."""
    undirected_edges = (
        StopGraph(stop_times)
        .links.groupBy(
            "graph",
            least("src", "dst").alias("src"),
            greatest("src", "dst").alias("dst"),
        )
        .agg(F.min("locality").alias("locality"))
    )
    return find_articulation_points(undirected_edges).selectExpr(
        *NODE_TO_STATION_EXPRS,
        "CAST(pieces AS INT) AS pieces",
        "component_size - 1 - largest_piece AS stranded_stations",
        "component_size",
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feed's connected components. A small one often indicates a mistyped stop id or a missing trip."""
    return label_network_components(read_current_table(spark, data_dir, "stop_times"))


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score station centrality with PageRank; each feed's scores sum to 1."""
    return rank_stations(read_current_table(spark, data_dir, "stop_times"))


def critical_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations that are single points of failure, with the number of stations that depend on each."""
    return find_critical_stops(read_current_table(spark, data_dir, "stop_times"))
