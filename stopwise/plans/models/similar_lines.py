"""Find lines that serve nearly the same stations."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, struct, trim

from stopwise.operators.set_similarity import find_similar_sets
from stopwise.plans.snapshot.typed_tables import read_current_table
from stopwise.schema import FEED_COL

SIMILARITY_THRESHOLD = Fraction(3, 5)
MIN_STATIONS = 3


def find_similar_lines(
    stops: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return line pairs from any feeds with similar station sets. Stations match by name, as ids differ between feeds."""
    line_stations = stops.dropna(subset=["primary_route_id", "name"]).select(
        struct(FEED_COL, "primary_route_id").alias("owner"),
        lower(trim("name")).alias("item"),
    )
    return find_similar_sets(line_stations, threshold, MIN_STATIONS).selectExpr(
        f"a.{FEED_COL} AS category_a",
        "a.primary_route_id AS route_id_a",
        f"b.{FEED_COL} AS category_b",
        "b.primary_route_id AS route_id_b",
        "shared AS shared_names",
        "similarity",
    )


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branches of the same line, and lines duplicated across feeds that totals would double-count."""
    return find_similar_lines(read_current_table(spark, data_dir, "stops"))
