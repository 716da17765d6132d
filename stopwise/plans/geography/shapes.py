"""Route shapes: geometries, polyline simplification and stop-to-shape distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    lit,
    min_by,
    radians,
    size,
    sort_array,
    struct,
    transform,
)

from stopwise.functions.geo import distance_m, is_usable
from stopwise.operators.joins import balanced_join
from stopwise.operators.nearest import nearest_points
from stopwise.operators.ordering import with_running_aggregates, min_after
from stopwise.operators.polylines import simplify
from stopwise.plans.geography.stations import TIE_M, station_positions
from stopwise.plans.snapshot.typed_tables import read_current, read_current_table
from stopwise.schema import SHAPE_KEY, STATION_KEY, TRIP_KEY, Tables
from stopwise.workspace import materialize

OFF_SHAPE_THRESHOLD_M = 100.0
SIMPLIFY_TOLERANCE_M = 25.0

_METRES_PER_DEGREE = 111_195.0


def shape_points(shapes: DataFrame) -> DataFrame:
    """Deduplicate to one valid `position` per shape and sequence number, keeping the smallest (lat, lon)."""
    return (
        shapes.filter("shape_id IS NOT NULL AND pt_sequence IS NOT NULL")
        .filter(is_usable(col("lat"), col("lon")))
        .groupBy(*SHAPE_KEY, "pt_sequence")
        .agg(F.min(struct("lat", "lon")).alias("position"))
    )


def compute_shape_lengths(shapes: DataFrame) -> DataFrame:
    """Compute each shape's `length_m` without collecting its points into an array."""
    next_point = min_after(struct("pt_sequence", "position"))
    segments = with_running_aggregates(
        shape_points(shapes), SHAPE_KEY, "pt_sequence", following=next_point
    )
    length = F.sum(distance_m(col("position"), col("following.position")))
    return segments.groupBy(*SHAPE_KEY).agg(
        coalesce(length, lit(0.0)).alias("length_m")
    )


def build_shape_geometries(shapes: DataFrame) -> DataFrame:
    """Build one record per shape with its ordered points, length and bounding box."""
    polylines = (
        shape_points(shapes)
        .groupBy(*SHAPE_KEY)
        .agg(
            sort_array(collect_list(struct("pt_sequence", "position")))[
                "position"
            ].alias("points"),
            count("*").alias("point_count"),
        )
    )
    segment_lengths = transform(
        F.slice("points", 2, size("points") - 1),
        lambda point, prev_index: distance_m(col("points")[prev_index], point),
    )
    return polylines.withColumn(
        "length_m",
        aggregate(segment_lengths, lit(0.0), lambda acc, length: acc + length),
    ).selectExpr(
        "*",
        *(
            f"array_{bound}(points.{axis}) AS {bound}_{axis}"
            for axis in ("lat", "lon")
            for bound in ("min", "max")
        ),
    )


def simplify_shapes(
    shapes: DataFrame, tolerance_m: float = SIMPLIFY_TOLERANCE_M
) -> DataFrame:
    """Simplify each shape to within `tolerance_m`, using an equirectangular projection at its first latitude."""
    points = materialize(
        shape_points(shapes).select(*SHAPE_KEY, "pt_sequence", "position.*")
    )
    scales = points.groupBy(*SHAPE_KEY).agg(
        cos(radians(min_by("lat", "pt_sequence"))).alias("scale")
    )
    projected = balanced_join(points, scales, SHAPE_KEY).select(
        *points.columns,
        (col("lon") * _METRES_PER_DEGREE * col("scale")).alias("x"),
        (col("lat") * _METRES_PER_DEGREE).alias("y"),
    )
    return simplify(projected, SHAPE_KEY, "pt_sequence", tolerance_m).select(
        *points.columns
    )


def snap_stops_to_shapes(tables: Tables) -> DataFrame:
    """Find each shape's nearest point to every stop its trips serve, breaking ties by lowest `pt_sequence`."""
    shape_stop_key = [*SHAPE_KEY, "stop_id"]
    trip_shapes = tables["trips"].select(*TRIP_KEY, "shape_id").dropna().distinct()
    shape_stops = (
        balanced_join(tables["stop_times"], trip_shapes, TRIP_KEY)
        .select(*shape_stop_key)
        .distinct()
    )
    stops = balanced_join(
        shape_stops,
        station_positions(tables["stops"]).filter("position IS NOT NULL"),
        STATION_KEY,
    )
    candidates = (
        shape_points(tables["shapes"])
        .groupBy(*SHAPE_KEY, "position")
        .agg(F.min("pt_sequence").alias("pt_sequence"))
    )
    return (
        nearest_points(stops, candidates, SHAPE_KEY, TIE_M)
        .groupBy(*shape_stop_key)
        .agg(
            F.min("point.pt_sequence").alias("pt_sequence"),
            F.min("distance_m").alias("distance_m"),
        )
        .withColumn("off_shape", col("distance_m") > OFF_SHAPE_THRESHOLD_M)
    )


def shape_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per shape for map rendering, with its points, length and bounding box."""
    return build_shape_geometries(read_current_table(spark, data_dir, "shapes"))


def simplified_shapes(
    spark: SparkSession, data_dir: str, tolerance_m: float = SIMPLIFY_TOLERANCE_M
) -> DataFrame:
    """Drop the shape points that make no visible difference, so that maps load faster."""
    return simplify_shapes(read_current_table(spark, data_dir, "shapes"), tolerance_m)


def stop_shape_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap stops to the shapes of their trips. A large distance means that the stop or the shape is wrong."""
    return snap_stops_to_shapes(
        read_current(spark, data_dir, "stops", "trips", "stop_times", "shapes")
    )
