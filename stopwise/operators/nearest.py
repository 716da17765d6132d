"""A nearest-neighbour join on the sphere, exact at any distance. Rows must have a non-null `position`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    sequence,
    struct,
)

from stopwise.functions.geo import distance_m, space_coordinates
from stopwise.operators.joins import balanced_join
from stopwise.operators.proximity import cell_summaries
from stopwise.workspace import materialize, spread_by

# Maximum number of initial candidate cells per query, and of points it is compared with in one cell.
FAN_OUT = 256

# Level 0 cells are one-metre cubes and each level is eight times wider. A top-level cell contains the whole Earth.
_LEVEL_BITS = 3
_TOP_LEVEL = 8
_GRID_OFFSET_M = 2**23


def _grid_cell(level: Column) -> Column:
    """Return the id of the grid cell at `level` that contains the row's `metres` coordinates."""
    cell_size = F.pow(2**_LEVEL_BITS, level)
    return concat_ws(
        ",", *(floor(col("metres")[axis] / cell_size) for axis in range(3))
    )


def _select_grid_levels(points: DataFrame, keys: Sequence[str]) -> range:
    """Select the grid levels to search, from coarse to fine.

    The range runs from the finest level with at most FAN_OUT cells per key down to the coarsest level
    with at most FAN_OUT points per cell.
    """
    hot_keys = points.groupBy(*keys).count().filter(col("count") > FAN_OUT)
    level_stats = (
        balanced_join(points, hot_keys, keys, "left_semi")
        .withColumn("level", explode(sequence(lit(0), lit(_TOP_LEVEL))))
        .groupBy("level", *keys, _grid_cell(col("level")))
        .count()
        .groupBy("level", *keys)
        .agg(count("*").alias("cells"), F.max("count").alias("points"))
        .groupBy("level")
        .agg(F.max("cells").alias("cells"), F.max("points").alias("points"))
        .collect()
    )
    if not level_stats:
        return range(0)
    start_level = min(row.level for row in level_stats if row.cells <= FAN_OUT)
    end_level = max(
        (row.level for row in level_stats if row.points <= FAN_OUT), default=0
    )
    return range(max(start_level, end_level), end_level - 1, -1)


def nearest_points(
    queries: DataFrame, points: DataFrame, keys: Sequence[str], tolerance_m: float = 0.0
) -> DataFrame:
    """Join each query row to its nearest points with the same keys, adding `point` and the minimum `distance_m`.

    Points up to `tolerance_m` (at most one metre) further away count as ties. Query rows must be distinct,
    and so must the point positions within a key. The search descends a hierarchical grid and prunes cells
    that cannot contain the nearest point, which avoids comparing a query with every point of its key.
    """
    grid_coords = array(
        *(coord + _GRID_OFFSET_M for coord in space_coordinates(col("position")))
    )
    point = struct(*points.drop(*keys).columns)
    points = materialize(points.withColumn("metres", grid_coords))
    query_window = Window.partitionBy(*queries.columns)

    parent = lit("")
    candidates = queries.withColumn("parent", parent)
    for level in _select_grid_levels(points, keys):
        cell = _grid_cell(lit(level))
        cells = cell_summaries(
            points.withColumns({"parent": parent, "cell": cell}), [*keys, "parent"]
        )
        candidates = (
            balanced_join(
                candidates,
                cells.withColumnRenamed("position", "anchor"),
                [*keys, "parent"],
            )
            .withColumn("to_anchor", distance_m(col("position"), col("anchor")))
            .transform(spread_by, *queries.columns)
            .withColumn("best", F.min("to_anchor").over(query_window))
            .filter("to_anchor - reach <= best")
            .selectExpr(*queries.columns, "cell AS parent")
        )
        parent = cell
    return (
        balanced_join(
            candidates,
            points.select(*keys, parent.alias("parent"), point.alias("point")),
            [*keys, "parent"],
        )
        .withColumn("to_point", distance_m(col("position"), col("point.position")))
        .withColumn("distance_m", F.min("to_point").over(query_window))
        .filter(col("to_point") <= col("distance_m") + tolerance_m)
        .select(*queries.columns, "point", "distance_m")
    )
