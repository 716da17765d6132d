"""Douglas-Peucker simplification of many polylines, of any length.

A segment is split at its farthest point until all its points are within tolerance. Long segments are split in
Spark, with one aggregation per level; once short enough, a segment is simplified within a single task. Both
paths use the same rule and the same arithmetic, so the result does not depend on where the work is done.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from stopwise.operators.joins import balanced_join
from stopwise.operators.ordering import with_running_aggregates, count_before
from stopwise.sources.tables import union_all
from stopwise.workspace import materialize

# Maximum number of points in a segment that is simplified within a single task.
SEGMENT_POINTS = 20_000

# On a zigzag or a spiral, each split removes only one point. After this many levels a segment is therefore
# split at the farthest point of its middle half, which keeps the number of levels logarithmic.
FREE_LEVELS = 24


def _squared_segment_distance(point: tuple, start: tuple, end: tuple, clip: Callable):
    """Return the squared distance from (x, y) points to their segments. Accepts Spark columns or NumPy arrays."""
    x = point[0] - start[0]
    y = point[1] - start[1]
    dx = end[0] - start[0]
    dy = end[1] - start[1]
    projection = clip(
        (x * dx + y * dy) / clip(dx * dx + dy * dy, 1e-300, 1e300), 0.0, 1.0
    )
    x, y = x - projection * dx, y - projection * dy
    return x * x + y * y


def _is_central(place, first, last):
    return (4 * place >= 3 * first + last) & (4 * place <= first + 3 * last)


def _douglas_peucker_mask(
    xy: np.ndarray, bounds: np.ndarray, tolerance: float, level: int
) -> np.ndarray:
    """Return a mask of the interior points to keep, vectorized over concatenated segments with offsets `bounds`."""
    is_endpoint = np.zeros(xy.shape[1], bool)
    is_endpoint[bounds[:-1]] = is_endpoint[bounds[1:] - 1] = True
    keep_mask = is_endpoint.copy()
    pending = np.flatnonzero(~is_endpoint)
    while len(pending):
        anchors = np.flatnonzero(keep_mask)
        next_anchor = np.searchsorted(anchors, pending)
        first = anchors[next_anchor - 1]
        last = anchors[next_anchor]
        squared_dist = _squared_segment_distance(
            xy[:, pending], xy[:, first], xy[:, last], np.clip
        )
        score = (
            squared_dist
            if level < FREE_LEVELS
            else np.where(_is_central(pending, first, last), squared_dist, -1)
        )
        _, segment_starts, segment_ids = np.unique(
            next_anchor, return_index=True, return_inverse=True
        )
        needs_split = (
            np.maximum.reduceat(squared_dist, segment_starts)[segment_ids]
            > tolerance**2
        )
        farthest = np.flatnonzero(
            needs_split
            & (score == np.maximum.reduceat(score, segment_starts)[segment_ids])
        )
        keep_mask[
            pending[farthest[np.unique(segment_ids[farthest], return_index=True)[1]]]
        ] = True
        pending = pending[needs_split & ~keep_mask[pending]]
        level = level + 1
    return keep_mask & ~is_endpoint


def _simplify_short_segments(
    interior: DataFrame, keys: Sequence[str], tolerance: float, level: int
) -> DataFrame:
    """Simplify short segments with an Arrow UDF and return the retained interior points."""

    @arrow_udf("array<boolean>")
    def compute_keep_mask(x: pa.Array, y: pa.Array) -> pa.Array:
        bounds = x.offsets.to_numpy() - x.offsets[0].as_py()
        xy = np.array([x.flatten(), y.flatten()])
        return pa.ListArray.from_arrays(
            bounds, _douglas_peucker_mask(xy, bounds, tolerance, level)
        )

    points = concat(array("first"), sort_array(collect_list("point")), array("last"))
    segments = interior.groupBy(*keys, "first", "last").agg(points.alias("point"))
    flagged = segments.withColumn("is_kept", compute_keep_mask("point.x", "point.y"))
    return (
        flagged.select(*keys, inline(arrays_zip("point", "is_kept")))
        .filter("is_kept")
        .drop("is_kept")
    )


def _with_pivots(
    interior: DataFrame, keys: Sequence[str], tolerance: float, level: int
) -> DataFrame:
    """Return the interior points of segments that exceed the tolerance, each with the `pivot` to split at."""

    def clip(value: Column, low: float, high: float) -> Column:
        return least(greatest(value, lit(low)), lit(high))

    point_cols = [F.col(name) for name in ("point", "first", "last")]
    segment_keys = [*keys, "first"]
    squared_dist = _squared_segment_distance(
        *((col["x"], col["y"]) for col in point_cols), clip
    )
    score = (
        squared_dist
        if level < FREE_LEVELS
        else when(_is_central(*(col["place"] for col in point_cols)), squared_dist)
    )
    farthest = F.max(struct(score, -F.col("point.place"), "point"))["point"]
    pivots = interior.groupBy(*segment_keys).agg(
        when(F.max(squared_dist) > tolerance**2, farthest).alias("pivot")
    )
    return balanced_join(interior, pivots.filter("pivot IS NOT NULL"), segment_keys)


def simplify(
    points: DataFrame, keys: Sequence[str], order: str, tolerance: float
) -> DataFrame:
    """Simplify each polyline to within `tolerance`, measured on planar columns `x` and `y`, and return the retained rows."""
    numbered = with_running_aggregates(points, keys, order, place=count_before())
    numbered = materialize(
        numbered.select(
            *keys, struct("place", *points.drop(*keys).columns).alias("point")
        )
    )
    endpoints = materialize(
        numbered.groupBy(*keys).agg(
            F.min("point").alias("first"), F.max("point").alias("last")
        )
    )
    retained = [
        endpoints.select(
            *keys, explode(array_distinct(array("first", "last"))).alias("point")
        )
    ]
    is_interior = "first.place < point.place AND point.place < last.place"
    is_short = expr("last.place - first.place") < SEGMENT_POINTS
    interior = balanced_join(numbered, endpoints, keys).filter(is_interior)
    level = 0
    while True:
        retained.append(
            materialize(
                _simplify_short_segments(
                    interior.filter(is_short), keys, tolerance, level
                )
            )
        )
        to_split = materialize(
            _with_pivots(interior.filter(~is_short), keys, tolerance, level)
        )
        if to_split.isEmpty():
            return union_all(retained).select(*keys, "point.*").select(*points.columns)
        retained.append(
            to_split.filter("point.place = pivot.place").select(*keys, "point")
        )
        split_exprs = (
            "if(point.place > pivot.place, pivot, first) first",
            "if(point.place > pivot.place, last, pivot) last",
        )
        interior = to_split.selectExpr(*keys, "point", *split_exprs).filter(is_interior)
        level = level + 1
