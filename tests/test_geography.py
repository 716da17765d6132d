"""Tests for geospatial jobs that cannot be expressed in SQL."""

import itertools
import math

from stopwise.plans.geography.shapes import simplified_shapes
from tests.support import brute_force
from tests.support.compare import collect_dicts, run_reference_sql


def test_simplified_shapes_stay_within_tolerance_and_douglas_peucker_point_count(
    spark, data_dir
):
    def group_by_shape(points):
        sorted_points = sorted(points, key=lambda point: point["pt_sequence"])
        return brute_force.group_rows(sorted_points, "source_category", "shape_id")

    original = group_by_shape(run_reference_sql("shape_points", data_dir))
    simplified = group_by_shape(collect_dicts(simplified_shapes(spark, data_dir)))
    assert simplified.keys() == original.keys()
    reference_count = 0
    for shape, points in original.items():
        scale = math.cos(math.radians(points[0]["lat"]))
        projected = [
            (point["lon"] * 111_195 * scale, point["lat"] * 111_195) for point in points
        ]
        retained_indices = [points.index(point) for point in simplified[shape]]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(points) - 1)
        for start, end in itertools.pairwise(retained_indices):
            assert all(
                brute_force.segment_distance(point, projected[start], projected[end])
                <= 25
                for point in projected[start:end]
            )
        reference_count += brute_force.douglas_peucker_count(projected, 25)
    assert sum(map(len, simplified.values())) <= 1.01 * reference_count
