"""Tests for the stop adjacency that station matching derives from stop times, and its shuffle cost."""

from stopwise.plans.models.station_matching import station_matching
from stopwise.plans.schedule import calls
from stopwise.plans.snapshot.typed_tables import read_current_table
from tests.support.busy_feed import STOP_TIMES, write_busy_folder
from tests.support.compare import collect_sorted_tuples
from tests.support.costs import spending


def test_matching_shuffles_stop_times_once(spark, tmp_path):
    with spending(spark) as metrics:
        result = collect_sorted_tuples(
            station_matching(spark, write_busy_folder(tmp_path)),
            "station_name",
            "versions",
        )
    assert result == [("Alder", 1), ("Birch", 1), ("Cedar", 1)]
    assert metrics["shuffled_rows"] < 1.5 * STOP_TIMES


def test_adjacent_stops_match_hop_endpoints_across_blocks(
    spark, messy_dir, tiny_groups
):
    stop_times_df = read_current_table(spark, messy_dir, "stop_times")
    hops = collect_sorted_tuples(
        calls.build_trip_hops(stop_times_df),
        "source_category",
        "from_stop_id",
        "to_stop_id",
    )
    expected = sorted(
        {
            (feed, *sorted(endpoints))
            for feed, *endpoints in hops
            if endpoints[0] != endpoints[1]
        }
    )
    assert (
        expected
        and collect_sorted_tuples(calls.find_adjacent_stops(stop_times_df)) == expected
    )
