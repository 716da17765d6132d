"""Tests for graph and routing jobs, with a pure Python reference built from the same stop calls."""

import itertools
import random
from collections import Counter

import pytest
from stopwise.plans.routing.reach import earliest_arrivals, fewest_rides
from tests.support import brute_force
from tests.support.compare import run_reference_sql, collect_sorted_tuples


class ReferenceNetwork:
    """Pure Python model of the current trips in a data directory. Stations are keyed by (feed, stop_id)."""

    def __init__(self, data_dir: str):
        calls = sorted(
            run_reference_sql("calls", data_dir), key=lambda call: call["place"]
        )
        for call in calls:
            call["station"] = call["source_category"], call["stop_id"]
        self.trips = brute_force.group_rows(calls, "source_category", "trip_id")
        self.stations = {call["station"] for call in calls}
        self.hops = [
            hop for trip in self.trips.values() for hop in itertools.pairwise(trip)
        ]
        self.links = {
            (a["station"], b["station"])
            for a, b in self.hops
            if a["station"] != b["station"]
        }
        out_degrees = Counter(src for src, _ in self.links)
        self.hubs = dict(
            sorted(
                out_degrees,
                key=lambda station: (-out_degrees[station], station),
                reverse=True,
            )
        )

        active_trips = brute_force.group_rows(
            run_reference_sql("running_trips", data_dir), "source_category", "trip_id"
        )
        runs_by_trip = brute_force.group_rows(
            run_reference_sql("headway_runs", data_dir), "source_category", "trip_id"
        )
        self.runs = {
            (*trip, origin): [
                (call["station"], origin + call["offset_seconds"])
                for call in self.trips[trip]
                if call["offset_seconds"] is not None
            ]
            for trip in self.trips.keys() & active_trips.keys()
            for origin in {run["run_origin_seconds"] for run in runs_by_trip[trip]}
        }

    def rides(self) -> list[tuple]:
        """Return all rides for the day as (from, to, departure, arrival), sorted by departure time."""
        pairs = (
            pair
            for run in self.runs.values()
            for pair in itertools.combinations(run, 2)
        )
        return sorted(
            ((src, dst, dep, arr) for (src, dep), (dst, arr) in pairs if dep <= arr),
            key=lambda ride: ride[2],
        )

    def with_hubs(self, values: dict) -> list[tuple]:
        return sorted(
            (*station, self.hubs[station[0]], *value)
            for station, value in values.items()
        )

    def earliest_arrivals(self, start: int) -> list[tuple]:
        sources = dict.fromkeys(self.hubs.items(), start)
        arrival_times = brute_force.relax_edges(
            sources, self.rides(), lambda now, dep, arr: arr if now <= dep else None
        )
        return self.with_hubs(
            {station: (time, time - start) for station, time in arrival_times.items()}
        )


@pytest.fixture(scope="module")
def network(data_dir):
    return ReferenceNetwork(data_dir)


@pytest.mark.parametrize("job", [fewest_rides, earliest_arrivals])
def test_graph_partitioning_does_not_change_results(spark, messy_dir, request, job):
    expected = collect_sorted_tuples(job(spark, messy_dir))
    request.getfixturevalue("tiny_graphs")
    assert collect_sorted_tuples(job(spark, messy_dir)) == expected
