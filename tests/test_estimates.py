"""Tests that sketches and models stay within their error bounds, using exact counts and held-out rows."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from stopwise.plans.demand.forecast import board_demand_forecast, forecast_requests
from stopwise.plans.demand.sketches import (
    approx_busiest_stations,
    approx_daily_viewers,
    estimate_busiest_stations,
)
from stopwise.plans.demand.supply import demand_and_supply
from stopwise.plans.models.hop_times import hop_time_model
from stopwise.plans.models.line_modes import line_mode_model
from stopwise.plans.models.service_clusters import station_service_clusters
from stopwise.plans.models.station_matching import match_stations, station_matching
from stopwise.plans.service.stations import approx_headway_quantiles
from stopwise.schema import TABLES
from stopwise.sources.tables import read_raw, read_requests
from tests.support import small_feed
from tests.support.brute_force import group_rows
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.support.folders import csv_to_history, read_rows, write_data_folder

FORECAST_START = date(2024, 1, 22)


def test_approx_daily_viewers_within_error_bounds(spark, larger_dir):
    requests_by_day = group_rows(
        run_reference_sql("local_requests", larger_dir), "source_category", "local_date"
    )
    result = collect_sorted_tuples(approx_daily_viewers(spark, larger_dir))
    assert [row[:2] for row in result] == sorted(requests_by_day)
    for feed, day, *estimates in result:
        for estimate, window_days in zip(estimates, (1, 7)):
            requests = (
                row
                for lag in range(window_days)
                for row in requests_by_day.get((feed, day - timedelta(lag)), [])
            )
            assert estimate == pytest.approx(
                len({row["viewer_id"] for row in requests} - {None}), rel=0.03
            )


def test_approx_busiest_stations_within_error_bounds(spark, data_dir):
    counts = Counter(
        row[1:3] for row in read_rows(f"{data_dir}/board_requests.parquet")
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(approx_busiest_stations(spark, data_dir))
    }
    assert estimates.keys() >= {
        station for station, count in counts.items() if count >= 0.005 * counts.total()
    }
    for station, estimate in estimates.items():
        assert (
            counts[station] >= 0.004 * counts.total()
            and abs(estimate - counts[station]) <= 0.001 * counts.total()
        )


def test_busiest_stations_when_cardinality_exceeds_sketch_size(spark):
    stop_id_sql = "CASE WHEN id % 200 = 0 THEN 'busy' WHEN id % 260 = 1 THEN 'almost' ELSE CAST(id AS STRING) END"
    requests_df = spark.range(200_000, numPartitions=5).selectExpr(
        "'demo' AS category", f"{stop_id_sql} AS stop_id"
    )
    assert collect_sorted_tuples(estimate_busiest_stations(requests_df)) == [
        ("demo", "busy", pytest.approx(1000, abs=200))
    ]


def test_approx_headway_quantiles_within_error_bounds(spark, data_dir):
    gaps_by_hour = defaultdict(list)
    for gap in run_reference_sql("departure_gaps", data_dir):
        gaps_by_hour[gap["source_category"], gap["seconds"] // 3600].append(gap["gap"])
    result = collect_sorted_tuples(approx_headway_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(gaps)) for key, gaps in gaps_by_hour.items()
    )
    for feed, hour, _, *estimates in result:
        gaps = np.array(gaps_by_hour[feed, hour])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert (
                estimate in gaps
                and np.mean(gaps < estimate) - 0.01
                <= quantile
                <= np.mean(gaps <= estimate) + 0.01
            )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, larger_dir):
    requests = run_reference_sql("local_requests", larger_dir)
    train_rows = [row for row in requests if row["local_date"] < FORECAST_START]
    hourly_counts = Counter(
        (row["source_category"], row["local_date"], row["now"] // 3600)
        for row in requests
    )
    forecast = collect_sorted_tuples(board_demand_forecast(spark, larger_dir))
    assert Counter(row[0] for row in forecast) == {
        row["source_category"]: 168 for row in train_rows
    }
    assert all(row[3] == hourly_counts[row[:3]] and row[4] >= 0 for row in forecast)

    actual, predicted = (
        np.array([row[3:] for row in forecast]).reshape(-1, 168, 2).sum(axis=0).T
    )
    assert np.sum((predicted - actual) ** 2) <= 0.8 * np.sum(
        (len(train_rows) / (21 * 24) - actual) ** 2
    )

    train_df = read_requests(spark, larger_dir).filter(
        col("as_of") < datetime(2024, 1, 21, 16, tzinfo=UTC)
    )
    train_only_forecast = collect_sorted_tuples(
        forecast_requests(train_df, FORECAST_START)
    )
    assert [row[4] for row in train_only_forecast] == pytest.approx(
        [row[4] for row in forecast]
    )


def test_hop_time_model_beats_median_baseline_on_held_out_lines(spark, larger_dir):
    hops = collect_dicts(hop_time_model(spark, larger_dir))
    assert all(0 < hop["predicted_seconds"] < math.inf for hop in hops)
    assert all(hop["is_test"] == hop["route_id"].endswith(("3", "7")) for hop in hops)
    splits = group_rows(
        (hop for hop in hops if (hop["hop_seconds"] or 0) > 0), "is_test"
    )
    baseline = statistics.median(hop["hop_seconds"] for hop in splits[False,])
    error = statistics.median(
        abs(hop["predicted_seconds"] - hop["hop_seconds"]) for hop in splits[True,]
    )
    assert error <= 0.8 * statistics.median(
        abs(baseline - hop["hop_seconds"]) for hop in splits[True,]
    )


def test_line_mode_model_beats_majority_baseline_on_held_out_lines(spark, larger_dir):
    lines = collect_dicts(line_mode_model(spark, larger_dir))
    splits = group_rows(
        (line for line in lines if line["known_mode"] is not None), "is_test"
    )
    train_modes = [line["known_mode"] for line in splits[False,]]
    assert {line["predicted_mode"] for line in lines} <= set(train_modes)
    accuracy = statistics.mean(
        line["predicted_mode"] == line["known_mode"] for line in splits[True,]
    )
    assert (
        accuracy
        >= statistics.mean(
            line["known_mode"] == statistics.mode(train_modes) for line in splits[True,]
        )
        + 0.05
    )


def test_service_clusters_are_compact_and_deterministic(spark, larger_dir, settings):
    counts = defaultdict(lambda: np.zeros(24))
    for row in run_reference_sql("station_hourly_departures", larger_dir):
        counts[row["source_category"], row["stop_id"]][row["service_hour"] % 24] += row[
            "departures"
        ]
    result = collect_sorted_tuples(station_service_clusters(spark, larger_dir))
    assert [row[:3] for row in result] == sorted(
        (*station, hourly.sum()) for station, hourly in counts.items()
    )

    profiles = np.array([counts[row[:2]] / row[2] for row in result])
    clusters, distances = np.array([row[3:] for row in result]).T
    assert set(clusters) <= set(range(6))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert distances == pytest.approx(np.linalg.norm(profiles - centroids, axis=1))
    assert np.sum(distances**2) <= 0.7 * np.sum((profiles - profiles.mean(axis=0)) ** 2)

    settings({"spark.sql.shuffle.partitions": "5"})
    assert [
        row[3]
        for row in collect_sorted_tuples(station_service_clusters(spark, larger_dir))
    ] == list(clusters)


def generate_overlapping_feeds(rng):
    """Generate two feeds for the same stops with different IDs, spellings and coordinates.

    Each stop ID ends with the index of its ground-truth station.
    """
    stems = ["".join(rng.choices("abdegiklmnorstu", k=7)).title() for _ in range(60)]
    names = [f"{stem} {rng.choice(['Park', 'Square', 'Street'])}" for stem in stems]
    history = defaultdict(list)
    for feed, day in [("north", 1), ("north", 2), ("south", 1), ("south", 2)]:
        lineage = (feed, f"2024010{day}T000000Z", datetime(2024, 1, day, tzinfo=UTC))
        for index, name in enumerate(names):
            name_variant = rng.choice(
                [name, name.upper(), name.replace("Street", "St."), name[:2] + name[3:]]
            )
            if (feed, day, index) == ("south", 2, 25):
                name_variant = "Memorial Hall"
            lat, lon = (
                str(48 + step * 0.0018 + rng.uniform(-1e-4, 1e-4))
                for step in divmod(index, 10)
            )
            stop_id = f"{feed}-{index}"
            history["stops"].append(
                (
                    stop_id,
                    name_variant,
                    lat,
                    lon,
                    "BUS",
                    "R",
                    None,
                    "1",
                    "ok",
                    None,
                    *lineage,
                )
            )
            history["stop_times"].append(
                ("R", "0", f"T{index // 10}", None, None, stop_id, str(index), *lineage)
            )
    return history


def test_matches_stops_across_feeds_without_merging_neighbours(spark, tmp_path):
    result = collect_dicts(
        station_matching(
            spark,
            write_data_folder(tmp_path, generate_overlapping_feeds(random.Random(3))),
        )
    )
    stations = [
        {row["stop_id"] for row in versions}
        for versions in group_rows(result, "station_id").values()
    ]
    assert all(
        len({stop_id.partition("-")[2] for stop_id in stop_ids}) == 1
        for stop_ids in stations
    )
    assert sum(len(stop_ids) == 2 for stop_ids in stations) == 60
    assert len(stations) == 60


def test_renamed_and_moved_stop_maps_to_one_station_with_minimal_history(
    spark, tmp_path
):
    updated_feed = small_feed.feed_with_replacement(
        "stops.txt", "Birch,3.11,", "Memorial Hall,3.1105,"
    )
    old = csv_to_history(small_feed.FILES, "demo", "20240101T000000Z")
    new = csv_to_history(updated_feed, "demo", "20240102T000000Z")
    result = collect_dicts(
        station_matching(
            spark,
            write_data_folder(tmp_path, {name: old[name] + new[name] for name in old}),
        )
    )
    stations = [
        sorted(row["name"] for row in versions)
        for versions in group_rows(result, "station_id").values()
    ]
    assert sorted(stations) == [["Alder"], ["Birch", "Memorial Hall"], ["Cedar"]]


def generate_renumbered_stops(rng):
    """Generate similarly named stops 45 m apart in two feeds. One feed changes its stop IDs on the last day."""
    streets = ["".join(rng.choices("abdegiklmnorstu", k=8)).title() for _ in range(12)]
    history = defaultdict(list)
    for feed, day in itertools.product(["north", "south"], [1, 2, 3]):
        lineage = (feed, f"2024010{day}T000000Z", datetime(2024, 1, day, tzinfo=UTC))
        for (street_index, street), number in itertools.product(
            enumerate(streets), range(8)
        ):
            lat, lon = (
                str(coord + rng.uniform(-4e-5, 4e-5))
                for coord in (48 + number * 0.0004, 11 + street_index * 0.01)
            )
            stop_id = f"{'new' if (feed, day) == ('south', 3) else 'old'}-{street_index}.{number}"
            name = f"{street} Street {number}"
            history["stops"].append(
                (stop_id, name, lat, lon, "BUS", "R", None, "1", "ok", None, *lineage)
            )
            history["stop_times"].append(
                ("R", "0", street, None, None, stop_id, str(number), *lineage)
            )
    return history


def test_learned_weights_beat_prior_on_unlabelled_pairs(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, generate_renumbered_stops(random.Random(4)))

    def compute_precision_recall(**options):
        raw_dfs = (
            read_raw(spark, data_dir, table) for table in ("stops", "stop_times")
        )
        stops = sorted(
            set(
                collect_sorted_tuples(
                    match_stations(*raw_dfs, **options),
                    "source_category",
                    "stop_id",
                    "station_id",
                )
            )
        )
        confusion = Counter(
            (a[2] == b[2], a[1][4:] == b[1][4:])
            for a, b in itertools.combinations(stops, 2)
        )
        return [
            confusion[True, True] / (confusion[True, True] + confusion[error])
            for error in ((True, False), (False, True))
        ]

    assert min(compute_precision_recall()) >= 0.95
    assert compute_precision_recall(prior_strength=1e9)[0] < 0.5


@pytest.mark.parametrize(
    ("job", "statement", "key"),
    [
        (line_mode_model, "silver_routes", ["route_id"]),
        (station_service_clusters, "station_hourly_departures", ["stop_id"]),
        (station_matching, "typed_stops", ["stop_id", "name", "lat", "lon"]),
    ],
)
def test_models_return_one_row_per_key_on_messy_feeds(
    spark, messy_dir, job, statement, key
):
    rows = (
        row
        for row in run_reference_sql(statement, messy_dir)
        if row[key[0]] is not None and row.get("is_sound", True)
    )
    expected = [
        dict(zip(["source_category", *key], values))
        for values in group_rows(rows, "source_category", *key)
    ]
    assert expected
    assert_same_rows(job(spark, messy_dir).select("source_category", *key), expected)


@pytest.mark.parametrize("job", [hop_time_model, line_mode_model])
def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path, job):
    history = {table: read_rows(f"{data_dir}/gtfs_{table}.parquet") for table in TABLES}
    predictions_df = job(spark, data_dir).drop("hop_seconds", "known_mode")
    held_out = set(
        collect_sorted_tuples(
            predictions_df.filter("is_test"), *predictions_df.columns[:2]
        )
    )
    if job is hop_time_model:
        history["stop_times"] = [
            (
                (*row[:3], row[4], row[3], *row[5:])
                if (row[-3], row[2]) in held_out
                else row
            )
            for row in history["stop_times"]
        ]
    else:
        history["routes"] = [
            (*row[:8], "ZEPPELIN", *row[9:]) if (row[-3], row[0]) in held_out else row
            for row in history["routes"]
        ]
    assert held_out
    assert_same_rows(
        job(spark, write_data_folder(tmp_path, history)).select(
            *predictions_df.columns
        ),
        collect_dicts(predictions_df),
    )


def test_duplicate_rows_do_not_inflate_supply(spark, tmp_path):
    history = {
        table: rows * 2
        for table, rows in csv_to_history(
            small_feed.FILES, "demo", "20240101T000000Z"
        ).items()
    }
    as_of = datetime(2024, 1, 8, tzinfo=UTC)
    result_df = demand_and_supply(
        spark,
        write_data_folder(
            tmp_path, history, [(1, "demo", "S2", as_of, None, 7, as_of)]
        ),
    )
    # The amber line has three runs because its two frequency bands share the 08:10 run; the blue line has two.
    assert collect_sorted_tuples(result_df) == [
        ("demo", "S2", date(2024, 1, 8), 1, 5, 0.2)
    ]
