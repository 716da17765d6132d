"""Shuffle volume tests for the departure board jobs. The requests are synthetic test data."""

from datetime import UTC, datetime, timedelta
from hashlib import sha256

import pytest

from stopwise.jobs import all_jobs
from stopwise.plans.boards import lookup
from stopwise.plans.boards.requests import refused_requests
from tests.support import small_feed
from tests.support.busy_feed import STOP_TIMES, write_busy_folder
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    create_df,
    collect_sorted_tuples,
)
from tests.support.costs import spending
from tests.support.folders import csv_to_history, write_data_folder

# Maps each job to the reference SQL statement that produces its expected rows.
BOARD_JOBS = {
    "board_documents": "board_documents",
    "warehouse_boards": "warehouse_boards",
    "boards_as_published": "boards_as_published",
    "stream_boards": "departure_boards",
    "departure_boards": "departure_boards",
    "agency_time_boards": "agency_time_boards",
    "overnight_boards": "overnight_boards",
}


@pytest.mark.parametrize("name", BOARD_JOBS)
def test_individual_departures_are_not_shuffled(spark, tmp_path, name):
    high_frequency_feed = small_feed.feed_with_replacement(
        "frequencies.txt", "08:25:00,600", "10:10:00,1"
    )
    timestamps = (
        datetime(2024, 1, 8, tzinfo=UTC) + timedelta(minutes=10 * i) for i in range(13)
    )
    requests = [
        (request_id, "demo", "S1", as_of, None, None, as_of)
        for request_id, as_of in enumerate(timestamps)
    ]
    data_dir = write_data_folder(
        tmp_path,
        csv_to_history(high_frequency_feed, "demo", "20240101T000000Z"),
        requests,
    )
    with spending(spark) as metrics:
        actual = collect_dicts(all_jobs()[name](spark, data_dir))
    assert_same_rows(actual, run_reference_sql(BOARD_JOBS[name], data_dir))
    assert actual and metrics["shuffled_rows"] < 1000


@pytest.mark.parametrize("name", ["board_documents", "overnight_boards"])
def test_salting_skewed_stations_preserves_results(spark, messy_dir, monkeypatch, name):
    monkeypatch.setattr(lookup, "LOT_REQUESTS", 2)
    assert_same_rows(
        all_jobs()[name](spark, messy_dir), run_reference_sql(name, messy_dir)
    )


def measure_shuffle_rows_per_request(
    spark, folder, job_name: str, overrides: dict[str, str] | None = None
) -> float:
    """Run a board job on many requests against the small feed and return the shuffled rows per request."""
    timestamps = (
        datetime(2024, 1, 8, tzinfo=UTC) + timedelta(seconds=i / 3) for i in range(3000)
    )
    requests = [
        (request_id, "demo", "S1", as_of, 1, None, as_of)
        for request_id, as_of in enumerate(timestamps)
    ]
    history = csv_to_history(
        small_feed.FILES | (overrides or {}), "demo", "20240101T000000Z"
    )
    data_dir = write_data_folder(folder, history, requests)
    with spending(spark) as metrics:
        actual = collect_dicts(all_jobs()[job_name](spark, data_dir))
    assert_same_rows(actual, run_reference_sql(BOARD_JOBS[job_name], data_dir))
    assert len(actual) == len(requests)
    return metrics["shuffled_rows"] / len(requests)


def test_feed_version_lookup_does_not_shuffle_requests(spark, tmp_path, stored_plans):
    assert (
        measure_shuffle_rows_per_request(spark, tmp_path, "boards_as_published") < 2.5
    )
    assert not any(
        "as_of:timestamp" in plan and "request_id:bigint,source" in plan
        for plan in stored_plans
    )


def test_stream_deduplicates_requests_only_once(spark, tmp_path):
    assert measure_shuffle_rows_per_request(spark, tmp_path, "stream_boards") < 2.5


def test_rejecting_invalid_requests_does_not_shuffle_valid_requests(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    stops_df = spark.range(1000).selectExpr(
        "'demo' AS source_category", "concat('S', id) AS stop_id"
    )
    bad_rows = [
        (-1, "demo", "X", -1),
        (-2, "demo", None, 1),
        (-3, None, "S1", 1),
        (-4, "demo", "S1", -1),
    ]
    requests_df = create_df(
        spark,
        bad_rows,
        "request_id bigint, source_category string, stop_id string, row_limit int",
    )
    requests_df = requests_df.union(
        spark.range(20_000).selectExpr(
            "id", "'demo'", "concat('S', id % 5)", "int(id % 3)"
        )
    )
    with spending(spark) as metrics:
        rejected = collect_sorted_tuples(
            refused_requests(requests_df, stops_df), "request_id", "reason"
        )
    assert rejected == [
        (-4, "negative_limit"),
        *((request_id, "unknown_station") for request_id in (-3, -2, -1)),
    ]
    assert metrics["shuffled_rows"] < 5000


def test_time_zone_lookup_does_not_shuffle_requests(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    header, agency_row = small_feed.FILES["agency.txt"].splitlines()[:2]
    agency_csv = "\n".join(
        [header, *(f"{sha256(bytes(i)).hexdigest()}{agency_row}" for i in range(5000))]
    )
    assert (
        measure_shuffle_rows_per_request(
            spark, tmp_path, "agency_time_boards", {"agency.txt": agency_csv}
        )
        < 2.5
    )


def test_stop_times_are_not_reshuffled_per_day_type(spark, tmp_path):
    def count_shuffled_rows(days: int) -> int:
        timestamps = (
            datetime(2024, 1, 8, tzinfo=UTC) + timedelta(days=i) for i in range(days)
        )
        requests = [
            (request_id, "demo", "S1", as_of, 1, None, as_of)
            for request_id, as_of in enumerate(timestamps)
        ]
        data_dir = write_busy_folder(tmp_path / str(days), requests)
        with spending(spark) as metrics:
            boards_df = all_jobs()["overnight_boards"](spark, data_dir)
        assert_same_rows(boards_df, run_reference_sql("overnight_boards", data_dir))
        return metrics["shuffled_rows"]

    assert count_shuffled_rows(days=7) - count_shuffled_rows(days=1) < STOP_TIMES / 10
