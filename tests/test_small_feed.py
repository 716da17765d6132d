"""Tests against hand-computed expected results for a small GTFS feed."""

import gzip
import json
from collections import Counter
from datetime import UTC, date, datetime

import pytest

from stopwise.plans.boards.candidates import UnknownStation, next_departures
from stopwise.plans.boards.requests import (
    board_documents,
    departure_boards,
    overnight_boards,
)
from stopwise.plans.catalog.lines import line_catalog, build_line_table
from stopwise.plans.catalog.stations import stations_on_line
from stopwise.plans.schedule.bands import expand_runs, headway_runs
from stopwise.plans.schedule.timetables import dated_timetable, scheduled_departures
from stopwise.plans.snapshot.typed_tables import (
    read_current,
    read_current_table,
    silver_stop_times,
)
from tests.support import small_feed
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import csv_to_history, read_rows, write_data_folder


def write_demo_folder(tmp_path, files=small_feed.FILES, requests=()):
    return write_data_folder(
        tmp_path / "data", csv_to_history(files, "demo", "20240101T000000Z"), requests
    )


def make_request(request_id, stop_id, local_timestamp, row_limit=None):
    as_of = datetime.fromisoformat(f"{local_timestamp}+08:00").astimezone(UTC)
    return request_id, "demo", stop_id, as_of, row_limit, None, as_of


def read_json_records(directory):
    return [
        json.loads(line)
        for part_file in directory.glob("*.json")
        for line in part_file.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    ("moment", "limit", "board"),
    [
        (
            "2024-01-08 08:00:00",
            5,
            [("08:02", 2), ("08:12", 12), ("08:12", 12), ("08:22", 22), ("23:50", 950)],
        ),
        ("2024-01-08 23:55:00", 8, [("24:10", 15)]),
        ("2024-01-09 00:05:00", 1, [("08:02", 478)]),
        ("2024-01-13 08:00:00", 8, [("08:00", 0)]),
        ("2024-01-13 08:00:01", 8, []),
        ("2024-01-08 08:00:00", 0, []),
    ],
)
def test_next_departures_for_single_station(spark, small_dir, moment, limit, board):
    departures_df = next_departures(
        spark, small_dir, datetime.fromisoformat(moment), limit, "S2"
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            departures_df, "position", "scheduled_time", "minutes_away"
        )
    ] == board


def test_next_departures_raises_on_unknown_station_or_negative_limit(spark, small_dir):
    with pytest.raises(UnknownStation):
        next_departures(spark, small_dir, stop_id="s2")
    with pytest.raises(ValueError, match="-1"):
        next_departures(spark, small_dir, limit=-1)


def test_overnight_boards_include_runs_from_previous_service_date(spark, tmp_path):
    data_dir = write_demo_folder(
        tmp_path, requests=[make_request(1, "S2", "2024-01-09 00:05:00", 2)]
    )
    assert collect_sorted_tuples(
        overnight_boards(spark, data_dir),
        "scheduled_time",
        "minutes_away",
        "service_date",
    ) == [
        ("00:10", 5, date(2024, 1, 8)),
        ("08:02", 478, date(2024, 1, 9)),
    ]


def test_invalid_requests_are_quarantined_and_max_limit_returns_full_day(
    spark, tmp_path
):
    request_time = "2024-01-08 08:00:00"
    requests = [
        make_request(1, "S2", request_time, 2**31 - 1),
        make_request(2, "S9", request_time),
        make_request(3, "S2", request_time, -1),
    ]
    boards_df = departure_boards(
        spark, write_demo_folder(tmp_path, requests=requests), f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(boards_df, "request_id", "position") == [
        (1, position) for position in range(1, 7)
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/refused_requests")
    assert collect_sorted_tuples(rejected_df, "request_id", "reason") == [
        (2, "unknown_station"),
        (3, "negative_limit"),
    ]


def test_board_documents_serialize_nulls_and_empty_lists(spark, tmp_path):
    files = small_feed.feed_with_replacement("stops.txt", "S3,Cedar", "S3,")
    data_dir = write_demo_folder(
        tmp_path, files, [make_request(1, "S3", "2024-01-13 09:30:07")]
    )
    board_documents(spark, data_dir, f"{tmp_path}/out")
    part_files = (tmp_path / "out/boards").glob("*.json.gz")
    [document] = [
        json.loads(line)
        for part_file in part_files
        for line in gzip.decompress(part_file.read_bytes()).splitlines()
    ]
    assert (document["name"], document["server_time"], document["departures"]) == (
        None,
        "09:30:07",
        [],
    )


def test_line_catalog_counts_stations_by_route_short_name(spark, small_dir, tmp_path):
    line_catalog(spark, small_dir, str(tmp_path))
    station_counts = {
        line["route_id"]: line["num_stations"]
        for line in read_json_records(tmp_path / "lines")
    }
    assert station_counts == {"RA": 2, "RB": 2, "RC": 0}
    by_route_id_df = build_line_table(
        **read_current(spark, small_dir, "routes", "stop_times"), match_on="route_id"
    )
    assert collect_sorted_tuples(by_route_id_df, "num_stations") == [(0,)] * 3


def test_stations_on_line_filters_by_route(spark, small_dir):
    blue_line_df = stations_on_line(spark, small_dir, "RB")
    assert collect_sorted_tuples(blue_line_df, "list_position", "name") == [
        (1, "Birch"),
        (2, "Cedar"),
    ]
    assert stations_on_line(spark, small_dir, "").count() == 4


def test_adjacent_bands_duplicate_boundary_run_unless_end_is_exclusive(
    spark, small_dir
):
    bands_df = read_current_table(spark, small_dir, "frequencies").filter(
        "trip_id = 'T1'"
    )
    assert collect_sorted_tuples(expand_runs(bands_df), "run_origin_seconds") == [
        (28800,),
        (29400,),
        (29400,),
        (30000,),
    ]
    assert collect_sorted_tuples(
        expand_runs(bands_df, end_inclusive=False), "run_origin_seconds"
    ) == [(28800,), (29400,), (30000,)]


def test_trip_without_bands_has_no_departures(spark, small_dir):
    departure_counts = Counter(
        trip_id
        for (trip_id,) in collect_sorted_tuples(
            scheduled_departures(spark, small_dir), "trip_id"
        )
    )
    assert departure_counts == {"T1": 8, "T2": 4, "T3": 1, "T5": 1}


def test_zero_headway_is_reported_and_produces_no_runs(spark, tmp_path):
    data_dir = write_demo_folder(
        tmp_path,
        small_feed.feed_with_replacement(
            "frequencies.txt", "24:10:00,1200", "24:10:00,0"
        ),
    )
    assert (
        headway_runs(spark, data_dir, f"{tmp_path}/out")
        .filter("trip_id = 'T2'")
        .isEmpty()
    )
    assert [row[:2] for row in read_rows(tmp_path / "out/bad_headways")] == [
        ("demo", "T2")
    ]


def test_malformed_row_is_quarantined_with_raw_values(spark, tmp_path):
    data_dir = write_demo_folder(
        tmp_path,
        small_feed.feed_with_replacement("stop_times.txt", "T1,6:00:00", "T1,6:00"),
    )
    assert silver_stop_times(spark, data_dir, f"{tmp_path}/out").count() == 6
    assert [row[2:5] for row in read_rows(tmp_path / "out/malformed_stop_times")] == [
        ("T1", "6:00", "6:00:20")
    ]


def test_timetable_rerun_overwrites_only_requested_dates(spark, small_dir, tmp_path):
    saturday, sunday, monday = (date(2024, 1, day) for day in (6, 7, 8))
    dated_timetable(spark, small_dir, (saturday, monday), f"{tmp_path}/out")
    no_weekends_dir = write_demo_folder(
        tmp_path,
        small_feed.feed_with_replacement(
            "calendar.txt", "WE,0,0,0,0,0,1,1", "WE,0,0,0,0,0,0,0"
        ),
    )
    dated_timetable(spark, no_weekends_dir, (sunday, monday), f"{tmp_path}/out")
    timetable_df = spark.read.parquet(f"{tmp_path}/out/timetable")
    assert Counter(
        service_date
        for (service_date,) in collect_sorted_tuples(timetable_df, "service_date")
    ) == {saturday: 1, monday: 12}
