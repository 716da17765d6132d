"""Tests for the contents of the warehouse layers after loads, reruns, rejections and crashes."""

from collections import Counter
from datetime import datetime

import pytest

from stopwise.plans.history.versions import restore_batches, stop_time_compaction
from stopwise.plans.snapshot.batches import rename_lineage_columns
from stopwise.plans.warehouse.gold import Gold
from stopwise.plans.warehouse.ingest import bronze_append
from stopwise.plans.warehouse.refresh import (
    Warehouse,
    feed_refresh,
    gold_build,
    incremental_refresh,
    refresh,
    silver_rebuild,
)
from stopwise.plans.warehouse.serving import (
    query_board,
    open_serving_layer,
    warehouse_boards,
)
from stopwise.sources import files
from stopwise.sources.landing import list_deliveries
from stopwise.sources.tables import read_raw
from stopwise.streaming.ingest import stream_ingest
from tests.support import small_feed
from tests.support.brute_force import history_after_load
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.support.folders import (
    csv_to_history,
    write_landing_archive,
    read_rows,
    write_data_folder,
)


def get_publishable_rows(catalog_query, history_dir, *batch_tables):
    """Return the reference catalog rows for publishable feeds, with the batch ID of each table in `batch_tables`."""
    checks = [
        check
        for check in run_reference_sql("silver_rebuild", history_dir)
        if check["status"] == "published"
    ]
    batch_ids = {
        (check["source_category"], check["table_name"]): check["batch_id"]
        for check in checks
    }
    return [
        {column: value for column, value in row.items() if column != "list_position"}
        | {
            f"{table}_batch_id": batch_ids[row["source_category"], table]
            for table in batch_tables
        }
        for row in run_reference_sql(catalog_query, history_dir)
        if (row["source_category"], "stops") in batch_ids
    ]


def count_rows_per_feed(history):
    return Counter(row[-3] for rows in history.values() for row in rows)


def get_station_names(warehouse):
    return collect_sorted_tuples(
        warehouse.gold.stations().filter("stop_id = 'S1'"), "source_category", "name"
    )


def get_file_mtimes(directory, pattern="*"):
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob(pattern)
        if path.is_file()
    }


def test_bronze_append_is_idempotent(spark, data_dir):
    expected = []
    for table, rows in history_after_load(data_dir, adopt=True).items():
        existing_batches = {
            row[-3:-1] for row in read_rows(f"{data_dir}/gtfs_{table}.parquet")
        }
        row_counts, null_counts = Counter(), Counter()
        for row in rows:
            row_counts[row[-3:-1]] += 1
            null_counts[row[-3:-1]] += row.count(None)
        expected += [
            (
                table,
                *batch,
                row_counts[batch],
                null_counts[batch],
                batch not in existing_batches,
            )
            for batch in row_counts
        ]
    assert collect_sorted_tuples(bronze_append(spark, data_dir)) == sorted(expected)


def test_batch_and_streaming_refresh_serve_lines_from_valid_feeds(
    spark, data_dir, tmp_path
):
    history = history_after_load(data_dir, adopt=False)
    expected_lines = get_publishable_rows(
        "line_catalog", write_data_folder(tmp_path, history), "routes", "stop_times"
    )
    assert expected_lines
    assert_same_rows(feed_refresh(spark, data_dir), expected_lines)
    row_counts = count_rows_per_feed(history)
    expected_with_counts = [
        line | {"bronze_rows": row_counts[line["source_category"]]}
        for line in expected_lines
    ]
    assert_same_rows(stream_ingest(spark, data_dir), expected_with_counts)


def test_incremental_refresh_replaces_only_feeds_with_valid_new_archives(
    spark, data_dir, tmp_path
):
    history = history_after_load(data_dir, adopt=True)
    old_history = {
        table: read_rows(f"{data_dir}/gtfs_{table}.parquet") for table in history
    }
    added_row_counts = count_rows_per_feed(history) - count_rows_per_feed(old_history)
    updated_catalog = get_publishable_rows(
        "station_catalog", write_data_folder(tmp_path, history), "stops"
    )
    refreshed_feeds = added_row_counts.keys() & {
        row["source_category"] for row in updated_catalog
    }
    expected = [
        row | {"refreshed": is_refreshed}
        for is_refreshed, rows in [
            (True, updated_catalog),
            (False, get_publishable_rows("station_catalog", data_dir, "stops")),
        ]
        for row in rows
        if (row["source_category"] in refreshed_feeds) == is_refreshed
    ]
    assert_same_rows(incremental_refresh(spark, data_dir), expected)


def test_refresh_rewrites_only_changed_feeds(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    for feed in ("quiet", "renamed", "broken"):
        write_landing_archive(landing_dir, feed, 1, small_feed.FILES)
    write_landing_archive(
        landing_dir, "partial", 1, small_feed.feed_without_file("shapes.txt")
    )
    refresh(spark, str(landing_dir), str(warehouse_dir))
    all_mtimes = get_file_mtimes(warehouse_dir)
    unchanged_feed_mtimes = get_file_mtimes(warehouse_dir, "source_category=quiet/*")
    refresh(spark, str(landing_dir), str(warehouse_dir))
    assert get_file_mtimes(warehouse_dir) == all_mtimes

    renamed_feed = small_feed.feed_with_replacement("stops.txt", "Alder", "Aspen")
    write_landing_archive(
        landing_dir, "renamed", 2, {"stops.txt": renamed_feed["stops.txt"]}
    )
    write_landing_archive(
        landing_dir,
        "broken",
        2,
        {
            **renamed_feed,
            "trips.txt": renamed_feed["trips.txt"].replace(",0,", ",north,"),
        },
    )
    warehouse = refresh(spark, str(landing_dir), str(warehouse_dir))
    assert (
        unchanged_feed_mtimes
        and get_file_mtimes(warehouse_dir, "source_category=quiet/*")
        == unchanged_feed_mtimes
    )
    assert get_station_names(warehouse) == [
        ("broken", "Alder"),
        ("quiet", "Alder"),
        ("renamed", "Aspen"),
    ]
    assert dict(
        collect_sorted_tuples(warehouse.feed_states(), "source_category", "status")
    ) == {
        "broken": "malformed",
        "partial": "missing_table",
        "quiet": "published",
        "renamed": "published",
    }
    assert spark.table("scheduled_departures").count() == 3 * 14


def test_refresh_recovers_from_crash_at_each_stage(spark, tmp_path, monkeypatch):
    write_landing_archive(tmp_path / "landing", "demo", 1, small_feed.FILES)
    original_publish_file = files.publish_file

    def crash(*_):
        raise ConnectionError("lost")

    def crash_at_commit(path, content):
        return crash() if "/commits/" in path else original_publish_file(path, content)

    for patch_args in [
        (files, "publish_file", crash_at_commit),
        (Gold, "replace", crash),
    ]:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(*patch_args)
            refresh(spark, f"{tmp_path}/landing", f"{tmp_path}/warehouse")
    warehouse = refresh(spark, f"{tmp_path}/landing", f"{tmp_path}/warehouse")
    assert warehouse.bronze.history()["stop_times"].count() == 7
    assert get_station_names(warehouse) == [("demo", "Alder")]


def test_allow_missing_loads_feed_rejected_for_missing_column(spark, tmp_path):
    write_landing_archive(
        tmp_path / "landing",
        "demo",
        1,
        small_feed.feed_with_replacement("stops.txt", "isOKU", "lift"),
    )
    deliveries = list_deliveries(spark, f"{tmp_path}/landing")
    bronze = Warehouse(spark, str(tmp_path)).bronze
    bronze.load(deliveries)
    assert collect_sorted_tuples(bronze.rejected(), "status") == [("missing_column",)]
    bronze.load(deliveries, allow_missing=True)
    assert bronze.rejected().isEmpty()
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/bronze/stops"), "isoku")
        == [(None,)] * 4
    )


def test_refresh_raises_when_requested_feed_has_no_archive(spark, tmp_path):
    write_landing_archive(tmp_path / "landing", "demo", 1, small_feed.FILES)
    with pytest.raises(FileNotFoundError, match="for: elsewhere$"):
        refresh(
            spark, f"{tmp_path}/landing", f"{tmp_path}/warehouse", ["demo", "elsewhere"]
        )


def test_compacted_stop_times_restore_full_history(spark, data_dir, tmp_path):
    ranges_df = stop_time_compaction(spark, data_dir, str(tmp_path))
    restored_df = restore_batches(
        ranges_df, spark.read.parquet(f"{tmp_path}/stop_time_batches")
    )
    history_df = rename_lineage_columns(read_raw(spark, data_dir, "stop_times"))
    assert_same_rows(
        restored_df, collect_dicts(history_df.select(*restored_df.columns))
    )


def test_in_place_rebuild_drops_feed_that_became_malformed(spark, tmp_path):
    def write_history(dir_name, **feeds):
        histories = [
            csv_to_history(feed_files, feed, "20240101T000000Z")
            for feed, feed_files in feeds.items()
        ]
        return write_data_folder(
            tmp_path / dir_name,
            {
                table: histories[0][table] + histories[1][table]
                for table in histories[0]
            },
        )

    output_dir = f"{tmp_path}/out"
    malformed_files = small_feed.feed_with_replacement("trips.txt", ",0,", ",north,")
    gold_build(
        spark,
        write_history("before", steady=small_feed.FILES, fickle=small_feed.FILES),
        output_dir,
    )
    after_dir = write_history("after", steady=small_feed.FILES, fickle=malformed_files)
    assert_same_rows(
        silver_rebuild(spark, after_dir, output_dir),
        run_reference_sql("silver_rebuild", after_dir),
    )
    assert collect_sorted_tuples(gold_build(spark, after_dir, output_dir)) == [
        ("steady", 3, 3, 14)
    ]
    gold = open_serving_layer(spark, f"{output_dir}/warehouse")
    for df in (gold.lines(), gold.stations(), spark.table("scheduled_departures")):
        assert set(collect_sorted_tuples(df, "source_category")) == {("steady",)}


def test_serves_board_from_warehouse_alone_for_timestamp_in_any_time_zone(
    spark, small_dir, tmp_path
):
    gold_build(spark, small_dir, str(tmp_path))
    as_of = datetime.fromisoformat("2024-01-07 19:15:07.9-05:00")
    warehouse_dir = f"{tmp_path}/warehouse"
    query_params = {
        "warehouse_dir": warehouse_dir,
        "feed": "demo",
        "stop_id": "S2",
        "moment": as_of,
        "limit": 2,
    }
    (document,) = collect_dicts(
        warehouse_boards(spark, f"{tmp_path}/no_history", **query_params)
    )
    assert (document["status"], document["name"], document["server_time"]) == (
        "ok",
        "Birch",
        "08:15:07",
    )
    assert [departure["scheduled_time"] for departure in document["departures"]] == [
        "08:22",
        "23:50",
    ]
    board_df = query_board(
        open_serving_layer(spark, warehouse_dir), "S2", as_of, limit=2
    )
    assert collect_sorted_tuples(board_df, "scheduled_time") == [("08:22",), ("23:50",)]
