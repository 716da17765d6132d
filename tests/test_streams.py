"""Tests that streaming output matches batch output regardless of input order, batching, restarts and replays."""

import random
from types import SimpleNamespace

import pytest

from stopwise.plans.boards.candidates import BOARD_TABLES
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.plans.warehouse.refresh import Warehouse
from stopwise.sources.tables import stream_raw, stream_requests
from stopwise.streaming import ingest, stores
from stopwise.streaming.boards import (
    open_response_log,
    start_board_stream,
    stream_boards,
)
from stopwise.streaming.demand import (
    late_requests,
    start_demand_stream,
    read_stored_demand,
)
from stopwise.streaming.ingest import get_current_lines, start_ingest_stream
from stopwise.streaming.load_alerts import start_load_alerts, read_load_statuses
from stopwise.streaming.sessions import start_viewer_sessions, read_sessions
from stopwise.streaming.stations import start_station_catalog, read_station_catalog
from tests.support import small_feed
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    create_df,
    collect_sorted_tuples,
)
from tests.support.folders import (
    REQUESTS_SCHEMA,
    csv_to_history,
    write_landing_archive,
    raw_arrow_schema,
    read_rows,
    write_rows,
)


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's writes and its commit."""
    last_commit = max((output_dir / "checkpoint/commits").glob("[0-9]*"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.fixture
def trickle(messy_dir, tmp_path, monkeypatch):
    """Return a helper that streams a shuffled table from `messy_dir` in three chunks.

    The helper calls `start_query(data_dir, output_dir)` once per chunk and returns the output directory.
    """
    monkeypatch.setattr(stores, "FAN_IN", 2)

    def stream_in_chunks(table_name, schema, start_query):
        rows = read_rows(f"{messy_dir}/{table_name}.parquet")
        random.Random(1).shuffle(rows)
        for chunk_index, chunk in enumerate([rows[:12], rows[12::2], rows[13::2]]):
            write_rows(
                tmp_path / f"{table_name}.parquet/{chunk_index}.parquet", chunk, schema
            )
            start_query(str(tmp_path), f"{tmp_path}/out").awaitTermination()
            if chunk_index == 1:
                delete_last_commit(tmp_path / "out")
        return f"{tmp_path}/out"

    return stream_in_chunks


def test_streaming_full_request_log_matches_batch_boards(spark, data_dir):
    assert_same_rows(
        stream_boards(spark, data_dir), run_reference_sql("departure_boards", data_dir)
    )


def test_board_stream_matches_batch(spark, messy_dir, trickle):
    def start_query(data_dir, output_dir):
        return start_board_stream(
            stream_requests(spark, data_dir),
            read_current(spark, messy_dir, *BOARD_TABLES),
            output_dir,
        )

    output_dir = trickle("board_requests", REQUESTS_SCHEMA, start_query)
    assert_same_rows(
        open_response_log(spark, output_dir).read(),
        run_reference_sql("departure_boards", messy_dir),
    )


@pytest.mark.parametrize("horizon", [None, "365 days"])
def test_demand_stream_matches_batch_and_logs_late_requests(
    spark, messy_dir, trickle, horizon
):
    def start_query(data_dir, output_dir):
        return start_demand_stream(
            stream_requests(spark, data_dir), output_dir, horizon=horizon
        )

    output_dir = trickle("board_requests", REQUESTS_SCHEMA, start_query)
    assert_same_rows(
        read_stored_demand(spark, output_dir),
        run_reference_sql("stream_station_demand", messy_dir),
    )
    requests = read_rows(f"{messy_dir}/board_requests.parquet")
    late_ids = {
        (row[0],) for row in requests if (row[-1] - row[3]).total_seconds() > 3600
    }
    assert late_ids and collect_sorted_tuples(
        late_requests(spark, output_dir).read(), "request_id"
    ) == sorted(late_ids)


def test_session_stream_matches_batch(spark, messy_dir, trickle):
    def start_query(data_dir, output_dir):
        return start_viewer_sessions(stream_requests(spark, data_dir), output_dir)

    output_dir = trickle("board_requests", REQUESTS_SCHEMA, start_query)
    assert_same_rows(
        read_sessions(spark, output_dir),
        run_reference_sql("stream_viewer_sessions", messy_dir),
    )


def test_load_alert_stream_matches_batch(spark, messy_dir, trickle):
    def start_query(data_dir, output_dir):
        return start_load_alerts(stream_raw(spark, data_dir, "stop_times"), output_dir)

    output_dir = trickle("gtfs_stop_times", raw_arrow_schema("stop_times"), start_query)
    assert_same_rows(
        read_load_statuses(spark, output_dir),
        run_reference_sql("stream_load_alerts", messy_dir),
    )


def test_station_catalog_stream_matches_batch(spark, messy_dir, trickle):
    def start_query(data_dir, output_dir):
        return start_station_catalog(stream_raw(spark, data_dir, "stops"), output_dir)

    output_dir = trickle("gtfs_stops", raw_arrow_schema("stops"), start_query)
    assert_same_rows(
        read_station_catalog(spark, output_dir),
        run_reference_sql("stream_station_catalog", messy_dir),
    )


def test_fully_malformed_batch_clears_feed_and_older_batch_does_not_restore_it(
    spark, tmp_path
):
    malformed_files = small_feed.feed_with_replacement("stops.txt", ",101.", ",east")
    for day, files, expected_count in [
        (1, small_feed.FILES, 3),
        (3, malformed_files, 0),
        (2, small_feed.FILES, 0),
    ]:
        rows = csv_to_history(files, "demo", f"2024010{day}T000000Z")["stops"]
        write_rows(
            tmp_path / f"gtfs_stops.parquet/{day}.parquet",
            rows,
            raw_arrow_schema("stops"),
        )
        start_station_catalog(
            stream_raw(spark, str(tmp_path), "stops"), f"{tmp_path}/out"
        ).awaitTermination()
        assert read_station_catalog(spark, f"{tmp_path}/out").count() == expected_count


def test_late_archive_is_appended_to_history_but_not_served(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    write_landing_archive(
        landing_dir,
        "demo",
        2,
        small_feed.feed_with_replacement("routes.txt", "Amber", "Apricot"),
    )
    start_ingest_stream(warehouse, str(landing_dir), str(tmp_path)).awaitTermination()
    delete_last_commit(tmp_path)
    write_landing_archive(landing_dir, "demo", 1, small_feed.FILES)
    (landing_dir / "demo/20240103T000000Z.zip").touch()
    start_ingest_stream(warehouse, str(landing_dir), str(tmp_path)).awaitTermination()

    rows_per_archive = sum(
        len(text.splitlines()) - 1 for text in small_feed.FILES.values()
    )
    amber_line_df = get_current_lines(warehouse).filter("route_id = 'RA'")
    assert collect_sorted_tuples(amber_line_df, "long_name", "bronze_rows") == [
        ("Apricot Line", 2 * rows_per_archive)
    ]
    assert collect_sorted_tuples(warehouse.bronze.rejected(), "batch_id", "status") == [
        ("20240103T000000Z", "bad_zip")
    ]


def test_landing_directory_is_listed_once_across_micro_batches(
    spark, tmp_path, monkeypatch
):
    for day in range(1, 5):
        write_landing_archive(tmp_path / "landing", "demo", day, small_feed.FILES)
    batch_sizes = []
    list_calls = []
    original_list_deliveries = ingest.list_deliveries
    monkeypatch.setattr(
        ingest,
        "list_deliveries",
        lambda *args: list_calls.append(args) or original_list_deliveries(*args),
    )
    warehouse = SimpleNamespace(
        spark=spark, take_in=lambda archives_df: batch_sizes.append(archives_df.count())
    )
    start_ingest_stream(
        warehouse, f"{tmp_path}/landing", str(tmp_path), files_per_trigger=1
    ).awaitTermination()
    assert (batch_sizes, len(list_calls)) == ([1] * 4, 1)


def test_batch_log_compaction_limits_segments_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "FAN_IN", 3)
    log = stores.BatchLog(spark, str(tmp_path), "id bigint")
    segment_counts = []
    for batch_id in [*range(10), *range(9, 29)]:
        log.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        segment_counts.append(
            len({file.rpartition("/")[0] for file in log.read().inputFiles()})
        )
    assert (
        collect_sorted_tuples(log.read()) == [(batch_id,) for batch_id in range(29)]
        and log.before(28).count() == 28
    )
    assert (max(segment_counts), segment_counts[-1]) == (7, 3)


def test_merge_reads_only_affected_partitions_and_replay_repairs_them(spark, tmp_path):
    schema = "source_category string, n int"
    store = stores.FeedStore(spark, f"{tmp_path}/table", schema)

    def merge_batch(batch_id, rows):
        store.merge(
            batch_id,
            create_df(spark, rows, schema),
            lambda existing_df, incoming_df: existing_df.union(incoming_df),
        )

    def corrupt_partition(feed):
        # Simulate corruption so that any read of this file fails.
        next(tmp_path.glob(f"table/source_category={feed}/*.parquet")).write_text(
            "garbled"
        )

    merge_batch(0, [("busy", 1), ("quiet", 1)])
    corrupt_partition("quiet")
    merge_batch(1, [("busy", 2)])
    corrupt_partition("busy")
    merge_batch(1, [("busy", 2)])
    assert collect_sorted_tuples(store.read().filter("source_category = 'busy'")) == [
        ("busy", 1),
        ("busy", 2),
    ]
