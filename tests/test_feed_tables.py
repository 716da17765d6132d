"""Tests for tables that store multiple feeds in shared files. All feeds are synthetic."""

import pytest

from stopwise.jobs import all_jobs
from stopwise.sources import deliveries, feed_tables, files
from tests.support import small_feed
from tests.support.compare import create_df, collect_sorted_tuples
from tests.support.folders import csv_to_history, write_data_folder, zip_files

SCHEMA = "source_category string, edition int"

REFRESH_JOBS = [
    "stream_ingest",
    "feed_refresh",
    "incremental_refresh",
]


@pytest.mark.parametrize("name", REFRESH_JOBS)
def test_small_feeds_share_output_files(spark, tmp_path, name):
    feeds = [f"feed-{number}" for number in range(70)]
    downloads = {
        f"gtfs_static/{feed}/20240101T000000Z.zip": zip_files(small_feed.FILES)
        for feed in feeds
    }
    result_df = all_jobs()[name](
        spark,
        write_data_folder(tmp_path / "data", downloads=downloads),
        f"{tmp_path}/out",
    )
    assert collect_sorted_tuples(result_df, "source_category") == sorted(
        (feed,) for feed in feeds * 3
    )
    for layer in ("silver", "gold"):
        assert len(list((tmp_path / "out/warehouse" / layer).rglob("*.parquet"))) < len(
            feeds
        )


def test_replace_is_atomic_as_feeds_move_between_dedicated_and_shared_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed_tables, "OWN_PARTITIONS", 2)
    table = feed_tables.FeedTable(spark, f"{tmp_path}/table", SCHEMA)
    expected = {}

    def replace_feeds(feeds, version, keep_others=True):
        df = create_df(spark, [(feed, version) for feed in feeds], SCHEMA)
        table.replace(
            df, df.selectExpr("source_category", "1 AS row_count"), keep_others
        )

    def fail_write(*_):
        raise ConnectionError("lost")

    writes = [
        ("ab", True),
        (["", *"bcd"], True),
        ("c", True),
        ("def", True),
        ("bfg", False),
        ("a", False),
    ]
    for version, (feeds, keep_others) in enumerate(writes):
        replace_feeds(feeds, version, keep_others)
        expected = (expected if keep_others else {}) | dict.fromkeys(feeds, version)
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(files, "write_note", fail_write)
            replace_feeds("abcd", -1)
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())


@pytest.mark.parametrize(("held_records", "batch_count"), [(1000, 2), (50, 5)])
def test_small_archives_share_batches_and_keep_their_own_headers(
    monkeypatch, held_records, batch_count
):
    monkeypatch.setattr(deliveries, "_HELD_RECORDS", held_records)
    templates = [
        "agency_id,agency_name\n{0},a\n{0},",
        "extra,Agency_Name,agency_id\nx,a,{0}\nx,,{0}",
    ]
    archives = [
        {
            "source_category": str(feed),
            "batch_id": "b",
            "delivery": zip_files({"agency.txt": template.format(feed)}),
        }
        for feed, template in enumerate(templates * 50)
    ]
    *record_batches, status_batch = batches = list(
        deliveries._iter_staging_batches(archives, allow_missing=True)
    )
    columns = ["source_category", "field_0", "field_1", "field_2"]
    result = [
        tuple(row.values())
        for batch in record_batches
        for row in batch.select(columns).to_pylist()
    ]
    assert result == [
        (str(feed), str(feed), name, None)
        for feed in range(100)
        for name in ("a", None)
    ]
    assert status_batch["records"].to_pylist() == [[("agency", 2)]] * 100
    assert len(batches) == batch_count


def test_history_is_not_revalidated_on_fallback(
    spark, tmp_path, settings, stored_plans
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    # The headway is deliberately corrupted.
    old_feeds = {
        "sound": small_feed.FILES,
        "spoilt": small_feed.feed_with_replacement(
            "frequencies.txt", "08:25:00,600", "08:25:00,x"
        ),
    }
    valid_history, corrupt_history = (
        csv_to_history(content, feed, "20240101T000000Z")
        for feed, content in old_feeds.items()
    )
    stops_only_zip = zip_files({"stops.txt": small_feed.FILES["stops.txt"]})
    downloads = {
        f"gtfs_static/{feed}/20240201T000000Z.zip": stops_only_zip for feed in old_feeds
    }
    history = {
        table: [*valid_history[table], *corrupt_history[table]]
        for table in valid_history
    }
    result_df = all_jobs()["incremental_refresh"](
        spark, write_data_folder(tmp_path, history, downloads=downloads)
    )
    result = collect_sorted_tuples(
        result_df, "source_category", "stops_batch_id", "refreshed"
    )
    assert result == [("sound", "20240201T000000Z", True)] * 3
    assert (
        sum(
            "is_malformed" in plan and "gtfs_stop_times.parquet" in plan
            for plan in stored_plans
        )
        == 1
    )
