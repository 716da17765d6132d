"""Tests for physical plan and intermediate storage properties that matter on a cluster."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, rand
from stopwise.operators.joins import balanced_join
from stopwise.plans.boards.lookup import PAGE_DEPARTURES
from stopwise.plans.boards.requests import departure_boards
from stopwise.plans.schedule.timetables import scheduled_departures
from stopwise.plans.snapshot.typed_tables import read_current_table
from stopwise.sources import sinks
from stopwise.workspace import materialize, get_shared_folder, short_lived_scratch
from tests.support import small_feed
from tests.support.compare import assert_same_rows, get_physical_plan, run_reference_sql
from tests.support.folders import csv_to_history, write_data_folder

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_balanced_join_splits_skewed_key_when_plain_join_does_not(spark, settings):
    settings(
        {
            **NO_BROADCASTS,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "sha1(string(id)) AS n"
    )
    counts_df = skewed_df.groupBy("key").count()
    plain_df = skewed_df.join(counts_df, "key")
    balanced_df = balanced_join(skewed_df, counts_df, ["key"])
    assert sorted(plain_df.collect()) == sorted(balanced_df.collect())
    assert "skew=true" in get_physical_plan(
        balanced_df
    ) and "skew=true" not in get_physical_plan(plain_df)


def test_casts_follow_batch_filter_and_scan_uses_pushdown_and_column_pruning(
    spark, small_dir, settings
):
    for threshold in ("10m", "-1"):
        settings(
            {
                "spark.sql.maxMetadataStringLength": "1000",
                "spark.sql.autoBroadcastJoinThreshold": threshold,
            }
        )
        above_join, _, below_join = get_physical_plan(
            read_current_table(spark, small_dir, "stops").select("name")
        ).partition("LeftSemi")
        assert "RLIKE" in above_join and "RLIKE" not in below_join
        assert (
            "GreaterThanOrEqual(_batch_id,20240101T000000Z)" in below_join
            and "geometry" not in below_join
        )


def test_huge_board_limit_does_not_affect_plan_or_other_boards(
    spark, tmp_path, stored_plans
):
    history = csv_to_history(
        small_feed.feed_with_replacement(
            "frequencies.txt", "08:25:00,600", "09:00:00,1"
        ),
        "demo",
        "20240101T000000Z",
    )
    as_of = datetime(2024, 1, 8, tzinfo=UTC)
    stop_limits = [("S1", 2**31 - 1), ("S1", None), ("S2", 3)]
    requests = [
        (request_id, "demo", stop, as_of, limit, None, as_of)
        for request_id, (stop, limit) in enumerate(stop_limits)
    ]
    data_dir = write_data_folder(tmp_path, history, requests)
    boards_df = departure_boards(spark, data_dir)
    assert f"row_number(), {PAGE_DEPARTURES}, Partial" in get_physical_plan(boards_df)
    assert (
        sum(
            plan.count("request_id:bigint,category")
            for plan in [*stored_plans, get_physical_plan(boards_df)]
        )
        == 1
    )
    assert_same_rows(boards_df, run_reference_sql("departure_boards", data_dir))


def test_departures_are_exploded_after_last_shuffle(spark, small_dir, settings):
    settings(NO_BROADCASTS)
    above_generate, _, below_generate = get_physical_plan(
        scheduled_departures(spark, small_dir)
    ).partition("Generate")
    assert (
        "Exchange" not in above_generate
        and "Exchange" in below_generate
        and "Generate" not in below_generate
    )
    assert "RoundRobin" not in below_generate


def test_output_file_count_scales_with_feed_size(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "32"})
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 100)
    df = spark.range(500).selectExpr(
        "if(id < 90, 'small', 'large') AS source_category", "id"
    )
    sinks.replace_feeds(
        df,
        str(tmp_path),
        df.groupBy("source_category").agg(count("*").alias("row_count")),
    )
    small_count, large_count = (
        len(list(tmp_path.glob(f"source_category={feed}/*.parquet")))
        for feed in ("small", "large")
    )
    assert small_count == 1 and 1 < large_count <= 5


def test_intermediate_tables_use_shared_folder_and_are_deleted_on_context_exit(spark):
    with short_lived_scratch(spark):
        materialized_df = materialize(spark.range(3).withColumn("chance", rand()))
        assert materialized_df.collect() == materialized_df.collect()
        part_file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert part_file.exists() and part_file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not part_file.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
