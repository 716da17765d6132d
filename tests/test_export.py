"""Tests for the shuffle cost of exporting clean feeds."""

from stopwise.plans.quality.export import clean_feed_export
from tests.support.busy_feed import STOP_TIMES, write_busy_folder
from tests.support.costs import spending


def test_rows_with_unique_keys_skip_deduplication_shuffle(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    with spending(spark) as metrics:
        exported_df = clean_feed_export(spark, write_busy_folder(tmp_path))
        assert exported_df.filter("table_name = 'stop_times'").count() == STOP_TIMES
    assert metrics["shuffled_rows"] < 2.5 * STOP_TIMES
