"""Tests for the shuffle cost of compacting the stop-time history."""

from stopwise.plans.history.versions import stop_time_compaction
from tests.support.busy_feed import STOP_TIMES, write_busy_folder
from tests.support.costs import spending


def test_compaction_shuffles_history_once(spark, tmp_path):
    with spending(spark) as metrics:
        assert (
            stop_time_compaction(spark, write_busy_folder(tmp_path)).count()
            == STOP_TIMES
        )
    assert metrics["shuffled_rows"] < 1.5 * STOP_TIMES
