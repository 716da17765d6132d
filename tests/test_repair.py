"""Tests that repairing frequency bands preserves scheduled runs and removes faults."""

from stopwise.plans.quality.faults import find_band_faults
from stopwise.plans.quality.repair import repaired_bands
from stopwise.plans.schedule.bands import expand_runs
from stopwise.plans.snapshot.typed_tables import read_current_table
from tests.support.compare import run_reference_sql, collect_sorted_tuples


def test_repaired_bands_have_no_duplicate_runs_or_faults(spark, data_dir):
    bands_df = repaired_bands(spark, data_dir)
    assert bands_df.dtypes == read_current_table(spark, data_dir, "frequencies").dtypes
    expected_runs = {
        tuple(run.values())
        for run in run_reference_sql("headway_runs", data_dir)
        if run["trip_id"] is not None
    }
    assert collect_sorted_tuples(expand_runs(bands_df)) == sorted(expected_runs)
    assert find_band_faults(bands_df).isEmpty()


def test_merges_adjacent_bands_with_same_headway(spark, small_dir):
    bands_df = repaired_bands(spark, small_dir).filter("trip_id = 'T1'")
    assert collect_sorted_tuples(
        bands_df, "start_time", "end_time", "headway_secs"
    ) == [("08:00:00", "08:20:00", 600)]
