"""Expand headway bands, such as "every 600 s from 08:00 to 09:00", into runs.

A band is kept as a series (`first_seconds`, `last_seconds`, `headway_secs`) for as long as possible.
Joins and filters are applied before a series is exploded, so individual runs are rarely shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    least,
    pmod,
    sequence,
    when,
)

from stopwise.plans.snapshot.typed_tables import read_current_table
from stopwise.schema import TRIP_KEY
from stopwise.sources.sinks import quarantine_rows
from stopwise.workspace import resolve_output_folder

SERIES_COLS = ["first_seconds", "last_seconds", "headway_secs"]


def build_run_series(
    frequencies: DataFrame,
    end_inclusive: bool = True,
    trip: Sequence[str] = tuple(TRIP_KEY),
) -> DataFrame:
    """Convert each band that has runs into a series of run start times.

    Reversed or incomplete bands and bands with a non-positive headway are dropped. With
    `end_inclusive`, two adjacent bands can both contain the run on their shared boundary.
    """
    span_sql = f"end_seconds - start_seconds - {0 if end_inclusive else 1}"
    return frequencies.filter(f"headway_secs > 0 AND {span_sql} >= 0").selectExpr(
        *trip,
        "CAST(start_seconds AS BIGINT) AS first_seconds",
        f"CAST(start_seconds AS BIGINT) + {span_sql} - try_mod({span_sql}, headway_secs) AS last_seconds",
        "CAST(headway_secs AS BIGINT) AS headway_secs",
    )


def shift_series(series: DataFrame, offset_seconds: Column) -> DataFrame:
    """Shift every run in each series later by `offset_seconds`."""
    return series.withColumns(
        {
            column: col(column) + offset_seconds
            for column in ("first_seconds", "last_seconds")
        }
    )


def explode_runs() -> Column:
    """Return a generator expression that produces one row per time in a series."""
    return explode(sequence(*SERIES_COLS))


def first_run_at_or_after(seconds: Column) -> Column:
    """Return the first time in a series at or after `seconds`. The result exceeds `last_seconds` if the series has ended."""
    first_run = col("first_seconds")
    return greatest(first_run, seconds + pmod(first_run - seconds, col("headway_secs")))


def explode_runs_between(earliest: Column, latest: Column) -> Column:
    """Explode the times in a series from `earliest` to `latest` inclusive, without generating those outside the range."""
    first_run = first_run_at_or_after(earliest)
    upper_bound = least("last_seconds", latest)
    return explode(
        when(first_run <= upper_bound, sequence(first_run, upper_bound, "headway_secs"))
    )


def expand_runs(frequencies: DataFrame, end_inclusive: bool = True) -> DataFrame:
    """Return one row per run of each band, with its `run_origin_seconds`. Duplicate runs are kept."""
    return build_run_series(frequencies, end_inclusive).select(
        *TRIP_KEY, explode_runs().alias("run_origin_seconds")
    )


def collect_distinct_runs(
    frequencies: DataFrame,
    end_inclusive: bool = True,
    trip: Sequence[str] = tuple(TRIP_KEY),
) -> DataFrame:
    """Collect each trip's distinct `run_origins` into an array, whose size is bounded by the number of valid clock times."""
    series = build_run_series(
        frequencies.filter("trip_id IS NOT NULL"), end_inclusive, trip
    )
    return (
        series.withColumn("origin", explode_runs())
        .groupBy(*trip)
        .agg(collect_set("origin").alias("run_origins"))
    )


def report_bad_headways(frequencies: DataFrame, output_dir: str) -> None:
    """Quarantine bands with a non-positive headway, which appear to define service but produce no runs."""
    quarantine_rows(
        frequencies.filter("headway_secs <= 0"),
        f"{output_dir}/bad_headways",
        "bands with a headway of 0 or less",
    )


def headway_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand every band into the start times of its runs, and report bands with an invalid headway."""
    frequencies = read_current_table(spark, data_dir, "frequencies")
    report_bad_headways(
        frequencies, resolve_output_folder(spark, "headway_runs", output_dir)
    )
    return expand_runs(frequencies)
