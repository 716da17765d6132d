"""Tests for column expressions on edge-case values. The malformed strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit

from stopwise.functions import clock
from stopwise.functions.keys import composite_key_sql
from stopwise.functions.typed import is_well_formed, cast_value_sql
from tests.support.compare import create_df
from tests.support.messy_feeds import MALFORMED

WELL_FORMED = {
    "int": {"7": 7, " +007 ": 7, "-999999999": -999_999_999},
    "number": {"1.": 1.0, " .5": 0.5, "-1E2": -100.0, "+3.25e-1 ": 0.325},
    "flag": {"1": True, " TRUE": True, "y": True, "No ": False, "f": False},
    "date": {"20240229": date(2024, 2, 29), " 20991231 ": date(2099, 12, 31)},
    "clock": {"6:0:5": 21605, " 24:10:00 ": 87000, "999:99:99": 3_602_439},
}


@pytest.mark.parametrize("kind", WELL_FORMED)
def test_casts_well_formed_strings_and_rejects_malformed(spark, kind):
    df = create_df(
        spark,
        [(text,) for text in [None, *WELL_FORMED[kind], *MALFORMED[kind]]],
        "text string",
    )
    is_valid = expr(is_well_formed("text", kind))
    value = expr(cast_value_sql("text", kind))
    assert dict(df.filter(is_valid).select("text", value).collect()) == {
        None: None,
        **WELL_FORMED[kind],
    }
    rejected_rows = df.filter(~is_valid).select("text", value.cast("string")).collect()
    assert sorted(text for text, _ in rejected_rows) == sorted(MALFORMED[kind])


def test_composite_keys_do_not_collide(spark):
    pairs_df = create_df(
        spark, [("a:b", "c"), ("a", "b:c"), ("", "a:b:c")], "scope string, name string"
    )
    assert (
        pairs_df.selectExpr(composite_key_sql("scope", "name")).distinct().count() == 3
    )


@pytest.mark.parametrize(
    ("instant", "zone", "wall_clock"),
    [
        ("2023-12-31 17:00:00.9Z", "+08:00", (date(2024, 1, 1), "01:00:00")),
        ("2024-03-10 08:59:59Z", "America/Denver", (date(2024, 3, 10), "01:59:59")),
        ("2024-03-10 09:00:00Z", "America/Denver", (date(2024, 3, 10), "03:00:00")),
        ("1969-12-31 15:59:59.5Z", "+08:00", (date(1969, 12, 31), "23:59:59")),
    ],
)
def test_converts_timestamp_to_local_date_and_time(spark, instant, zone, wall_clock):
    timestamp = lit(datetime.fromisoformat(instant))
    result_df = spark.range(1).select(
        clock.local_date(timestamp, zone),
        clock.format_hhmmss(clock.local_second_of_day(timestamp, zone)),
    )
    assert tuple(result_df.first()) == wall_clock
