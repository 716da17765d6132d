"""Helpers for comparing results regardless of row order and running the reference SQL statements."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.schema import TABLES
from stopwise.statements import statement


def create_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once `df` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL statement against a data folder in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in [
            *(f"gtfs_{name}" for name in TABLES),
            "feed_archives",
            "board_requests",
        ]:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement(name)).to_arrow_table().to_pylist()


def _split_floats(row: dict) -> tuple[str, list[float]]:
    """Return the row's repr with floats replaced by a placeholder, along with the float values."""
    normalized = {
        name: value.timestamp() if isinstance(value, datetime) else value
        for name, value in row.items()
    }
    float_columns = [name for name, value in row.items() if isinstance(value, float)]
    return repr({**normalized, **dict.fromkeys(float_columns, "float")}), [
        row[name] for name in float_columns
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual_rows = sorted(
        map(
            _split_floats,
            collect_dicts(actual) if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_rows = sorted(map(_split_floats, expected))
    for (text, floats), (expected_text, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        is_close = all(
            math.isclose(*pair, rel_tol=1e-8, abs_tol=1e-8)
            for pair in zip(floats, expected_floats)
        )
        assert (
            text == expected_text and is_close
        ), f"found {text} {floats}, expected {expected_text} {expected_floats}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
