"""Composite keys and null-aware ordering."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last


def composite_key_sql(scope_column: str, name_column: str) -> str:
    """Return SQL for a composite key of two string columns. The length prefix prevents collisions for any content."""
    return f"concat(CAST(length({scope_column}) AS STRING), ':', {scope_column}, ':', {name_column})"


def nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [asc_nulls_last(column) for column in columns]
