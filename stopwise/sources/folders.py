"""Read the CSV files of folder deliveries with Spark, splitting them across tasks by size.

A file is "plain" (splittable) if every line is a complete record with as many fields as the header. Only
these files can be split at any line, so the lines are profiled first. Files with quoted line breaks or
malformed records fall back to `members`, which streams each in a single task and reports any error.

Spark maps columns by position for all files in a scan. Files with the same column count therefore share
a scan, and each row's fields are selected using the column positions in its own file's header.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    is_valid_utf8,
    length,
    lit,
    map_from_entries,
    regexp_replace,
    replace,
    struct,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stopwise.operators.joins import balanced_join
from stopwise.schema import BATCH_KEY, FEED_COL, TABLES
from stopwise.sources import members
from stopwise.workspace import materialize, spread_by

_FIELD_PATTERN = r'(?:"(?:[^"\x00]++|"")*+"|[^",\x00]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})++\z"
_NON_SEPARATOR_PATTERN = r'"[^"]*+"|[^",]++'
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")

_HEADER_SCHEMA = pa.schema(
    dict.fromkeys([*BATCH_KEY, "table_name", "location"], pa.string())
    | {"width": pa.int32(), "places": pa.list_(pa.int32())}
)


def _read_valid_headers(folders: DataFrame, allow_missing: bool) -> DataFrame:
    """Return each file with a valid header, with its column count (`width`) and declared column positions (`places`)."""

    def iter_file_metadata(folder: dict) -> Iterator[dict]:
        for table, header in members.read_headers(folder["delivery"]):
            positions = [
                header.index(name) if name in header else None
                for name in TABLES[table].columns
            ]
            if allow_missing or None not in positions:
                location = f"{folder['delivery']}/{table}.txt"
                yield {
                    **folder,
                    "table_name": table,
                    "location": location,
                    "width": len(header),
                    "places": positions,
                }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_metadata = [
                metadata
                for folder in batch.to_pylist()
                for metadata in iter_file_metadata(folder)
            ]
            yield pa.RecordBatch.from_pylist(file_metadata, _HEADER_SCHEMA)

    return spread_by(folders).mapInArrow(
        read_partition, from_arrow_schema(_HEADER_SCHEMA)
    )


def _escape_globs(locations: list[str]) -> list[str]:
    return [_GLOB_CHAR_PATTERN.sub(r"\\\g<0>", location) for location in locations]


def _profile_files(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Return files whose lines are all valid records of equal `width`, with `row_count` and `name` (FEED/BATCH/FILE)."""
    lines = (
        spark.read.text(_escape_globs(locations))
        .select("value", "_metadata.file_path")
        .where("value != ''")
    )
    is_valid_record = is_valid_utf8("value") & col("value").rlike(_RECORD_PATTERN)
    column_count = when(
        is_valid_record, length(regexp_replace("value", _NON_SEPARATOR_PATTERN, "")) + 1
    ).otherwise(0)
    relative_path = try_url_decode(
        replace(substring_index("file_path", "/", -3), lit("+"), lit("%2B"))
    )
    return (
        lines.select("file_path", column_count.alias("width"))
        .groupBy("file_path")
        .agg(
            F.min("width").alias("width"),
            F.max("width").alias("widest"),
            (count("*") - 1).alias("row_count"),
        )
        .where("width > 0 AND width = widest")
        .select("file_path", relative_path.alias("name"), "width", "row_count")
    )


@dataclass(frozen=True)
class PlainFiles:
    """Metadata for splittable CSV files, with the locations to scan for each table and column count."""

    files: DataFrame
    locations: dict[tuple[str, int], list[str]]

    def records(self) -> DataFrame:
        """Return one row per delivery with splittable files, with their record counts by table in `counted`."""
        entries = collect_list(struct("table_name", "row_count"))
        return self.files.groupBy(*BATCH_KEY).agg(
            map_from_entries(entries).alias("counted")
        )

    def scans(self, table: str) -> list[DataFrame]:
        """Return a table's raw rows with feed and batch ID, as one DataFrame per source column count."""
        return [
            self._scan(table, column_count)
            for name, column_count in self.locations
            if name == table
        ]

    def _scan(self, table: str, column_count: int) -> DataFrame:
        fields = [f"field_{i}" for i in range(column_count)]
        reader = self.files.sparkSession.read.schema(
            ", ".join(f"{field} string" for field in fields)
        )
        records = reader.csv(
            _escape_globs(self.locations[table, column_count]),
            header=True,
            escape='"',
            mode="FAILFAST",
            maxColumns=column_count + 1,
        ).select(array(*fields).alias("fields"), "_metadata.file_path")
        column_exprs = (
            f"get(fields, places[{i}]) AS {name}"
            for i, name in enumerate(TABLES[table].columns)
        )
        joined = balanced_join(records, self.files, ["file_path"])
        return joined.selectExpr(
            *column_exprs, f"{FEED_COL} AS _category", "batch_id AS _batch_id"
        )


def find_plain_files(
    folders: DataFrame, allow_missing: bool = False
) -> PlainFiles | None:
    """Profile folder deliveries to find splittable files. Return None if no file has a valid header.

    As with any Spark file scan, file paths are collected on the driver but file contents are not.
    """
    headers = materialize(_read_valid_headers(folders, allow_missing))
    locations = [row.location for row in headers.select("location").collect()]
    if not locations:
        return None
    keyed_headers = headers.withColumn("name", substring_index("location", "/", -3))
    plain_files = materialize(
        keyed_headers.join(
            _profile_files(folders.sparkSession, locations), ["name", "width"]
        ).drop("name")
    )
    scan_groups = (
        plain_files.groupBy("table_name", "width")
        .agg(collect_list("location"))
        .collect()
    )
    return PlainFiles(
        plain_files,
        {(table, column_count): paths for table, column_count, paths in scan_groups},
    )
