"""Readers for the Parquet tables in a data folder, always using their declared schemas.

A data folder holds the load history (`gtfs_<table>.parquet`), the downloaded files
(`feed_archives.parquet`) and the request logs (`board_requests.parquet`, `journey_requests.parquet`).
Each may be a single file or a folder of files.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from stopwise.schema import (
    DOWNLOAD_SCHEMA,
    FEED_COL,
    JOURNEY_REQUEST_SCHEMA,
    REQUEST_SCHEMA,
    TABLES,
    Tables,
)
from stopwise.sources import files


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read every load of one feed table, as string columns plus lineage columns."""
    return spark.read.schema(TABLES[table].raw_schema).parquet(
        f"{data_dir}/gtfs_{table}.parquet"
    )


def read_history(spark: SparkSession, data_dir: str, *tables: str) -> Tables:
    """Read the named raw tables, or all eight by default."""
    return {table: read_raw(spark, data_dir, table) for table in tables or TABLES}


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded files with their binary content, whether or not they are archives."""
    return spark.read.schema(DOWNLOAD_SCHEMA).parquet(
        f"{data_dir}/feed_archives.parquet"
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the departure board request log, including duplicates."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(
        f"{data_dir}/board_requests.parquet"
    )


def read_journey_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station-to-station journey request log, including duplicates."""
    return spark.read.schema(JOURNEY_REQUEST_SCHEMA).parquet(
        f"{data_dir}/journey_requests.parquet"
    )


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_trigger: int | None = None
) -> DataStreamReader:
    """Build a file stream reader that also picks up copied files with old modification times."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_trigger)
        if files_per_trigger
        else reader
    )


def _stream_table(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None
) -> DataFrame:
    # The streaming file source accepts a single file only as a glob pattern.
    source = f"{path[:-1]}[{path[-1]}]" if files.is_file(path) else path
    return build_file_stream_reader(spark, schema, files_per_trigger).parquet(source)


def stream_raw(
    spark: SparkSession, data_dir: str, table: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming version of `read_raw`."""
    return _stream_table(
        spark,
        f"{data_dir}/gtfs_{table}.parquet",
        TABLES[table].raw_schema,
        files_per_trigger,
    )


def stream_requests(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming version of `read_requests`."""
    return _stream_table(
        spark, f"{data_dir}/board_requests.parquet", REQUEST_SCHEMA, files_per_trigger
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with its columns in schema order, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(path):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def read_by_feed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table partitioned by feed, restoring the empty partition value that Spark reads as null."""
    return read_stored(spark, path, schema).fillna({FEED_COL: ""})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def stack_tables(tables: Tables) -> DataFrame:
    """Union tables that share a schema, recording each row's source table in `table_name`."""
    return union_all(
        df.selectExpr(f"'{table}' AS table_name", "*") for table, df in tables.items()
    )
