"""Idempotent table writers."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, spark_partition_id, xxhash64

from stopwise.operators.joins import balanced_join
from stopwise.schema import FEED_COL
from stopwise.workspace import spread_by

log = logging.getLogger(__name__)

ROWS_PER_FILE = 5_000_000
RECORDS_PER_GZIP_FILE = 200_000


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json(rows: DataFrame, path: str, compressed: bool = False) -> DataFrame:
    """Overwrite a folder with JSON Lines files, including null fields, and read it back.

    With `compressed`, files are gzipped. Gzip is not splittable, so the number of records per file is capped.
    """
    write_options = (
        {"compression": "gzip", "maxRecordsPerFile": RECORDS_PER_GZIP_FILE}
        if compressed
        else {}
    )
    rows.write.mode("overwrite").options(**write_options).json(
        path, ignoreNullFields=False
    )
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")


def replace_partitions(
    rows: DataFrame, path: str, partition_col: str, keep_others: bool = True
) -> None:
    """Overwrite the partitions present in `rows`. Other partitions are kept if `keep_others` is set, else deleted."""
    mode = "dynamic" if keep_others else "static"
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
        partition_col
    ).parquet(path)


def replace_feeds(
    rows: DataFrame, path: str, feed_sizes: DataFrame, keep_others: bool = True
) -> None:
    """Overwrite feed partitions, writing one file for a small feed and several for a large one.

    `feed_sizes` lists each feed to write with its approximate `row_count`, so that `rows` is computed only once.
    """
    file_counts = feed_sizes.select(
        FEED_COL, ceil(col("row_count") / ROWS_PER_FILE).alias("_files")
    )
    # Salting with the partition ID distributes even identical rows, and is stable across task retries.
    file_index = pmod(xxhash64(spark_partition_id(), *rows.columns), "_files").alias(
        "_file"
    )
    salted = balanced_join(rows, file_counts, [FEED_COL]).select(
        *rows.columns, file_index
    )
    replace_partitions(
        spread_by(salted, FEED_COL, "_file").drop("_file"), path, FEED_COL, keep_others
    )


def quarantine_rows(rows: DataFrame, path: str, description: str) -> None:
    """Write a job's rejected rows to a quarantine path, and log a warning if there are any."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.mode(
        "overwrite"
    ).parquet(path)
    if count := observation.get["rows"]:
        log.warning("Set aside %d %s in %s", count, description, path)
