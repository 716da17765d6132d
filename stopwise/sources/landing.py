"""Manage the landing directory, which stores deliveries unmodified as FEED/BATCH.zip or unpacked as FEED/BATCH/."""

import io
import re
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
)

from stopwise.schema import BATCH_KEY, FEED_COL
from stopwise.sources import files, members
from stopwise.sources.deliveries import BATCH_ID_PATTERN
from stopwise.sources.tables import build_file_stream_reader
from stopwise.workspace import compute_task_count

LATEST_ARCHIVE_NAME = "latest.zip"
DELIVERY_SCHEMA = (
    f"{FEED_COL} string, batch_id string, size_bytes bigint, delivery string"
)

# Characters that would hide a folder from Spark, be parsed as a glob, or allow path traversal.
_UNSAFE_CHAR_PATTERN = re.compile(r"\A[._]|[\x00-\x1f%/\\:=*?\[\]{}]")
_FEEDS_PER_TASK = 1000
_LISTING_SCHEMA = pa.schema(
    {
        FEED_COL: pa.string(),
        "batch_id": pa.string(),
        "size_bytes": pa.int64(),
        "delivery": pa.string(),
    }
)


def feed_folder(landing_dir: str, feed: str) -> str:
    """Return a feed's folder path, percent-encoding unsafe characters in the feed name."""
    return f"{landing_dir}/" + _UNSAFE_CHAR_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", feed
    )


def _for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    """Call `action` with each row's values on the executors."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                action(*(value.as_py() for value in values))
        return iter(())

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def _iter_feed_deliveries(folder: str, unpacked: bool) -> Iterator[dict]:
    name_pattern = re.compile(
        f"({BATCH_ID_PATTERN})" if unpacked else rf"({BATCH_ID_PATTERN})\.zip"
    )
    for entry in files.list_folder(folder):
        match = name_pattern.fullmatch(entry.base_name)
        if match and entry.is_file != unpacked:
            location = f"{folder}/{entry.base_name}"
            size_bytes = (
                sum(file_info.size or 0 for file_info in files.list_folder(location))
                if unpacked
                else entry.size
            )
            yield {"batch_id": match[1], "size_bytes": size_bytes, "delivery": location}


def land_archives(archives: DataFrame, landing_dir: str) -> None:
    """Write archives to the landing directory and copy each feed's latest archive to latest.zip.

    Existing batch archives are never overwritten.
    """

    def land_archive(feed: str, batch_id: str, content: bytes) -> None:
        location = f"{feed_folder(landing_dir, feed)}/{batch_id}.zip"
        if not files.exists(location):
            files.publish_file(location, io.BytesIO(content))

    def copy_latest_archive(feed: str) -> None:
        folder = feed_folder(landing_dir, feed)
        latest_location = max(
            archive["delivery"]
            for archive in _iter_feed_deliveries(folder, unpacked=False)
        )
        with files.open_file(latest_location) as content:
            files.publish_file(f"{folder}/{LATEST_ARCHIVE_NAME}", content)

    files.make_folder(landing_dir)
    _for_each_row(archives.select(*BATCH_KEY, "delivery"), land_archive)
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    _for_each_row(
        archives.select(FEED_COL).distinct().repartition(parallelism),
        copy_latest_archive,
    )


def unpack_archives(archives: DataFrame, landing_dir: str) -> None:
    """Extract the table files of valid archives, byte for byte, into FEED/BATCH folders."""

    def unpack_archive(feed: str, batch_id: str, delivery: str | bytes) -> None:
        with members.open_members(delivery) as member_openers:
            for table, open_member in member_openers.items():
                with open_member() as content:
                    files.publish_file(
                        f"{feed_folder(landing_dir, feed)}/{batch_id}/{table}.txt",
                        content,
                    )

    _for_each_row(archives.select(*BATCH_KEY, "delivery"), unpack_archive)


def list_deliveries(
    spark: SparkSession,
    landing_dir: str,
    feeds: Sequence[str] | None = None,
    unpacked: bool = False,
) -> DataFrame:
    """List landed archives or unpacked folders for the given feeds (all by default) without reading their contents.

    Feed folders are listed on the executors. Spark's built-in file listing would skip empty files, but an
    empty download must be reported as rejected.
    """
    folders = [
        entry.base_name for entry in files.list_folder(landing_dir) if not entry.is_file
    ]
    if feeds is not None:
        folders = [folder for folder in folders if unquote(folder) in feeds]

    def list_partition_deliveries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                deliveries = _iter_feed_deliveries(f"{landing_dir}/{folder}", unpacked)
                yield pa.RecordBatch.from_pylist(
                    [
                        {FEED_COL: unquote(folder), **delivery}
                        for delivery in deliveries
                    ],
                    _LISTING_SCHEMA,
                )

    return (
        spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))
        .repartition(compute_task_count(spark, len(folders), _FEEDS_PER_TASK))
        .mapInArrow(list_partition_deliveries, DELIVERY_SCHEMA)
    )


def stream_archives(
    spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed archives as deliveries without reading their contents. Empty files are skipped."""
    binary_file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    landed_files = (
        build_file_stream_reader(spark, binary_file_schema, files_per_trigger)
        .format("binaryFile")
        .load(f"{landing_dir}/*/*.zip")
    )
    path_pattern = rf"/([^/]+)/({BATCH_ID_PATTERN})\.zip\z"
    folder = regexp_extract("path", path_pattern, 1)
    return landed_files.filter(col("path").rlike(path_pattern)).select(
        coalesce(try_url_decode(replace(folder, lit("+"), lit("%2B"))), folder).alias(
            FEED_COL
        ),
        regexp_extract("path", path_pattern, 2).alias("batch_id"),
        col("length").alias("size_bytes"),
        col("path").alias("delivery"),
    )
