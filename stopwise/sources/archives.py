"""Write feeds as ZIP archives that can be landed and loaded again.

Records are formatted as CSV and grouped into chunks in parallel across the cluster. A ZIP is a single
stream, so one task then compresses each feed's chunks sequentially, keeping only a few in memory.
"""

import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    create_map,
    explode,
    lit,
    sort_array,
)

from stopwise.operators.joins import with_salt
from stopwise.schema import BATCH_KEY, FEED_COL, TABLES, Tables
from stopwise.sources import files
from stopwise.sources.landing import DELIVERY_SCHEMA, feed_folder
from stopwise.sources.tables import stack_tables
from stopwise.workspace import materialize, spread_by

CHUNK_RECORDS = 20_000


def _format_csv_records(rows: DataFrame, table_name: str) -> DataFrame:
    fields = (
        f"""coalesce('"' || replace({column}, '"', '""') || '"', '')"""
        for column in TABLES[table_name].columns
    )
    return rows.selectExpr(FEED_COL, f"concat_ws(',', {', '.join(fields)}) AS text")


def _write_archive(location: str, chunks: Iterable[dict]) -> int:
    with files.publishing(location) as stream:
        with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
            for table_name, table_chunks in groupby(chunks, itemgetter("table_name")):
                with archive.open(f"{table_name}.txt", "w", force_zip64=True) as member:
                    member.writelines(
                        f"{chunk['text']}\r\n".encode() for chunk in table_chunks
                    )
        return stream.tell()


def write_archives(batches: DataFrame, tables: Tables, folder: str) -> DataFrame:
    """Write FEED/BATCH.zip with all eight files for each row of `batches` and return the delivery records.

    `batches` must have one row per feed. `tables` contain the feed and raw columns and should be materialized.
    The same rows produce byte-identical output, so task retries are idempotent.
    """
    file_key = [FEED_COL, "table_name"]
    records = stack_tables(
        {name: _format_csv_records(rows, name) for name, rows in tables.items()}
    )
    chunk_text = array_join(sort_array(collect_list("text")), "\r\n")
    data_chunks = (
        with_salt(records, file_key, CHUNK_RECORDS)
        .groupBy(*file_key, "salt")
        .agg(chunk_text.alias("text"))
    )
    header_map = create_map(
        *(
            lit(text)
            for name, table in TABLES.items()
            for text in (name, ",".join(table.columns))
        )
    )
    headers = batches.select(
        FEED_COL, explode(header_map).alias("table_name", "text"), lit(-1).alias("salt")
    )
    chunks = spread_by(
        data_chunks.unionByName(headers).join(batches, FEED_COL), FEED_COL
    ).sortWithinPartitions(*file_key, "salt")

    def write_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in arrow_batches for row in batch.to_pylist())
        for (feed, batch_id), feed_chunks in groupby(rows, itemgetter(*BATCH_KEY)):
            location = f"{feed_folder(folder, feed)}/{batch_id}.zip"
            size_bytes = _write_archive(location, feed_chunks)
            yield pa.record_batch(
                [[feed], [batch_id], [size_bytes], [location]],
                [*BATCH_KEY, "size_bytes", "delivery"],
            )

    return materialize(chunks.mapInArrow(write_partition, DELIVERY_SCHEMA))
