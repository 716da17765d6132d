"""Validate and stage feed deliveries as DataFrames.

A delivery is one batch of one feed. A deliveries DataFrame has `source_category`, `batch_id`,
`size_bytes` and `delivery`, which holds either ZIP bytes or the path to a ZIP or folder.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, expr, length, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from stopwise.schema import BATCH_KEY, FEED_COL, TABLES
from stopwise.sources import members
from stopwise.sources.folders import PlainFiles, find_plain_files
from stopwise.sources.tables import union_all
from stopwise.workspace import materialize, compute_task_count

BATCH_ID_PATTERN = "[0-9]{8}T[0-9]{6}Z"

_ARCHIVE_PATH_PATTERN = rf"\Agtfs_static/([^/]+)/({BATCH_ID_PATTERN})\.zip\z"
_VALIDATION_RESULT_TYPE = pa.struct(
    [("status", pa.string()), ("records", pa.map_(pa.string(), pa.int64()))]
)

# Above this many folders, there is enough parallelism without splitting the small ones across tasks.
FOLDER_COUNT_THRESHOLD = 32

_BYTES_PER_TASK = 32 << 20
_HELD_RECORDS = 20_000
_IS_FOLDER = "typeof(delivery) = 'string' AND NOT endswith(delivery, '.zip')"

# All tables share one staging schema, and each delivery adds one row with its validation result.
_FIELD_COLS = [
    f"field_{i}" for i in range(max(len(table.columns) for table in TABLES.values()))
]
_VALIDATION_RESULTS_TABLE = "verdicts"
_STAGING_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ["table_name", *BATCH_KEY, *_FIELD_COLS]),
        ("size_bytes", pa.int64()),
        *_VALIDATION_RESULT_TYPE,
    ]
)


def filter_archives(downloads: DataFrame) -> DataFrame:
    """The downloaded files named gtfs_static/FEED/BATCH.zip, as deliveries. Copies and leftovers are skipped."""
    return downloads.where(col("path").rlike(_ARCHIVE_PATH_PATTERN)).select(
        regexp_extract("path", _ARCHIVE_PATH_PATTERN, 1).alias(FEED_COL),
        regexp_extract("path", _ARCHIVE_PATH_PATTERN, 2).alias("batch_id"),
        length("content").cast("long").alias("size_bytes"),
        col("content").alias("delivery"),
    )


def validate_deliveries(
    deliveries: DataFrame, allow_missing: bool = False
) -> DataFrame:
    """Add each delivery's validation `status` and, if it is 'ok', per-table record counts in `records`.

    With `allow_missing`, files may omit declared columns, as standard GTFS feeds do.
    """

    @arrow_udf("struct<status: string, records: map<string, bigint>>")
    def validate_udf(sources: pa.Array) -> pa.Array:
        return pa.array(
            [
                members.DeliveryReader(source.as_py(), allow_missing).verdict()
                for source in sources
            ],
            _VALIDATION_RESULT_TYPE,
        )

    # Mark the UDF nondeterministic so a downstream status filter cannot make Spark unpack every delivery twice.
    validated = deliveries.withColumn(
        "verdict", validate_udf.asNondeterministic()("delivery")
    )
    return validated.select(*deliveries.columns, "verdict.*")


def _build_staging_batch(
    table: str, pieces: list[tuple[dict, members.RecordChunk]]
) -> pa.RecordBatch:
    deliveries, chunks = zip(*pieces)
    chunk_indices = np.repeat(
        np.arange(len(chunks)), [len(records) for _, records in chunks]
    )
    columns = {
        name: pa.array([delivery[name] for delivery in deliveries], pa.string()).take(
            chunk_indices
        )
        for name in BATCH_KEY
    }
    columns.update(
        zip(_FIELD_COLS, members.extract_declared_columns(table, chunks)),
        table_name=pa.repeat(table, len(chunk_indices)),
    )
    return pa.record_batch(
        {
            field.name: pa.nulls(len(chunk_indices), field.type)
            for field in _STAGING_SCHEMA
        }
        | columns
    )


def _iter_staging_batches(
    deliveries: list[dict], allow_missing: bool
) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches, combining a table's small files because building a batch costs more than parsing one file."""
    buffers = defaultdict(list)
    buffered_count = 0
    validation_results = []
    for delivery in deliveries:
        reader = members.DeliveryReader(
            delivery["delivery"], allow_missing, delivery.get("counted") or ()
        )
        for table, chunk in reader.lots():
            buffers[table].append((delivery, chunk))
            buffered_count += len(chunk[1])
            if buffered_count >= _HELD_RECORDS:
                yield from starmap(_build_staging_batch, buffers.items())
                buffers, buffered_count = defaultdict(list), 0
        validation_results.append(
            {
                **delivery,
                **dict(zip(_VALIDATION_RESULT_TYPE.names, reader.verdict())),
                "table_name": _VALIDATION_RESULTS_TABLE,
            }
        )
    yield from starmap(_build_staging_batch, buffers.items())
    yield pa.RecordBatch.from_pylist(validation_results, _STAGING_SCHEMA)


@dataclass(frozen=True)
class StagedDeliveries:
    """Records and validation results from one pass, staged in shared storage. Splittable files are read in place."""

    staged: DataFrame
    plain: PlainFiles | None

    def verdicts(self) -> DataFrame:
        """Return each delivery's `size_bytes`, `status` and `records`, matching `validate_deliveries`."""
        return self.staged.where(col("table_name") == _VALIDATION_RESULTS_TABLE).select(
            *BATCH_KEY, "size_bytes", *_VALIDATION_RESULT_TYPE.names
        )

    def table(self, table: str) -> DataFrame:
        """Return a table's raw rows with feed and batch ID, including rows read before an invalid delivery failed."""
        fields = (
            f"{field} AS {column}"
            for field, column in zip(_FIELD_COLS, TABLES[table].columns)
        )
        staged_rows = self.staged.where(col("table_name") == table)
        streamed_rows = staged_rows.selectExpr(
            *fields, f"{FEED_COL} AS _category", "batch_id AS _batch_id"
        )
        return (
            union_all([streamed_rows, *self.plain.scans(table)])
            if self.plain
            else streamed_rows
        )


def stage_deliveries(
    deliveries: DataFrame, allow_missing: bool = False
) -> StagedDeliveries:
    """Parse each file of the materialized `deliveries` once, using Spark's CSV reader or the streaming parser.

    Spark's reader can split a file across tasks, but must list every file on the driver. It is therefore used for
    folders too large for one task, and for small folders only when the folder count is low.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_staging_batches(batch.to_pylist(), allow_missing)

    is_folder = expr(_IS_FOLDER)
    is_large = is_folder & (col("size_bytes") > _BYTES_PER_TASK)
    total_bytes, folder_count, large_count = deliveries.agg(
        F.sum("size_bytes"), count_if(is_folder), count_if(is_large)
    ).first()
    split_count, should_split = (
        (folder_count, is_folder)
        if folder_count <= FOLDER_COUNT_THRESHOLD
        else (large_count, is_large)
    )
    plain_files = (
        find_plain_files(deliveries.where(should_split), allow_missing)
        if split_count
        else None
    )
    if plain_files:
        deliveries = deliveries.join(plain_files.records(), list(BATCH_KEY), "left")
    repartitioned = deliveries.repartition(
        compute_task_count(deliveries.sparkSession, total_bytes or 0, _BYTES_PER_TASK)
    )
    return StagedDeliveries(
        materialize(
            repartitioned.mapInArrow(
                parse_partition, from_arrow_schema(_STAGING_SCHEMA)
            ),
            partition_by="table_name",
        ),
        plain_files,
    )
