"""Helpers for intermediate tables, default output locations and job parallelism.

All data is stored under the shared folder configured in `spark.checkpoint.dir`, so it
survives the loss of any executor.
"""

import atexit
import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stopwise.sources import files

log = logging.getLogger(__name__)

_block_scratch: ContextVar[str | None] = ContextVar("block_scratch", default=None)

# Storage path of each DataFrame returned by `materialize` in this process.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopwise-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return a job's output folder: `output_dir` if given, otherwise a new path in the shared folder."""
    folder = (
        output_dir
        or f"{get_shared_folder(spark)}/stopwise-output/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


def _remove_scratch(folder: str) -> None:
    try:
        filesystem, path = files.resolve(folder)
        filesystem.delete_dir(path)
    except (OSError, ValueError) as error:
        log.debug("Intermediate tables in %s were not removed: %s", folder, error)


def _new_scratch_folder(shared: str) -> str:
    return f"{shared}/stopwise-scratch-{uuid.uuid4().hex}"


@cache
def _get_process_scratch_folder(shared: str) -> str:
    folder = _new_scratch_folder(shared)
    atexit.register(_remove_scratch, folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created inside the block when it exits, instead of at process exit."""
    folder = _new_scratch_folder(get_shared_folder(spark))
    token = _block_scratch.set(folder)
    try:
        yield
    finally:
        _block_scratch.reset(token)
        _remove_scratch(folder)


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to a table in the shared folder and read it back, using the `reader` session if given.

    This truncates the lineage, freezes any values that depend on partitioning, and lets Spark choose
    join strategies from the table's actual size instead of an estimate.
    """
    spark = reader or rows.sparkSession
    path = f"{_block_scratch.get() or _get_process_scratch_folder(get_shared_folder(spark))}/{uuid.uuid4().hex}"
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path, partitionBy=partition_by)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union any number of `materialize` results with the same schema in a single scan."""
    return (
        dfs[0]
        .sparkSession.read.schema(dfs[0].schema)
        .parquet(*(_materialized_paths[df] for df in dfs))
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that will not be read again."""
    for df in dfs:
        _remove_scratch(_materialized_paths.pop(df))


def compute_task_count(spark: SparkSession, work_units: int, max_per_task: int) -> int:
    """Return the task count for `work_units`: at most `max_per_task` each, split further to use idle cores."""
    max_useful_tasks = math.ceil(100 * work_units / max_per_task)
    return max(
        1,
        math.ceil(work_units / max_per_task),
        min(spark.sparkContext.defaultParallelism, max_useful_tasks),
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan if it has fewer partitions than cores, to parallelize expensive per-row work."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores) if scan.rdd.getNumPartitions() < num_cores else scan
    )


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism, by `keys` if given and round-robin otherwise.

    The explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply `action` to a few items in a thread pool, so that their independent Spark jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
