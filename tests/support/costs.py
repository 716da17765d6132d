"""Shuffle metrics for the Spark jobs run by a test."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _iter_stages(spark: SparkSession) -> Iterator:
    """Yield the session's stages, newest first."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    any_status = sc._jvm.java.util.ArrayList()
    stages = (
        sc._jsc.sc()
        .statusStore()
        .stageList(any_status, False, False, no_quantiles, any_status)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()


@contextmanager
def spending(spark: SparkSession) -> Iterator[Counter]:
    """Measure `shuffled_rows` and `shuffled_bytes` for jobs run in the block. The counter is populated on exit."""
    metrics = Counter()
    baseline_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    yield metrics
    for stage in _iter_stages(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )
