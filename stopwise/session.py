"""Build a SparkSession tuned for this library's jobs.

These settings do not affect results; jobs produce the same output with an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Headway bands explode into many rows after a shuffle, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The same stages recur across jobs and across passes of a job, so reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, tables consist of a few small files that are cheap to open.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Skip .crc checksum files; without Hadoop's native libraries, each one spawns a subprocess.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("stopwise").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
