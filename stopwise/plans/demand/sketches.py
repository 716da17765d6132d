"""Single-pass estimates from mergeable sketches, which avoid shuffling the log by viewer or station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from stopwise import defaults
from stopwise.functions.clock import local_date
from stopwise.schema import FEED_COL, WEEKDAYS
from stopwise.sources.tables import read_requests

# 2 ** 14 HyperLogLog registers give a standard error below 1 percent.
VIEWER_SKETCH_LG_K = 14

# Threshold midway between 0.4 percent of all requests (not busy) and 0.5 percent (busy).
MIN_REQUEST_SHARE = 0.0045

# With this many counters a station's estimate is off by at most 0.03 percent of all requests.
MAX_TRACKED_STATIONS = 10_000
_MERGE_PARTITIONS = 256


def estimate_daily_viewers(
    request_log: DataFrame, zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Estimate distinct viewers per feed for each date and for the rolling week ending on that date."""
    daily_sketches = request_log.groupBy(
        col("category").alias(FEED_COL), local_date("as_of", zone).alias("day")
    ).agg(hll_sketch_agg("viewer_id", VIEWER_SKETCH_LG_K).alias("sketch"))
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(len(WEEKDAYS) - 1)))
        )
        .groupBy(FEED_COL, date_add("day", "age").alias("local_date"))
        .agg(
            F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias(
                "viewers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_viewers"),
        )
        .filter("viewers IS NOT NULL")
    )


def estimate_busiest_stations(
    request_log: DataFrame, min_share: float = MIN_REQUEST_SHARE
) -> DataFrame:
    """Return the stations estimated to account for at least `min_share` of all log rows."""
    # Merge in two stages, so the final task receives a bounded number of sketches regardless of log size.
    partial_sketches = request_log.groupBy(
        spark_partition_id() % _MERGE_PARTITIONS
    ).agg(
        count("*").alias("rows"),
        expr(
            f"approx_top_k_accumulate(to_json(array(category, stop_id)), {MAX_TRACKED_STATIONS})"
        ).alias("sketch"),
    )
    top_k = int(1 / min_share) + 1
    # Spark cannot merge zero sketches. Group by a constant key so that an empty log or task has no group to merge.
    top_stations = (
        partial_sketches.groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_STATIONS})").alias(
                "sketch"
            ),
        )
        .selectExpr("rows", f"inline(approx_top_k_estimate(sketch, {top_k}))")
    )
    station = from_json("item", "array<string>")
    return top_stations.filter(col("count") >= min_share * col("rows")).select(
        station[0].alias(FEED_COL),
        station[1].alias("stop_id"),
        col("count").alias("estimated_requests"),
    )


def approx_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's daily and weekly distinct devices without shuffling device ids."""
    return estimate_daily_viewers(read_requests(spark, data_dir))


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the most frequently requested station boards as candidates for caching."""
    return estimate_busiest_stations(read_requests(spark, data_dir))
