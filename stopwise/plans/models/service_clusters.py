"""Cluster stations by their hourly departure profiles."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from stopwise import defaults
from stopwise.plans.models.training import SEED, repartition_deterministically
from stopwise.plans.schedule.timetables import TIMETABLE_TABLES
from stopwise.plans.service.stations import count_hourly_departures
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import STATION_KEY
from stopwise.workspace import materialize

NUM_CLUSTERS = 6


def _hourly_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(hour=hour) for hour in range(24))})"


def cluster_profiles(
    hourly_departures: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Run k-means on hourly departure shares and return each station's `cluster` and `distance` to its centroid."""
    shares_sql = _hourly_array_sql(
        "sum(if(service_hour % 24 = {hour}, departures, 0)) / sum(departures)"
    )
    stations = materialize(
        hourly_departures.groupBy(*STATION_KEY).agg(
            F.sum("departures").alias("departures"), expr(shares_sql).alias("profile")
        )
    )
    if stations.isEmpty():
        return stations.selectExpr(
            *STATION_KEY, "departures", "0 AS cluster", "0D AS distance"
        )
    features = array_to_vector(col("profile"))
    profiles = repartition_deterministically(
        stations.groupBy("profile").count(), "profile"
    ).withColumn("features", features)
    model = KMeans(
        k=num_clusters, weightCol="count", predictionCol="cluster", seed=SEED
    ).fit(profiles)
    predictions = model.transform(stations.withColumn("features", features))
    # The fitted centroids lag one iteration behind the final assignment, so recompute them from the members.
    # The broadcast is bounded at one row per cluster.
    centroids = predictions.groupBy("cluster").agg(
        expr(_hourly_array_sql("avg(profile[{hour}])")).alias("centre")
    )
    squared_diffs_sql = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    return predictions.join(broadcast(centroids), "cluster").selectExpr(
        *STATION_KEY,
        "departures",
        "cluster",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square)) AS distance",
    )


def station_service_clusters(
    spark: SparkSession, data_dir: str, day: date = defaults.SERVICE_DAY
) -> DataFrame:
    """Cluster stations by daily service pattern, so that each can be compared with similar stations."""
    return cluster_profiles(
        count_hourly_departures(read_current(spark, data_dir, *TIMETABLE_TABLES), day)
    )
