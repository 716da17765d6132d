"""Regression model that predicts run times between stations from distance and mode.

The model is a log-log linear regression: time is a power of distance, multiplied by a factor for the line type.
It is fitted in a single pass over the hops.
"""

import logging

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, log1p, trim, upper

from stopwise.operators.joins import balanced_join
from stopwise.plans.geography.stations import with_distance
from stopwise.plans.models.training import is_held_out
from stopwise.plans.quality.faults import MAX_SPEED_KMH
from stopwise.plans.schedule.calls import build_trip_hops
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import LINE_KEY, TRIP_KEY, Tables
from stopwise.workspace import materialize

log = logging.getLogger(__name__)

# Used when there is no training data.
FALLBACK_SPEED_M_S = 7.0

FEATURES = ["log_metres", "mode", "route_type"]
_NUM_HASH_FEATURES = 512


def predict_hop_times(
    tables: Tables, top_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return `predicted_seconds` for every hop with a known distance and line. Training excludes `is_test` lines.

    Training also excludes hops faster than `top_speed_kmh`: swapped coordinates produce hops of thousands of
    kilometres, which would distort the fit. These outliers still get a prediction.
    """
    trip_lines = (
        tables["trips"]
        .groupBy(*TRIP_KEY)
        .agg(F.min("route_id").alias("route_id"))
        .filter("route_id IS NOT NULL")
    )
    line_types = (
        tables["routes"]
        .groupBy(*LINE_KEY)
        .agg(
            F.min(upper(trim("mode"))).alias("mode"),
            F.min("route_type").cast("string").alias("route_type"),
        )
    )
    trip_line_types = balanced_join(trip_lines, line_types, LINE_KEY, "left")
    hops = materialize(
        with_distance(
            balanced_join(
                build_trip_hops(tables["stop_times"]), trip_line_types, TRIP_KEY
            ),
            tables["stops"],
        )
        .filter("distance_m IS NOT NULL")
        .select(
            *TRIP_KEY,
            "stop_sequence",
            "route_id",
            "hop_seconds",
            "distance_m",
            "mode",
            "route_type",
        )
    ).withColumns(
        {
            "is_test": is_held_out(),
            "log_metres": log1p("distance_m"),
            "log_seconds": F.log("hop_seconds"),
        }
    )

    is_plausible = col("distance_m") * 3.6 <= col("hop_seconds") * float(top_speed_kmh)
    is_training_row = expr("NOT is_test AND hop_seconds > 0") & is_plausible
    if hops.filter(is_training_row).isEmpty():
        log.warning(
            "No hop to learn from; assuming %s m/s everywhere", FALLBACK_SPEED_M_S
        )
        predictions = hops.withColumn(
            "estimate", col("distance_m") / FALLBACK_SPEED_M_S
        )
    else:
        hop_features = FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ).transform(hops)
        model = LinearRegression(
            labelCol="log_seconds", solver="normal", regParam=1e-4
        ).fit(hop_features.filter(is_training_row))
        predictions = model.transform(hop_features).withColumn(
            "estimate", exp("prediction")
        )
    return predictions.selectExpr(
        *TRIP_KEY,
        "stop_sequence",
        "route_id",
        "hop_seconds",
        "is_test",
        "greatest(estimate, 1D) AS predicted_seconds",
    )


def hop_time_model(
    spark: SparkSession, data_dir: str, top_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Predict every hop's run time, to impute missing times and detect outliers in the schedule."""
    return predict_hop_times(
        read_current(spark, data_dir, "routes", "stops", "trips", "stop_times"),
        top_speed_kmh,
    )
