"""Random forest classifier that predicts a line's mode from service features, without using its name."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expm1,
    lit,
    log1p,
    median,
    rint,
    substr,
    trim,
    try_divide,
    upper,
)

from stopwise.operators.joins import balanced_join
from stopwise.plans.geography.stations import with_distance
from stopwise.plans.models.training import (
    SEED,
    repartition_deterministically,
    is_held_out,
)
from stopwise.plans.schedule.bands import build_run_series
from stopwise.plans.schedule.calls import build_trip_hops
from stopwise.plans.snapshot.typed_tables import read_current
from stopwise.schema import LINE_KEY, TRIP_KEY, Tables
from stopwise.workspace import materialize

FEATURES = [
    "spacing_m",
    "speed_cm_s",
    "hop_seconds",
    "dwell_seconds",
    "headway_seconds",
    "span_seconds",
]

# Sentinel below all valid values, so that a tree can split off lines with a missing feature.
_MISSING_VALUE = -1.0


def _binned_median(value: Column) -> Column:
    """Approximate the median, which is robust to outliers, using 1 percent log-scale bins to limit memory use."""
    return expm1(median(rint(log1p(value) * 100)) / 100)


def build_line_features(tables: Tables) -> DataFrame:
    """Return each line in the routes table with its service FEATURES and its `known_mode`, if any."""
    trip_lines = tables["trips"].select(*TRIP_KEY, "route_id").distinct()
    hops = with_distance(
        build_trip_hops(tables["stop_times"]).filter("hop_seconds > 0"), tables["stops"]
    )
    hop_features = (
        balanced_join(hops, trip_lines, TRIP_KEY)
        .groupBy(*LINE_KEY)
        .agg(
            _binned_median(col("distance_m")).alias("spacing_m"),
            _binned_median(try_divide(col("distance_m") * 100, "hop_seconds")).alias(
                "speed_cm_s"
            ),
            _binned_median(col("hop_seconds")).alias("hop_seconds"),
            _binned_median(col("dwell_seconds")).alias("dwell_seconds"),
        )
    )
    service_features = (
        balanced_join(
            build_run_series(tables["frequencies"]).distinct(), trip_lines, TRIP_KEY
        )
        .groupBy(*LINE_KEY)
        .agg(
            _binned_median(col("headway_secs")).alias("headway_seconds"),
            (F.max("last_seconds") - F.min("first_seconds"))
            .cast("double")
            .alias("span_seconds"),
        )
    )
    lines = tables["routes"].filter("route_id IS NOT NULL").groupBy(*LINE_KEY)
    return (
        lines.agg(F.min(upper(trim("mode"))).alias("known_mode"))
        .join(hop_features, LINE_KEY, "left")
        .join(service_features, LINE_KEY, "left")
        .fillna(_MISSING_VALUE, FEATURES)
    )


def predict_modes(lines: DataFrame) -> DataFrame:
    """Return a `predicted_mode` for every row from `build_line_features`. Training excludes `is_test` lines."""
    lines = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        materialize(lines)
    )
    lines = lines.withColumn("is_test", is_held_out())
    training = repartition_deterministically(
        lines.filter("NOT is_test AND known_mode IS NOT NULL"), *LINE_KEY
    )
    modes = [row.known_mode for row in training.select("known_mode").distinct().take(2)]
    if len(modes) < 2:
        predictions = lines.withColumn(
            "predicted_mode", lit(modes[0] if modes else None).cast("string")
        )
    else:
        # Add a prefix because MLlib rejects empty class names and a mode may be blank.
        labelled = training.withColumn("class", concat(lit("="), "known_mode"))
        label_indexer = StringIndexer(inputCol="class", outputCol="label").fit(labelled)
        classifier = RandomForestClassifier(
            numTrees=60, maxDepth=7, maxBins=64, minInstancesPerNode=2, seed=SEED
        )
        label_converter = IndexToString(
            inputCol="prediction",
            outputCol="class",
            labels=label_indexer.labelsArray[0],
        )
        classified = label_converter.transform(
            classifier.fit(label_indexer.transform(labelled)).transform(lines)
        )
        predictions = classified.withColumn("predicted_mode", substr("class", lit(2)))
    return predictions.select(*LINE_KEY, "known_mode", "is_test", "predicted_mode")


def line_mode_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's mode (e.g. bus, tram, rail) from service features, so lines without one can be displayed."""
    tables = read_current(
        spark, data_dir, "routes", "stops", "trips", "stop_times", "frequencies"
    )
    return predict_modes(build_line_features(tables))
