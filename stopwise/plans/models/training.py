"""Shared utilities for model training."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p, zeroifnull

SEED = 7

_ROWS_PER_PARTITION = 200_000

# Convergence tolerance on a step's expected decrease in loss.
_LOSS_TOLERANCE = 1e-4


def is_held_out() -> Column:
    """Return whether a row's line is in the holdout set used for evaluation: its route_id ends in 3 or 7."""
    return col("route_id").rlike(r"[37]\z")


def repartition_deterministically(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition and sort by content alone. MLlib draws random numbers per partition, so this makes fits reproducible."""
    num_partitions = max(1, math.ceil(df.count() / _ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def weighted_sum(features: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the weighted sum of the feature columns."""
    return sum(
        (feature * float(weight) for feature, weight in zip(features, weights)),
        lit(0.0),
    )


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def fit_logistic(
    examples: DataFrame,
    features: Sequence[Column],
    prior: Sequence[float],
    prior_strength: float,
) -> np.ndarray:
    """Fit a logistic regression on rows with `label` and `weight`, and return its weights, regularized towards `prior`.

    The penalty is a Gaussian prior with precision `prior_strength`: many examples outweigh it, and an empty input
    returns `prior`. Each Newton step is one aggregation over all examples; a step that overshoots is halved.
    """
    prior, label, sample_weight = np.array(prior, float), col("label"), col("weight")

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        logit = col("logit")
        prior_offset = weights - prior
        loss = greatest(logit, lit(0)) + log1p(exp(-F.abs(logit))) - label * logit
        gradient_terms = [(sigmoid(logit) - label) * feature for feature in features]
        hessian_terms = [
            sigmoid(logit) * sigmoid(-logit) * x_i * x_j
            for x_i in features
            for x_j in features
        ]
        agg_exprs = (
            zeroifnull(F.sum(sample_weight * term))
            for term in [loss, *gradient_terms, *hessian_terms]
        )
        sums = np.array(
            examples.withColumn("logit", weighted_sum(features, weights))
            .agg(*agg_exprs)
            .first(),
            float,
        )
        gradient = sums[1 : len(prior) + 1] + prior_strength * prior_offset
        hessian = sums[len(prior) + 1 :].reshape(
            len(prior), -1
        ) + prior_strength * np.eye(len(prior))
        return (
            sums[0] + prior_strength * prior_offset @ prior_offset / 2,
            gradient,
            -np.linalg.solve(hessian, gradient),
        )

    weights, (loss, gradient, step) = prior, evaluate(prior)
    while -gradient @ step > _LOSS_TOLERANCE * max(loss, 1):
        trial = evaluate(weights + step)
        if trial[0] < loss:
            weights, (loss, gradient, step) = weights + step, trial
        else:
            step = step / 2
    return weights
