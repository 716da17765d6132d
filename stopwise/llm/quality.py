"""Document quality classifier: a calibrated two-layer network over pooled random-indexing word vectors.

Text is never shuffled. It is scanned three times: to learn word vectors, to featurize labelled examples, and to score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from stopwise.llm.batches import to_binary_array, flatten_text_bytes, make_text_udf
from stopwise.llm.network import MLPClassifier, fit_network
from stopwise.llm.random_indexing import NUM_FEATURES, learn_word_vectors, pool_features


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and classifier used for scoring. Model size is independent of the corpus."""

    vectors: np.ndarray
    network: MLPClassifier

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the text. Null is scored as an empty string."""
        return make_text_udf(
            lambda texts: pa.array(
                self.network.probabilities(pool_features(texts, self.vectors))
            ),
            "double",
        )(text)


def _collect_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    vectors: np.ndarray,
    max_examples: int,
    seed: int,
) -> pa.Table:
    def featurize(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            pool_features(texts, vectors).ravel(),
            np.arange(len(texts) + 1) * NUM_FEATURES,
        )

    sample_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            make_text_udf(featurize, "binary")("text").alias("features"),
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .withColumn("place", sample_order[0])
        .toArrow()
        .sort_by([("place", "ascending"), ("doc_id", "ascending")])
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all `docs` and train the classifier on those in `labels` (`doc_id`, `label` 0 or 1).

    The classifier is trained in a single process on at most `max_examples` documents, sampled by id hash.
    That limit also bounds the size of the only broadcast. Other label values and null ids are ignored, and
    duplicate ids become one example with the lowest label. With no training examples, every text scores 0.5.
    """
    vectors = learn_word_vectors(docs)
    examples = _collect_training_examples(docs, labels, vectors, max_examples, seed)
    features = (
        flatten_text_bytes(examples["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, NUM_FEATURES)
    )
    return QualityModel(
        vectors, fit_network(features, examples["label"].to_numpy().astype(float), seed)
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the columns `score` and `predicted` (1 if the score is at least `threshold`, otherwise 0)."""
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `threshold`, without adding columns."""
    return docs.filter(model.score("text") >= threshold)
