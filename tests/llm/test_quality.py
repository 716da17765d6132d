import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from stopwise.llm.jobs import is_held_out, quality_scores
from stopwise.llm.network import fit_temperature, fit_network
from stopwise.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    with_quality_score,
)
from stopwise.llm.random_indexing import DIMENSIONS, learn_word_vectors, pool_features
from stopwise.llm.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def scores(spark):
    return (
        quality_scores(spark, corpus.sample_dir())
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


def test_held_out_documents_are_classified_accurately(spark, scores):
    labels = (
        read_table(spark, corpus.sample_dir(), "labels").toPandas().set_index("doc_id")
    )
    held_out = scores[scores.held_out].join(labels, how="inner")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02
    assert (scores.predicted == (scores.score >= 0.5)).all() and len(scores) == 1000


def test_scores_are_independent_of_held_out_labels_extra_columns_and_partitioning(
    spark, scores, tmp_path
):
    labels_df, docs_df = (
        read_table(spark, corpus.sample_dir(), name) for name in ("labels", "documents")
    )
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.drop("lang", "source").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_scores = (
        quality_scores(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    )
    assert rerun_scores.score.to_numpy() == pytest.approx(
        scores.score.to_numpy(), abs=1e-6
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    lines = [
        f"{verb} {drink} {suffix}"
        for verb in ("pour", "sip")
        for drink in ("tea", "cocoa")
        for suffix in "abc"
    ]
    lines += [f"{verb} tram {suffix}" for verb in ("ride", "miss") for suffix in "xyz"]
    vectors = learn_word_vectors(documents(spark, list(enumerate(lines))))
    tea, cocoa, tram = pool_features(pa.array(["tea", "cocoa", "tram"]), vectors)[
        :, :DIMENSIONS
    ]
    assert tea @ cocoa == pytest.approx(1, abs=1e-5)
    assert abs(tea @ tram) < 0.6


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:2000], labels[:2000])
    assert (
        (network.probabilities(points[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = corpus.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    labels_df = spark.createDataFrame(
        [(6, 1), (6, 1), (7, 1), (2, 0), (4, None), (5, 7), (None, 0), (99, 0)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs_df, labels_df)
    actual = with_quality_score(docs_df, model).collect()
    corpus.assert_rows_pass_through(actual, EDGE_CASE_ROWS, {"score", "predicted"})
    assert all(0 <= row.score <= 1 for row in actual)
    assert {row.predicted for row in actual if row.doc_id in (1, 2, 3)} == {0}
    accepted_rows = [
        (row.doc_id, row.text, row.source) for row in actual if row.predicted
    ]
    corpus.assert_rows_pass_through(
        filter_by_quality(docs_df, model).collect(), accepted_rows, set()
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_score_defaults_to_one_half_without_training_labels(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert [
        (row.score, row.predicted)
        for row in with_quality_score(docs_df, model).collect()
    ] == [(0.5, 1)] * len(rows)
