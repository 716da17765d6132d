import numpy as np
import pytest

from stopwise.llm import neighbours
from stopwise.llm.jobs import nearest_neighbours
from stopwise.llm.neighbours import build_index, search
from stopwise.llm.prefix_forest import Forest, ForestSearch, generate_hyperplanes
from stopwise.llm.tables import read_table
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id], abs=1e-12))
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    return results


def recall(actual: list, expected: list) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("scale", ["0.01", "0.1"])
def test_job_meets_recall_target(spark, scale):
    embeddings = (
        read_table(spark, corpus.sample_dir(scale), "embeddings")
        .orderBy("vec_id")
        .toPandas()
    )
    expected = brute_force_knn(
        np.stack(embeddings.embedding), range(0, len(embeddings), 20), 20
    )
    actual = nearest_neighbours(spark, corpus.sample_dir(scale)).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95


def test_sharded_search_matches_brute_force_with_unequal_norms_and_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 60)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 15)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(300, 8)) * rng.lognormal(size=(300, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0] * 10
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index = build_index(vectors_df)
    queries_df = vectors_df.where("vec_id < 40")
    expected = brute_force_knn(vectors, range(40), 7)
    assert (
        sorted(map(tuple, search(index, queries_df, 7, miss_probability=0).collect()))
        == expected
    )
    assert recall(search(index, queries_df, 7).collect(), expected) >= 0.95


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.2, (4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(4000)
    hyperplanes = generate_hyperplanes(32, 32, seed=0)
    forest_search = ForestSearch(
        Forest.grow(ids, vectors, hyperplanes),
        hyperplanes,
        ids[::40],
        vectors[::40],
        10,
    )
    actual = [
        (query_id, 0, vec_id)
        for query_id, (neighbour_ids, _) in zip(ids[::40], forest_search.run(0.05))
        for vec_id in neighbour_ids
    ]
    assert recall(actual, brute_force_knn(vectors, ids[::40], 10)) >= 0.95
    assert forest_search.seen.mean() < 0.02


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0, 1.0]),
        (3, [2.0**127, 2.0**127]),
        (4, [1.0]),
        (5, [2.0]),
    ]
    vectors_df = spark.createDataFrame(
        [
            *valid_rows,
            (6, [1.0] * 3),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
        VECTORS_SCHEMA,
    )
    vectors_df = corpus.with_conflicting_columns(vectors_df)
    assert sorted(
        map(tuple, search(build_index(vectors_df), vectors_df, 5).collect())
    ) == [
        (1, 1, 3, 2.0**127),
        (1, 2, 2, -3),
        (2, 1, 1, -3),
        (2, 2, 3, -(2.0**128)),
        (3, 1, 1, 2.0**127),
        (3, 2, 2, -(2.0**128)),
        (4, 1, 5, 2),
        (5, 1, 4, 2),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], VECTORS_SCHEMA)
    assert (
        search(build_index(empty_df), single_row_df, 3).collect()
        == search(build_index(single_row_df), empty_df, 3).collect()
        == []
    )
