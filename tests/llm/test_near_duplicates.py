from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stopwise.llm import near_duplicates
from stopwise.llm.jobs import near_duplicate_groups
from stopwise.llm.minhash import MinHashConfig, prune_candidate_pairs
from stopwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_clusters
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def reference_near_duplicates(rows: list[tuple], shingle_size: int) -> Counter:
    shingle_sets, labels = [shingles(row[1], shingle_size) for row in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    expected = Counter()
    for (doc_id, *_), doc_shingles, label in zip(rows, shingle_sets, labels):
        min_doc_id = min(
            (
                row[0]
                for row, other_label in zip(rows, labels)
                if other_label == label and row[0] is not None
            ),
            default=None,
        )
        expected[doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id] += 1
    return expected


def classes(docs_df, shingle_size: int) -> Counter:
    return Counter(
        map(
            tuple,
            near_duplicate_clusters(docs_df, MinHashConfig(shingle_size)).collect(),
        )
    )


@pytest.mark.parametrize("size, slice_nodes", [(2, 4), (5, 512)])
def test_dense_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch, size, slice_nodes
):
    monkeypatch.setattr(near_duplicates, "SLICE_NODES", slice_nodes)
    dense_cluster = [
        replace_random_words(generate_text(1, 200), 1, seed) for seed in range(25)
    ]
    borderline = [
        replace_random_words(generate_text(2, 24 * size), 2, seed) for seed in range(50)
    ]
    chain = [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 150, 10)
    ]
    rows = [
        (index * 37 % 101, text)
        for index, text in enumerate(
            [*dense_cluster, *borderline, *chain, *dense_cluster[:3]]
        )
    ]
    expected = reference_near_duplicates(rows, size)
    assert 5 < sum(is_representative for *_, is_representative in expected) < 50
    assert classes(documents(spark, rows), size) == expected


def test_pools_merge_high_overlap_buckets_and_keep_low_overlap_buckets_separate(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SLICE_NODES", 4)
    high_overlap_buckets = {
        bucket: set(range(20)) - {bucket} for bucket in range(1, 11)
    }
    low_overlap_buckets = {
        bucket: {100, *range(10 * bucket, 10 * bucket + 5)} for bucket in range(11, 16)
    }
    rows = [
        (node, 1, bucket, len(nodes))
        for bucket, nodes in (high_overlap_buckets | low_overlap_buckets).items()
        for node in nodes
    ]
    pools_df = near_duplicates._assign_pools(
        spark.createDataFrame(rows, "node long, weight long, bucket long, mass long")
    )
    actual = (
        pools_df.toPandas().groupby(["pivot", "bucket"]).node.apply(sorted).tolist()
    )
    assert actual == [list(range(20)), *map(sorted, low_overlap_buckets.values())]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{number}" for number in range(300)]
    word_lists = [words[:101], words[:81], words[150:251], words[150:230]]
    rows = [
        (doc_id, " ".join(doc_words)) for doc_id, doc_words in enumerate(word_lists)
    ]
    assert sorted(classes(documents(spark, rows), 2)) == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = corpus.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert classes(docs_df, 5) == reference_near_duplicates(EDGE_CASE_ROWS, 5)
    duplicate_rows = {
        (5, "ONE", "b"),
        (7, generate_text(1, 40), None),
        (None, generate_text(1, 40), "b"),
    }
    corpus.assert_rows_pass_through(
        drop_near_duplicates(docs_df).collect(),
        list(set(EDGE_CASE_ROWS) - duplicate_rows),
        set(),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def make_pair_signatures(
    num_shared: int, num_unique: int, num_pairs: int
) -> np.ndarray:
    hashes = np.random.default_rng(num_shared).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_unique), dtype=np.uint64
    )
    return MinHashConfig().signatures(
        [
            shingle_set
            for row in hashes
            for shingle_set in (row[num_unique:], row[:-num_unique])
        ]
    )


@pytest.mark.parametrize(
    "shared, own, survivors", [(8, 1, 2000), (160, 20, 2000), (100, 50, 0)]
)
def test_bayesian_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, own, survivors
):
    signatures = make_pair_signatures(shared, own, 2000)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = shared / (shared + 2 * own)
    assert agreement.mean() == pytest.approx(similarity, abs=0.005)
    assert agreement.std() == pytest.approx(
        np.sqrt(similarity * (1 - similarity) / 240), rel=0.1
    )
    assert (
        len(
            prune_candidate_pairs(
                signatures,
                np.arange(4000).reshape(-1, 2),
                MinHashConfig().pruning_bounds(),
            )
        )
        == survivors
    )


def test_higher_miss_probability_prunes_earlier():
    default_bounds = MinHashConfig().pruning_bounds()
    aggressive_bounds = MinHashConfig(miss_probability=0.01).pruning_bounds()
    assert all(
        default_bounds[num_compared]
        < aggressive_bounds[num_compared]
        < 0.8 * num_compared
        for num_compared in default_bounds
    )


def test_shingling_lowercases_only_ascii_letters():
    lowercase, ascii_upper, accented_upper = MinHashConfig().shingle_sets(
        pa.array(["école b", "éCOLE\tB", "École b"])
    )
    assert lowercase.tolist() == ascii_upper.tolist() != accented_upper.tolist()


def test_job_matches_reference_sql(spark):
    actual = near_duplicate_groups(spark, corpus.sample_dir()).collect()
    assert sorted(map(tuple, actual)) == corpus.run_reference_sql(
        "near_duplicate_groups", corpus.sample_dir()
    )
