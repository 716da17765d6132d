from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from stopwise.llm import mixing
from stopwise.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from stopwise.llm.jobs import TRAINING_MIX, source_mix
from stopwise.llm.mixing import MixConfig, mix, weights_by_name, plan_mix
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words


def sum_by_key(pairs) -> Counter:
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


def compute_redistributed_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, excess = dict.fromkeys(sizes, 0.0), 1.5 * sizes.total()
    while excess > 1e-9:
        sources_below_cap = [
            source for source in sizes if targets[source] < 2 * sizes[source]
        ]
        for source in sources_below_cap:
            targets[source] += (
                excess * weights[source] / sum(map(weights.get, sources_below_cap))
            )
        excess = sum(max(0, targets[source] - 2 * sizes[source]) for source in sizes)
        targets = {
            source: min(target, 2 * sizes[source]) for source, target in targets.items()
        }
    return targets


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 6, 80) ** 3
    probabilities = rng.uniform(0.05, 0.95, 80)
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= LANDING_UNITS
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_landing_phase_finds_balanced_rounding():
    sizes = np.array([1, 2, 4, 8, 16, 5, 100])
    rounded = run_landing_phase(
        np.array([0.5] * 6 + [1.0]), sizes, np.random.default_rng(0)
    )
    assert set(rounded) == {0, 1} and rounded @ sizes == 118


def test_skewed_source_is_balanced_across_blocks_deterministically(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_UNITS", 64)
    sizes = np.random.default_rng(0).lognormal(3, 1, 900).astype(int)
    rows = [
        (doc_id, "w " * size, "hot" if doc_id % 6 else "rare")
        for doc_id, size in enumerate(sizes)
    ]
    config = MixConfig(weights_by_name({"hot": 2, "rare": 1}), volume=0.75)
    plan = (
        plan_mix(documents(spark, rows), config)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    for source, group in plan.groupby("source"):
        target = sizes.sum() * {"hot": 0.5, "rare": 0.25}[source]
        assert group.target.to_numpy() == pytest.approx(target)
        assert group.copies @ group["size"] == pytest.approx(target, abs=5)
        assert group.copies.sum() == pytest.approx(
            len(group) * target / group["size"].sum(), abs=1.5
        )
    rerun_plan = plan_mix(
        documents(spark, rows[::-1]).repartition(7), config
    ).toPandas()
    assert rerun_plan.sort_values("doc_id", ignore_index=True).equals(plan)


def test_duplicates_are_sampled_as_one_unit_and_share_copies_evenly(spark, monkeypatch):
    original_balance = mixing._balance

    def bounded_balance(block, seed):
        if len(block) > 128:
            raise MemoryError("A block outgrew its bound.")
        return original_balance(block, seed)

    monkeypatch.setattr(mixing, "BLOCK_UNITS", 64)
    monkeypatch.setattr(mixing, "_balance", bounded_balance)
    rows = [(0, "a b c")] * 1000 + [
        (doc_id, "w " * (doc_id % 9)) for doc_id in range(1, 200)
    ]
    indexed_rows = [(*row, "web", index) for index, row in enumerate(rows)]
    docs_df = spark.createDataFrame(
        indexed_rows, f"{corpus.DOCUMENTS_SCHEMA}, mark long"
    )
    mixed = mix(docs_df, MixConfig(weights_by_name({"web": 1}), volume=1.25)).collect()
    assert Counter(Counter(row.mark for row in mixed if row.doc_id == 0).values()) == {
        1: 750,
        2: 250,
    }
    target = 1.25 * sum(len(split_words(text)) for _, text in rows)
    assert sum(len(split_words(row.text)) for row in mixed) == pytest.approx(
        target, abs=2
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = corpus.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    plan = plan_mix(docs_df, TRAINING_MIX).collect()
    doc_sizes = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        doc_sizes
    )
    assert {row.source: row.target for row in plan} == pytest.approx(
        compute_redistributed_targets(sum_by_key(row[1:] for row in doc_sizes))
    )
    mixed = mix(docs_df, TRAINING_MIX).collect()
    planned_copies = sum_by_key(((row.doc_id, row.source), row.copies) for row in plan)
    assert Counter((row.doc_id, row.source) for row in mixed) == +planned_copies
    assert all(
        row[name] == "mine" for row in mixed for name in corpus.CONFLICTING_COLUMNS
    )


def test_respects_max_repeats_and_excludes_unweighted_sources(spark):
    docs_df = documents(
        spark, [(1, "a b", "wanted"), (2, "c d e", "other"), (3, "f", None)]
    )
    plan_df = plan_mix(
        docs_df,
        MixConfig(weights_by_name({"wanted": 1, None: 5}), volume=10, max_repeats=3),
    )
    assert sorted(
        (row.doc_id, row.target, row.copies) for row in plan_df.collect()
    ) == [(1, 6, 3), (2, 0, 0), (3, 3, 3)]


def test_empty_input_returns_no_rows(spark):
    assert mix(documents(spark, []), TRAINING_MIX).collect() == []


def test_job_meets_all_source_targets(spark):
    plan = source_mix(spark, corpus.sample_dir()).collect()
    targets = compute_redistributed_targets(
        sum_by_key((row.source, row.size) for row in plan)
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in plan) == pytest.approx(
        targets, rel=0.005
    )
    assert len(plan) == 1000 and all(
        row.taken in (0, row.size, 2 * row.size) for row in plan
    )
