import random
from collections import Counter

import pytest

from stopwise.llm import substrings
from stopwise.llm.jobs import substring_dedup
from stopwise.llm.substrings import (
    longest_repeats,
    remove_repeated_spans,
    repeated_spans,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words


def reference_substring_dedup(rows: list[tuple], min_words: int) -> Counter:
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(min_words))))

    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text, *_ in rows]
    first_doc_id_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for _, ngram in enumerate_ngrams(words):
            first_doc_id_by_ngram.setdefault(ngram, doc_id)
    expected = Counter()
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(min_words)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), kept_text] += 1
    return expected


def count_result_rows(rows: list) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, row.kept_text) for row in rows
    )


@pytest.mark.parametrize("min_words, seed_words", [(13, 4), (6, 1), (3, 4)])
def test_many_small_chunks_and_buckets_match_brute_force(
    spark, monkeypatch, min_words, seed_words
):
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 900)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 1500)
    rng = random.Random(min_words)
    passages = [
        generate_text(seed, rng.randrange(2, 30), vocabulary=3) for seed in range(25)
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    *rng.sample(passages, 2),
                    generate_text(doc_id, doc_id % 9),
                    rng.choice(passages),
                ]
            ),
        )
        for doc_id in rng.sample(range(-500, 500), 60)
    ]
    actual = remove_repeated_spans(
        documents(spark, rows), min_words, seed_words
    ).collect()
    assert count_result_rows(actual) == reference_substring_dedup(rows, min_words)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    actual = remove_repeated_spans(
        corpus.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert count_result_rows(actual) == reference_substring_dedup(EDGE_CASE_ROWS, 13)
    corpus.assert_rows_pass_through(actual, EDGE_CASE_ROWS, {"n_words"})


def test_spans_require_full_ngram_match_in_earlier_document(spark):
    short_passage = generate_text(1, 12)
    min_length_passage = generate_text(2, 13)
    intra_doc_repeat = generate_text(3, 20)
    rows = [
        (
            1,
            f"{short_passage} a {min_length_passage} {intra_doc_repeat} {intra_doc_repeat}",
        ),
        (2, f"{short_passage} b {min_length_passage}"),
    ]
    assert [
        tuple(span) for span in repeated_spans(documents(spark, rows)).collect()
    ] == [(2, 13, 13)]


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]]
)
def test_length_doubling_stops_when_no_candidates_remain(spark, monkeypatch, rows):
    checked_lengths = []
    original_surviving = substrings._surviving
    monkeypatch.setattr(
        substrings,
        "_surviving",
        lambda *args, **kwargs: checked_lengths.append(args[1])
        or original_surviving(*args, **kwargs),
    )
    assert count_result_rows(
        remove_repeated_spans(documents(spark, rows)).collect()
    ) == reference_substring_dedup(rows, 13)
    assert checked_lengths == [4]


def test_length_doubling_continues_up_to_longest_repeat(spark):
    words = generate_text(1, 70).split()
    rows = [
        (size, " ".join([*words[:size], f"end{size}"])) for size in (7, 8, 31, 40)
    ] + [(0, " ".join(words))]
    assert dict(longest_repeats(documents(spark, rows), seed_words=8).collect()) == {
        8: 8,
        31: 16,
        40: 32,
    }


def test_job_matches_reference_sql(spark):
    actual = substring_dedup(spark, corpus.sample_dir()).collect()
    assert sorted(map(tuple, actual)) == corpus.run_reference_sql(
        "substring_dedup", corpus.sample_dir()
    )
