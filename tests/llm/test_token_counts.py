import random

import pytest
from tokenizers import Tokenizer

from stopwise.llm.jobs import COUNTING_TOKENIZER, token_counts
from stopwise.llm.tables import read_table
from stopwise.llm.token_counts import count_tokens
from stopwise.llm.vocabulary import read_tokenizer_json, resolve_tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents

PARTS = [
    "<|endoftext|>",
    "<|endof",
    "'ll",
    "'",
    "l",
    "'s",
    " ",
    "  ",
    "\n",
    "\n\n",
    "word",
    "12",
    "é",
    "東京",
    "🙂",
    "!?",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer_json(resolve_tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(COUNTING_TOKENIZER)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "chunk_size, overlap", [(1, 1), (23, 20), (40, 28), (10_000, 64)]
)
def test_counts_are_independent_of_chunk_boundaries(
    spark, vocabulary, library_count, chunk_size, overlap
):
    rng = random.Random(chunk_size)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(600)]
    texts += [
        f"start {'ab' * 300} and on" + " and on" * 20,
        " " * 200 + "x",
        "'ll" * 90,
    ]
    actual = count_tokens(
        documents(spark, list(enumerate(texts))), vocabulary, chunk_size, overlap
    ).collect()
    assert sorted((row.doc_id, row.n_tokens) for row in actual) == list(
        enumerate(map(library_count, texts))
    )


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, vocabulary, library_count
):
    actual = count_tokens(
        corpus.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), vocabulary
    ).collect()
    corpus.assert_rows_pass_through(actual, EDGE_CASE_ROWS, {"n_tokens"})
    assert [row.n_tokens for row in actual] == [
        library_count(row.text) for row in actual
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_job_matches_reference_tokenizer(spark, library_count):
    docs = read_table(spark, corpus.sample_dir(), "documents").collect()
    expected = [
        (row.doc_id, len(row.text.encode()), library_count(row.text)) for row in docs
    ]
    actual = token_counts(spark, corpus.sample_dir()).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*row, row[2] > 1024) for row in expected
    )
