import base64
import hashlib
import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm import bpe
from stopwise.llm.jobs import TRAINING_RANKS, bpe_round_trip
from stopwise.llm.pretokens import SPLIT_PATTERN
from stopwise.llm.rank_queue import RankQueue
from stopwise.llm.tables import read_table
from stopwise.llm.vocabulary import (
    from_ranks,
    read_rank_file,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return read_rank_file(resolve_tokenizer_path(TRAINING_RANKS))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, resolve_tokenizer_path(TRAINING_RANKS).read_bytes().splitlines()
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def encode_to_lists(texts: list[str], vocabulary) -> list[list[int]]:
    return bpe.encode_texts(pa.array(texts, pa.string()), vocabulary).to_pylist()


def test_rank_queue_pops_lowest_rank_with_all_positions():
    queue = RankQueue(300_000)
    queue.push(np.arange(5), np.array([299_999, 64, 4096, 64, 63]))
    assert queue.pop()[0] == 63
    queue.push(np.array([7, 8]), np.array([0, 64]))
    popped = [
        (rank, sorted(positions)) for rank, positions in (queue.pop() for _ in range(4))
    ]
    assert (
        popped == [(0, [7]), (64, [1, 3, 8]), (4096, [2]), (299_999, [0])] and not queue
    )


@given(
    st.lists(
        st.text("''  \n\t\u3000\u0085\x1cstrevmld1²!é中🙂\u0301S", max_size=12),
        min_size=1,
        max_size=20,
    )
)
@settings(deadline=None, max_examples=400)
def test_pretokenization_matches_split_regex(vocabulary, texts):
    pretokens, offsets = vocabulary.splitter.split(pa.array(texts))
    actual = [
        pretokens[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    "pattern, example", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " ")]
)
def test_character_classes_match_tiktoken(vocabulary, pattern, example):
    blocks = (
        "".join(map(chr, range(start, start + 0x800)))
        for start in range(0, 0x110000, 0x800)
        if start != 0xD800
    )
    encoding = make_tiktoken_encoding(BYTE_RANKS, pattern)
    classes = vocabulary.splitter.classes
    code_points = [
        ord(char)
        for block in blocks
        for char in bytes(encoding.encode_ordinary(block)).decode()
    ]
    assert np.flatnonzero(classes == classes[ord(example)]).tolist() == code_points


@given(st.lists(st.text(max_size=40), min_size=1))
@settings(deadline=None)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, library, texts):
    assert encode_to_lists(texts, vocabulary) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_encoding_matches_tiktoken_for_long_pretokens(vocabulary, library):
    texts = [
        "".join(random.Random(0).choices("etaoinsh", k=50_000)),
        "=" * 20_001,
        " " * 9_999 + "x",
        "哈" * 5_000,
    ]
    assert encode_to_lists(texts, vocabulary) == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_tiktoken_for_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    tokens = rng.sample(
        [
            bytes(letters)
            for size in range(2, 6)
            for letters in product(b"ab", repeat=size)
        ],
        40,
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("aaab ", k=rng.randrange(60))) for _ in range(200)]
    assert encode_to_lists(texts, from_ranks(ranks)) == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_round_trip_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary):
    actual = bpe.decode(
        bpe.encode(
            corpus.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
            vocabulary,
        ),
        vocabulary,
    ).collect()
    corpus.assert_rows_pass_through(actual, EDGE_CASE_ROWS, {"token_ids"})
    assert all(row.decoded == (row.text or "").encode() for row in actual)
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark, vocabulary, library):
    token_id_lists = [
        library.encode_ordinary("fine"),
        [],
        None,
        [5, -1],
        [10**6],
        [None],
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            [(ids,) for ids in token_id_lists], "token_ids array<int>"
        ),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"fine",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_job_digests_match_tiktoken(spark, library):
    expected = []
    for row in read_table(spark, corpus.sample_dir(), "documents").collect():
        ids = library.encode_ordinary(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(
        map(tuple, bpe_round_trip(spark, corpus.sample_dir()).collect())
    ) == sorted(expected)
