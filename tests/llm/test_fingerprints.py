import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from stopwise.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)


def chained_hash(*values: bytes) -> int:
    """Reproduce Spark's xxhash64, which seeds each value's hash with the hash of the preceding values."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def reference_fingerprint(
    text: str | None, k: int, tuple_size: int, entries: int
) -> str:
    words = [word.encode() for word in split_words(text)]
    occurrences = Counter()
    kmers = []
    for position in range(len(words)):
        kmer_hash = chained_hash(*words[position : position + k]) >> 31 << 31
        occurrence_hash = (
            chained_hash(
                struct.pack("<Q", kmer_hash), struct.pack("<i", occurrences[kmer_hash])
            )
            >> 31
            << 31
        )
        kmers.append(
            (position, occurrence_hash if occurrences[kmer_hash] else kmer_hash)
        )
        occurrences[kmer_hash] += 1
    hex_digits = ""
    for entry in range(entries):
        rotation = entry * 2**64 // entries - 2**63
        ranked_kmers = (
            sorted(kmers, key=lambda kmer: (kmer[1] + kmer[0] - rotation) % 2**64)
            * tuple_size
        )
        hex_digits += f"{chained_hash(*(struct.pack('<Q', kmer) for _, kmer in sorted(ranked_kmers[:tuple_size]))) >> 32:08X}"
    return hex_digits


def compute_similarities(
    spark, original: str, variants: list[str], **options
) -> list[float]:
    pairs_df = spark.createDataFrame(
        [(original, variant) for variant in variants], "a string, b string"
    )
    similarity = fingerprint_similarity(
        fingerprint("a", **options), fingerprint("b", **options)
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize("k, tuple_size, entries", [(2, 2, 64), (1, 3, 10), (4, 1, 1)])
def test_fingerprints_match_brute_force(spark, k, tuple_size, entries):
    texts = [
        None,
        "",
        "one",
        "a a",
        "a b\tc",
        "la " * 200,
        *(generate_text(size, size, 5) for size in (7, 8, 63, 64, 500)),
    ]
    actual = with_fingerprint(
        documents(spark, list(enumerate(texts))), k, tuple_size, entries
    ).collect()
    assert [row.fingerprint for row in actual] == [
        reference_fingerprint(text, k, tuple_size, entries) for text in texts
    ]


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text(1, 2000)
    similarities = compute_similarities(
        spark,
        text,
        [
            replace_random_words(text, num_edits, 0)
            for num_edits in (0, 40, 160, 500, 2000)
        ],
        entries=256,
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_similarity_reflects_order_and_repetition_for_equal_word_sets(spark):
    words = [f"w{number}" for number in range(500)]
    text = " ".join(words)
    variants = [
        " ".join(words[250:] + words[:250]),
        " ".join(words[::-1]),
        " ".join(words * 2),
    ]
    swapped_score, reversed_score, doubled_score = compute_similarities(
        spark, text, variants, k=1, entries=256
    )
    assert (swapped_score, reversed_score, doubled_score) == pytest.approx(
        (0.5, 0, 0.25), abs=0.12
    )


def test_text_without_spaces_is_compared_by_characters(spark):
    text = "".join(chr(0x4E00 + number) for number in range(400))
    assert (
        0.8
        < compute_similarities(spark, text, [text[:200] + text[201:]], entries=256)[0]
        < 1
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_and_conflicting_columns(spark, rows):
    fingerprinted_df = with_fingerprint(
        corpus.with_conflicting_columns(documents(spark, rows))
    )
    actual = fingerprinted_df.withColumn(
        "to_null", fingerprint_similarity(col("fingerprint"), lit(None))
    ).collect()
    corpus.assert_rows_pass_through(actual, rows, {"fingerprint"})
    assert len({row.fingerprint for row in actual}) == len(
        {tuple(split_words(row.text)) for row in actual}
    )
    assert all(row.to_null is None for row in actual) and not corpus.uses_python_udf(
        fingerprinted_df
    )
