"""Order MinHash fingerprints, implemented as column expressions with no shuffle or Python UDF.

A text's word k-mers are numbered by occurrence, so that the third "of the" differs from the first.
Each fingerprint entry selects the smallest few k-mers under its own permutation, restores their
text order, and hashes that tuple. Two texts match on an entry only if they share those k-mers
in the same order, so similarity decreases with edit distance, even for edits that only move passages.

The permutations are rotations of a single hash ring. A text is therefore sorted once, and each
entry costs one binary search instead of a pass over the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    call_function,
    coalesce,
    floor,
    get,
    length,
    lit,
    log2,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    try_mod,
    when,
    xxhash64,
)

# Matches words, or single characters in scripts written without spaces: Thai, Lao, Chinese and Japanese.
WORD_PATTERN = r"[^\x09-\x0D\x20\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}]+|[^\x09-\x0D\x20]"

ENTRY_DIGITS = 8

# Each k-mer is packed into one integer: its hash in the high bits and its text position in the low bits.
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Used directly in a lambda, it would be re-evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _extract_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(lit(~_POSITION_MASK).cast("long"))


def _extract_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(lit(_POSITION_MASK).cast("long"))


def _with_binary_search(
    values: Column, body: Callable[[Column, Callable[[Column], Column]], Column]
) -> Column:
    """Call `body` with the sorted values and a binary search function that counts the values below a target."""

    def with_strides(ordered: Column) -> Column:
        max_bit = floor(log2(size(ordered) + 1)).cast("int")
        strides = transform(
            sequence(max_bit, lit(0), lit(-1)),
            lambda bit: F.pow(lit(2), bit).cast("int"),
        )
        return _let(
            strides,
            lambda bound_strides: body(
                ordered, lambda target: _count_below(ordered, bound_strides, target)
            ),
        )

    return _let(sort_array(values), with_strides)


def _count_below(ordered: Column, strides: Column, target: Column) -> Column:
    def advance(index: Column, stride: Column) -> Column:
        return call_function(
            "if", get(ordered, index + stride) < target, index + stride, index
        )

    return aggregate(strides, lit(-1), advance) + 1


def _build_kmers(words: Column, k: int) -> Column:
    """Build the k-mer starting at each word. Trailing k-mers are shorter, so even a single word produces one."""

    def pack_kmer(word: Column, pos: Column) -> Column:
        return _extract_hash(
            xxhash64(word, *(get(words, pos + offset) for offset in range(1, k)))
        ).bitwiseOR(pos)

    return transform(words, pack_kmer)


def _rehash_repeated_kmers(
    ordered: Column, count_below: Callable[[Column], Column]
) -> Column:
    """Rehash each repeat with its occurrence number. Sorting has already grouped equal k-mers in text order."""

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        is_repeat = get(ordered, index - 1) >= _extract_hash(kmer)
        rehashed = _let(
            _extract_hash(kmer),
            lambda base_hash: xxhash64(base_hash, index - count_below(base_hash)),
        )
        return call_function(
            "if",
            is_repeat,
            _extract_hash(rehashed).bitwiseOR(_extract_position(kmer)),
            kmer,
        )

    return transform(ordered, rehash_if_repeated)


def _hash_kmer_tuple(kmers: list[Column]) -> Column:
    """Hash the k-mers in text order, excluding their positions from the hash."""
    position_first = (
        shiftleft(k, 64 - _POSITION_BITS).bitwiseOR(
            shiftrightunsigned(k, _POSITION_BITS)
        )
        for k in kmers
    )
    in_text_order = transform(
        sort_array(array(*position_first)), lambda kmer: shiftleft(kmer, _POSITION_BITS)
    )
    return lpad(
        F.hex(shiftrightunsigned(xxhash64(in_text_order), 64 - 4 * ENTRY_DIGITS)),
        ENTRY_DIGITS,
        "0",
    )


def fingerprint(
    text: Column | str, k: int = 2, tuple_size: int = 2, entries: int = 64
) -> Column:
    """Return the fingerprint of the full text, with ENTRY_DIGITS hex digits for each of its `entries`.

    It depends only on the word sequence, so null, empty and blank texts all have the same fingerprint.
    A larger `tuple_size` gives more weight to word order and makes similarity decrease faster.
    """
    if min(k, tuple_size, entries) < 1:
        raise ValueError("k, tuple_size and entries must be at least 1.")
    rotations = lit(
        [entry * 2**64 // entries - 2**63 for entry in range(entries)]
    ).cast("array<long>")

    def build_entries(ring: Column, count_below: Callable[[Column], Column]) -> Column:
        def build_entry(start: Column) -> Column:
            return _hash_kmer_tuple(
                [
                    get(ring, try_mod(start + offset, size(ring)))
                    for offset in range(tuple_size)
                ]
            )

        return transform(transform(rotations, count_below), build_entry)

    words = regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)
    occurrences = _with_binary_search(
        _let(words, lambda bound: _build_kmers(bound, k)), _rehash_repeated_kmers
    )
    return array_join(_with_binary_search(occurrences, build_entries), "")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching entries (0 to 1) in two fingerprints built with the same parameters."""

    def compute_match_ratio(a: Column, b: Column) -> Column:
        starts = sequence(lit(1), length(a), lit(ENTRY_DIGITS))
        matches = F.filter(
            starts,
            lambda pos: substring(a, pos, ENTRY_DIGITS)
            == substring(b, pos, ENTRY_DIGITS),
        )
        return when(b.isNotNull(), array_size(matches) / array_size(starts))

    return _let(
        left.cast("binary"),
        lambda a: _let(right.cast("binary"), lambda b: compute_match_ratio(a, b)),
    )


def with_fingerprint(
    docs: DataFrame, k: int = 2, tuple_size: int = 2, entries: int = 64
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`. IDs are not used, so equal texts get equal fingerprints."""
    return docs.withColumn("fingerprint", fingerprint("text", k, tuple_size, entries))
