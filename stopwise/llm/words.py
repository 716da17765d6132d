"""Vectorised word splitting for batches of texts, with word and n-gram hashing.

A word is a maximal run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from stopwise.llm.batches import flatten_text_bytes, make_text_udf, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `offsets[t]` to `offsets[t + 1] - 1`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = flatten_text_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        is_mid_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, vectorised across words in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        hashes = mix64(
            hashes
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            chunks = (
                uint64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunks)
            pending_indices = pending_indices[remaining_bytes > 8]
        for i in pending_indices:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every window of `window_size` words within one text."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), np.repeat(
            np.arange(len(window_counts)), window_counts
        )


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` words by combining the hashes of two shorter windows that cover it."""
    hashes, current_size = word_hashes, 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_size = current_size + step
    return hashes


def word_count(text: Column | str) -> Column:
    """Count the words in a text. Returns 0 for null."""
    return make_text_udf(
        lambda texts: pa.array(Words.of(texts).counts, pa.int64()), "long"
    )(text)
