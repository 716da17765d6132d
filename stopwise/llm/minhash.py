"""Shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopwise.llm.batches import lengths_to_offsets
from stopwise.llm.words import Words, mix64, window_hashes

# Number of signature values compared between posterior checks.
BATCH_VALUES = 24

# Signatures store one byte per minimum hash, so different minima collide with probability 1/256.
_COLLISION_PROBABILITY = 1 / 256
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `threshold`. A pair is a candidate if it matches on any of `bands` bands of `band_values`
    signature values; with the defaults, banding misses 1 in 190,000 pairs exactly at the threshold.
    A candidate is pruned when the posterior probability that it reaches the threshold falls below
    `miss_probability`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_values: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_values) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1."
            )

    @property
    def signature_size(self) -> int:
        return self.bands * self.band_values

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes, after ASCII lowercasing.

        A text shorter than `shingle_words` words is treated as a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.shingle_words)
        shingle_sets = []
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(
                    window_hashes(hashes[start:end], end - start)
                    + np.uint64(end - start)
                )
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                shingle_sets.append(
                    doc_shingles[
                        np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                    ]
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature, with one byte for each of `signature_size` permutations."""
        multipliers = (
            mix64(np.arange(self.signature_size, dtype=np.uint64)).astype(np.uint32)[
                :, None
            ]
            | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), self.signature_size), np.iinfo(np.uint32).max, np.uint32
        )
        for doc_min_hashes, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(doc_min_hashes, permuted.min(axis=1), out=doc_min_hashes)
        return mix64(min_hashes.astype(np.uint64)).astype(np.uint8)

    def pruning_bounds(self) -> dict[int, int]:
        """Return the minimum matches needed to keep a pair after each batch of values, under a uniform prior."""
        similarity = (np.arange(4000) + 0.5) / 4000
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        is_similar = similarity >= min(self.threshold, similarity[-1])
        bounds = {}
        for num_compared in [
            *range(BATCH_VALUES, self.signature_size, BATCH_VALUES),
            self.signature_size,
        ]:
            matches = np.arange(num_compared + 1)[:, None]
            log_posterior = matches * np.log(match_prob) + (
                num_compared - matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(log_posterior - log_posterior.max(axis=1, keepdims=True))
            is_plausible = posterior[:, is_similar].sum(
                axis=1
            ) >= self.miss_probability * posterior.sum(axis=1)
            bounds[num_compared] = int(is_plausible.argmax())
        return bounds

    def spanning_links(
        self, shingle_sets: list[np.ndarray], candidate_lists: list[np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Verify each set's candidates by exact Jaccard similarity and yield the edges of a spanning forest.

        Candidates already in the same component are skipped, so a large cluster of near duplicates takes
        about one comparison per member.
        """
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        last_seen_in = np.full(len(unique_shingles), -1, np.int32)
        component = np.arange(len(shingle_sets))
        for src, candidates in enumerate(candidate_lists):
            candidates = candidates[component[candidates] != component[src]]
            if not len(candidates):
                continue
            last_seen_in[shingle_ids[offsets[src] : offsets[src + 1]]] = src
            in_both = (
                last_seen_in[
                    np.concatenate(
                        [
                            shingle_ids[offsets[dst] : offsets[dst + 1]]
                            for dst in candidates
                        ]
                    )
                ]
                == src
            )
            intersection = np.add.reduceat(
                in_both, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[src] + sizes[candidates] - intersection
            for dst in candidates[
                intersection * threshold.denominator >= union * threshold.numerator
            ]:
                if component[dst] != component[src]:
                    component[component == component[dst]] = component[src]
                    yield src, dst


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, bounds: dict[int, int]
) -> np.ndarray:
    """Compare signatures in batches, dropping each pair of row indices once its match count falls below `bounds`."""
    matches, start = np.zeros(len(pairs), np.int32), 0
    for end, min_matches in bounds.items():
        batch = signatures[:, start:end]
        matches += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(
            axis=1, dtype=np.int32
        )
        pairs = pairs[matches >= min_matches]
        matches = matches[matches >= min_matches]
        start = end
    return pairs
