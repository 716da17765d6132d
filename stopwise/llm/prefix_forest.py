"""An LSH forest for maximum inner product search over one shard of vectors.

Each tree is a sorted array of 64-bit hash codes, where each bit records which side of a random hyperplane
a vector lies on. The smaller the angle between two vectors, the longer the prefix they are likely to share.
An extra coordinate maps a shard's vectors onto a sphere, where a larger inner product means a smaller angle.
"""

from dataclasses import dataclass

import numpy as np

from stopwise.llm.batches import concat_ranges

BITS = 64

_MAX_HASH_DISTANCE = np.uint64(2**BITS - 1)
_HASH_BATCH_SIZE = 512


def generate_hyperplanes(dimensions: int, num_trees: int, seed: int) -> np.ndarray:
    """Generate seeded random hyperplanes. They are identical in every task, so they need not be stored."""
    return (
        np.random.RandomState(seed)
        .standard_normal((dimensions + 1, num_trees * BITS))
        .astype(np.float32)
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _compute_hash_codes(
    vectors: np.ndarray, radius: np.ndarray | float, hyperplanes: np.ndarray
) -> np.ndarray:
    """Map the vectors onto a sphere of the given radius and return one row of hash codes per tree."""
    scaled = vectors / np.reshape(radius, (-1, 1))
    augmented = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    ).astype(np.float32)
    batches = np.array_split(augmented, len(augmented) // _HASH_BATCH_SIZE + 1)
    bits = np.concatenate(
        [np.packbits(batch @ hyperplanes > 0, axis=1) for batch in batches]
    )
    return bits.view(">u8").T.astype(np.uint64, order="C")


@dataclass(frozen=True)
class Forest:
    """LSH forest where `strings[tree]` holds sorted hash codes and `rows[tree]` maps each to its row in `vectors`."""

    ids: np.ndarray
    vectors: np.ndarray
    strings: np.ndarray
    rows: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, hyperplanes: np.ndarray
    ) -> "Forest":
        hash_codes = _compute_hash_codes(vectors, _l2_norms(vectors).max(), hyperplanes)
        rows = hash_codes.argsort(axis=1)
        return cls(
            ids,
            vectors,
            np.take_along_axis(hash_codes, rows, axis=1),
            rows.astype(np.int32),
        )


class ForestSearch:
    """Top-k search of a forest for a batch of a few hundred queries.

    Each query descends every tree to its longest matching prefix. The search then ascends all trees
    synchronously, starting from the longest match in any tree, and vectors that match the shorter prefix
    are scored exactly. A query stops once the probability of having missed a vector as close as its k-th
    best falls below `miss_probability`.
    """

    def __init__(
        self,
        forest: Forest,
        hyperplanes: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
    ):
        self.forest = forest
        self.queries = queries
        self.k = k
        self.reach = _l2_norms(queries) * _l2_norms(forest.vectors).max()
        self.strings = _compute_hash_codes(queries, _l2_norms(queries), hyperplanes)
        # The index range [low, high) of hash codes already visited, per tree and query.
        self.low = np.array(
            [
                tree.searchsorted(query_codes)
                for tree, query_codes in zip(forest.strings, self.strings)
            ]
        )
        self.high = self.low.copy()
        self.seen = query_ids[:, None] == forest.ids
        self.best = [(forest.ids[:0], np.zeros(0))] * len(queries)

    def _gaps(self, active: np.ndarray) -> np.ndarray:
        """Return, per tree, the minimum XOR distance from an active query's code to one adjacent to its visited range."""
        hash_codes = self.forest.strings
        low = self.low[:, active]
        high = self.high[:, active]
        size = hash_codes.shape[1]
        below = (
            np.take_along_axis(hash_codes, np.maximum(low - 1, 0), axis=1)
            ^ self.strings[:, active]
        )
        above = (
            np.take_along_axis(hash_codes, np.minimum(high, size - 1), axis=1)
            ^ self.strings[:, active]
        )
        return np.minimum(
            np.where(low > 0, below, _MAX_HASH_DISTANCE),
            np.where(high < size, above, _MAX_HASH_DISTANCE),
        ).min(axis=1)

    def _ascend(self, active: np.ndarray) -> tuple[int, np.ndarray]:
        """Ascend to the next depth with unvisited matches in any tree; return it and a candidate mask per query."""
        distances = self._gaps(active)
        suffix_bits = int(distances.min()).bit_length()
        suffix_mask = np.uint64(2**suffix_bits - 1)
        is_candidate = np.zeros((len(active), len(self.forest.ids)), bool)
        for tree in np.flatnonzero(distances <= suffix_mask):
            query_codes = self.strings[tree, active]
            hash_codes = self.forest.strings[tree]
            low = hash_codes.searchsorted(query_codes & ~suffix_mask)
            high = hash_codes.searchsorted(query_codes | suffix_mask, "right")
            for start, end in (
                (low, self.low[tree, active]),
                (self.high[tree, active], high),
            ):
                query_indices = np.repeat(np.arange(len(active)), end - start)
                is_candidate[
                    query_indices,
                    self.forest.rows[tree, concat_ranges(start, end - start)],
                ] = True
            self.low[tree, active], self.high[tree, active] = low, high
        return BITS - suffix_bits, is_candidate

    def _score(self, query_index: int, rows: np.ndarray) -> None:
        self.seen[query_index, rows] = True
        ids, scores = self.best[query_index]
        ids = np.append(ids, self.forest.ids[rows])
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.append(
            scores,
            np.einsum(
                "ij,j->i",
                self.forest.vectors.take(rows, axis=0),
                self.queries[query_index],
            ),
        )
        if len(scores) > self.k:
            in_top_k = scores >= np.partition(scores, -self.k)[-self.k]
            ids, scores = ids[in_top_k], scores[in_top_k]
        order = np.lexsort((ids, -scores))[: self.k]
        self.best[query_index] = ids[order], scores[order]

    def _miss_chance(self, active: np.ndarray, depth: int) -> np.ndarray:
        kth_scores = np.array(
            [
                scores[-1] if len(scores) == self.k else -np.inf
                for _, scores in self.best
            ]
        )[active]
        bit_match_prob = (
            1 - np.arccos(np.clip(kth_scores / self.reach[active], -1, 1)) / np.pi
        )
        return (1 - bit_match_prob**depth) ** len(self.strings)

    def run(self, miss_probability: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top-k ids and scores in descending score order, excluding the query's own id."""
        active, depth = np.arange(len(self.queries)), BITS
        while len(active) and depth:
            depth, is_candidate = self._ascend(active)
            is_candidate &= ~self.seen[active]
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                self._score(active[row], np.flatnonzero(is_candidate[row]))
            active = active[~(self._miss_chance(active, depth) < miss_probability)]
        return self.best
