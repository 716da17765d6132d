"""Bucket priority queue for merge ranks, with a hierarchical bitmap tracking the non-empty buckets."""

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """Stores position arrays in one bucket per rank. Finding the lowest takes one find-first-set per bitmap level."""

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        # The first level has one bit per rank. Each higher level has one bit per word of the level below.
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        if not len(ranks):
            return
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:stop])

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for level in self._levels:
            rank, bit = divmod(rank, _WORD_BITS)
            level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all of its positions, in no particular order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))
