"""Byte-level BPE encoding and decoding.

The distinct pre-tokens of a few megabytes of text are stored in one doubly linked list of bytes. Every
mergeable adjacent pair is pushed onto a priority queue keyed by rank. Each step pops the lowest rank, skips
entries invalidated by earlier merges, and merges the rest as a batch. Pre-tokens are never scanned for their
best pair, so a single million-byte pre-token costs about as much as a million bytes of short ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stopwise.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_text_bytes,
    lengths_to_offsets,
    make_text_udf,
    slice_by_weight,
)
from stopwise.llm.rank_queue import RankQueue
from stopwise.llm.vocabulary import Vocabulary

# Bytes of text per merge batch. Larger batches benefit more from pre-token deduplication.
MERGE_BYTES = 8 << 20
_DECODE_BATCH_SIZE = 1 << 20


class _TokenList:
    """Linked list of pre-token bytes, with unmergeable sentinel nodes before, between and after the pre-tokens."""

    def __init__(self, pretokens: pa.Array, vocabulary: Vocabulary):
        data, offsets = flatten_text_bytes(pretokens)
        self.vocabulary = vocabulary
        self.none = vocabulary.no_token
        self.fences = offsets + np.arange(len(offsets))
        self.token = np.insert(vocabulary.byte_ids[data], offsets, self.none)
        nodes = np.arange(len(self.token), dtype=np.int32)
        self.previous, self.next = nodes - 1, nodes + 1
        # Rank the pair starting at each node. Initially all are byte pairs, so a small lookup table suffices.
        alphabet = np.append(vocabulary.byte_ids, self.none)
        symbols = np.insert(data.astype(np.int32), offsets, 256)
        self.rank = vocabulary.ranks_of(alphabet[:, None], alphabet)[
            symbols, np.roll(symbols, -1)
        ]
        self.queue = RankQueue(self.none)
        self._enqueue(nodes, self.rank)

    def _enqueue(self, nodes: np.ndarray, ranks: np.ndarray) -> None:
        is_mergeable = ranks != self.none
        self.queue.push(nodes[is_mergeable], ranks[is_mergeable])

    def _without_overlaps(self, nodes: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in "aaaa", by keeping every other pair from the left."""
        overlaps = self.next[nodes[:-1]] == nodes[1:]
        if not overlaps.any():
            return nodes
        positions = np.arange(len(nodes))
        chain_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, positions)
        )
        return nodes[(positions - chain_start) % 2 == 0]

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        nodes = self._without_overlaps(candidates)
        next_nodes = self.next[self.next[nodes]]
        prev_tokens = self.token[self.previous[nodes]]
        prev_tokens[1:][next_nodes[:-1] == nodes[1:]] = rank
        left, right = self.vocabulary.ranks_of(
            prev_tokens, rank
        ), self.vocabulary.ranks_of(rank, self.token[next_nodes])
        # If a merge creates a lower-rank pair, that pair must merge next, so requeue the remaining candidates.
        preempting = (np.minimum(left, right) < rank).nonzero()[0]
        if len(preempting):
            nodes, next_nodes, left, right = (
                array[: preempting[0] + 1] for array in (nodes, next_nodes, left, right)
            )
            deferred = candidates[candidates > nodes[-1]]
            self._enqueue(deferred, self.rank[deferred])
        removed_nodes = self.next[nodes]
        self.token[removed_nodes] = self.rank[removed_nodes] = self.none
        self.token[nodes], self.next[nodes], self.previous[next_nodes] = (
            rank,
            next_nodes,
            nodes,
        )
        prev_nodes = self.previous[nodes]
        self.rank[nodes] = right
        self.rank[prev_nodes] = left
        self._enqueue(
            np.concatenate([nodes, prev_nodes]), np.concatenate([right, left])
        )

    def merged(self) -> pa.Array:
        """Apply all possible merges and return the token IDs of each pre-token."""
        while self.queue:
            rank, nodes = self.queue.pop()
            candidates = nodes[self.rank[nodes] == rank]
            if len(candidates):
                self._merge(rank, np.sort(candidates))
        has_token = self.token != self.none
        return to_list_array(
            self.token[has_token], lengths_to_offsets(has_token)[self.fences]
        )


def encode_pretokens(
    pretokens: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened token IDs of all pre-tokens and their offsets. Duplicates are encoded only once."""
    dict_encoded = pretokens.dictionary_encode()
    direct_ids = vocabulary.direct_ids
    direct_idx = (
        pc.index_in(dict_encoded.dictionary, vocabulary.tokens.take(direct_ids))
        .fill_null(-1)
        .to_numpy()
    )
    merged = _TokenList(
        dict_encoded.dictionary.filter(direct_idx < 0), vocabulary
    ).merged()
    encodings = pa.concat_arrays(
        [to_list_array(direct_ids, np.arange(len(direct_ids) + 1)), merged]
    )
    encoding_idx = pa.array(
        np.where(
            direct_idx < 0, len(direct_ids) + np.cumsum(direct_idx < 0) - 1, direct_idx
        ),
        pa.int32(),
    )
    ids = encodings.take(encoding_idx.take(dict_encoded.indices))
    return ids.values, ids.offsets.to_numpy()


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as a list of token IDs. Runs within a single task."""
    pretokens, text_offsets = vocabulary.splitter.split(texts)
    ids, offsets = encode_pretokens(pretokens, vocabulary)
    return to_list_array(ids, offsets[text_offsets])


def decode_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each list of token IDs to bytes. Runs within a single task."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    list_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    data, offsets = flatten_text_bytes(token_bytes)
    has_unknown = (
        np.diff(
            lengths_to_offsets(token_bytes.is_null().to_numpy(zero_copy_only=False))[
                list_offsets
            ]
        )
        > 0
    )
    return pc.if_else(
        pc.or_(pa.array(has_unknown), id_lists.is_null()),
        None,
        to_binary_array(data, offsets[list_offsets]),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` for each row's full `text`, without a shuffle. Null or empty text produces an empty list."""
    encode_udf = make_text_udf(
        lambda texts: encode_texts(texts, vocabulary), "array<int>", MERGE_BYTES
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, which is null if the list is null or contains an unknown ID.

    The result is binary rather than a string because a token sequence may end in the middle of a character.
    """
    tokens = vocabulary.tokens

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                decode_ids(id_lists[rows], tokens)
                for rows in slice_by_weight(lengths, _DECODE_BATCH_SIZE)
            ]
        )

    return df.withColumn("decoded", arrow_udf(decode_batch, "binary")("token_ids"))
