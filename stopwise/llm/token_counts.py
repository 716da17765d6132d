"""Exact token counting, with large documents split across tasks as overlapping chunks.

Chunks are encoded independently. Each reports the pre-token boundaries in its overlap regions, with
their byte offsets and cumulative token counts. Adjacent chunks are spliced at a shared boundary that
is stable in both, meaning it is far enough from a truncated end that the text beyond that end could
not move it.

This gives an exact count. The first chunk begins at the start of the text, so its stable boundaries
match those of the full text. The split pattern has no lookbehind, so from such a boundary onward the
next chunk splits exactly as the full text does. BPE merges never cross a boundary. If two adjacent
chunks share no stable boundary, the document is retried with a larger overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    count,
    get,
    lead,
    lit,
    map_keys,
    map_values,
    monotonically_increasing_id,
    octet_length,
    try_element_at,
    when,
)

from stopwise.llm.batches import flatten_text_bytes, make_text_udf, slice_by_weight
from stopwise.llm.bpe import MERGE_BYTES, encode_pretokens, encode_texts
from stopwise.llm.pretokens import char_start_mask
from stopwise.llm.tables import pack_rows, materialize_step, unpack_rows
from stopwise.llm.vocabulary import Vocabulary
from stopwise.sources.tables import union_all
from stopwise.workspace import spread_by

# Multiplier applied to the overlap on each retry.
WIDENING_FACTOR = 8

# Only a chunk's last boundary can depend on the text after it: "'l" is two pre-tokens, but "'ll" is one.
_UNSTABLE_BOUNDARIES = 1
_CHUNK_SCHEMA = "text_id long, chunk long, is_last boolean"
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())


def _align_to_char_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Round byte offsets down to a UTF-8 character boundary, clamping out-of-range offsets to the end of the text."""
    valid_offsets = offsets[offsets < len(data)]
    for _ in range(3):
        valid_offsets = valid_offsets - ~char_start_mask(data[valid_offsets])
    return np.append(
        valid_offsets, np.full(len(offsets) - len(valid_offsets), len(data))
    )


@dataclass(frozen=True)
class _Cutting:
    """Chunking strategy: chunks start every `stride` bytes and overlap the next chunk by `overlap` bytes."""

    vocabulary: Vocabulary
    stride: int
    overlap: int

    def widened(self) -> "_Cutting":
        overlap = self.overlap * WIDENING_FACTOR
        return _Cutting(self.vocabulary, max(self.stride, overlap), overlap)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_id, text in zip(batch["text_id"], batch["text"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                offsets = np.arange(0, max(len(data) - self.overlap, 1), self.stride)
                starts, ends = (
                    _align_to_char_boundaries(data, bounds)
                    for bounds in (offsets, offsets + self.stride + self.overlap)
                )
                chunks = [data[start:end].tobytes() for start, end in zip(starts, ends)]
                columns = [
                    pa.repeat(text_id, len(offsets)),
                    offsets,
                    offsets == offsets[-1],
                    starts,
                    chunks,
                ]
                yield pa.record_batch(
                    columns, ["text_id", "chunk", "is_last", "start", "text"]
                )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), MERGE_BYTES
            ):
                yield self._encode_chunks(batch[rows])

    def _encode_chunks(self, chunks: pa.RecordBatch) -> pa.RecordBatch:
        """Encode each chunk and return its `head` and `tail` maps from boundary offset to cumulative token count."""
        pretokens, chunk_starts = self.vocabulary.splitter.split(chunks["text"])
        offsets = np.column_stack(
            [
                flatten_text_bytes(pretokens)[1],
                encode_pretokens(pretokens, self.vocabulary)[1],
            ]
        )
        # A chunk may also end partway through a special token, which would have terminated the preceding text.
        margin = max(map(len, self.vocabulary.splitter.specials), default=0)
        heads, tails = [], []
        for row, (start, is_last) in enumerate(
            zip(chunks["start"].to_pylist(), chunks["is_last"].to_pylist())
        ):
            boundaries = (
                offsets[chunk_starts[row] : chunk_starts[row + 1] + 1]
                - offsets[chunk_starts[row]]
                + (start, 0)
            )
            if not is_last:
                n_before_margin = np.searchsorted(
                    boundaries[:, 0], boundaries[-1, 0] - margin
                )
                boundaries = boundaries[
                    : max(0, n_before_margin - _UNSTABLE_BOUNDARIES)
                ]
            relative_offsets = boundaries[:, 0] - start
            heads.append(dict(boundaries[relative_offsets <= self.overlap].tolist()))
            tails.append(
                dict(
                    (
                        boundaries[-1:]
                        if is_last
                        else boundaries[relative_offsets >= self.stride]
                    ).tolist()
                )
            )
        result = chunks.drop_columns(["start", "text"]).append_column(
            "head", pa.array(heads, _BOUNDARIES_TYPE)
        )
        return result.append_column("tail", pa.array(tails, _BOUNDARIES_TYPE))


def _merge_chunk_counts(texts: DataFrame, chunker: _Cutting) -> DataFrame:
    """Return `n_tokens` for each text, or null if any two adjacent chunks share no boundary."""
    chunks = spread_by(
        texts.mapInArrow(chunker.cut, f"{_CHUNK_SCHEMA}, start long, text binary"),
        "text_id",
        "chunk",
    )
    boundaries = chunks.mapInArrow(
        chunker.encode, f"{_CHUNK_SCHEMA}, head map<long, long>, tail map<long, long>"
    )
    overlaps = boundaries.withColumn(
        "next_head", lead("head").over(Window.partitionBy("text_id").orderBy("chunk"))
    )
    splice_offset = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    # Count this chunk's tokens before the splice offset and subtract the next chunk's to avoid double counting.
    net_tokens = try_element_at("tail", splice_offset) - try_element_at(
        "next_head", splice_offset
    )
    chunk_tokens = when(col("is_last"), get(map_values("tail"), 0)).otherwise(
        net_tokens
    )
    return overlaps.groupBy("text_id").agg(
        when(count(chunk_tokens) == count("*"), F.sum(chunk_tokens)).alias("n_tokens")
    )


def _count_tokens_chunked(texts: DataFrame, chunker: _Cutting) -> DataFrame:
    completed = []
    while True:
        counts = materialize_step(_merge_chunk_counts(texts, chunker))
        completed.append(counts.filter("n_tokens IS NOT NULL"))
        failed = counts.filter("n_tokens IS NULL")
        if failed.isEmpty():
            return union_all(completed)
        texts = texts.join(failed, "text_id", "left_semi")
        chunker = chunker.widened()


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_size: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Add an `n_tokens` column with the token count of each row's full `text`, or 0 for null.

    Texts of up to `chunk_size` bytes are counted without a shuffle. Longer texts are split into chunks of
    that size and shuffled. Neither `chunk_size` nor `overlap` affects the result, because the overlap grows
    until it spans the longest pre-token. Document ids are not used, so null and duplicate ids are safe.
    """
    if not 0 < overlap <= chunk_size:
        raise ValueError("The overlap must be at least 1 and at most the chunk size.")

    def count_batch(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(encode_texts(texts, vocabulary)).cast(pa.int64())

    is_large = coalesce(octet_length("text"), lit(0)) > chunk_size
    small_docs = docs.filter(~is_large).withColumn(
        "n_tokens", make_text_udf(count_batch, "long", MERGE_BYTES)("text")
    )
    large_docs = materialize_step(
        pack_rows(docs.filter(is_large), text_id=monotonically_increasing_id())
    )
    counts = _count_tokens_chunked(
        large_docs.select("text_id", "row.text"),
        _Cutting(vocabulary, chunk_size, overlap),
    )
    return small_docs.union(
        unpack_rows(large_docs.join(counts, "text_id"), n_tokens=col("n_tokens"))
    )
