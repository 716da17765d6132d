"""Substring deduplication by iteratively doubling the window length.

A window can occur in two documents only if all shorter windows inside it do. The first level therefore
scans the full corpus with short windows and keeps the passages where they are duplicated. Each later
level doubles the window length and scans only those passages, until no candidates remain.

Each level hash-partitions its passages into chunks of bounded size. A chunk emits one short fingerprint
per distinct window, packed by hash bucket, and the bucket returns a one-bit duplicate flag for each.
This limits skew: even a passage shared by a third of the corpus adds only one entry per chunk to its bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from stopwise.llm.batches import (
    MAX_SLICE_BYTES,
    to_binary_array,
    flatten_text_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from stopwise.llm.tables import pack_rows, document_key, materialize_step, unpack_rows
from stopwise.llm.words import Words, mix64, window_hashes
from stopwise.sources.tables import union_all
from stopwise.workspace import spread_by, compute_task_count

# Target bytes of input text per chunk and per hash bucket.
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20

_PASSAGE_SCHEMA = "key struct<doc_id: long, content: long>, first_word long, n_words long, text string"


def _column(table: pa.Table, name: str) -> pa.Array:
    return table[name].combine_chunks()


class _ChunkWindows:
    """Word windows of a chunk's passages, grouped by hash. Group order is independent of input row order."""

    def __init__(self, passages: pa.Table, length: int):
        self.words = Words.of(_column(passages, "text"))
        self.word_hashes = self.words.hashes()
        first_words, rows = self.words.windows(length)
        hashes = window_hashes(self.word_hashes, length)[first_words]
        order = np.argsort(hashes)
        hashes = hashes[order]
        self.first_words = first_words[order]
        self.doc_ids = _column(passages, "key").field("doc_id").to_numpy()[rows[order]]
        self.groups = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        self.distinct = hashes[self.groups]
        self.first_doc = np.minimum.reduceat(self.doc_ids, self.groups)

    def per_window(self, group_values: np.ndarray) -> np.ndarray:
        return np.repeat(group_values, np.diff(self.groups, append=len(self.doc_ids)))


@dataclass(frozen=True)
class _DedupLevel:
    """One level: emit fingerprints, flag duplicates, then keep duplicate passages of at least `shortest` words.

    A screening level keeps windows that also occur in any other document. It compares 32-bit fingerprints
    within a bucket, since a collision only causes extra work. A `deciding` level keeps windows that occur in
    a document with a smaller id. It compares 64-bit fingerprints within a bucket, giving about one collision
    per 10^13 windows at any corpus size.
    """

    length: int
    shortest: int
    buckets: int
    deciding: bool

    def offer(self, passages: pa.Table) -> pa.Table:
        windows = _ChunkWindows(passages, self.length)
        bucket_ids = (
            (windows.distinct >> np.uint64(32)) * np.uint64(self.buckets)
        ) >> np.uint64(32)
        buckets, bucket_starts = np.unique(
            bucket_ids.astype(np.int64), return_index=True
        )
        offsets = np.append(bucket_starts, len(bucket_ids))
        if self.deciding:
            fingerprints = window_hashes(mix64(windows.word_hashes), self.length)[
                windows.first_words[windows.groups]
            ]
            doc_ids = to_binary_array(windows.first_doc, offsets)
        else:
            fingerprints = windows.distinct.astype(np.uint32)
            doc_ids = pa.nulls(len(buckets), pa.binary())
        chunk = pa.repeat(passages["chunk"][0], len(buckets))
        return pa.table(
            {
                "chunk": chunk,
                "bucket": buckets,
                "tags": to_binary_array(fingerprints, offsets),
                "owners": doc_ids,
            }
        )

    def answer(self, bucket_rows: pa.Table) -> pa.Table:
        data, bounds = flatten_text_bytes(_column(bucket_rows, "tags"))
        fingerprints = data.view(np.uint64 if self.deciding else np.uint32)
        _, group_ids, counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        if self.deciding:
            doc_ids = flatten_text_bytes(_column(bucket_rows, "owners"))[0].view(
                np.int64
            )
            min_doc_ids = np.full(len(counts), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, group_ids, doc_ids)
            is_duplicate = min_doc_ids[group_ids] < doc_ids
        else:
            is_duplicate = counts[group_ids] > 1
        bounds = bounds // fingerprints.itemsize
        bits = [
            np.packbits(part).tobytes() for part in np.split(is_duplicate, bounds[1:-1])
        ]
        return pa.table(
            {
                "chunk": bucket_rows["chunk"],
                "bucket": bucket_rows["bucket"],
                "n": np.diff(bounds),
                "bits": bits,
            }
        )

    def narrow(self, passages: pa.Table, answers: pa.Table) -> pa.Table:
        windows = _ChunkWindows(passages, self.length)
        answers = answers.sort_by("bucket")
        data, bounds = flatten_text_bytes(_column(answers, "bits"))
        is_duplicate = np.unpackbits(data)[
            concat_ranges(8 * bounds[:-1], answers["n"].to_numpy())
        ].astype(bool)
        is_later_doc = windows.doc_ids > windows.per_window(windows.first_doc)
        if not self.deciding:
            is_duplicate |= np.logical_or.reduceat(is_later_doc, windows.groups)
        repeated = np.sort(
            windows.first_words[is_later_doc | windows.per_window(is_duplicate)]
        )
        return self._passages_from(repeated, windows.words, passages)

    def _passages_from(
        self, repeated: np.ndarray, words: Words, passages: pa.Table
    ) -> pa.Table:
        """Merge windows that start at consecutive words of the same passage."""
        rows = np.searchsorted(words.offsets, repeated, "right") - 1
        run_starts = np.flatnonzero(np.diff(repeated + rows, prepend=-2) != 1)
        n_words = np.diff(run_starts, append=len(repeated)) + self.length - 1
        run_starts = run_starts[n_words >= self.shortest]
        n_words = n_words[n_words >= self.shortest]
        first_words = repeated[run_starts]
        rows = rows[run_starts]
        byte_ranges = zip(
            words.starts[first_words], words.ends[first_words + n_words - 1]
        )
        return pa.table(
            {
                "key": passages["key"]
                .take(rows)
                .cast(pa.struct({"doc_id": pa.int64(), "content": pa.int64()})),
                "first_word": passages["first_word"].to_numpy()[rows]
                + first_words
                - words.offsets[rows],
                "n_words": n_words,
                "text": pa.array(
                    [words.data[start:end].tobytes() for start, end in byte_ranges],
                    pa.string(),
                ),
            }
        )


def _surviving(
    passages: DataFrame, length: int, shortest: int, deciding: bool
) -> DataFrame:
    """Return the parts of `passages` in which every window of `length` words is a duplicate."""
    total_bytes = passages.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_chunks = compute_task_count(passages.sparkSession, total_bytes, CHUNK_BYTES)
    level = _DedupLevel(
        length, shortest, math.ceil(total_bytes / BUCKET_BYTES), deciding
    )
    chunked = passages.select(
        pmod(xxhash64("key", "first_word"), lit(n_chunks)).alias("chunk"), "*"
    )
    by_chunk = spread_by(chunked.drop("n_words"), "chunk").groupBy("chunk")
    key_schema = "chunk long, bucket long"
    fingerprints = by_chunk.applyInArrow(
        lambda rows: level.offer(rows), f"{key_schema}, tags binary, owners binary"
    )
    by_bucket = spread_by(fingerprints, "bucket").groupBy("bucket")
    duplicate_flags = by_bucket.applyInArrow(
        lambda rows: level.answer(rows), f"{key_schema}, n long, bits binary"
    )
    cogrouped = by_chunk.cogroup(spread_by(duplicate_flags, "chunk").groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda rows, flags: level.narrow(rows, flags), _PASSAGE_SCHEMA
    )


def _docs_to_passages(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        document_key().alias("key"), lit(0).cast("long").alias("first_word"), "text"
    )


def _doubling_lengths(length: int) -> Iterator[int]:
    if length < 1:
        raise ValueError("A window needs at least one word.")
    while True:
        yield length
        length *= 2


def _find_duplicate_spans(
    docs: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    passages = _docs_to_passages(docs)
    for length in _doubling_lengths(min(seed_words, min_words)):
        if length >= min_words:
            # Windows of `min_words` words cover every longer duplicate, so this level resolves all candidates.
            return materialize_step(
                _surviving(passages, min_words, min_words, deciding=True).drop("text")
            )
        passages = materialize_step(
            _surviving(passages, length, min_words, deciding=False)
        )
        if passages.isEmpty():
            return passages.drop("text")


def repeated_spans(
    docs: DataFrame, min_words: int = 13, seed_words: int = 4
) -> DataFrame:
    """Find runs of windows that also occur in a document with a smaller id.

    Returns `doc_id`, `first_word` (zero-based) and `n_words`. Each window is `min_words` words long.
    `seed_words` is the initial window length for doubling and only affects performance.
    Spans in a document may overlap. Repeats within a document and rows with a null id or text are
    ignored. Spans from duplicate rows are reported once.
    """
    return (
        _find_duplicate_spans(docs, min_words, seed_words)
        .select("key.doc_id", "first_word", "n_words")
        .distinct()
    )


def longest_repeats(docs: DataFrame, seed_words: int = 4) -> DataFrame:
    """Return (`doc_id`, `repeat_words`): the length of the longest tested window shared with an earlier document.

    The window length doubles until no candidates remain, so the longest shared passage has at least
    `repeat_words` words and fewer than twice that. Documents with no shared window are omitted.
    """
    passages, levels = _docs_to_passages(docs), []
    for length in _doubling_lengths(seed_words):
        passages = materialize_step(
            _surviving(passages, length, length, deciding=False)
        )
        duplicates = _surviving(passages, length, length, deciding=True)
        levels.append(duplicates.select("key.doc_id", lit(length).alias("length")))
        if passages.filter(col("n_words") >= 2 * length).isEmpty():
            return (
                union_all(levels)
                .groupBy("doc_id")
                .agg(F.max("length").alias("repeat_words"))
            )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    flat_spans = spans.flatten()
    span_counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    span_starts = (
        np.repeat(words.offsets[:-1], span_counts)
        + flat_spans.field("first_word").to_numpy()
    )
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[concat_ranges(span_starts, flat_spans.field("n_words").to_numpy())] = (
        False
    )
    kept_offsets = lengths_to_offsets(keep_mask)[words.offsets]
    lengths = (words.ends - words.starts)[keep_mask]
    kept_words = to_binary_array(
        words.data[concat_ranges(words.starts[keep_mask], lengths)],
        lengths_to_offsets(lengths),
    )
    kept_text = pc.binary_join(
        pa.LargeListArray.from_arrays(kept_offsets, kept_words), pa.scalar(b" ")
    )
    fields = [
        pa.array(words.counts),
        pa.array(words.counts - np.diff(kept_offsets)),
        kept_text.view(pa.string()),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "kept_text"])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[rows], spans[rows])
            for rows in slice_by_weight(sizes, MAX_SLICE_BYTES)
        ]
    )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, seed_words: int = 4
) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text` (the words outside all `repeated_spans`, joined by single spaces).

    Duplicates are detected on the original input, so a passage is kept only in the document with the smallest id.
    The output has one row per input row. Null or blank texts have zero words and an empty `kept_text`. Nothing
    is removed from rows with a null id, and rows that share an id are not deduplicated against each other.
    """
    spans = _find_duplicate_spans(docs, min_words, seed_words)
    spans_by_doc = spans.groupBy("key").agg(
        collect_set(struct("first_word", "n_words")).alias("spans")
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    ).asNondeterministic()
    rows = (
        pack_rows(docs, key=document_key())
        .join(spans_by_doc, "key", "left")
        .withColumn("cut", remove_spans_udf("row.text", "spans"))
    )
    return unpack_rows(
        rows,
        **{name: col("cut")[name] for name in ("n_words", "n_removed", "kept_text")},
    )
