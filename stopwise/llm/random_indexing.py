"""Learn word vectors by random indexing and pool them into one feature vector per document.

Every term has a fixed sparse index vector of +1 and -1 entries. A term's learned vector is the sum of
its neighbours' index vectors across the corpus, so terms used in similar contexts get similar
vectors. Each word yields two terms: its spelling and its word shape (case, punctuation and length),
which generalizes to rare words. Terms are hashed into a fixed number of slots, so the table has
the same size (under 5 MB) for any vocabulary and can be sent to every task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from stopwise.llm.batches import to_binary_array, flatten_text_bytes, iter_text_slices
from stopwise.llm.words import Words, mix64

SPELLING_SLOTS = 1 << 15
WORD_SHAPE_SLOTS = 1 << 12
SLOTS = SPELLING_SLOTS + WORD_SHAPE_SLOTS
DIMENSIONS = 32
NUM_FEATURES = 4 * DIMENSIONS + 4

# Per-task tables are split into pages and summed in two stages. The first stage combines groups of _FAN_IN tasks.
_NUM_PAGES = 64
_FAN_IN = 1024


def _byte_classes() -> np.ndarray:
    """Map lowercase, uppercase, digit and non-ASCII bytes to one class each. Other bytes map to themselves."""
    classes = np.minimum(np.arange(256, dtype=np.uint64), np.uint64(0x80))
    for first, last in (b"az", b"AZ", b"09"):
        classes[first : last + 1] = first
    return classes


_BYTE_CLASSES = _byte_classes()


def _compute_term_slots(
    words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots for each word's spelling and shape."""
    first, last = words.starts, words.ends - 1
    word_shapes = np.minimum((last - first) // 3, 5).astype(np.uint64)
    for offsets in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        word_shapes = word_shapes << np.uint64(8) | _BYTE_CLASSES[words.data[offsets]]
    spelling_slots = (hashes & np.uint64(SPELLING_SLOTS - 1)).astype(np.intp)
    return spelling_slots, SPELLING_SLOTS + (
        mix64(word_shapes) & np.uint64(WORD_SHAPE_SLOTS - 1)
    ).astype(np.intp)


def _compute_context_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Dimensions of the +1 and -1 entries in each slot's index vector, with one set per context direction.
    index_dims = (
        (mix64(np.arange(4 * SLOTS, dtype=np.uint64)) % DIMENSIONS)
        .astype(np.uint8)
        .reshape(2, 2, SLOTS)
    )
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            words = Words.of(texts)
            bigram_starts, _ = words.windows(2)
            for slots in _compute_term_slots(words, words.hashes()):
                left = slots[bigram_starts]
                right = slots[bigram_starts + 1]
                for (positive_dims, negative_dims), term, neighbour in zip(
                    index_dims, (left, right), (right, left)
                ):
                    np.add.at(sums, term * DIMENSIONS + positive_dims[neighbour], 1)
                    np.add.at(sums, term * DIMENSIONS + negative_dims[neighbour], -1)
    pages = to_binary_array(sums, np.arange(_NUM_PAGES + 1) * (len(sums) // _NUM_PAGES))
    yield pa.record_batch({"page": np.arange(_NUM_PAGES), "sums": pages}).filter(
        sums.reshape(_NUM_PAGES, -1).any(axis=1)
    )


def _sum_pages(pages: pa.Table) -> pa.Table:
    total = (
        flatten_text_bytes(pages["sums"].combine_chunks())[0]
        .view(np.int64)
        .reshape(len(pages), -1)
        .sum(axis=0)
    )
    return pa.table({"page": pages["page"][:1], "sums": [total.tobytes()]})


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector for each slot in one pass over the corpus. Slots with no neighbours get a zero vector."""
    schema = "page long, sums binary"
    pages = (
        docs.select("text")
        .mapInArrow(_compute_context_sums, schema)
        .withColumn("lot", floor(spark_partition_id() / _FAN_IN))
        .groupBy("page", "lot")
        .applyInArrow(_sum_pages, schema)
        .groupBy("page")
        .applyInArrow(_sum_pages, schema)
    )
    vectors = np.zeros((_NUM_PAGES, SLOTS * DIMENSIONS // _NUM_PAGES))
    for page, sums in pages.collect():
        vectors[page] = np.frombuffer(sums, np.int64)
    vectors = vectors.reshape(SLOTS, DIMENSIONS)
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute NUM_FEATURES features over each full text. Texts with no words get all zeros.

    The features are the mean and standard deviation of the word vectors, plus statistics lost in averaging:
    word count, distinct-word ratio and the similarity of adjacent vectors.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    slots = np.column_stack(_compute_term_slots(words, hashes))
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for row in np.flatnonzero(words.counts):
        doc_slice = slice(words.offsets[row], words.offsets[row + 1])
        word_vectors = vectors.take(slots[doc_slice].ravel(), axis=0).reshape(
            -1, 2 * DIMENSIONS
        )
        n_words = len(word_vectors)
        weights = np.full(n_words, 1 / n_words, np.float32)
        mean = weights @ word_vectors
        std = np.sqrt(
            np.maximum(weights @ np.square(word_vectors) - np.square(mean), 0)
        )
        adjacent_similarity = np.vdot(word_vectors[1:], word_vectors[:-1]) / n_words
        distinct_ratio = (
            1 + np.count_nonzero(np.diff(np.sort(hashes[doc_slice])))
        ) / n_words
        features[row] = np.concatenate(
            [
                mean,
                std,
                [np.log1p(n_words), n_words**-0.5, distinct_ratio, adjacent_similarity],
            ]
        )
    return features
