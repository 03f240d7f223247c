"""Build word vectors by random indexing and pool them into one vector per document.

Every word has a fixed, sparse *index vector* with four nonzero entries. Its spelling hashes to a +1 and a -1 in the
first half, and its shape (capitals, digits and punctuation at either end) to a +1 and a -1 in the second, so unseen
words still resemble words of the same shape. A word's *context vector* is the sum of its neighbours' index vectors
across the corpus. Words are hashed into a fixed number of buckets, which caps the model size at 8 MiB.
"""

import re
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.batches import (
    CASED_WHITESPACE_RULE,
    to_byte_buffer,
    split_batches,
    split_words,
)

NUM_BUCKETS = 2**15
HALF_DIM = 32
VECTOR_DIM = 2 * HALF_DIM
POOLED_DIM = VECTOR_DIM + HALF_DIM + 2
SIGNS = (1, -1, 1, -1)
_WORD_SHAPE_TABLE = re.sub(
    rb"[a-z\x80-\xff]",
    b"a",
    re.sub(rb"[A-Z]", b"A", re.sub(rb"[0-9]", b"0", bytes(range(256)))),
)


def fit_context_vectors(docs: DataFrame) -> np.ndarray:
    """Fit L2-normalized context vectors on the `text` column. Each task emits its partial sums once."""
    dim_cols = [f"d{i}" for i in range(VECTOR_DIM)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(NUM_BUCKETS * VECTOR_DIM, np.int64)
        for batch in split_batches(batches):
            buckets, nonzero_dims, offsets = _index_words(batch["text"])
            left = np.delete(np.arange(len(buckets)), offsets[offsets > 0] - 1)
            for word, neighbour in ((left, left + 1), (left + 1, left)):
                row_starts = buckets[word] * VECTOR_DIM
                for sign, dims in zip(SIGNS, nonzero_dims):
                    np.add.at(sums, row_starts + dims[neighbour], sign)
        sums = sums.reshape(NUM_BUCKETS, VECTOR_DIM)
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], names=["row", *dim_cols]
        )

    partial_sums = docs.select("text").mapInArrow(
        sum_partition, ", ".join(f"{name} bigint" for name in ["row", *dim_cols])
    )
    totals = (
        partial_sums.groupBy("row")
        .agg(*(F.sum(name).cast("float").alias(name) for name in dim_cols))
        .toArrow()
    )
    vectors = np.zeros((NUM_BUCKETS, VECTOR_DIM), np.float32)
    vectors[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_cols]
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool(texts: pa.Array, context_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pooled vector and word count of each text. Texts with no words get a zero vector.

    Each vector concatenates the mean context vector, the mean shape half of the index vectors, and two repetition
    features: the similarity of the spelling halves between adjacent words and between all word pairs.
    """
    buckets, nonzero_dims, offsets = _index_words(texts)
    spelling_plus, spelling_minus = nonzero_dims[:2]
    matches_next = (spelling_plus[1:] == spelling_plus[:-1]) & (
        spelling_minus[1:] == spelling_minus[:-1]
    )
    pooled = np.zeros((len(texts), POOLED_DIM), np.float32)
    for vector, (start, end) in zip(pooled, pairwise(offsets.tolist())):
        if n_words := end - start:
            plus_dims, minus_dims = (
                nonzero_dims[parity::2, start:end].ravel() for parity in (0, 1)
            )
            index_sum = np.bincount(plus_dims, minlength=VECTOR_DIM) - np.bincount(
                minus_dims, minlength=VECTOR_DIM
            )
            vector[:VECTOR_DIM] = (
                context_vectors.take(buckets[start:end], axis=0).sum(axis=0) / n_words
            )
            vector[VECTOR_DIM:-2] = index_sum[HALF_DIM:] / n_words
            vector[-2] = np.count_nonzero(matches_next[start : end - 1]) / n_words
            vector[-1] = (
                index_sum[:HALF_DIM] @ index_sum[:HALF_DIM] / 2 - n_words
            ) / n_words**2
    return pooled, np.diff(offsets)


def _index_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash bucket, the four nonzero dimensions of its index vector, and each text's offsets."""
    words, offsets = split_words(texts, CASED_WHITESPACE_RULE)
    encoded = words.dictionary_encode()
    word_bytes, byte_offsets = to_byte_buffer(encoded.dictionary)
    word_hashes = np.array(
        [
            zlib.crc32(word_bytes[start:end])
            for start, end in pairwise(byte_offsets.tolist())
        ],
        np.uint64,
    )
    char_classes = np.frombuffer(word_bytes.translate(_WORD_SHAPE_TABLE), np.uint8)
    first = byte_offsets[:-1]
    last = byte_offsets[1:] - 1
    shapes = (
        np.array([1 << 16, 1 << 8, 1], np.uint64)
        @ char_classes[[first, np.maximum(first, last - 1), last]]
    )
    nonzero_dims = np.concatenate(
        [_hash_to_index_pair(word_hashes), HALF_DIM + _hash_to_index_pair(shapes)]
    )
    word_ids = encoded.indices.to_numpy()
    return (
        (word_hashes % NUM_BUCKETS).astype(np.int64)[word_ids],
        nonzero_dims.take(word_ids, axis=1),
        offsets,
    )


def _hash_to_index_pair(keys: np.ndarray) -> np.ndarray:
    """Hash each key to two distinct indices in [0, HALF_DIM)."""
    hashes = keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    first = hashes % HALF_DIM
    return np.stack(
        [first, (first + 1 + hashes // HALF_DIM % (HALF_DIM - 1)) % HALF_DIM]
    ).astype(np.uint8)
