"""Vectorized helpers for processing Arrow batches within a task using bounded memory."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

CHUNK_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to `CHUNK_BYTES`, unless the session already sets a limit.

    By default a batch can reach 64 MiB, and each task holds several copies of it off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(CHUNK_BYTES))


def build_translation_table(separator_pattern: bytes, lower_case: bool = True) -> bytes:
    """Build a table that maps ASCII bytes matching `separator_pattern` to spaces and optionally lowercases A-Z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if lower_case else table


LOWERCASE_WHITESPACE_RULE = build_translation_table(rb"[\x20\x09-\x0D]")
CASED_WHITESPACE_RULE = build_translation_table(rb"[\x20\x09-\x0D]", lower_case=False)
ALPHANUMERIC_RULE = build_translation_table(rb"[^0-9A-Za-z\x80-\xFF]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` delimited by `offsets`. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), np.result_type(values, np.int64))
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices whose total weight, excluding the last item, is below `limit`."""
    chunk_ids = lengths_to_offsets(weights)[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of whole texts, small enough for their working arrays to fit in the CPU cache."""
    return chunk_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by the byte size of its `text` column."""
    for batch in batches:
        for chunk_slice in chunk_texts(batch["text"]):
            yield batch[chunk_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Regroup batches so that no key spans two output tables. Input must be sorted by the numeric `key_col`."""
    pending_batches = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield pa.Table.from_batches([*pending_batches, batch[:last_key_start]])
            pending_batches = []
        pending_batches.append(batch[last_key_start:])
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def to_byte_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of each text, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, rule: bytes = LOWERCASE_WHITESPACE_RULE
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat word array and the offsets of each text. Null texts produce no words."""
    data, offsets = to_byte_buffer(texts)
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data.translate(rule))
    )
    token_lists = pc.ascii_split_whitespace(normalized)
    is_word = pc.binary_length(token_lists.values).to_numpy() > 0
    return (
        token_lists.values.filter(is_word),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def word_count(text: Column | str, rule: bytes = LOWERCASE_WHITESPACE_RULE) -> Column:
    """Count the words in `text`, returning 0 for null."""

    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(text.translate(rule).split()) for text in as_bytes(texts)], pa.int64()
        )

    # Make the count non-nullable. Otherwise a join on it adds a filter that reruns the UDF in a second Python worker.
    return coalesce(count_words(text), lit(0))
