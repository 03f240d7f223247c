"""Find benchmark passages in documents with a prefix-filtered set join.

A passage is a set of positional shingles. A document window of the same length that contains all but m of them must
contain at least one of any m + 1. Each passage is therefore indexed only by its *prefix*, the m + 1 shingles that are
rarest in the corpus, so common phrases generate no candidates. Candidates are kept only if the whole passage fits
within the document, and are then verified word by word.

The corpus is scanned twice: once to count the benchmark's shingles and once to match them. If the benchmark's measured
size is small enough, it is broadcast to every task to avoid shuffling the corpus. Otherwise `passage_join` is used.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tracelake.llm.batches import (
    ALPHANUMERIC_RULE,
    lengths_to_offsets,
    split_batches,
    chunk_by_weight,
    concat_ranges,
    sum_segments,
    split_words,
    word_count,
)
from tracelake.llm.passage_join import join_passages
from tracelake.llm.rows import attach, document_key, restore_columns
from tracelake.llm.shingles import hash_shingles, sliding_windows
from tracelake.plans.joins import skew_aware_join
from tracelake.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BROADCAST_BYTES = 8 * 1024 * 1024
VERIFY_BATCH_WORDS = 1_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Return `doc_id`, `n_words`, matched `item_ids` and matched word positions (`hit_words`) for each row of `docs`.

    Both arrays are sorted and may be empty. See `find_matching_documents` for the matching rules. Rows with null or
    duplicate ids are matched on their own text, and other columns are ignored.
    """
    word_counts = docs.select(
        "doc_id",
        document_key().alias("key"),
        word_count("text", ALPHANUMERIC_RULE).alias("n_words"),
    )
    joined = skew_aware_join(
        word_counts,
        find_matching_documents(docs, benchmark, **match_options),
        ["key"],
        ["doc_id"],
    )
    array_cols = (
        coalesce(name, array()).alias(name) for name in ("item_ids", "hit_words")
    )
    return joined.select("doc_id", "n_words", *array_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Other rows, including duplicates and null texts, are unchanged."""
    matches = find_matching_documents(docs, benchmark, **match_options).select(
        "key", lit(True).alias("matched")
    )
    joined = attach(docs, document_key(), matches, xxhash64("doc_id"))
    return joined.where("matched IS NULL").select(*restore_columns(docs))


def find_matching_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `key`, `item_ids` and zero-based `hit_words` for each document that contains a benchmark passage.

    `benchmark` needs the columns `item_id` and `text`. Words are runs of letters, digits and non-ASCII characters,
    with A-Z lowercased; null texts have no words. A passage is any `window_words` consecutive words of an item, or
    the whole item if it is shorter but has at least one word. It matches a document window when at least
    `min_containment` of its shingles occur at the same offsets; 1 requires an exact match.

    Items are deduplicated. An item with a null id contributes to `hit_words` but not `item_ids`. `broadcast_bytes`
    is the maximum benchmark size to broadcast and does not affect the result.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = benchmark.select("item_id", "text").distinct()
    texts = docs.select(document_key().alias("key"), "text")
    benchmark_bytes = items.agg(
        zeroifnull(F.sum(octet_length(concat_ws(" ", "item_id", "text"))))
    ).first()[0]
    join_strategy = (
        _match_with_broadcast_index
        if benchmark_bytes <= broadcast_bytes
        else join_passages
    )
    matches = join_strategy(texts, items, window_words, shingle_words, min_containment)
    agg_exprs = (
        sort_array(array_distinct(array_compact(flatten(collect_set(name))))).alias(
            name
        )
        for name in ("item_ids", "hit_words")
    )
    return matches.groupBy("key").agg(*agg_exprs)


def _match_with_broadcast_index(
    texts: DataFrame,
    items: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    passages = Passages(items.toArrow(), window_words, shingle_words)
    index = PrefixIndex(
        passages, _count_corpus_shingles(texts, passages), min_containment
    )
    key_type = dict(texts.dtypes)["key"]
    id_type = dict(items.dtypes)["item_id"]
    schema = f"key {key_type}, item_ids array<{id_type}>, hit_words array<bigint>"
    return materialize(texts.mapInArrow(index.match, schema))


class Passages:
    """Deduplicated benchmark passages, stored as ranges in a flat array of word ids, along with their shingle ids."""

    def __init__(self, items: pa.Table, window_words: int, shingle_words: int):
        words, text_offsets = split_words(
            items["text"].combine_chunks(), ALPHANUMERIC_RULE
        )
        self.vocabulary = words.unique()
        self.words = self.numbered(words)

        item_indices, starts, lengths = sliding_windows(text_offsets, window_words)
        passage_bytes = [
            self.words[start : start + length].tobytes()
            for start, length in zip(starts, lengths)
        ]
        passage_ids = (
            pa.array(passage_bytes, pa.large_binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        _, first_indices, n_items = np.unique(
            passage_ids, return_index=True, return_counts=True
        )
        item_indices = item_indices[np.argsort(passage_ids)]
        self.starts = starts[first_indices]
        self.lengths = lengths[first_indices]
        self.item_ids = items["item_id"].combine_chunks().take(item_indices)
        self.item_bounds = lengths_to_offsets(n_items)

        self.shingle_sizes = np.minimum(self.lengths, shingle_words)
        self.n_shingles = self.lengths - self.shingle_sizes + 1
        self.sizes_in_use = np.unique(self.shingle_sizes).tolist()
        positions = concat_ranges(self.starts, self.n_shingles)
        sizes = np.repeat(self.shingle_sizes, self.n_shingles)
        hashes = np.zeros(len(positions), np.uint64)
        for size in self.sizes_in_use:
            hashes[sizes == size] = hash_shingles(self.words, size)[
                positions[sizes == size]
            ]
        unique_hashes, self.shingles = np.unique(hashes, return_inverse=True)
        self.known_shingles = pd.Index(unique_hashes)

    def numbered(self, words: pa.Array) -> np.ndarray:
        """Encode words as vocabulary ids. Out-of-vocabulary words share the last id."""
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )

    def occurrences(self, word_ids: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find known shingles in `word_ids` and return a (3, n) array of positions, shingle ids and text indices."""
        matches = [np.empty((3, 0), np.int64)]
        for size in self.sizes_in_use:
            shingle_ids = self.known_shingles.get_indexer(hash_shingles(word_ids, size))
            positions = np.flatnonzero(shingle_ids >= 0)
            text_indices = np.searchsorted(text_offsets, positions, side="right") - 1
            matches.append(
                np.stack([positions, shingle_ids[positions], text_indices])[
                    :, positions + size <= text_offsets[text_indices + 1]
                ]
            )
        return np.concatenate(matches, axis=1)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each known shingle in a partition."""
        counts = np.zeros(len(self.known_shingles), np.int64)
        for chunk in split_batches(batches):
            words, text_offsets = split_words(chunk["text"], ALPHANUMERIC_RULE)
            np.add.at(
                counts, self.occurrences(self.numbered(words), text_offsets)[1], 1
            )
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    def contained(
        self, word_ids: np.ndarray, starts: np.ndarray, passage_ids: np.ndarray
    ) -> np.ndarray:
        """Count each passage's shingles that match by position in the corresponding `word_ids` window at `starts`."""
        lengths = self.lengths[passage_ids]
        n_shingles = self.n_shingles[passage_ids]
        mismatch_cumsum = lengths_to_offsets(
            word_ids[concat_ranges(starts, lengths)]
            != self.words[concat_ranges(self.starts[passage_ids], lengths)]
        )
        positions = concat_ranges(lengths_to_offsets(lengths)[:-1], n_shingles)
        is_match = (
            mismatch_cumsum[
                positions + np.repeat(self.shingle_sizes[passage_ids], n_shingles)
            ]
            == mismatch_cumsum[positions]
        )
        return sum_segments(is_match, lengths_to_offsets(n_shingles))


class PrefixIndex:
    """Inverted index from each shingle to the passages whose prefix contains it, with its offset in each passage."""

    def __init__(
        self, passages: Passages, frequencies: np.ndarray, min_containment: float
    ):
        self.passages = passages
        self.required = np.ceil(
            np.round(min_containment * passages.n_shingles, 9)
        ).astype(np.int64)
        passage_starts = lengths_to_offsets(passages.n_shingles)[:-1]
        passage_ids = np.repeat(np.arange(len(passage_starts)), passages.n_shingles)
        rarest_first = np.lexsort(
            (passages.shingles, frequencies[passages.shingles], passage_ids)
        )
        prefixes = rarest_first[
            concat_ranges(passage_starts, passages.n_shingles - self.required + 1)
        ]
        postings = prefixes[np.argsort(passages.shingles[prefixes])]
        self.posted = passage_ids[postings]
        self.offsets = postings - passage_starts[passage_ids[postings]]
        self.n_postings = np.bincount(
            passages.shingles[postings], minlength=len(frequencies)
        )
        self.posting_bounds = lengths_to_offsets(self.n_postings)
        self.words_to_verify = sum_segments(
            passages.lengths[self.posted], self.posting_bounds
        )

    def match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row for each text in the partition that contains a passage."""
        for chunk in split_batches(batches):
            words, text_offsets = split_words(chunk["text"], ALPHANUMERIC_RULE)
            coverage_deltas = np.zeros(len(words) + 1, np.int64)
            pairs = np.empty((2, 0), np.int64)
            for text_indices, starts, passage_ids in self._matches(
                self.passages.numbered(words), text_offsets
            ):
                np.add.at(coverage_deltas, starts, 1)
                np.add.at(
                    coverage_deltas, starts + self.passages.lengths[passage_ids], -1
                )
                pairs = np.unique(
                    np.concatenate([pairs, [text_indices, passage_ids]], axis=1), axis=1
                )
            if pairs.size:
                yield self._report(
                    chunk["key"],
                    text_offsets,
                    *pairs,
                    np.flatnonzero(coverage_deltas.cumsum()),
                )

    def _matches(
        self, word_ids: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield verified matches as (3, n) arrays of text indices, start positions and passage ids."""
        occurrences = self.passages.occurrences(word_ids, text_offsets)
        for chunk_slice in chunk_by_weight(
            self.words_to_verify[occurrences[1]], VERIFY_BATCH_WORDS
        ):
            positions, shingle_ids, text_indices = occurrences[:, chunk_slice]
            fan_out = self.n_postings[shingle_ids]
            postings = concat_ranges(self.posting_bounds[shingle_ids], fan_out)
            text_indices = np.repeat(text_indices, fan_out)
            passage_ids = self.posted[postings]
            starts = np.repeat(positions, fan_out) - self.offsets[postings]
            in_bounds = (starts >= text_offsets[text_indices]) & (
                starts + self.passages.lengths[passage_ids]
                <= text_offsets[text_indices + 1]
            )
            candidates = np.stack([text_indices, starts, passage_ids])[:, in_bounds]
            _, starts, passage_ids = candidates
            yield candidates[
                :,
                self.passages.contained(word_ids, starts, passage_ids)
                >= self.required[passage_ids],
            ]

    def _report(
        self,
        keys: pa.Array,
        text_offsets: np.ndarray,
        texts: np.ndarray,
        passage_ids: np.ndarray,
        hits: np.ndarray,
    ) -> pa.RecordBatch:
        matched_indices, n_passages = np.unique(texts, return_counts=True)
        item_starts = self.passages.item_bounds[passage_ids]
        n_items = self.passages.item_bounds[passage_ids + 1] - item_starts
        item_ids = self.passages.item_ids.take(concat_ranges(item_starts, n_items))
        hit_offsets = np.append(
            np.searchsorted(hits, text_offsets[matched_indices]), len(hits)
        )
        positions = hits - np.repeat(
            text_offsets[matched_indices], np.diff(hit_offsets)
        )
        return pa.record_batch(
            {
                "key": keys.take(matched_indices),
                "item_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_items)[lengths_to_offsets(n_passages)],
                    item_ids,
                ),
                "hit_words": pa.ListArray.from_arrays(hit_offsets, positions),
            }
        )


def _count_corpus_shingles(docs: DataFrame, passages: Passages) -> np.ndarray:
    """Return the corpus-wide frequency of each shingle in `passages`."""
    partition_counts = docs.select("text").mapInArrow(
        passages.count, "shingle bigint, n bigint"
    )
    totals = partition_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(passages.known_shingles), np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    return frequencies
