"""Shuffle-based set similarity join with prefix filtering, for benchmarks that are too large to broadcast.

Passages, frequencies and postings all stay distributed, and the corpus is scanned twice regardless of benchmark size.
Tasks receive only a fixed-size Bloom filter, which passes every target shingle and rejects most others. A more
saturated filter increases shuffle volume but does not affect the results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tracelake.llm.batches import (
    ALPHANUMERIC_RULE,
    as_bytes,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    split_words,
)
from tracelake.llm.shingles import hash_shingles, sliding_windows
from tracelake.plans.joins import skew_aware_join
from tracelake.session import materialize, materialized

SCREEN_BITS = 2**27
PROBES_PER_SLICE = 100_000
ROWS_PER_BATCH = 10_000


def join_passages(
    texts: DataFrame,
    items: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    """Match passages of `items` against `texts`, returning the text's `key`, `item_ids` and `hit_words` per match."""
    item_passages = materialize(_extract_passages(items, window_words, shingle_words))
    passages = item_passages.select(
        "passage",
        "shingles",
        least(F.size("passage"), lit(shingle_words)).alias("shingle_size"),
        ceil(F.round(min_containment * F.size("shingles"), 9)).alias("required"),
    )
    passages = materialize(passages.distinct())
    shingle_sizes = passages.agg(collect_set("shingle_size")).first()[0]
    postings = materialize(_build_prefix_postings(passages, texts, shingle_sizes))
    with materialized(
        _build_probes(texts, postings, shingle_sizes, reach=window_words - 1)
    ) as probes:
        matches = materialize(_verify_candidates(_join_candidates(probes, postings)))

    matched_passages = skew_aware_join(
        item_passages,
        matches.select("passage").distinct(),
        ["passage"],
        ["item_id"],
        "inner",
    )
    items_by_passage = matched_passages.groupBy("passage").agg(
        collect_set("item_id").alias("item_ids")
    )
    return skew_aware_join(matches, items_by_passage, ["passage"], ["key"]).select(
        "key", "item_ids", "hit_words"
    )


def _extract_passages(
    items: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Split each item's text into sliding windows, returning `item_id`, the `passage` words and their `shingles`."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, word_hashes, offsets = _tokenize_and_hash(batch["text"])
            row_indices, starts, lengths = sliding_windows(offsets, window_words)
            shingle_sizes = np.minimum(lengths, shingle_words)
            for size in np.unique(shingle_sizes).tolist():
                shingles = pa.array(hash_shingles(word_hashes, size).view(np.int64))
                for indices in _iter_batches(np.flatnonzero(shingle_sizes == size)):
                    yield pa.record_batch(
                        {
                            "item_id": batch["item_id"].take(row_indices[indices]),
                            "passage": _gather_slices(
                                words, starts[indices], lengths[indices]
                            ),
                            "shingles": _gather_slices(
                                shingles, starts[indices], lengths[indices] - size + 1
                            ),
                        }
                    )

    id_type = dict(items.dtypes)["item_id"]
    return items.mapInArrow(
        extract, f"item_id {id_type}, passage array<string>, shingles array<bigint>"
    )


def _build_prefix_postings(
    passages: DataFrame, texts: DataFrame, shingle_sizes: list[int]
) -> DataFrame:
    """Index each passage by its rarest shingles, with `offset` and `frequency`, omitting those absent from `texts`."""
    exploded = passages.select("*", posexplode("shingles").alias("offset", "shingle"))
    frequencies = (
        _build_probes(texts, exploded, shingle_sizes, reach=0)
        .groupBy("shingle")
        .agg(count("*").alias("frequency"))
    )
    rarest_first = Window.partitionBy("passage").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    ranked = skew_aware_join(
        exploded, frequencies, ["shingle"], ["passage"]
    ).withColumn("rank", row_number().over(rarest_first))
    return ranked.filter(
        "rank <= size(shingles) - required + 1 AND frequency > 0"
    ).drop("shingles", "rank")


def _build_probes(
    texts: DataFrame, target_shingles: DataFrame, shingle_sizes: list[int], reach: int
) -> DataFrame:
    """Return `key`, `position` and `shingle` for each target shingle occurrence, plus Bloom filter false positives.

    `context` holds the words within `reach` of the position, and `before` is the number that precede it.
    """
    bloom_filter = _build_bloom_filter(target_shingles)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, word_hashes, offsets = _tokenize_and_hash(batch["text"])
            for size in shingle_sizes:
                shingles = hash_shingles(word_hashes, size).view(np.int64)
                filter_hits = (
                    bloom_filter[shingles % SCREEN_BITS // 64] >> (shingles % 64) & 1
                )
                for positions in _iter_batches(np.flatnonzero(filter_hits)):
                    row_indices = np.searchsorted(offsets, positions, side="right") - 1
                    in_bounds = positions + size <= offsets[row_indices + 1]
                    positions = positions[in_bounds]
                    row_indices = row_indices[in_bounds]
                    starts = np.maximum(positions - reach, offsets[row_indices])
                    ends = np.minimum(positions + reach + 1, offsets[row_indices + 1])
                    yield pa.record_batch(
                        {
                            "key": batch["key"].take(row_indices),
                            "position": positions - offsets[row_indices],
                            "shingle": shingles[positions],
                            "before": positions - starts,
                            "context": _gather_slices(words, starts, ends - starts),
                        }
                    )

    key_type = dict(texts.dtypes)["key"]
    schema = f"key {key_type}, position bigint, shingle bigint, before bigint, context array<string>"
    return texts.mapInArrow(probe, schema)


def _build_bloom_filter(target_shingles: DataFrame) -> np.ndarray:
    """Build a Bloom filter of `SCREEN_BITS` bits in 64-bit blocks, setting one bit per `shingle`."""
    block = shiftright(pmod("shingle", lit(SCREEN_BITS)), 6).alias("block")
    bitmasks = (
        target_shingles.groupBy(block)
        .agg(expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(SCREEN_BITS // 64, np.int64)
    bloom_filter[bitmasks["block"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter


def _join_candidates(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Join on shingle, salting the probes of frequent shingles and replicating their postings for each salt value."""
    postings = postings.withColumn("slices", ceil(col("frequency") / PROBES_PER_SLICE))
    hot_keys = postings.filter("slices > 1").select("shingle", "slices").distinct()
    salt = pmod(xxhash64("key", "position"), coalesce("slices", lit(1)))
    salted_probes = (
        skew_aware_join(probes, hot_keys, ["shingle"], ["key"])
        .withColumn("slice", salt)
        .drop("slices")
    )
    replicated_postings = postings.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    return salted_probes.join(replicated_postings, ["shingle", "slice"])


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return `key`, `passage` and `hit_words` where the passage fits in the text and enough aligned shingles match."""
    start = expr("int(before - offset)")
    length = F.size("passage")
    size = col("shingle_size")
    in_bounds = (start >= 0) & (start + length <= F.size("context"))
    positions = sequence(lit(1), length - size + 1)
    matched_positions = F.filter(
        positions,
        lambda i: F.slice("context", start + i, size) == F.slice("passage", i, size),
    )
    match_start = col("position") - col("offset")
    matches = candidates.filter(
        when(in_bounds, F.size(matched_positions)) >= col("required")
    )
    return matches.select(
        "key",
        "passage",
        sequence(match_start, match_start + length - 1).alias("hit_words"),
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened words of all texts, their hashes (stable across tasks) and each text's offsets."""
    words, offsets = split_words(texts, ALPHANUMERIC_RULE)
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )
    return words.cast(pa.string()), hashes[encoded.indices.to_numpy()], offsets


def _gather_slices(
    values: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), values.take(concat_ranges(starts, lengths))
    )


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + ROWS_PER_BATCH]
        for start in range(0, len(rows), ROWS_PER_BATCH)
    )
