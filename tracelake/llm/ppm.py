"""Prediction by partial matching (Cleary and Witten, 1984) with escape method C and exclusion (Moffat, 1990).

Each byte is predicted from the longest observed context. If it never followed that context, the model encodes an
escape and backs off to the next shorter context, excluding the bytes that the longer one has ruled out.

Each node of the context trie is an n-gram: the context bytes and the predicted byte packed into one integer, with the
last byte least significant. The trie is partitioned below its second level. The top has at most 65,536 nodes and is
sent to every task; each subtree (the n-grams whose contexts end in the same two bytes) is processed by a single task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tracelake.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from tracelake.llm.unit_tables import UnitTable, count_units
from tracelake.session import materialize, materialized

ORDER = 4
MAX_ORDER = 6
# Neither byte occurs in UTF-8. START pads the context at the start of a text; END is encoded as its terminator.
START, END = b"\xfe", b"\xff"
ALPHABET_SIZE = 255


def train_ppm(docs: DataFrame, is_train: Column, order: int = ORDER) -> UnitTable:
    """Train on the rows matching `is_train` and return the code length in `bits` of every n-gram in `docs`."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    split_fn = partial(split_grams, order=order)
    with materialized(count_units(docs, split_fn, "bigint", is_train)) as counts:
        bigrams = (
            counts.groupBy(expr("unit & 65535").alias("unit"))
            .agg(F.sum("seen").alias("seen"))
            .toArrow()
        )
        top_levels = _build_trie_levels(
            [], bigrams["unit"].to_numpy(), bigrams["seen"].to_numpy(), order=1
        )

        def score_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "subtree"):
                ngrams = batch["unit"].to_numpy()
                bits = _compute_code_lengths(
                    _build_trie_levels(
                        top_levels, ngrams, batch["seen"].to_numpy(), order
                    ),
                    ngrams,
                )
                yield from batch.select(["unit", "occurrences"]).append_column(
                    "bits", pa.array(bits)
                ).to_batches()

        partitioned_df = counts.withColumn(
            "subtree", expr("shiftright(unit, 8) & 65535")
        ).repartition("subtree")
        sorted_df = partitioned_df.sortWithinPartitions("subtree")
        scored_df = sorted_df.mapInArrow(
            score_subtrees, "unit bigint, occurrences bigint, bits double"
        )
        return UnitTable(split_fn, materialize(scored_df), ["bits"])


def split_grams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Split each text into one n-gram per byte plus one for END. A-Z is lowercased and null is treated as empty."""
    padded = [START * order + text.lower() + END for text in as_bytes(texts)]
    lengths = np.array([len(text) for text in padded], np.int64)
    byte_windows = np.ndarray(
        lengths.sum(), ">i8", bytes(7) + b"".join(padded), strides=1
    )
    is_predicted = np.ones(len(byte_windows), bool)
    is_predicted[
        concat_ranges(lengths_to_offsets(lengths)[:-1], np.full(len(padded), order))
    ] = False
    return pa.array(
        _truncate_ngrams(byte_windows, order)[is_predicted]
    ), lengths_to_offsets(lengths - order)


class _SumsByKey:
    """Lookup table of values summed by key. Missing keys return 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        self.keys = unique_keys
        self.sums = np.bincount(inverse, values, len(unique_keys))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.where(
            np.append(self.keys, -1)[indices] == keys,
            np.append(self.sums, 0)[indices],
            0,
        )


class _Level:
    """Trie nodes of one order: n-gram counts, plus the total count and number of distinct symbols per context.

    `excluded` is the count of those symbols in the next shorter context, subtracted from its total after an escape.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        lower_level: "_Level | None",
    ):
        self.order = order
        self.counts = _SumsByKey(_truncate_ngrams(ngrams, order), counts)
        nodes = self.counts.keys
        self.totals = _SumsByKey(nodes >> 8, self.counts.sums)
        self.symbols = _SumsByKey(nodes >> 8, np.ones(len(nodes)))
        weights = (
            lower_level.counts[_truncate_ngrams(nodes, order - 1)]
            if lower_level
            else np.ones(len(nodes))
        )
        self.excluded = _SumsByKey(nodes >> 8, weights)


def _build_trie_levels(
    base_levels: list[_Level], ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[_Level]:
    """Return `base_levels` extended up to `order` with levels built from `ngrams`."""
    levels = list(base_levels)
    while len(levels) <= order:
        levels.append(
            _Level(
                ngrams[counts > 0],
                counts[counts > 0],
                len(levels),
                levels[-1] if levels else None,
            )
        )
    return levels


def _compute_code_lengths(levels: list[_Level], ngrams: np.ndarray) -> np.ndarray:
    bits = np.zeros(len(ngrams))
    is_unmatched = np.ones(len(ngrams), bool)
    excluded_count = excluded_symbols = np.zeros(len(ngrams))
    for level in reversed(levels):
        nodes = _truncate_ngrams(ngrams, level.order)
        count = level.counts[nodes]
        n_symbols = level.symbols[nodes >> 8]
        escape_count = n_symbols - excluded_symbols
        total = level.totals[nodes >> 8] - excluded_count + escape_count
        emits_code = is_unmatched & (escape_count > 0)
        bits[emits_code] -= np.log2(
            np.where(count > 0, count, escape_count)[emits_code] / total[emits_code]
        )
        is_unmatched &= count == 0
        excluded_count = level.excluded[nodes >> 8]
        excluded_symbols = n_symbols
    bits[is_unmatched] += np.log2(
        np.maximum(ALPHABET_SIZE - excluded_symbols[is_unmatched], 1)
    )
    return bits


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (256 ** (order + 1) - 1)
