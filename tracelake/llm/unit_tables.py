"""Count text units, such as words or byte n-grams, across a corpus and sum their values per document.

A unit table grows with the corpus, so it stays distributed. Only a bounded number of the most frequent units, which
are also the only hot keys, are shipped to every task. The remaining units are looked up with a join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from tracelake.llm.batches import split_batches, sum_segments
from tracelake.session import materialize

MAX_COMMON_UNITS = 2**18
COUNTS_PER_TASK = 1_000_000

# Maps texts to a flat array of their units and each text's offsets into that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class UnitTable:
    """Materialized `rows` of `unit`, `occurrences` and double `values` columns, with the splitter for those units."""

    split: Splitter
    rows: DataFrame
    values: Sequence[str]


def count_units(
    docs: DataFrame, split: Splitter, unit_type: str, is_training: Column
) -> DataFrame:
    """Count each `unit` in `text`, across all rows (`occurrences`) and in training rows only (`seen`)."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("unit", use_threads=False)
            .aggregate([("n", "sum"), ("seen", "sum")])
        )
        return sums.select(["unit", "n_sum", "seen_sum"]).rename_columns(
            ["unit", "n", "seen"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            units, offsets = split(batch["text"])
            encoded = units.dictionary_encode()
            training_mask = np.repeat(
                batch["learn"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counts = np.bincount(
                2 * encoded.indices.to_numpy() + training_mask,
                minlength=2 * len(encoded.dictionary),
            )
            buffer.append(
                pa.table(
                    {
                        "unit": encoded.dictionary,
                        "n": counts[0::2] + counts[1::2],
                        "seen": counts[1::2],
                    }
                )
            )
            if sum(map(len, buffer)) > COUNTS_PER_TASK:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > 0.75 * COUNTS_PER_TASK:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    flagged = docs.select("text", coalesce(is_training, lit(False)).alias("learn"))
    partial_counts = flagged.mapInArrow(
        count_partition, f"unit {unit_type}, n bigint, seen bigint"
    )
    return partial_counts.groupBy("unit").agg(
        F.sum("n").alias("occurrences"), F.sum("seen").alias("seen")
    )


def sum_unit_values(
    docs: DataFrame,
    tables: Sequence[UnitTable],
    max_common_units: int = MAX_COMMON_UNITS,
) -> DataFrame:
    """Return one row per input row, with `doc_id` and each table's value columns summed over the units in `text`."""
    thresholds = [
        _find_min_common_bucket(table.rows, max_common_units) for table in tables
    ]
    lookups = [
        (
            table.split,
            table.rows.filter(_frequency_bucket() >= threshold)
            .select("unit", *table.values)
            .toArrow(),
        )
        for table, threshold in zip(tables, thresholds)
    ]

    def sum_common_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            columns = {"doc_id": batch["doc_id"]}
            for i, (split, common) in enumerate(lookups):
                units, offsets = split(batch["text"])
                indices = (
                    pc.index_in(units, common["unit"]).fill_null(len(common)).to_numpy()
                )
                rare_positions = np.flatnonzero(indices == len(common))
                columns[f"rare_{i}"] = pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, offsets), units.take(rare_positions)
                )
                for name in common.column_names[1:]:
                    columns[name] = sum_segments(
                        np.append(common[name].to_numpy(), 0).take(indices), offsets
                    )
            yield pa.record_batch(columns)

    texts = docs.select("doc_id", "text")
    fields = [f"doc_id {texts.dtypes[0][1]}"]
    for i, table in enumerate(tables):
        fields += [
            f"rare_{i} array<{dict(table.rows.dtypes)['unit']}>",
            *(f"{name} double" for name in table.values),
        ]
    partial_sums = texts.mapInArrow(sum_common_values, ", ".join(fields))
    partial_sums = materialize(
        partial_sums.withColumn("row_no", monotonically_increasing_id())
    )

    value_cols = [name for table in tables for name in table.values]
    terms = [partial_sums.select("row_no", "doc_id", *value_cols)]
    for i, (table, threshold) in enumerate(zip(tables, thresholds)):
        rare_units = partial_sums.select("row_no", explode(f"rare_{i}").alias("unit"))
        terms.append(
            rare_units.join(
                table.rows.filter(_frequency_bucket() < threshold), "unit"
            ).select("row_no", *table.values)
        )
    all_terms = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), terms
    )
    sums = (F.sum(name).alias(name) for name in value_cols)
    return (
        all_terms.groupBy("row_no")
        .agg(F.max("doc_id").alias("doc_id"), *sums)
        .drop("row_no")
    )


def _frequency_bucket() -> Column:
    """Map a unit's occurrence count to one of at most 512 log-scale buckets."""
    return floor(8 * log2("occurrences"))


def _find_min_common_bucket(unit_counts: DataFrame, max_common_units: int) -> int:
    """Return the lowest frequency bucket with at most `max_common_units` units in or above it."""
    buckets = sorted(
        unit_counts.groupBy(_frequency_bucket()).count().collect(), reverse=True
    )
    totals = accumulate(n_units for _, n_units in buckets)
    return next(
        (
            bucket + 1
            for (bucket, _), total in zip(buckets, totals)
            if total > max_common_units
        ),
        0,
    )
