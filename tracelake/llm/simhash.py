"""Near-duplicate detection with SimHash: texts that share most shingles get fingerprints that share most bits."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tracelake.llm.batches import as_bytes
from tracelake.llm.components import connected_components
from tracelake.llm.pivot_tables import find_spanning_edges
from tracelake.llm.rows import attach, document_key, restore_columns
from tracelake.plans.joins import skew_aware_join
from tracelake.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its XXH64 shingle hashes, including duplicates.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words` is one shingle; a
    text that is null or has no words returns 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in as_bytes(texts)],
            pa.int64(),
        )

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **grid_options: int
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `group_size` for each row of `docs`, ignoring other columns.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the connected component. Texts without words are treated like any others. Duplicate rows are each
    returned and counted. `component_id` is null only if every id in the group is null. `grid_options` are passed to
    `find_spanning_edges`.
    """
    members = _assign_groups(docs, shingle_words, max_distance, grid_options)
    return members.select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **grid_options: int
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then of the whole row.
    """
    members = _assign_groups(docs, shingle_words, max_distance, grid_options).filter(
        "group_size > 1"
    )
    key_counts = members.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )
    flagged_df = attach(docs, document_key(), duplicate_keys, xxhash64("doc_id"))
    unique_df = flagged_df.filter("stays IS NULL").select(*restore_columns(docs))
    if duplicate_keys.filter("stays").isEmpty():
        return unique_df
    row = struct(*restore_columns(docs))
    deduped_df = (
        flagged_df.filter("stays")
        .groupBy("key")
        .agg(min_by(row, xxhash64(to_json(row))).alias("row"))
    )
    return unique_df.union(deduped_df.select("row.*"))


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, grid_options: dict[str, int]
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's canonical key (`first`) and `group_size`.

    Fingerprints are deduplicated before the search, so exact duplicates add only one row to it.
    """
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    hashed_df = docs.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    hashed_df = materialize(hashed_df)
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), count("*").alias("copies")
        )
    )

    components = connected_components(
        find_spanning_edges(distinct_df, max_distance, **grid_options)
    ).toDF("fingerprint", "component")
    duplicates = distinct_df.join(components, "fingerprint", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    groups = duplicates.groupBy("component").agg(
        F.min("rank")["key"].alias("first"), F.sum("copies").alias("group_size")
    )
    group_lookup = skew_aware_join(
        duplicates.select("fingerprint", "component"),
        groups,
        ["component"],
        ["fingerprint"],
    )

    members = skew_aware_join(
        hashed_df, group_lookup.drop("component"), ["fingerprint"], ["key"]
    )
    return members.withColumns(
        {
            "first": coalesce("first", "key"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
