"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Similar vectors rank the pivots in a similar order. Each vector is therefore represented by its nearest pivots, nearest
first, and added to each pivot's posting list with that pivot's position. A query reads only the posting lists of its
own nearest pivots, ranks vectors by Spearman's footrule distance, and reranks the top ones by exact cosine similarity.

Entries are ordered by nearest pivot and split into equal-sized shards, so duplicate vectors or a hot pivot are spread
over many shards instead of skewing one task. A query probes only the shards of its `reach` nearest pivots, and each
shard processes its queries in blocks. `reach` is calibrated: the more the vectors cluster, the fewer shards are read.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    isnotnull,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from tracelake.llm.batches import lengths_to_offsets, concat_ranges
from tracelake.plans.joins import skew_aware_join
from tracelake.session import materialize, materialized

N_PIVOTS = 512
PREFIX_LENGTH = 64
SHARD_ROWS = 16_384
BLOCK_ROWS = 8_192
FIRST_PASS_FRACTION = 0.03
MIN_RERANKED = 64
CALIBRATION_QUERIES = 200
CALIBRATION_COVERAGE = 0.995
RANK_BATCH_ROWS = 2_048
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PermutationIndex:
    """An index of pivots and materialized `entries`, each with a `vec_id`, a `vector` and its `nearest` pivots."""

    pivots: np.ndarray
    prefix: int
    entries: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        first_share: float = FIRST_PASS_FRACTION,
        shard_rows: int = SHARD_ROWS,
        block_rows: int = BLOCK_ROWS,
        reach: int | None = None,
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and cosine `score` for up to `k` nearest neighbours of each query.

        Queries are cleaned as in `build_index`. The entry with the query's own id is excluded, and ties are broken by
        the smaller id. There is no fixed candidate limit: the top `first_share` fraction of a shard is reranked, and
        the count doubles until the top `k` stop changing. A query probes the shards of its `reach` nearest pivots,
        defaulting to `measured_reach`. With `first_share=1` it probes all shards by default, and the result is exact.
        """
        n_pivots = len(self.pivots)
        layout = _ShardLayout(self.entries, n_pivots, shard_rows)
        if reach is None:
            reach = (
                self.measured_reach(queries, k)
                if first_share < 1 and layout.n_shards > 1
                else n_pivots
            )
        encoded_queries = _with_nearest_pivots(
            _clean_embeddings(queries), self.pivots, max(self.prefix, reach)
        )
        routing = {
            "shard": layout.shards_of(F.slice("nearest", 1, reach)),
            "nearest": F.slice("nearest", 1, self.prefix),
        }
        probes = materialize(encoded_queries.withColumns(routing)).withColumn(
            "shard", explode("shard")
        )
        block_counts = materialize(
            probes.groupBy("shard").agg(ceil(F.count("*") / block_rows).alias("blocks"))
        )

        def search_shard(entries: pa.Table, block: pa.Table) -> pa.Table:
            if not len(entries) or not len(block):
                return _NEIGHBOURS_SCHEMA.empty_table()
            return _Shard(entries, n_pivots).search(block, k, first_share)

        def group_by_block(df: DataFrame, block: Column) -> GroupedData:
            joined = skew_aware_join(df, block_counts, ["shard"], ["vec_id"], "inner")
            return (
                joined.withColumn("block", block)
                .drop("blocks")
                .groupBy("shard", "block")
            )

        all_blocks = explode(sequence(lit(0), col("blocks") - 1))
        shards = group_by_block(
            self.entries.withColumn("shard", layout.own_shard()), all_blocks
        )
        cogrouped = shards.cogroup(
            group_by_block(probes, pmod(F.hash("vec_id"), "blocks"))
        )
        neighbours = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return neighbours.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def measured_reach(
        self,
        queries: DataFrame,
        k: int,
        sample_queries: int = CALIBRATION_QUERIES,
        coverage: float = CALIBRATION_COVERAGE,
    ) -> int:
        """Estimate how many pivots a query must probe to cover a `coverage` fraction of its `k` true neighbours.

        Runs an exact search over all entries for a hash-based sample of `sample_queries` queries.
        """
        sample = materialize(
            _clean_embeddings(queries)
            .orderBy(F.hash("vec_id"), "vec_id")
            .limit(sample_queries)
        )
        exact = self.search(
            sample.withColumnRenamed("vector", "embedding"), k, first_share=1
        )
        rankings = _with_nearest_pivots(
            sample, self.pivots, len(self.pivots)
        ).withColumnRenamed("vec_id", "query_id")
        joined = exact.join(
            self.entries.select("vec_id", _nearest_pivot().alias("home")), "vec_id"
        ).join(rankings, "query_id")
        required_pivots = joined.agg(
            percentile(array_position("nearest", col("home")), coverage)
        ).first()[0]
        return math.ceil(required_pivots or len(self.pivots))


def build_index(
    embeddings: DataFrame, n_pivots: int = N_PIVOTS, prefix_length: int = PREFIX_LENGTH
) -> PermutationIndex:
    """Sample `n_pivots` rows as pivots and index each `vec_id` by the `prefix_length` nearest to its `embedding`.

    Rows are dropped if the id is null, or if the vector is null, zero or contains a null or non-finite value. Duplicate
    ids keep the lexicographically smallest vector. Shorter vectors are zero-padded. Other columns are ignored.
    """
    with materialized(_clean_embeddings(embeddings)) as vectors:
        sample = vectors.orderBy(xxhash64("vec_id")).limit(n_pivots).toArrow()
        pivots = np.unique(_to_unit_vectors(sample["vector"]), axis=0)
        return PermutationIndex(
            pivots,
            prefix_length,
            materialize(_with_nearest_pivots(vectors, pivots, prefix_length)),
        )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


class _ShardLayout:
    """Range partitioning of entries into equal-sized shards, ordered by nearest pivot and then by hash."""

    def __init__(self, entries: DataFrame, n_pivots: int, shard_rows: int):
        counts = dict(entries.groupBy(_nearest_pivot()).count().collect())
        offsets = lengths_to_offsets(
            [counts.get(pivot, 0) for pivot in range(n_pivots)]
        )
        self.bounds = lit(offsets)
        self.n_entries = max(1, int(offsets[-1]))
        self.n_shards = math.ceil(self.n_entries / shard_rows)

    def own_shard(self) -> Column:
        """Return the shard an entry is assigned to."""
        start = get(self.bounds, _nearest_pivot())
        end = get(self.bounds, _nearest_pivot() + 1)
        return self._shard_at(start + pmod(xxhash64("vec_id"), end - start))

    def shards_of(self, pivots: Column) -> Column:
        """Return the shards containing entries whose nearest pivot is in `pivots`."""

        def shard_range(pivot: Column) -> Column:
            first = get(self.bounds, pivot)
            last = get(self.bounds, pivot + 1) - 1
            return sequence(self._shard_at(first), self._shard_at(last))

        return array_distinct(flatten(transform(pivots, shard_range)))

    def _shard_at(self, position: Column) -> Column:
        return floor(position * (self.n_shards / self.n_entries))


class _Shard:
    """One shard's entries, sorted by id, with a posting list of rows and positions for each pivot."""

    def __init__(self, entries: pa.Table, n_pivots: int):
        entries = entries.sort_by("vec_id")
        self.ids = entries["vec_id"].to_numpy()
        self.vectors = _to_unit_vectors(entries["vector"])
        pivots = pc.list_flatten(entries["nearest"]).to_numpy()
        self.prefix = len(pivots) // len(entries)
        rows, positions = np.divmod(np.argsort(pivots, kind="stable"), self.prefix)
        self.posted_rows = rows.astype(np.int32)
        self.posted_positions = positions.astype(np.int16)
        self.file_lengths = np.bincount(pivots, minlength=n_pivots)
        self.file_starts = lengths_to_offsets(self.file_lengths)

    def search(self, block: pa.Table, k: int, first_share: float) -> pa.Table:
        vectors = _pad_or_truncate(
            _to_unit_vectors(block["vector"]), self.vectors.shape[1]
        )
        permutations = (
            pc.list_flatten(block["nearest"]).to_numpy().reshape(len(block), -1)
        )
        initial_count = max(MIN_RERANKED, k, math.ceil(first_share * len(self.ids)))
        results = []
        for query_id, vector, nearest in zip(
            block["vec_id"].to_numpy(), vectors, permutations
        ):
            candidates = np.argsort(self.footrule(nearest), kind="stable")
            rows, scores = self.rerank(
                vector, candidates[self.ids[candidates] != query_id], k, initial_count
            )
            results.append((np.full(len(rows), query_id), self.ids[rows], scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            schema=_NEIGHBOURS_SCHEMA,
        )

    def footrule(self, nearest: np.ndarray) -> np.ndarray:
        """Return each entry's Spearman footrule distance to `nearest`. Missing pivots rank just after the prefix."""
        lengths = self.file_lengths[nearest]
        postings = concat_ranges(self.file_starts[nearest], lengths)
        query_positions = np.repeat(np.arange(self.prefix, dtype=np.int16), lengths)
        reductions = 2 * (
            self.prefix - np.maximum(self.posted_positions[postings], query_positions)
        )
        max_distance = self.prefix * (self.prefix + 1)
        distances = max_distance - np.bincount(
            self.posted_rows[postings], reductions, len(self.ids)
        )
        return distances.astype(np.min_scalar_type(max_distance))

    def rerank(
        self, vector: np.ndarray, candidates: np.ndarray, k: int, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows and cosine scores, scoring `candidates` in growing batches until one adds none."""
        rows = candidates[:0]
        scores = np.empty(0)
        n_scored = 0
        while n_scored < len(candidates):
            batch = candidates[n_scored:count]
            n_previous = len(rows)
            rows = np.concatenate([rows, batch])
            scores = np.concatenate(
                [scores, (self.vectors[batch] * vector).sum(axis=1)]
            )
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            n_scored = count
            count = 2 * count
            if (top_k < n_previous).all():
                break
        return rows, scores


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_rows = embeddings.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    def rank_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), RANK_BATCH_ROWS):
                chunk = batch.slice(start, RANK_BATCH_ROWS)
                similarities = (
                    _pad_or_truncate(_to_unit_vectors(chunk["vector"]), pivots.shape[1])
                    @ pivots.T
                )
                nearest = np.argsort(-similarities.round(9), axis=1, kind="stable")[
                    :, :prefix_length
                ].astype(np.int32)
                offsets = np.arange(len(chunk) + 1) * nearest.shape[1]
                yield chunk.append_column(
                    "nearest", pa.ListArray.from_arrays(offsets, nearest.ravel())
                )

    return vectors.mapInArrow(
        rank_pivots, f"vec_id bigint, vector {vectors.dtypes[1][1]}, nearest array<int>"
    )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert the vectors to a float64 matrix with L2-normalised rows."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def _nearest_pivot() -> Column:
    return get("nearest", 0)
