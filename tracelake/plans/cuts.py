"""Detect hot keys and compute their split points from a bounded sample."""

import math
from dataclasses import dataclass, field
from itertools import accumulate, groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    from_json,
    get,
    inline,
    lit,
    rand,
    sort_array,
    struct,
    to_json,
    when,
)

from tracelake.plans.barriers import with_optimizer_barrier
from tracelake.session import checkpoint, get_shuffle_partitions

# Session config keys: the minimum average number of rows per slice, and the maximum number of slices per table.
SLICE_ROWS_SETTING = "spark.tracelake.sliceRows"
MAX_SLICES_SETTING = "spark.tracelake.maxSlices"
DEFAULT_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 32
# A key is hot if it has at least this many samples and at least this fraction of one shuffle partition's rows.
HOT_KEY_MIN_SAMPLES = 4
HOT_KEY_SHARE = 0.25
# Oversample rows that start a group by this factor, so that almost every split point has one nearby.
START_OVERSAMPLING = 16
MAX_LITERAL_SPLIT_POINTS = 512

_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SplitPoints:
    """The split points of each hot key, indexed by key hash.

    Each split point is a struct of `key_hash` and the ordering columns, stored in `places` as a JSON string.
    """

    places: dict[int, list[str]] = field(default_factory=dict)
    place_type: str = ""
    at_group_starts: bool = True
    has_hot_copies: bool = False
    largest_key_rows: int = 0

    def __len__(self) -> int:
        return sum(map(len, self.places.values()))

    def is_hot(self, key_hash: Column) -> Column:
        """Return whether the key has split points."""
        return key_hash.isin(list(self.places))

    def with_slice_no(
        self, df: DataFrame, output_col: str, sort_key: Column
    ) -> DataFrame:
        """Add each row's slice number: 0 for an unsplit key, else the count of all split points up to its sort key.

        The binary search is unrolled into one projection per step, which keeps it inside generated code.
        """
        split_points = self._sorted_places(df.sparkSession)
        slice_no = col(output_col)
        hot_sort_key = when(
            self.is_hot(sort_key["key_hash"]), sort_key.cast(self.place_type)
        )
        df = df.withColumns({"_place": hot_sort_key, output_col: lit(0)})
        for stride in (1 << bit for bit in reversed(range(len(self).bit_length()))):
            is_at_or_after_split = col("_place") >= get(
                split_points, slice_no + (stride - 1)
            )
            df = df.withColumn(
                output_col,
                when(is_at_or_after_split, slice_no + stride).otherwise(slice_no),
            )
        # Stop the optimizer from tracing a join key through the projections, which triples its expression at each step.
        return with_optimizer_barrier(df.drop("_place"), output_col, col(output_col))

    def slice_range(self, key_hash: Column) -> tuple[Column, Column]:
        """Return the first and last possible slice numbers for a key."""
        hashes = sorted(self.places)
        ends = list(accumulate(len(self.places[key]) for key in hashes))
        index = when(
            self.is_hot(key_hash),
            array_position(_array_literal(hashes, "bigint"), key_hash),
        ).otherwise(0)
        return tuple(
            get(_array_literal(bounds, "int"), index.cast("int"))
            for bounds in ([0, 0, *ends], [0, *ends])
        )

    def _sorted_places(self, spark: SparkSession) -> Column:
        """Return all split points as a sorted array.

        Large arrays use a scalar subquery, because the planner would repeatedly copy and print a literal.
        """
        points_json = ",".join(
            point for key_points in self.places.values() for point in key_points
        )
        points = sort_array(
            from_json(
                lit(f"[{points_json}]"),
                f"array<{self.place_type}>",
                _MICROSECOND_JSON_OPTIONS,
            )
        )
        if len(self) <= MAX_LITERAL_SPLIT_POINTS:
            return points
        return checkpoint(
            spark.range(1, numPartitions=1).select(points.alias("places"))
        ).scalar()


def sample_split_points(
    df: DataFrame, sort_key: Column, starts_group: Column | None = None
) -> SplitPoints:
    """Compute split points in a single pass that reads only the columns of `sort_key` and `starts_group`.

    Every sampled row of a hot key becomes a split point. Split points are aligned to the next sampled row matching
    `starts_group`, unless any group is too large for a single slice.
    """
    sample, rate = _sample_rows(
        df, sort_key, lit(False) if starts_group is None else starts_group
    )
    rows_by_key = {
        key: list(key_rows) for key, key_rows in groupby(sample, attrgetter("key_hash"))
    }
    points_by_key = {
        key: [row.place for row in key_rows if row.lot <= rate]
        for key, key_rows in rows_by_key.items()
    }
    hot_threshold = max(
        HOT_KEY_MIN_SAMPLES,
        HOT_KEY_SHARE
        * sum(map(len, points_by_key.values()))
        / get_shuffle_partitions(df.sparkSession),
    )
    split_points = {
        key: points
        for key, points in points_by_key.items()
        if len(points) >= hot_threshold
    }
    aligned_points = {
        key: _align_to_group_starts(
            rows_by_key[key], rate, hot_threshold / HOT_KEY_SHARE
        )
        for key in split_points
    }
    can_align = starts_group is not None and all(aligned_points.values())
    return SplitPoints(
        places=aligned_points if can_align else split_points,
        place_type=df.select(sort_key).schema[0].dataType.simpleString(),
        at_group_starts=can_align or not split_points,
        has_hot_copies=any(
            len(list(duplicates)) >= hot_threshold
            for points in split_points.values()
            for _, duplicates in groupby(points)
        ),
        largest_key_rows=math.ceil(
            max([HOT_KEY_MIN_SAMPLES, *map(len, points_by_key.values())]) / rate
        ),
    )


def _sample_rows(
    df: DataFrame, sort_key: Column, starts_group: Column
) -> tuple[list[Row], float]:
    """Return up to `spark.tracelake.maxSlices` sampled rows ordered by sort key, and the base sampling rate.

    Rows whose random value `lot` is at most that rate form a uniform sample; the rest are oversampled group starts.
    """
    conf = df.sparkSession.conf
    num_partitions = get_shuffle_partitions(df.sparkSession)
    rate = 1 / int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    max_samples = int(
        conf.get(
            MAX_SLICES_SETTING, str(SLICES_PER_PARTITION * max(num_partitions, 64))
        )
    )

    candidates_df = checkpoint(
        df.select(
            sort_key.alias("place"),
            starts_group.alias("is_start"),
            rand(seed=0).alias("lot"),
        )
        .withColumn(
            "rank", col("lot") / when(col("is_start"), START_OVERSAMPLING).otherwise(1)
        )
        .filter(col("rank") < rate)
    )
    # Downsample first so that the input to the single top-k task does not grow with the table.
    rate /= max(1.0, candidates_df.count() / (2 * max_samples))
    top_k_df = (
        candidates_df.filter(col("rank") < rate).orderBy("rank").limit(max_samples)
    )
    sorted_df = top_k_df.agg(
        sort_array(collect_list(struct("*"))).alias("sample")
    ).select(inline("sample"))
    output_columns = {
        "key_hash": col("place.key_hash"),
        "place": to_json("place", _MICROSECOND_JSON_OPTIONS),
    }
    sample = sorted_df.withColumns(output_columns).collect()
    return sample, (
        max(row.rank for row in sample) if len(sample) == max_samples else rate
    )


def _align_to_group_starts(
    sample: list[Row], rate: float, max_slice_samples: float
) -> list[str]:
    """Align one key's split points to the first sampled group start at or after each of them.

    Return an empty list if any slice would reach `max_slice_samples` uniformly sampled rows.
    """
    split_points, sample_count = [], 0
    for row in sample:
        sample_count += row.lot <= rate
        if sample_count >= max_slice_samples:
            return []
        if sample_count and row.is_start:
            split_points.append(row.place)
            sample_count = 0
    return split_points


def _array_literal(values: list[int], element_type: str) -> Column:
    """Build an array from a single literal, regardless of the number of values."""
    return from_json(lit(str(values)), f"array<{element_type}>")
