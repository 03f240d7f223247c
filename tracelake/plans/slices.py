"""Skew-aware window functions.

`Window.partitionBy(key)` sends all rows of a key to one task, and the thread shared by anonymous callers can be
a third of the log. This module detects such hot keys from a small sample and splits each into slices of consecutive
rows. Windows run per slice, and the results are merged with one row of aggregates carried over from the other
slices. The sample only affects how work is distributed, since any set of split points gives the same result.
Without hot keys, the plan is a standard window.

    slices = Slices.sample(messages, ["thread_id"], ["seq"])
    slices.scan(slices.distinct(messages), turn_no=running_count(is_question()))

A key's rows often form groups, such as the turns of a thread. If the groups are small enough, split points are
aligned to group boundaries, so operations within a group need neither cross-slice aggregates nor a second shuffle.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tracelake.plans.cuts import SplitPoints, sample_split_points
from tracelake.plans.measures import WindowMeasure, running_count
from tracelake.plans.sizes import broadcast_if_fits, is_small
from tracelake.session import checkpoint

_column_id_counter = itertools.count()


@dataclass(frozen=True)
class Slices:
    """A range partitioning of hot keys, valid for any deterministic DataFrame with the same key and order columns.

    If any key is split, results include a helper column, named by `column`, that lets later steps reuse the shuffle.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    cuts: SplitPoints = field(default_factory=SplitPoints)
    tie_breakers: Sequence[Column] = ()
    column: str = field(default_factory=lambda: f"_slice_{next(_column_id_counter)}")

    @classmethod
    def sample(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        starts_group: Column | None = None,
    ) -> "Slices":
        """Sample `rows` and split its hot keys into slices. The order is ascending with nulls first."""
        unsplit = cls(keys, _to_columns(order))
        return (
            unsplit
            if is_small(rows)
            else replace(
                unsplit, cuts=sample_split_points(rows, unsplit._place(), starts_group)
            )
        )

    def then_by(self, *tie_breakers: Column | str) -> "Slices":
        """Return the same slices with tie-breaker columns that make the row order deterministic."""
        return replace(self, tie_breakers=_to_columns(tie_breakers))

    def within_groups(self) -> "Slices":
        """Return slices for operations on the output of `distinct` or `scan` that never cross a group boundary.

        Grouping by their `keys` plus any group identifier reuses the shuffle, if the split points allow it.
        """
        return (
            Slices(self._partitions(), self._full_order())
            if self.cuts.at_group_starts
            else self
        )

    def refine(self, rows: DataFrame, *subkeys: str) -> "Slices":
        """Return slices for the subgroups that `subkeys` define in each group. Only hot groups can have hot subgroups."""
        keys = [*self.within_groups().keys, *subkeys]
        order = self._full_order()
        if self.cuts.at_group_starts:
            return Slices(keys, order)
        return Slices.sample(rows.filter(self._is_hot()), keys, order)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate on the key and order columns, sharing the shuffle and sort with a subsequent `scan`.

        If one row has enough duplicates to cause skew, deduplicate with an aggregation before slicing instead.
        """
        sort_key = struct(*self._full_order())
        if self.cuts.has_hot_copies:
            return self._tag(
                rows.withColumn("_place", sort_key)
                .dropDuplicates([*self.keys, "_place"])
                .drop("_place")
            )
        prev_sort_key = lag(sort_key).over(
            Window.partitionBy(*self._partitions()).orderBy(*self._full_order())
        )
        return (
            self._tag(rows)
            .withColumn("_is_copy", prev_sort_key.eqNullSafe(sort_key))
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )

    def scan(
        self,
        rows: DataFrame,
        contributing_df: DataFrame | None = None,
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Add one column per measure, with the same result as a window over the whole key.

        Partial aggregates take an extra pass over the hot keys' rows. Pass `contributing_df` to scan only that subset
        when no other rows have a value. The aggregates have one row per slice and are broadcast if they fit.
        """
        partition_cols = self._partitions()
        order = self._full_order()
        local_df = self._tag(rows).withColumns(
            {name: measures[name].over(partition_cols, order) for name in measures}
        )
        if not self.cuts:
            return local_df

        hot_df = self._tag(
            (rows if contributing_df is None else contributing_df).filter(
                self._is_hot()
            )
        )
        partials_df = hot_df.groupBy(*partition_cols).agg(
            *(measures[name].of_slice(order).alias(name) for name in measures)
        )
        if contributing_df is not None:
            partials_df = self._with_empty_slices(partials_df, list(measures))
        carryover_cols = (
            measure.of_other_slices(col(name), self.keys, col(self.column)).alias(name)
            for name, measure in measures.items()
        )
        join_key = struct(*partition_cols)
        carryover_df = partials_df.select(
            join_key.alias("_receiver"), struct(*carryover_cols).alias("_carried")
        )
        joined_df = local_df.join(
            broadcast_if_fits(carryover_df), join_key == col("_receiver"), "left"
        )
        merged_cols = {
            name: measure.merge(col(name), col("_carried")[name])
            for name, measure in measures.items()
        }
        return joined_df.withColumns(merged_cols).drop("_receiver", "_carried")

    def attach(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join `rows` to a lookup table with one row per key, salting hot keys by replicating their row per slice."""
        if self.cuts:
            lookup_df = lookup_df.withColumn(
                self.column, explode(sequence(*self._slice_range()))
            )
        return self._tag(rows).join(lookup_df, self._partitions(), how)

    def _with_empty_slices(
        self, partials_df: DataFrame, measure_names: list[str]
    ) -> DataFrame:
        """Add null aggregates for slices with no contributing rows, since they still need the other slices' carryover."""
        (first_slice, last_slice), slice_no = self._slice_range(), col(self.column)
        window = Window.partitionBy(*self.keys).orderBy(slice_no)
        start = when(lag(slice_no).over(window).isNull(), first_slice).otherwise(
            slice_no
        )
        ranges_df = partials_df.withColumn(
            "_covered",
            sequence(start, coalesce(lead(slice_no).over(window) - 1, last_slice)),
        )
        masked_cols = {
            name: when(col("_covered") == slice_no, col(name)) for name in measure_names
        }
        exploded_df = ranges_df.withColumn("_covered", explode("_covered"))
        return exploded_df.withColumns(masked_cols | {self.column: col("_covered")})

    def _slice_range(self) -> tuple[Column, Column]:
        return self.cuts.slice_range(xxhash64(*self.keys))

    def _full_order(self) -> list[Column]:
        return [*self.order, *self.tie_breakers]

    def _partitions(self) -> list[str]:
        return [*self.keys, self.column] if self.cuts else list(self.keys)

    def _is_hot(self) -> Column:
        return self.cuts.is_hot(xxhash64(*self.keys))

    def _place(self) -> Column:
        order = (column.alias(f"order_{i}") for i, column in enumerate(self.order))
        return struct(xxhash64(*self.keys).alias("key_hash"), *order)

    def _tag(self, rows: DataFrame) -> DataFrame:
        if not self.cuts or self.column in rows.columns:
            return rows
        return self.cuts.with_slice_no(rows, self.column, self._place())


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Checkpoint `rows` and add a 1-based row number as `output_col`, in ascending `order`, globally or per key."""
    checkpointed_df = checkpoint(rows.withColumn("_all", lit(True)))
    slices = Slices.sample(checkpointed_df, keys or ["_all"], order)
    return slices.scan(checkpointed_df, **{output_col: running_count()}).select(
        *rows.columns, output_col
    )


def _to_columns(names_or_columns: Sequence[Column | str]) -> list[Column]:
    return [
        col(column) if isinstance(column, str) else column
        for column in names_or_columns
    ]
