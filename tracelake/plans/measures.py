"""Window functions that can be computed on consecutive slices of a key and then merged. See `slices`."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class WindowMeasure:
    """A sum or last non-null value over a key's rows up to `frame_end`, in descending order if `backwards` is set."""

    value: Column
    is_sum: bool
    frame_end: int = Window.currentRow
    backwards: bool = False

    def over(self, partition_cols: Sequence[str], order: Sequence[Column]) -> Column:
        """Return the measure as a standard window expression."""
        sort_cols = [column.desc() for column in order] if self.backwards else order
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, self.frame_end)
        )
        if self.is_sum:
            return coalesce(F.sum(self.value).over(window), lit(0))
        return last(self.value, ignorenulls=True).over(window)

    def of_slice(self, order: Sequence[Column]) -> Column:
        """Return the partial aggregate for one slice."""
        if self.is_sum:
            return coalesce(F.sum(self.value), lit(0))
        agg_fn = min_by if self.backwards else max_by
        return agg_fn(self.value, when(self.value.isNotNull(), struct(*order)))

    def of_other_slices(
        self, partial_agg: Column, keys: Sequence[str], slice_no: Column
    ) -> Column:
        """Return the value carried over from the key's other slices, given each slice's partial aggregate."""
        if self.frame_end == Window.unboundedFollowing:
            return replace(self, value=partial_agg).over(keys, [slice_no]) - zeroifnull(
                partial_agg
            )
        return replace(self, value=partial_agg, frame_end=-1).over(keys, [slice_no])

    def merge(self, local: Column, carryover: Column) -> Column:
        """Combine the slice-local result with the carryover from other slices to get the result over the whole key."""
        return (
            local + coalesce(carryover, lit(0))
            if self.is_sum
            else coalesce(local, carryover)
        )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum, including the current row."""
    return WindowMeasure(value, is_sum=True)


def running_count(condition: Column | None = None) -> WindowMeasure:
    """Return a measure counting matches through the current row, or the row number if no condition is given."""
    return running_sum(lit(1) if condition is None else condition.cast("long"))


def key_total(value: Column) -> WindowMeasure:
    """Return a measure for the sum over all rows of the key."""
    return WindowMeasure(value, is_sum=True, frame_end=Window.unboundedFollowing)


def latest(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value up to and including the current row."""
    return WindowMeasure(value, is_sum=False)


def previous(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(value, is_sum=False, frame_end=-1)


def following(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return WindowMeasure(value, is_sum=False, frame_end=-1, backwards=True)
