"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from tracelake.functions.numbers import integer_divide
from tracelake.plans.measures import key_total, running_sum
from tracelake.plans.slices import Slices

RankFunction = Callable[[Column], Column]


def nearest_rank(percentile: int) -> RankFunction:
    """Return a function computing the nearest rank among n values, ceil(n * percentile / 100), with integer math."""
    return lambda n: integer_divide(n * percentile + 99, 100)


def upper_middle_place(n: Column) -> Column:
    """Return the 1-based rank of the upper median of `n` values."""
    return shiftright(n, 1) + 1


def get_values_at_ranks(
    df: DataFrame, keys: list[str], value_col: str, **rank_fns: RankFunction
) -> DataFrame:
    """Return each group's values at the given 1-based ranks in ascending order, ignoring nulls.

    Spark's exact `percentile` holds all of a group's values in one task. This counts each distinct value first and
    then computes cumulative counts in slices, so no task has to hold an entire large group.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*keys, value_col).count()
    cumulative_df = Slices.sample(non_null_df, keys, [value_col]).scan(
        counts_df, reached=running_sum(col("count")), size=key_total(col("count"))
    )
    return cumulative_df.groupBy(*keys).agg(
        *(
            F.min(when(col("reached") >= rank_fn(col("size")), col(value_col))).alias(
                name
            )
            for name, rank_fn in rank_fns.items()
        )
    )
