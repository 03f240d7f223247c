"""Join helpers that choose a strategy based on input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from tracelake.plans.sizes import is_small, checkpoint_and_check_size
from tracelake.plans.slices import Slices


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed `df` to `lookup_df`, which has one row per join key.

    Unless `df` is small, the lookup table is checkpointed first and broadcast if it fits the size limit. Otherwise
    both sides are shuffled, and hot keys are salted by ranges of `salt_cols`.
    """
    if is_small(df):
        return df.join(lookup_df, join_keys, how)
    lookup_df, can_broadcast = checkpoint_and_check_size(lookup_df)
    if can_broadcast:
        return df.join(broadcast(lookup_df), join_keys, how)
    slices = Slices.sample(df, join_keys, salt_cols)
    return slices.attach(df, lookup_df, how).drop(slices.column)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on their grouping columns, treating null keys as equal."""
    right = right.select(
        struct(*join_keys).alias("_group"),
        *(name for name in right.columns if name not in join_keys)
    )
    return left.join(right, struct(*join_keys) == col("_group"), how).drop("_group")
