"""Helpers for joining results back to their input rows, regardless of the input schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tracelake.plans.joins import skew_aware_join


def document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Rows with the same id and text share it."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("digest"))


def stash_columns(rows: DataFrame, /, **extra_cols: Column) -> DataFrame:
    """Add `extra_cols`, giving the columns of `rows` positional names to avoid collisions. See `restore_columns`."""
    return rows.select("*", *extra_cols.values()).toDF(
        *(f"input_{i}" for i in range(len(rows.columns))), *extra_cols
    )


def restore_columns(rows: DataFrame, /, **overrides: Column) -> list[Column]:
    """Return the stashed columns of `rows` aliased to their original names, applying any `overrides`."""
    return [
        overrides.get(name, col(f"input_{i}")).alias(name)
        for i, name in enumerate(rows.columns)
    ]


def attach(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    salt_by: Column,
    **extra_cols: Column,
) -> DataFrame:
    """Stash the columns of `rows` and left join to `lookup_df`, which must have one row per `key`.

    `lookup_df` is broadcast if its measured size allows; otherwise hot keys are salted using `salt_by`.
    """
    return skew_aware_join(
        stash_columns(rows, key=key, spread=salt_by, **extra_cols),
        lookup_df,
        ["key"],
        ["spread"],
    )
