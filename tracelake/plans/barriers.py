"""An optimizer barrier that prevents Catalyst from inlining an expensive expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_optimizer_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but keep its expression from being inlined into later filters and join keys."""
    return df.withColumn(col_name, explode(array(expr)))
