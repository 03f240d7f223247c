"""Database operations for analysts and agents: describe the schema, preview a table and run a query."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tracelake.sources.schemas import FOREIGN_KEYS


class QueryError(ValueError):
    """Raised when SQL text is not a valid query over the exposed tables."""


def describe_database(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[tuple[str, str], tuple[str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Return one row per table column, with its data type, the table's row count and any foreign key reference."""

    def describe_table(table_name: str, table: DataFrame) -> DataFrame:
        columns = []
        for ordinal, column in enumerate(table.schema, start=1):
            parent_table, parent_column = foreign_keys.get(
                (table_name, column.name), (None, None)
            )
            columns.append(
                struct(
                    lit(table_name).alias("table_name"),
                    lit(column.name).alias("column_name"),
                    lit(ordinal).cast("long").alias("ordinal"),
                    lit(column.dataType.simpleString()).alias("data_type"),
                    col("row_count"),
                    lit(parent_table).cast("string").alias("parent_table"),
                    lit(parent_column).cast("string").alias("parent_column"),
                )
            )
        return table.agg(count("*").alias("row_count")).select(inline(array(*columns)))

    return reduce(
        DataFrame.unionByName,
        (describe_table(table_name, table) for table_name, table in tables.items()),
    )


def take_top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], row_number_col: str
) -> DataFrame:
    """Return the top n rows by `order_by`, with a 1-based row number as the first column. Avoids a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(row_number.alias(row_number_col), "*")


def preview_table(
    table: DataFrame, n: int = 10, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first n rows, numbered in `row_no`. With no `order_by`, return arbitrary rows without a full scan."""
    if order_by:
        return take_top_n(table, n, order_by, "row_no")
    return take_top_n(table.limit(n), n, [lit(True)], "row_no")


def execute_query(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL over the exposed tables. `:name` parameters are bound, never interpolated into the SQL text.

    The query is wrapped in a subquery, so DDL, DML and other mutating statements are rejected as invalid SQL.
    """
    try:
        return spark.sql(
            f"SELECT * FROM (\n{query.strip().removesuffix(';')}\n)",
            args=dict(parameters or {}),
        )
    except AnalysisException as error:
        raise QueryError(str(error).strip().splitlines()[0]) from error
