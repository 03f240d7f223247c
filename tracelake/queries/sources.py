"""Source table queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tracelake.sources import tables
from tracelake.sources.schemas import COLUMNS


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all input tables, including logs, with Spark SQL without copying data, and return row counts."""
    names = tables.load_tables(spark, tables.Source(data_dir), COLUMNS)
    counts = (
        spark.table(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in names
    )
    return reduce(DataFrame.unionByName, counts)


LOAD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in COLUMNS
)
