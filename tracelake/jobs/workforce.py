"""Jobs that load and validate the business extract and write the HR report."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tracelake.operators import workforce
from tracelake.session import run_concurrently
from tracelake.sources.schemas import (
    BUSINESS_TABLES,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RECORD_KINDS,
)
from tracelake.sources.tables import Source, register_temp_views, publish

RECORDS = "employee_records"
REJECTED_RECORDS = "rejected_records"


class LoadError(ValueError):
    """Raised when a source table is missing a declared column or has a duplicate primary key."""


def load_workforce_tables(
    spark: SparkSession,
    source: Source,
    target: str,
    tables: Sequence[str] = BUSINESS_TABLES,
) -> DataFrame:
    """Validate the business tables, publish them under `target` and register them as temporary views.

    Nothing is written unless all tables pass validation. `employee_records` is partitioned into its six child tables
    in one pass, and records of unknown kinds go to `rejected_records`. Returns each table's row count and its number
    of null and dangling `employee_id` foreign keys. Rows with such keys are kept.
    """
    run_concurrently(
        spark, [partial(_validate_table, spark, source, table) for table in tables]
    )
    published_dfs = run_concurrently(
        spark,
        [partial(_publish_table, spark, source, table, target) for table in tables],
    )
    tables_by_name = dict(zip(tables, published_dfs))

    views = {name: df for name, df in tables_by_name.items() if name != RECORDS}
    if RECORDS in tables_by_name:
        for name in (*RECORD_KINDS, REJECTED_RECORDS):
            views[name] = (
                tables_by_name[RECORDS]
                .filter(col("table_name") == name)
                .drop("table_name")
            )
    register_temp_views(views)
    employees = (
        tables_by_name["employees"]
        if "employees" in tables_by_name
        else source.read(spark, "employees")
    )
    view_names = spark.tvf.explode(lit(list(views))).toDF("table_name")
    return view_names.join(
        _build_key_integrity_report(tables_by_name, employees), "table_name", "left"
    ).fillna(0)


def write_hr_report(
    spark: SparkSession,
    source: Source,
    target: str,
    active_status: str = workforce.ACTIVE,
    k: int = 3,
) -> DataFrame:
    """Write active headcount per department and the top k employees by project value to `target`/report."""
    report = workforce.hr_report(
        source.read(spark, "employees"),
        source.read(spark, "projects"),
        active_status,
        k,
    )
    return publish(report, f"{target}/report")


def _validate_table(spark: SparkSession, source: Source, table: str) -> None:
    if missing := source.missing_columns(spark, table):
        raise LoadError(f"{table} lacks the columns {missing}")
    duplicate_keys = (
        source.read(spark, table)
        .groupBy(*PRIMARY_KEYS[table])
        .count()
        .filter(col("count") > 1)
    )
    if example := duplicate_keys.drop("count").first():
        raise LoadError(f"{table} repeats the primary key {example.asDict()}")


def _publish_table(
    spark: SparkSession, source: Source, table: str, target: str
) -> DataFrame:
    df = source.read(spark, table)
    if table != RECORDS:
        return publish(df, f"{target}/{table}")
    child_table = when(col("kind").isin(*RECORD_KINDS), col("kind")).otherwise(
        REJECTED_RECORDS
    )
    return publish(
        df.withColumn("table_name", child_table), f"{target}/{table}", "table_name"
    )


def _build_key_integrity_report(
    tables_by_name: dict[str, DataFrame], employees: DataFrame
) -> DataFrame:
    def select_foreign_keys(name: str, df: DataFrame) -> DataFrame:
        is_child = (name, "employee_id") in FOREIGN_KEYS
        return df.select(
            (col("table_name") if name == RECORDS else lit(name)).alias("table_name"),
            lit(is_child).alias("is_child"),
            (col("employee_id") if is_child else lit(None).cast("long")).alias("key"),
        )

    foreign_keys = reduce(
        DataFrame.unionByName,
        (select_foreign_keys(name, df) for name, df in tables_by_name.items()),
    )
    is_null = col("is_child") & col("key").isNull()
    is_dangling = col("key").isNotNull() & col("employee_id").isNull()
    return (
        foreign_keys.groupBy("table_name", "is_child", "key")
        .count()
        .join(employees.select("employee_id"), col("key") == col("employee_id"), "left")
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_keys"),
            F.sum(when(is_dangling, col("count"))).alias("dangling_keys"),
        )
    )
