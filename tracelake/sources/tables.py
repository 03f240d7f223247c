"""Read input tables by name from file or JDBC sources."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit

from tracelake.sources.schemas import (
    BUSINESS_TABLES,
    COLUMNS,
    RECORD_KINDS,
    get_schema_ddl,
)

# Text formats fail on malformed records instead of parsing them as nulls, and CSV headers must match the schema.
# An explicit null marker lets CSV distinguish a quoted empty string from null.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Source:
    """A data source: a folder that stores each table as `NAME.FORMAT` (a file or a folder of files), or a JDBC URL.

    `options` are passed to Spark's reader. `table_options` adds per-table options, such as the partition column and
    bounds for a parallel JDBC read. `stored_as` maps logical table names to source table names where they differ.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_options: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )
    stored_as: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        if self.format == "jdbc":
            typed_columns = (
                col(name).cast(data_type).alias(name)
                for name, data_type in COLUMNS[table].items()
            )
            return self.read_as_found(spark, table).select(*typed_columns)
        return self._load(spark.read.schema(get_schema_ddl(table)), table)

    def read_as_found(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table with the schema inferred from the source."""
        return self._load(spark.read, table)

    def missing_columns(self, spark: SparkSession, table: str) -> list[str]:
        """Return the declared columns missing from the source, which `read` would silently fill with nulls."""
        source_columns = {
            name.lower() for name in self.read_as_found(spark, table).columns
        }
        return [name for name in COLUMNS[table] if name not in source_columns]

    def analyst_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the analyst-facing business tables, with `employee_records` split into one table per `kind`."""
        tables = {name: self.read(spark, name) for name in BUSINESS_TABLES}
        records = tables.pop("employee_records")
        return tables | {
            kind: records.filter(col("kind") == kind) for kind in RECORD_KINDS
        }

    def _load(self, reader: DataFrameReader, table: str) -> DataFrame:
        options = {
            **_FORMAT_OPTIONS.get(self.format, {}),
            **self.options,
            **self.table_options.get(table, {}),
        }
        name = self.stored_as.get(table, table)
        if self.format == "jdbc":
            return reader.load(
                format="jdbc", **{"url": self.location, "dbtable": name, **options}
            )
        return reader.load(
            f"{self.location}/{name}.{self.format}", self.format, **options
        )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table from a folder of Parquet tables, using its declared schema."""
    return Source(folder).read(spark, table)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from a folder of Parquet tables, in the order given."""
    return [read_table(spark, folder, table) for table in tables]


def read_increment(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one incremental load from a Parquet file or folder, using the table's declared schema."""
    return spark.read.schema(get_schema_ddl(table)).parquet(path)


def read_stream(
    spark: SparkSession, folder: str, table: str, **options: str
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders, using the table's declared schema."""
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .options(**options)
        .parquet(folder, recursiveFileLookup=True)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate the joins and unions that use it."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


def publish(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write a job's output table, overwriting any previous run's output, and read it back."""
    df.write.mode("overwrite").parquet(folder, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temporary view under the given name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def load_tables(
    spark: SparkSession, source: Source, names: Iterable[str] = BUSINESS_TABLES
) -> dict[str, DataFrame]:
    """Read tables with their declared schemas and register them as temporary views."""
    tables = {name: source.read(spark, name) for name in names}
    register_temp_views(tables)
    return tables
