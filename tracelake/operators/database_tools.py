"""Database tools for an agent: schema lookup, table previews, ad hoc SQL, predefined reports and result pagination.

Each result is persisted in full, in pages, under a deterministic ID derived from the request. As a result, it is
computed once across agent runs, the model can fetch any page, and an answer can reference its source rows.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    sha2,
    substring,
    transform,
    when,
)

from tracelake.functions.messages import PREVIEW_TOOL, QUERY_TOOL, SCHEMA_TOOL
from tracelake.functions.numbers import integer_divide
from tracelake.functions.strict_json import integer_at, string_at
from tracelake.functions.text import collect_in_order
from tracelake.operators.agent import Toolbox
from tracelake.operators.calls import with_parsed_arguments
from tracelake.operators.database import QueryError, describe_database
from tracelake.operators.guarded_sql import GuardedSql
from tracelake.operators.local_tools import (
    bad_arguments,
    build_function_spec,
    build_tool_outcome,
    unknown_tool,
)
from tracelake.operators.reports import BUSINESS_REPORTS, Report
from tracelake.plans.joins import skew_aware_join
from tracelake.plans.slices import with_row_number
from tracelake.session import checkpoint, materialized, run_concurrently, scratch_folder
from tracelake.sources.stored import AppendTable
from tracelake.sources.tables import empty_table

PAGE_TOOL = "read_result"
ANALYST_PROMPT = (
    f"You answer business questions from a database. Use a ready-made report if one fits. Otherwise call {SCHEMA_TOOL} "
    f"first, then send Spark SQL to {QUERY_TOOL}. If a query fails, check the schema and try again."
)
DATABASE_TOOL_SPECS = (
    build_function_spec(
        SCHEMA_TOOL, "List the tables with their columns, foreign keys and sizes."
    ),
    build_function_spec(
        QUERY_TOOL, "Run one Spark SQL query.", query={"type": "string"}
    ),
    build_function_spec(
        PREVIEW_TOOL, "Show a few rows of a table.", table_name={"type": "string"}
    ),
    build_function_spec(
        PAGE_TOOL,
        "Read a page of a result.",
        result_id={"type": "string"},
        page={"type": "integer"},
    ),
)
PAGE_ROWS = 50
PREVIEW_ROWS = 10
QUERIES_PER_BATCH = 256

PAGE_KEY = ["result_id", "page"]
PAGE_SCHEMA = "result_id string, page bigint, columns array<string>, rows array<array<string>>, result_rows bigint, error string"
_ROW_SCHEMA = "result_id string, place bigint, cells array<string>"
_HEADER_SCHEMA = pa.schema(
    {"result_id": pa.string(), "columns": pa.list_(pa.string()), "error": pa.string()}
)


class DatabaseTools:
    """Executes tool calls against the tables loaded by `open_tables` and persists all results in `folder`.

    Calls to `reports` are resolved with joins. Each distinct ad hoc query runs as a separate Spark job, and executors
    write its rows. Results from previous runs remain readable but are not reused, since the tables may have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_tables: Callable[[SparkSession], Mapping[str, DataFrame]],
        folder: str,
        reports: Sequence[Report] = BUSINESS_REPORTS,
        page_rows: int = PAGE_ROWS,
    ):
        self.spark = spark
        self.reports = reports
        self.page_rows = page_rows
        self.tables = open_tables(spark)
        self.sql = GuardedSql(spark, open_tables)
        self.pages = get_result_pages_table(spark, folder)
        self._wishes = self._what_calls_ask(edition=self.pages.next_batch())
        self._outcome = self._outcome_of_calls(
            render_schema_text(describe_database(self.tables)).first().text
        )

    @property
    def toolbox(self) -> Toolbox:
        """The database tools and reports as a `Toolbox` for the agent loop."""
        specs = [
            build_function_spec(r.name, r.description, **{r.parameter: r.schema})
            for r in self.reports
        ]
        detail_types = {"result_id": "string", "result_rows": "bigint"}
        return Toolbox(
            [*DATABASE_TOOL_SPECS, *specs], self.run, detail_types, repeatable=True
        )

    def run(self, calls: DataFrame) -> DataFrame:
        """Add `status` and `content`, plus `result_id` and `result_rows` for successful queries and reports."""
        calls = calls.drop("messages")
        parsed_calls = checkpoint(
            with_parsed_arguments(calls).withColumns(self._wishes).drop("parsed")
        )
        requests = (
            parsed_calls.filter(col("argument").isNotNull())
            .select("name", "argument", *PAGE_KEY)
            .distinct()
        )
        with materialized(
            requests.join(
                self.pages.read_matching(requests, PAGE_KEY), PAGE_KEY, "anti"
            )
        ) as uncached:
            tool_names = {
                row.name for row in uncached.select("name").distinct().collect()
            }
            if tool_names & {QUERY_TOOL, PREVIEW_TOOL}:
                self._run_queries(
                    uncached.filter(col("name").isin(QUERY_TOOL, PREVIEW_TOOL))
                )
            if reports := [
                report for report in self.reports if report.name in tool_names
            ]:
                self._run_reports(uncached, reports)

        pages = self.pages.read_matching(parsed_calls, PAGE_KEY)
        results = skew_aware_join(
            parsed_calls, pages, PAGE_KEY, ["call_key"]
        ).withColumn("outcome", self._outcome)
        is_query_result = (col("outcome.status") == "ok") & ~col("name").isin(
            SCHEMA_TOOL, PREVIEW_TOOL
        )
        detail_columns = (
            when(is_query_result, col(name)).alias(name)
            for name in ("result_id", "result_rows")
        )
        return results.select(
            *calls.columns, "outcome.status", "outcome.content", *detail_columns
        )

    def _what_calls_ask(self, edition: int) -> dict[str, Column]:
        """Build expressions for a call's `argument` (SQL text or report parameter), `result_id` and `page`."""
        name, parsed = col("name"), col("parsed")
        escaped_table = replace(string_at(parsed, "$.table_name"), lit("`"), lit("``"))
        preview_sql = concat(
            lit("SELECT * FROM `"), escaped_table, lit(f"` LIMIT {PREVIEW_ROWS}")
        )
        argument = when(name == QUERY_TOOL, string_at(parsed, "$.query")).when(
            name == PREVIEW_TOOL, preview_sql
        )
        for report in self.reports:
            value = (integer_at if report.schema["type"] == "integer" else string_at)(
                parsed, f"$.{report.parameter}"
            )
            is_allowed = (
                value.isin(report.schema["enum"])
                if "enum" in report.schema
                else lit(True)
            )
            argument = argument.when(
                (name == report.name) & is_allowed, value.cast("string")
            )
        request_hash = substring(
            sha2(concat(lit(f"{edition} "), name, lit(" "), argument), 256), 1, 24
        )
        return {
            "argument": argument,
            "result_id": when(
                name == PAGE_TOOL, string_at(parsed, "$.result_id")
            ).otherwise(request_hash),
            "page": when(name == PAGE_TOOL, integer_at(parsed, "$.page")).otherwise(1),
        }

    def _outcome_of_calls(self, schema_text: str) -> Column:
        lines = transform(
            concat(array("columns"), "rows"),
            lambda cells: array_join(cells, " | ", "NULL"),
        )
        num_pages = ceil(col("result_rows") / self.page_rows)
        footer = format_string(
            "(result %s, page %d of %d, %d rows)",
            "result_id",
            "page",
            num_pages,
            "result_rows",
        )
        page_text = concat_ws("\n", lines, when(num_pages > 1, footer))
        is_known = col("name").isin(
            QUERY_TOOL,
            PREVIEW_TOOL,
            PAGE_TOOL,
            *(report.name for report in self.reports),
        )
        return (
            when(
                col("name") == SCHEMA_TOOL,
                build_tool_outcome(lit("ok"), lit(schema_text)),
            )
            .when(
                col("error").isNotNull(),
                build_tool_outcome(lit("failed"), col("error")),
            )
            .when(col("columns").isNotNull(), build_tool_outcome(lit("ok"), page_text))
            .when(
                col("result_id").isNotNull(),
                build_tool_outcome(lit("failed"), lit("no such page")),
            )
            .when(is_known, bad_arguments())
            .otherwise(unknown_tool())
        )

    def _run_reports(self, requests: DataFrame, reports: Sequence[Report]) -> None:
        header_dfs, row_dfs = [], []
        for report in reports:
            calls = requests.filter(col("name") == report.name).select(
                "argument", "result_id"
            )
            results = skew_aware_join(
                report.rows(self.tables, calls.select("argument")),
                calls,
                ["argument"],
                ["place"],
                "inner",
            )
            row_dfs.append(results.select("result_id", "place", _cells(report.columns)))
            header_dfs.append(
                calls.select(
                    "result_id",
                    lit(report.columns).alias("columns"),
                    lit(None).alias("error"),
                )
            )
        self._store(
            reduce(DataFrame.union, header_dfs), reduce(DataFrame.union, row_dfs)
        )

    def _run_queries(self, requests: DataFrame) -> None:
        """Stream queries to the driver, since only it can submit Spark jobs. Result rows are never collected."""
        pending = requests.toLocalIterator()
        while batch := list(islice(pending, QUERIES_PER_BATCH)):
            with scratch_folder(self.spark, "query-rows") as temp_dir:
                headers = run_concurrently(
                    self.spark,
                    [partial(self._run_query, query, temp_dir) for query in batch],
                )
                paths = [
                    f"{temp_dir}/{header['result_id']}"
                    for header in headers
                    if "error" not in header
                ]
                reader = self.spark.read.schema(_ROW_SCHEMA)
                rows = (
                    reader.parquet(*paths)
                    if paths
                    else empty_table(self.spark, _ROW_SCHEMA)
                )
                self._store(
                    self.spark.createDataFrame(
                        pa.Table.from_pylist(headers, _HEADER_SCHEMA)
                    ),
                    rows,
                )

    def _run_query(self, query: Row, output_dir: str) -> dict:
        try:
            result = self.sql.query(query.argument)
            renamed = result.toDF(*(f"column_{i}" for i in range(len(result.columns))))
            sort_key = monotonically_increasing_id().alias("place")
            rows = renamed.select(
                lit(query.result_id).alias("result_id"),
                sort_key,
                _cells(renamed.columns),
            )
            rows.write.parquet(f"{output_dir}/{query.result_id}")
        except (QueryError, PySparkException, Py4JJavaError) as error:
            reason = (
                error.java_exception.getMessage()
                if isinstance(error, Py4JJavaError)
                else error
            )
            return {
                "result_id": query.result_id,
                "error": str(reason).strip().partition("\n")[0],
            }
        return {"result_id": query.result_id, "columns": result.columns}

    def _store(self, headers: DataFrame, rows: DataFrame) -> None:
        """Paginate and persist results. Failed and empty results still get a first page."""
        page = (integer_divide(col("row_no") - 1, self.page_rows) + 1).alias("page")
        numbered = with_row_number(rows, "row_no", ["place"], ["result_id"])
        counts = numbered.groupBy("result_id").agg(count("*").alias("result_rows"))
        pages = (
            numbered.unionByName(
                headers.select("result_id", lit(1).alias("row_no")),
                allowMissingColumns=True,
            )
            .groupBy("result_id", page)
            .agg(collect_in_order(col("cells"), "row_no").alias("rows"))
        )
        enriched = skew_aware_join(
            pages,
            headers.join(counts, "result_id", "left").fillna(0),
            ["result_id"],
            ["page"],
        )
        self.pages.write(enriched, self.pages.next_batch())


def get_result_pages_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table where `DatabaseTools` stores result pages."""
    return AppendTable(spark, folder, PAGE_SCHEMA, PAGE_KEY)


def read_result(spark: SparkSession, folder: str, result_id: str) -> DataFrame:
    """Read all rows of a stored result in order, with the original column names and values as strings."""
    pages = (
        get_result_pages_table(spark, folder)
        .read()
        .filter(col("result_id") == result_id)
    )
    header = pages.filter("page = 1 AND error IS NULL").select("columns").first()
    if header is None:
        raise KeyError(result_id)
    rows = pages.select("page", posexplode("rows").alias("line", "cells")).orderBy(
        "page", "line"
    )
    return rows.select(
        *(col("cells")[i].alias(name) for i, name in enumerate(header.columns))
    )


def render_schema_text(metadata: DataFrame) -> DataFrame:
    """Render the output of `describe_database` as a single string for the model, with one line per table."""
    foreign_key = concat(lit("-> "), "parent_table", lit("."), "parent_column")
    column = concat_ws(" ", "column_name", "data_type", foreign_key)
    tables = metadata.groupBy("table_name", "row_count").agg(
        collect_in_order(column, "ordinal").alias("columns")
    )
    line = format_string(
        "%s(%s): %d rows", "table_name", array_join("columns", ", "), "row_count"
    )
    return tables.agg(
        array_join(collect_in_order(line, "table_name"), "\n").alias("text")
    )


def _cells(columns: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in columns)).alias("cells")
