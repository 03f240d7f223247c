"""Common business reports exposed as single-parameter tools. All calls to a report are batched into one join."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull, least, lit, sequence

from tracelake.operators import cases, workforce
from tracelake.plans.joins import skew_aware_join
from tracelake.plans.slices import with_row_number


@dataclass(frozen=True)
class Report:
    """Definition of a single-parameter report tool.

    `rows` takes the source tables and the distinct requested `argument` values, as strings.
    For each value, it returns the report's `columns` and a numeric sort key, `place`.
    """

    name: str
    description: str
    parameter: str
    schema: Mapping[str, Any]
    columns: Sequence[str]
    rows: Callable[[Mapping[str, DataFrame], DataFrame], DataFrame]


def _build_headcount_report(
    tables: Mapping[str, DataFrame], asked: DataFrame
) -> DataFrame:
    counts = workforce.headcount(tables["employees"]).withColumnsRenamed(
        {"dimension": "argument", "rank": "place"}
    )
    return skew_aware_join(counts, asked, ["argument"], ["place"], "semi")


def _build_top_employees_report(
    tables: Mapping[str, DataFrame], asked: DataFrame
) -> DataFrame:
    project_values = workforce.project_value_by_employee(
        tables["employees"], tables["projects"]
    )
    ranked = with_row_number(
        project_values,
        "place",
        [isnull("total_value"), -col("total_value"), "employee_id"],
    )
    max_rank = least(col("argument").cast("long"), lit(ranked.count()))
    requested_ranks = asked.filter(max_rank > 0).withColumn(
        "place", explode(sequence(lit(1), max_rank))
    )
    return ranked.join(requested_ranks, "place")


def _build_department_members_report(
    tables: Mapping[str, DataFrame], asked: DataFrame
) -> DataFrame:
    roster = workforce.employee_roster(tables["employees"])
    keyed = roster.withColumns(
        {"argument": col("department"), "place": col("employee_id")}
    )
    return skew_aware_join(keyed, asked, ["argument"], ["place"], "semi")


def _build_case_history_report(
    tables: Mapping[str, DataFrame], asked: DataFrame
) -> DataFrame:
    history = cases.case_history(
        tables["service_cases"], asked.selectExpr("bigint(argument) AS customer_id")
    )
    return history.withColumns(
        {"argument": col("customer_id").cast("string"), "place": col("case_no")}
    )


BUSINESS_REPORTS = (
    Report(
        "headcount",
        "Count active staff by department or position, or all staff by status, largest group first.",
        "by",
        {"type": "string", "enum": list(workforce.BREAKDOWNS)},
        ["group_value", "headcount"],
        _build_headcount_report,
    ),
    Report(
        "top_employees",
        "List the k employees with the greatest total project value.",
        "k",
        {"type": "integer"},
        ["employee_id", "name", "department", "total_value"],
        _build_top_employees_report,
    ),
    Report(
        "department_members",
        "List the active staff of a department.",
        "department",
        {"type": "string"},
        ["employee_id", "name", "position"],
        _build_department_members_report,
    ),
    Report(
        "case_history",
        "List a customer's service cases, newest first.",
        "customer_id",
        {"type": "integer"},
        ["case_id", "opened_at", "closed_at", "category", "status", "description"],
        _build_case_history_report,
    ),
)
