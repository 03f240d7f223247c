"""Workforce analytics: rosters, headcounts, project value and department comparisons.

Child tables are pre-aggregated to one row per employee before joining to `employees`, so an employee with very many
projects or records is handled by map-side aggregation instead of causing a skewed join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    last,
    lit,
    row_number,
    struct,
    when,
    year,
    zeroifnull,
)

from tracelake.functions.numbers import safe_divide
from tracelake.functions.text import ascii_lower, strip
from tracelake.operators.database import take_top_n
from tracelake.plans.joins import null_safe_join
from tracelake.plans.slices import with_row_number

ACTIVE = "active"
MONEY_TYPE = "decimal(28,2)"
BREAKDOWNS = ("department", "position", "status")


def employee_roster(
    employees: DataFrame,
    status: str | None = ACTIVE,
    department: str | None = None,
    position: str | None = None,
) -> DataFrame:
    """Return the employees who match every filter exactly. Filters set to None are ignored."""
    for column, value in {
        "status": status,
        "department": department,
        "position": position,
    }.items():
        if value is not None:
            employees = employees.filter(col(column) == value)
    return employees


def join_employee_details(
    employees: DataFrame,
    details: DataFrame,
    join_key: str = "employee_id",
    keep_unmatched: bool = True,
) -> DataFrame:
    """Join employees to any child table. Unmatched employees get nulls, or are dropped if `keep_unmatched` is false.

    The left join is written as an inner join plus an anti-join. Adaptive query execution can split a skewed
    employee's records in an inner join, but not on the right side of a left join.
    """
    matched = employees.join(details, join_key)
    if not keep_unmatched:
        return matched
    unmatched = employees.join(details.select(join_key).distinct(), join_key, "anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def workforce_totals(employees: DataFrame) -> DataFrame:
    """Count employees and distinct departments, regardless of employee status."""
    return employees.agg(
        count("*").alias("employee_count"),
        count_distinct("department").alias("department_count"),
    )


def headcount(
    employees: DataFrame,
    dimensions: Sequence[str] = BREAKDOWNS,
    status: str | None = ACTIVE,
) -> DataFrame:
    """Count employees by each column in `dimensions` in a single table scan, ranking the largest groups first.

    Only employees with the given `status` are counted, except in the breakdown by status itself.
    """
    groups = array(
        *(
            struct(lit(name).alias("dimension"), col(name).alias("group_value"))
            for name in dimensions
        )
    )
    staff = employee_roster(
        employees, None if "status" in dimensions else status
    ).select("status", inline(groups))
    if status is not None:
        staff = staff.filter((col("status") == status) | (col("dimension") == "status"))
    counts = staff.groupBy("dimension", "group_value").agg(
        count("*").alias("headcount")
    )
    sort_keys = [-col("headcount"), col("group_value").isNull(), "group_value"]
    return with_row_number(counts, "rank", sort_keys, ["dimension"]).select(
        "dimension", "rank", "group_value", "headcount"
    )


def find_largest_department(
    employees: DataFrame, status: str | None = ACTIVE
) -> DataFrame:
    """Return the department with the highest headcount, breaking ties by name in code point order."""
    staff = employee_roster(employees, status).filter(col("department").isNotNull())
    counts = staff.groupBy("department").agg(count("*").alias("headcount"))
    return counts.orderBy(desc("headcount"), "department").limit(1)


def largest_department_members(
    employees: DataFrame, status: str | None = ACTIVE
) -> DataFrame:
    """Return the employees in the largest department."""
    largest_department = broadcast(find_largest_department(employees, status))
    members = employee_roster(employees, status).join(
        largest_department, "department", "semi"
    )
    return members.select("employee_id", "name", "position", "department")


def project_value_by_employee(employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the project count and total project value for each employee with at least one project."""
    return employees.select("employee_id", "name", "department").join(
        _aggregate_projects(projects), "employee_id"
    )


def top_employees(employees: DataFrame, projects: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k employees of any status by total project value, breaking ties by lowest id."""
    sort_keys = [desc_nulls_last("total_value"), "employee_id"]
    top_k = take_top_n(
        project_value_by_employee(employees, projects), k, sort_keys, "rank"
    )
    return top_k.select("rank", "employee_id", "name", "department", "total_value")


def top_employees_per_department(
    employees: DataFrame, projects: DataFrame, k: int = 3
) -> DataFrame:
    """Return each department's top k employees by project value, with their share of the department total.

    The rank filter directly follows the window, so each task keeps only its local top k before the shuffle.
    """
    employee_totals = project_value_by_employee(
        employees, projects.filter(col("project_value").isNotNull())
    )
    rank_window = Window.partitionBy("department").orderBy(
        desc("total_value"), "employee_id"
    )
    top_k = employee_totals.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    department_totals = employee_totals.groupBy("department").agg(
        F.sum("total_value").alias("department_value")
    )
    return null_safe_join(top_k, department_totals, ["department"]).select(
        "employee_id",
        "department",
        col("rank").cast("long"),
        "name",
        "total_value",
        safe_divide(col("total_value"), col("department_value")).alias("share"),
    )


def hr_report(
    employees: DataFrame, projects: DataFrame, status: str = ACTIVE, k: int = 3
) -> DataFrame:
    """Build the HR report in two sections: headcount per department, and the top k employees by project value."""
    headcount_section = headcount(employees, ["department"], status).select(
        lit("headcount").alias("section"),
        "rank",
        col("group_value").alias("department"),
        col("headcount").cast(MONEY_TYPE).alias("figure"),
    )
    top_employees_section = top_employees(employees, projects, k).select(
        lit("top_employees").alias("section"),
        "rank",
        "department",
        "employee_id",
        "name",
        col("total_value").alias("figure"),
    )
    return top_employees_section.unionByName(
        headcount_section, allowMissingColumns=True
    )


def build_department_scorecard(
    employees: DataFrame,
    projects: DataFrame,
    records: DataFrame,
    status: str | None = ACTIVE,
) -> DataFrame:
    """Aggregate headcount, project value, review scores, training hours and certified staff per department."""
    review = "performance_reviews"
    training = "training_records"
    certification = "certifications"
    kind, amount = col("kind"), col("amount")
    record_totals = (
        records.filter(kind.isin(review, training, certification))
        .groupBy("employee_id")
        .agg(
            count_if(kind == review).alias("reviews"),
            count(when(kind == review, amount)).alias("scores"),
            F.sum(when(kind == review, amount)).alias("score_sum"),
            F.sum(when(kind == training, amount)).alias("hours"),
            bool_or(kind == certification).alias("certified"),
        )
    )
    return (
        employee_roster(employees, status)
        .join(_aggregate_projects(projects), "employee_id", "left")
        .join(record_totals, "employee_id", "left")
        .groupBy("department")
        .agg(
            count("*").alias("headcount"),
            zeroifnull(F.sum("project_count")).alias("project_count"),
            zeroifnull(F.sum("total_value")).cast(MONEY_TYPE).alias("project_value"),
            zeroifnull(F.sum("reviews")).alias("review_count"),
            safe_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
            zeroifnull(F.sum("hours")).cast(MONEY_TYPE).alias("training_hours"),
            count_if("certified").alias("certified_staff"),
        )
    )


def compute_skill_coverage(
    employees: DataFrame, records: DataFrame, status: str | None = ACTIVE
) -> DataFrame:
    """Compute the count, share and mean level of employees with each skill, per department."""
    staff = employee_roster(employees, status)
    skill_levels = (
        records.filter(col("kind") == "skills")
        .withColumn("skill", ascii_lower(strip(col("detail"))))
        .filter(strip(col("detail")) != "")
        .groupBy("employee_id", "skill")
        .agg(F.max("amount").alias("level"))
    )
    skill_stats = (
        staff.join(skill_levels, "employee_id")
        .groupBy("department", "skill")
        .agg(
            count("*").alias("holders"),
            safe_divide(F.sum("level"), count("level")).alias("mean_level"),
        )
    )
    return null_safe_join(
        skill_stats, staff.groupBy("department").count(), ["department"]
    ).select(
        "department",
        "skill",
        "holders",
        (col("holders") / col("count")).alias("coverage"),
        "mean_level",
    )


def project_value_by_position_held(
    employees: DataFrame, projects: DataFrame, records: DataFrame
) -> DataFrame:
    """Aggregate project value by start year and the position the employee held on the project's start date.

    This as-of join avoids pairwise matching: projects and position changes are unioned and aggregated to one row
    per employee and day, so each window partition is bounded by the number of calendar days.
    """
    project_starts = projects.select(
        "employee_id", col("started_on").alias("day"), "project_id", "project_value"
    )
    position_changes = records.filter(col("kind") == "position_history").select(
        "employee_id",
        col("recorded_on").alias("day"),
        struct("record_id", "detail").alias("change"),
    )
    daily_activity = (
        project_starts.unionByName(position_changes, allowMissingColumns=True)
        .filter(col("day").isNotNull())
        .groupBy("employee_id", "day")
        .agg(
            count("project_id").alias("projects"),
            F.sum("project_value").alias("value"),
            F.max("change").alias("change"),
        )
    )
    latest_change = last("change", ignorenulls=True).over(
        Window.partitionBy("employee_id").orderBy("day")
    )
    return (
        daily_activity.join(employees.select("employee_id"), "employee_id")
        .withColumn("position_held", latest_change["detail"])
        .filter(col("projects") > 0)
        .groupBy(year("day").alias("start_year"), "position_held")
        .agg(
            F.sum("projects").alias("project_count"),
            count_distinct("employee_id").alias("employee_count"),
            F.sum("value").cast(MONEY_TYPE).alias("total_value"),
        )
    )


def _aggregate_projects(projects: DataFrame) -> DataFrame:
    return projects.groupBy("employee_id").agg(
        count("*").alias("project_count"),
        F.sum("project_value").cast(MONEY_TYPE).alias("total_value"),
    )
