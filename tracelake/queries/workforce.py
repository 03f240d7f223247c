"""Queries over the business tables: employees, projects, employee records and service cases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tracelake.functions.text import WHITE_SPACE
from tracelake.jobs import workforce as jobs
from tracelake.operators import cases, database, workforce
from tracelake.session import new_temp_path, run_concurrently
from tracelake.sources.schemas import BUSINESS_TABLES
from tracelake.sources.tables import Source, load_tables, read_table, read_tables


def load_workforce_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the business tables, reporting row counts and null or orphaned employee foreign keys."""
    return jobs.load_workforce_tables(
        spark, Source(data_dir), new_temp_path(spark, "workforce")
    )


LOAD_WORKFORCE_TABLES_SQL = """
WITH kinds(kind) AS (
    VALUES ('performance_reviews'), ('skills'), ('training_records'), ('certifications'), ('education'),
           ('position_history')
), names(table_name) AS (
    FROM kinds UNION ALL VALUES ('employees'), ('projects'), ('service_cases'), ('rejected_records')
), loaded(table_name, is_child, employee_id) AS (
    SELECT 'employees', false, NULL FROM employees
    UNION ALL SELECT 'service_cases', false, NULL FROM service_cases
    UNION ALL SELECT 'projects', true, employee_id FROM projects
    UNION ALL SELECT if(kind IN (FROM kinds), kind, 'rejected_records'), true, employee_id FROM employee_records
)
SELECT table_name, count(is_child) AS row_count,
       count(*) FILTER (is_child AND employee_id IS NULL) AS null_keys,
       count(employee_id) FILTER (employee_id NOT IN (SELECT employee_id FROM employees)) AS dangling_keys
FROM names LEFT JOIN loaded USING (table_name) GROUP BY table_name
"""


def database_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the business tables using their source schemas: columns, types, row counts and foreign keys."""
    readers = [
        lambda name=name: Source(data_dir).read_as_found(spark, name)
        for name in BUSINESS_TABLES
    ]
    return database.describe_database(
        dict(zip(BUSINESS_TABLES, run_concurrently(spark, readers)))
    )


DATABASE_CONTEXT_SQL = """
WITH sizes(table_name, row_count) AS (
    SELECT 'employees', count(*) FROM employees UNION ALL SELECT 'projects', count(*) FROM projects
    UNION ALL SELECT 'employee_records', count(*) FROM employee_records
    UNION ALL SELECT 'service_cases', count(*) FROM service_cases
)
SELECT table_name, column_name, ordinal_position::BIGINT AS ordinal,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
           AS data_type,
       row_count,
       if(column_name = 'employee_id' AND table_name <> 'employees', 'employees', NULL) AS parent_table,
       if(parent_table IS NOT NULL, 'employee_id', NULL) AS parent_column
FROM information_schema.columns JOIN sizes USING (table_name)
"""


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently started projects."""
    newest_first = [desc_nulls_last("started_on"), "project_id"]
    return database.preview_table(
        read_table(spark, data_dir, "projects"), 10, newest_first
    )


PREVIEW_TABLE_SQL = """
SELECT row_number() OVER (ORDER BY started_on DESC NULLS LAST, project_id) AS row_no, * FROM projects
QUALIFY row_no <= 10
"""

UNTRAINED_STAFF_QUERY = """
SELECT position, count(*) AS staff, count_if(trained.employee_id IS NULL) AS untrained
FROM employees
LEFT JOIN (
    SELECT DISTINCT employee_id FROM employee_records WHERE kind = 'training_records' AND recorded_on >= :since
) AS trained ON trained.employee_id = employees.employee_id
WHERE status = :status
GROUP BY position
"""


def execute_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized ad hoc query counting active employees with no training since March 2025, by position."""
    load_tables(spark, Source(data_dir), ["employees", "employee_records"])
    return database.execute_query(
        spark,
        UNTRAINED_STAFF_QUERY,
        {"status": workforce.ACTIVE, "since": date(2025, 3, 1)},
    )


EXECUTE_QUERY_SQL = """
SELECT position, count(*) AS staff,
       count(*) FILTER (NOT EXISTS (
           FROM employee_records r
           WHERE r.employee_id = e.employee_id AND kind = 'training_records' AND recorded_on >= DATE '2025-03-01'
       )) AS untrained
FROM employees e WHERE status = 'active' GROUP BY position
"""


def employee_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active employees in the Engineering department."""
    return workforce.employee_roster(
        read_table(spark, data_dir, "employees"), department="Engineering"
    )


EMPLOYEE_ROSTER_SQL = (
    "SELECT * FROM employees WHERE status = 'active' AND department = 'Engineering'"
)


def employee_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join employees to their records, with null record columns for employees who have none."""
    details = workforce.join_employee_details(
        *read_tables(spark, data_dir, "employees", "employee_records")
    )
    return details.select(
        "employee_id",
        "kind",
        "record_id",
        "name",
        "department",
        "status",
        "detail",
        "amount",
        "recorded_on",
    )


EMPLOYEE_DETAILS_SQL = """
SELECT employee_id, kind, record_id, name, department, status, detail, amount, recorded_on
FROM employees LEFT JOIN employee_records USING (employee_id)
"""


def workforce_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees and distinct departments."""
    return workforce.workforce_totals(read_table(spark, data_dir, "employees"))


WORKFORCE_TOTALS_SQL = """
SELECT count(*) AS employee_count, count(DISTINCT department) AS department_count FROM employees
"""


def headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active employees by department and by position, and all employees by status, ranked largest first."""
    return workforce.headcount(read_table(spark, data_dir, "employees"))


HEADCOUNT_SQL = """
WITH counts(dimension, group_value, headcount) AS (
    SELECT 'department', department, count(*) FROM employees WHERE status = 'active' GROUP BY department
    UNION ALL SELECT 'position', position, count(*) FROM employees WHERE status = 'active' GROUP BY position
    UNION ALL SELECT 'status', status, count(*) FROM employees GROUP BY status
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY headcount DESC, group_value NULLS LAST) AS rank,
       group_value, headcount
FROM counts
"""


def largest_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department with the most active employees."""
    return workforce.find_largest_department(read_table(spark, data_dir, "employees"))


LARGEST_DEPARTMENT_SQL = """
SELECT department, count(*) AS headcount FROM employees WHERE status = 'active' AND department IS NOT NULL
GROUP BY department ORDER BY headcount DESC, department LIMIT 1
"""


def largest_department_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active employees in the largest department."""
    return workforce.largest_department_members(
        read_table(spark, data_dir, "employees")
    )


LARGEST_DEPARTMENT_MEMBERS_SQL = f"""
SELECT employee_id, name, position, department FROM employees
WHERE status = 'active' AND department = (SELECT department FROM ({LARGEST_DEPARTMENT_SQL}))
"""


def project_value_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the project count and total project value per employee."""
    return workforce.project_value_by_employee(
        *read_tables(spark, data_dir, "employees", "projects")
    )


PROJECT_VALUE_BY_EMPLOYEE_SQL = """
SELECT employee_id, name, department, count(*) AS project_count, sum(project_value)::DECIMAL(28, 2) AS total_value
FROM employees JOIN projects USING (employee_id) GROUP BY ALL
"""


def top_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five employees by total project value."""
    return workforce.top_employees(
        *read_tables(spark, data_dir, "employees", "projects")
    )


TOP_EMPLOYEES_SQL = f"""
SELECT row_number() OVER (ORDER BY total_value DESC NULLS LAST, employee_id) AS rank,
       employee_id, name, department, total_value
FROM ({PROJECT_VALUE_BY_EMPLOYEE_SQL}) QUALIFY rank <= 5
"""


def hr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the HR report: active headcount per department and the top three employees by project value."""
    return jobs.write_hr_report(
        spark, Source(data_dir), new_temp_path(spark, "hr-report")
    )


HR_REPORT_SQL = f"""
SELECT 'top_employees' AS section, rank, department, employee_id, name, total_value AS figure
FROM ({TOP_EMPLOYEES_SQL}) WHERE rank <= 3
UNION ALL
SELECT 'headcount', rank, group_value, NULL, NULL, headcount::DECIMAL(28, 2)
FROM ({HEADCOUNT_SQL}) WHERE dimension = 'department'
"""


def top_employees_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top three employees by project value, with their share of the department total."""
    return workforce.top_employees_per_department(
        *read_tables(spark, data_dir, "employees", "projects")
    )


TOP_EMPLOYEES_PER_DEPARTMENT_SQL = f"""
SELECT employee_id, department,
       row_number() OVER (PARTITION BY department ORDER BY total_value DESC, employee_id) AS rank, name, total_value,
       total_value::DOUBLE / nullif(sum(total_value) OVER (PARTITION BY department), 0)::DOUBLE AS share
FROM ({PROJECT_VALUE_BY_EMPLOYEE_SQL}) WHERE total_value IS NOT NULL QUALIFY rank <= 3
"""


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active headcount, project value, review scores, training and certifications by department."""
    return workforce.build_department_scorecard(
        *read_tables(spark, data_dir, "employees", "projects", "employee_records")
    )


DEPARTMENT_SCORECARD_SQL = """
WITH facts AS (
    SELECT employee_id, 'project' AS kind, project_value AS amount FROM projects
    UNION ALL SELECT employee_id, 'record ' || kind, amount FROM employee_records
)
SELECT department, count(DISTINCT employee_id) AS headcount, count(*) FILTER (kind = 'project') AS project_count,
       coalesce(sum(amount) FILTER (kind = 'project'), 0)::DECIMAL(28, 2) AS project_value,
       count(*) FILTER (kind = 'record performance_reviews') AS review_count,
       avg(amount) FILTER (kind = 'record performance_reviews') AS mean_score,
       coalesce(sum(amount) FILTER (kind = 'record training_records'), 0)::DECIMAL(28, 2) AS training_hours,
       count(DISTINCT employee_id) FILTER (kind = 'record certifications') AS certified_staff
FROM employees LEFT JOIN facts USING (employee_id) WHERE status = 'active' GROUP BY department
"""


def skill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage and mean level of each skill among each department's active employees."""
    return workforce.compute_skill_coverage(
        *read_tables(spark, data_dir, "employees", "employee_records")
    )


SKILL_COVERAGE_SQL = f"""
WITH staff AS (
    SELECT employee_id, department, count(*) OVER (PARTITION BY department) AS size
    FROM employees WHERE status = 'active'
), held AS (
    SELECT employee_id, department, size, max(amount) AS level,
           translate(trim(detail, '{WHITE_SPACE}'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS skill
    FROM staff JOIN employee_records USING (employee_id) WHERE kind = 'skills' GROUP BY ALL
)
SELECT department, skill, count(*) AS holders, count(*) / size AS coverage, avg(level) AS mean_level
FROM held WHERE skill <> '' GROUP BY department, skill, size
"""


def project_value_by_position_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate project value by start year and the employee's position as of the project start date."""
    tables = read_tables(spark, data_dir, "employees", "projects", "employee_records")
    return workforce.project_value_by_position_held(*tables)


PROJECT_VALUE_BY_POSITION_HELD_SQL = """
SELECT start_year, position_held, count(*) AS project_count, count(DISTINCT employee_id) AS employee_count,
       sum(project_value)::DECIMAL(28, 2) AS total_value
FROM (
    SELECT employee_id, project_value, year(started_on)::INTEGER AS start_year,
           (SELECT detail FROM employee_records r
            WHERE r.employee_id = p.employee_id AND kind = 'position_history' AND recorded_on <= started_on
            ORDER BY recorded_on DESC, record_id DESC LIMIT 1) AS position_held
    FROM projects p WHERE started_on IS NOT NULL AND employee_id IN (SELECT employee_id FROM employees)
) GROUP BY ALL
"""


def case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all service cases for customers with at least one escalated case, numbered newest first."""
    service_cases = read_table(spark, data_dir, "service_cases")
    return cases.case_history(
        service_cases, cases.find_escalated_customers(service_cases)
    )


CASE_HISTORY_SQL = """
SELECT case_id, customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY opened_at DESC NULLS LAST, case_id) AS case_no,
       opened_at, closed_at, category, status, description
FROM service_cases WHERE customer_id IN (SELECT customer_id FROM service_cases WHERE status = 'escalated')
"""


def case_escalation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize service cases by month and category: volume, customers, escalations and median hours to close."""
    return cases.summarize_case_escalations(
        read_table(spark, data_dir, "service_cases")
    )


CASE_ESCALATION_SUMMARY_SQL = """
SELECT date_trunc('month', opened_at)::DATE AS month, category, count(*) AS case_count,
       count(DISTINCT customer_id) AS customer_count, count(*) FILTER (status = 'escalated') AS escalated,
       count(*) FILTER (closed_at >= opened_at) AS closed_count,
       median(epoch_us(closed_at) - epoch_us(opened_at)) FILTER (closed_at >= opened_at) / 3600e6 AS median_hours
FROM service_cases WHERE opened_at IS NOT NULL GROUP BY ALL
"""
