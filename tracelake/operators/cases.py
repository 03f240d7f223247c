"""Customer service cases: per-customer history, and monthly volume and resolution time metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, trunc, when

from tracelake.functions.times import epoch_micros, micros_between
from tracelake.plans.joins import null_safe_join
from tracelake.plans.measures import running_count
from tracelake.plans.quantiles import (
    nearest_rank,
    upper_middle_place,
    get_values_at_ranks,
)
from tracelake.plans.slices import Slices

ESCALATED = "escalated"
MICROS_PER_HOUR = 3_600_000_000


def find_escalated_customers(cases: DataFrame) -> DataFrame:
    """Return the distinct IDs of customers with at least one escalated case."""
    return (
        cases.filter(col("status") == ESCALATED)
        .select("customer_id")
        .dropna()
        .distinct()
    )


def case_history(cases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the given customers' cases, numbered per customer in `case_no` by `opened_at` descending, nulls last."""
    customer_cases = cases.filter(col("customer_id").isNotNull())
    newest_first = [
        col("opened_at").isNull(),
        -epoch_micros(col("opened_at")),
        "case_id",
    ]
    slices = Slices.sample(customer_cases, ["customer_id"], newest_first)
    matched_cases = slices.attach(
        customer_cases, customers.select("customer_id").distinct(), "semi"
    )
    leading_cols = ["case_id", "customer_id", "case_no"]
    numbered = slices.scan(matched_cases, case_no=running_count())
    return numbered.select(
        *leading_cols, *(name for name in cases.columns if name not in leading_cols)
    )


def summarize_case_escalations(cases: DataFrame) -> DataFrame:
    """Compute case, customer and escalation counts and exact median hours to close, by opening month and category."""
    group_keys = ["month", "category"]
    duration = micros_between(col("opened_at"), col("closed_at"))
    dated_cases = cases.filter(col("opened_at").isNotNull()).withColumns(
        {
            "month": trunc(col("opened_at").cast("date"), "month"),
            "duration": when(duration >= 0, duration),
        }
    )
    counts = dated_cases.groupBy(*group_keys).agg(
        count("*").alias("case_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_if(col("status") == ESCALATED).alias("escalated"),
        count("duration").alias("closed_count"),
    )
    bounds = get_values_at_ranks(
        dated_cases,
        group_keys,
        "duration",
        lower=nearest_rank(50),
        upper=upper_middle_place,
    )
    medians = bounds.select(
        *group_keys,
        ((col("lower") + col("upper")) / (2 * MICROS_PER_HOUR)).alias("median_hours"),
    )
    return null_safe_join(counts, medians, group_keys, "left")
