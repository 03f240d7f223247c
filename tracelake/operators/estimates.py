"""Approximate dashboard metrics computed from mergeable sketches, whose size does not grow with the log."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    regexp_replace,
    trim,
    when,
    xxhash64,
)

from tracelake.functions.messages import is_question
from tracelake.functions.text import ascii_lower
from tracelake.operators.audits import extract_database_queries
from tracelake.operators.usage import deduplicate_attempts

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
DAYS_PER_WEEK = 7


def approx_latency_percentiles(
    completions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate latency percentiles of successful calls per model and purpose, with rank error at most 1/`accuracy`."""
    successful_calls = completions.filter(
        col("error").isNull() & col("elapsed_ms").isNotNull()
    )
    quantiles = percentile_approx(
        "elapsed_ms", list(LATENCY_QUANTILES.values()), accuracy
    )
    return (
        deduplicate_attempts(successful_calls, "model", "purpose", "elapsed_ms")
        .groupBy("model", "purpose")
        .agg(
            count("*").alias("calls"),
            *(quantiles[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)),
        )
    )


def approx_active_threads(messages: DataFrame, precision: int = 16) -> DataFrame:
    """Return each day's exact question count and approximate daily and weekly counts of threads with a question.

    Builds one HyperLogLog sketch with 2**`precision` buckets per day; weekly counts merge the trailing seven days.
    """
    questions = messages.filter(is_question()).select(
        "thread_id", "seq", col("ts").cast("date").alias("asked_on")
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("thread_id"), precision)
    daily_stats = (
        questions.distinct()
        .groupBy("asked_on")
        .agg(count("*").alias("questions"), sketch.alias("threads"))
    )
    is_same_day = col("asked_on") == col("day")
    return (
        daily_stats.withColumn("age", explode(lit(list(range(DAYS_PER_WEEK)))))
        .withColumn("day", date_add("asked_on", "age"))
        .groupBy("day")
        .agg(
            F.max(when(is_same_day, col("questions"))).alias("questions"),
            F.max(when(is_same_day, hll_sketch_estimate("threads"))).alias(
                "threads_day"
            ),
            hll_sketch_estimate(hll_union_agg("threads")).alias("threads_week"),
        )
        .filter(col("questions").isNotNull())
    )


def approx_frequent_queries(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find queries that account for at least `min_share` of all database queries, normalizing case and whitespace.

    The frequent-items sketch has an error below a tenth of `min_share`. The threshold is 75% of `min_share`, so no
    frequent query is missed and none below half of `min_share` is reported.
    """
    threshold = 0.75 * min_share
    normalized = trim(regexp_replace(ascii_lower(col("query")), r"\s+", " "))
    top_k = call_function(
        "approx_top_k",
        normalized,
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(50 / min_share)),
    )
    return (
        extract_database_queries(messages)
        .agg(top_k.alias("top"), count("*").alias("total_calls"))
        .select(inline("top").alias("query", "calls"), "total_calls")
        .filter(col("calls") >= threshold * col("total_calls"))
    )
