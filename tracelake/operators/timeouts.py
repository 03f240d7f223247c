"""Detect whether tool calls received a result within the client's timeout.

Time is split into timeout-sized buckets (`period`), keeping only the first and last result per call id and bucket.
A call only needs the last result in its own bucket and the first in the next, so it joins to one row rather than
to every result with the same id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from tracelake.functions.messages import is_result
from tracelake.functions.times import time_bucket_index, seconds
from tracelake.operators.calls import CALL_KEY, tool_calls
from tracelake.plans.joins import skew_aware_join

TIMEOUT_SECONDS = 60
CALL_JOIN_KEY = ["thread_id", "call_id", "period"]
RESULT_TIMES_SCHEMA = "thread_id string, call_id string, period bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"


def result_times(
    messages: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Return the first and last result timestamps per call id and time bucket.

    Outputs computed from separate parts of a log can be appended to one table.
    """
    return (
        messages.filter(is_result() & col("tool_call_id").isNotNull())
        .withColumns(
            {
                "call_id": col("tool_call_id"),
                "period": time_bucket_index(col("ts"), timeout_seconds),
            }
        )
        .groupBy(*CALL_JOIN_KEY)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def extract_timed_calls(
    messages: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Return each tool call with its timestamp (`called_at`) and time bucket (`period`)."""
    time_bucket = time_bucket_index(col("ts"), timeout_seconds).alias("period")
    return tool_calls(messages).select(
        *CALL_KEY, "call_id", "name", col("ts").alias("called_at"), time_bucket
    )


def expand_to_adjacent_period(df: DataFrame, direction: int) -> DataFrame:
    """Return candidate join keys for calls or results: their own time bucket plus the next (1) or previous (-1)."""
    time_buckets = explode(array("period", col("period") + direction))
    return df.select("thread_id", "call_id", time_buckets.alias("period"))


def with_is_served(
    calls: DataFrame, results: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Add `is_served`, indicating whether a result arrived between the call and its timeout, inclusive.

    Expects `calls` from `extract_timed_calls` and `results` from `result_times`.
    """
    result_bounds = (
        results.withColumn("ahead", explode(lit([0, 1])))
        .groupBy("thread_id", "call_id", (col("period") - col("ahead")).alias("period"))
        .agg(
            F.max(when(col("ahead") == 0, col("last_ts"))).alias("last_in_period"),
            F.min(when(col("ahead") == 1, col("first_ts"))).alias("first_in_next"),
        )
    )
    called_at = col("called_at")
    is_served = (col("last_in_period") >= called_at) | (
        col("first_in_next") - called_at <= seconds(timeout_seconds)
    )
    joined = skew_aware_join(calls, result_bounds, CALL_JOIN_KEY, CALL_KEY)
    return joined.select(*calls.columns, is_served.eqNullSafe(True).alias("is_served"))
