"""Sessionization: split a thread's activity into sessions wherever inactivity exceeds a given gap.

Messages in the same gap-sized time bucket always share a session, so they are pre-aggregated before the shuffle.
The size of each thread's window partition is then bounded by its time range rather than its message volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    when,
)

from tracelake.functions.messages import is_question, step_call_count
from tracelake.functions.times import time_bucket_index, seconds

GAP_SECONDS = 30 * 60
SESSION_SCHEMA = (
    "thread_id string, started_at timestamp_ntz, ended_at timestamp_ntz, message_count bigint, questions bigint, "
    "calls bigint"
)


def extract_activity(messages: DataFrame) -> DataFrame:
    """Return each message's timestamp and the question and call counts it contributes to its session."""
    counts = is_question().cast("long").alias("questions"), step_call_count().alias(
        "calls"
    )
    return messages.select("thread_id", "seq", "ts", *counts)


def build_partial_sessions(
    distinct_activity: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Aggregate activity into one partial session per thread and time bucket."""
    single_message_sessions = distinct_activity.withColumns(
        {"started_at": col("ts"), "ended_at": col("ts"), "message_count": lit(1)}
    )
    time_bucket = time_bucket_index(col("ts"), gap_seconds).alias("period")
    return (
        single_message_sessions.groupBy("thread_id", time_bucket)
        .agg(*_session_aggregates())
        .drop("period")
    )


def compute_session_changes(
    partial_sessions: DataFrame,
    stored_sessions: DataFrame,
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Return the sessions created or extended by `partial_sessions`, marking superseded stored sessions `deleted`."""
    thread_window = Window.partitionBy("thread_id").orderBy("started_at", "is_stored")
    previous_max_end = F.max("ended_at").over(
        thread_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    stored_starts = collect_list(when(col("is_stored"), col("started_at")))
    return (
        stored_sessions.withColumn("is_stored", lit(True))
        .unionByName(partial_sessions.withColumn("is_stored", lit(False)))
        .withColumn(
            "after_silence", col("started_at") - previous_max_end > seconds(gap_seconds)
        )
        .withColumn("session_no", count_if("after_silence").over(thread_window))
        .groupBy("thread_id", "session_no")
        .agg(
            *_session_aggregates(),
            stored_starts.alias("stored_starts"),
            bool_and("is_stored").alias("is_unchanged")
        )
        .filter(~col("is_unchanged"))
        .withColumn("start", explode(array_union("stored_starts", array("started_at"))))
        .withColumns(
            {"deleted": col("start") != col("started_at"), "started_at": col("start")}
        )
        .select(*partial_sessions.columns, "deleted")
    )


def _session_aggregates() -> list[Column]:
    counts = [
        F.sum(name).alias(name) for name in ("message_count", "questions", "calls")
    ]
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *counts,
    ]
