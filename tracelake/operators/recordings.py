"""Recordings of model replies and tool results from logged runs, for replay through the live agent loop.

A `recording` is an ordered array of a run's replies, each with `content`, `tool_calls` and the `results` of those
calls. It is truncated to the run's reply limit, since later replies could never be requested.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, row_number, struct, when

from tracelake.functions.messages import PLAN_TOOLS, has_tool_call, is_question, is_step
from tracelake.functions.text import collect_in_order
from tracelake.operators.calls import pair_tool_results
from tracelake.operators.turns import filter_dialogue, build_thread_slices, with_turn_no
from tracelake.plans.joins import skew_aware_join
from tracelake.session import materialize


def get_recorded_requests(
    requests: DataFrame, replies: DataFrame, max_replies: int
) -> DataFrame:
    """Return each distinct chat request with a `recording` of its model replies, or null if it has none."""
    steps = _limit_steps_per_run(
        replies.distinct(), "request_id", "reply_seq", max_replies
    )
    without_results = steps.withColumn("results", lit(None).cast("array<string>"))
    return requests.distinct().join(
        _collect_recordings(without_results, "request_id", "reply_seq"),
        "request_id",
        "left",
    )


def get_recorded_routed_questions(
    completions: DataFrame, messages: DataFrame, max_replies: int
) -> DataFrame:
    """Return successful routing calls that have a thread ID, with `recorded_route` and the thread's first turn."""
    route_calls = completions.filter(
        "purpose = 'route' AND error IS NULL AND thread_id IS NOT NULL"
    )
    route = struct(col("answer").alias("content")).alias("recorded_route")
    questions = route_calls.select(
        "completion_id", "thread_id", "question", col("called_at").alias("ts"), route
    ).distinct()
    first_turns = with_turn_no(
        filter_dialogue(messages), build_thread_slices(messages)
    ).filter(is_step() & (col("turn_no") == 1))
    return skew_aware_join(
        questions,
        _build_thread_recordings(first_turns, messages, max_replies),
        ["thread_id"],
        ["completion_id"],
    )


def get_recorded_planning_runs(messages: DataFrame, max_replies: int) -> DataFrame:
    """Return one run per thread that calls a plan tool, with its first `question` (if any) and its `recording`."""
    plan_thread_ids = (
        messages.filter(has_tool_call(*PLAN_TOOLS)).select("thread_id").distinct()
    )
    thread_messages = materialize(
        skew_aware_join(
            messages, plan_thread_ids, ["thread_id"], ["seq"], "semi"
        ).select(*messages.columns)
    )
    threads = thread_messages.groupBy("thread_id").agg(
        min_by("content", when(is_question(), col("seq"))).alias("question"),
        F.min("ts").alias("ts"),
    )
    steps = (
        thread_messages.filter(is_step())
        .select("thread_id", "seq", "content", "tool_calls")
        .distinct()
    )
    return threads.join(
        _build_thread_recordings(steps, thread_messages, max_replies), "thread_id"
    )


def _build_thread_recordings(
    steps: DataFrame, messages: DataFrame, max_replies: int
) -> DataFrame:
    ordered_results = collect_in_order(struct("result_content"), "call_pos")[
        "result_content"
    ].alias("results")
    results = (
        pair_tool_results(messages)
        .filter(col("call_pos") >= 0)
        .groupBy("thread_id", "seq")
        .agg(ordered_results)
    )
    with_results = _limit_steps_per_run(steps, "thread_id", "seq", max_replies).join(
        results, ["thread_id", "seq"], "left"
    )
    return _collect_recordings(with_results, "thread_id", "seq")


def _limit_steps_per_run(
    steps: DataFrame, run_key: str, order: str, max_steps: int
) -> DataFrame:
    """Keep each run's first `max_steps` steps. Spark applies the limit before the shuffle, so long runs do not skew."""
    step_no = row_number().over(Window.partitionBy(run_key).orderBy(order))
    return steps.withColumn("step", step_no).filter(col("step") <= max_steps)


def _collect_recordings(steps: DataFrame, run_key: str, order: str) -> DataFrame:
    reply = struct("content", "tool_calls", "results")
    return steps.groupBy(run_key).agg(collect_in_order(reply, order).alias("recording"))
