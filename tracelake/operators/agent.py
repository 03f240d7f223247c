"""Run the agent loop (reason, call tools, observe) over a DataFrame of questions.

Both replay and live runs return one row per message, ordered within a run by `step` and `slot`. Step 0 holds the
system prompt and the question; each later step holds a model reply in slot 0 followed by its tool results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    first,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
)

from tracelake.functions.messages import (
    arguments_text,
    call_count,
    is_answer,
    is_question,
    is_result,
    is_step,
)
from tracelake.functions.text import collect_in_order, null_to_empty
from tracelake.operators.inference import (
    NO_REPLY,
    Model,
    build_chat_message,
    complete,
    build_request_json,
    spread,
    compute_num_tasks,
)
from tracelake.operators.local_tools import BUILT_IN_TOOLS, Tool, run_tools
from tracelake.operators.turns import (
    filter_dialogue,
    classify_turn_outcome,
    build_thread_slices,
    turn_is_open,
    with_steps,
)
from tracelake.session import materialize, materialized

AGENT_PROMPT = (
    "You are an assistant with tools. Call them when you need them, then answer."
)
MAX_LOCAL_STEPS = 6
# Role of the sentinel row that ends a run when the model is unreachable. The row is not a chat message.
FAILURE_ROLE = "failure"
MODEL_FAILED = "model_failed"
SUMMARISED_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class Toolbox:
    """The tool `specs` offered to a model, and a function that adds `status` and `content` to a DataFrame of calls.

    Each call has a unique `call_key`, plus `name`, `arguments` and `ts`. Calls from `run_agent` also have `call_pos`
    and the conversation history in `messages`. `details` maps any extra columns that `run` adds to their types. A
    toolbox is `repeatable` if results depend only on a call's name and declared arguments, so identical calls can
    share a result.
    """

    specs: Sequence[Mapping[str, Any]]
    run: Callable[[DataFrame], DataFrame]
    details: Mapping[str, str] = field(default_factory=dict)
    repeatable: bool = False

    @classmethod
    def of(cls, tools: Sequence[Tool] = BUILT_IN_TOOLS) -> "Toolbox":
        """Create a toolbox from local tools that run inside the Spark job."""
        return cls([tool.spec for tool in tools], lambda calls: run_tools(calls, tools))


def replay_agent(
    messages: DataFrame,
    tools: Sequence[Tool] = BUILT_IN_TOOLS,
    max_steps: int = MAX_LOCAL_STEPS,
    system_prompt: str = AGENT_PROMPT,
) -> DataFrame:
    """Replay each recorded turn, reading the model's replies from the log and re-executing the tools.

    Recorded replies do not depend on tool results, so all steps of all turns run in one pass.
    """
    steps = with_steps(
        filter_dialogue(messages), build_thread_slices(messages), is_open=turn_is_open()
    )
    steps_to_replay = steps.filter(
        is_question() | (col("is_open") & (col("step") <= max_steps))
    )
    slots = sequence(lit(0), when(is_question(), 1).otherwise(call_count().cast("int")))
    call = when(is_step(), get("tool_calls", col("slot") - 1))
    is_call = is_step() & (col("slot") > 0)
    recorded = (
        when(is_call, lit(None))
        .when(
            is_step(),
            build_chat_message("assistant", col("content"), col("tool_calls")),
        )
        .when(col("slot") == 0, build_chat_message("system", system_prompt))
        .otherwise(build_chat_message("user", col("content")))
    )
    position_cols = "thread_id", "turn_no", "step", "slot"
    rows = steps_to_replay.withColumn("slot", explode(slots)).select(
        *position_cols,
        "ts",
        recorded.alias("recorded"),
        call["id"].alias("call_id"),
        call["name"].alias("name"),
        when(is_call, arguments_text(call["arguments"])).alias("arguments"),
    )
    status = when(col("recorded").isNull(), col("status")).alias("status")
    replayed = run_tools(rows, tools).withColumn(
        "message", coalesce("recorded", _build_tool_message())
    )
    return replayed.select(*position_cols, "message.*", status)


def run_agent(
    questions: DataFrame,
    keys: Sequence[str],
    model: Model,
    toolbox: Toolbox,
    max_steps: int = MAX_LOCAL_STEPS,
    system_prompt: Column | str = AGENT_PROMPT,
    closing_prompt: str | None = None,
) -> DataFrame:
    """Run the agent loop with a live model for rows of `question` and `ts`, identified by the non-null `keys`.

    All active conversations advance together, one step per Spark job. Every step is materialized, so losing an
    executor repeats only the calls of its running tasks. With a `closing_prompt`, runs that reach `max_steps` get one
    more request, without tools, to force an answer. Rows may include a `recording` for the model and tools to replay.
    Tool result rows include the call's `name`, its `status` and the toolbox's `details` columns.
    """
    # Materialize recordings once with a column per step, so each step reads and shuffles only its own replies.
    recorded_steps = range(1, max_steps + 2) if "recording" in questions.columns else ()
    recordings = {
        f"recorded_{step}": get("recording", step - 1) for step in recorded_steps
    }
    metadata_cols = {"name": "string", "status": "string", **toolbox.details}
    null_metadata = {
        name: lit(None).cast(data_type) for name, data_type in metadata_cols.items()
    }
    reply = _build_assistant_message(col("tool_calls"))
    has_replied = ~col("error").eqNullSafe(NO_REPLY)

    def call_model(
        runs: DataFrame, step: int, specs: Sequence[Mapping[str, Any]]
    ) -> DataFrame:
        recorded = col("recorded") if recordings else None
        replies = complete(
            runs, model, _build_step_key(keys, step), request, specs, recorded
        )
        return stack.enter_context(materialized(replies))

    def get_recorded_cols(step: int) -> list[Column]:
        return [col(f"recorded_{step}").alias("recorded")] if recordings else []

    request = build_request_json(model.name, col("messages"))
    initial_messages = array(
        build_chat_message("system", system_prompt),
        build_chat_message("user", col("question")),
    )
    with ExitStack() as stack:
        prepared = questions.withColumns(recordings).select(
            *keys, "ts", initial_messages.alias("messages"), *recordings
        )
        inputs = stack.enter_context(materialized(prepared))
        counts = inputs.agg(
            count("*").alias("runs"), *(count(name).alias(name) for name in recordings)
        ).first()
        initial_runs = inputs.select(*keys, "ts", "messages", *get_recorded_cols(1))
        runs, outputs = spread(initial_runs, *keys, callers=counts.runs), []
        for step in range(1, max_steps + 1):
            replies = call_model(runs, step, toolbox.specs)
            if step == 1:
                prompt_rows = replies.select(*keys, posexplode("messages"))
                outputs.append(
                    _build_message_rows(
                        prompt_rows, keys, 0, col("pos"), col("col")
                    ).withColumns(null_metadata)
                )
            outputs.append(
                _build_message_rows(
                    replies.filter(has_replied), keys, step, lit(0), reply
                )
            )
            active_runs = replies.filter(call_count() > 0).withColumn(
                "messages", array_append("messages", reply)
            )
            if not (n_active := active_runs.count()):
                break
            executed = toolbox.run(_explode_tool_calls(active_runs, keys, step)).select(
                *keys, "call_pos", "call_id", "content", *metadata_cols
            )
            results = stack.enter_context(materialized(executed))
            outputs.append(
                _build_message_rows(
                    results,
                    keys,
                    step,
                    col("call_pos") + 1,
                    _build_tool_message(),
                    *metadata_cols,
                )
            )
            updates = results.select(
                *keys, "call_pos", _build_tool_message().alias("message")
            )
            if recordings:
                next_recorded = inputs.select(
                    *keys, *get_recorded_cols(step + 1)
                ).filter(col("recorded").isNotNull())
                updates = updates.unionByName(next_recorded, allowMissingColumns=True)
            n_partitions = compute_num_tasks(
                inputs.sparkSession,
                max(n_active, counts.asDict().get(f"recorded_{step + 1}", 0)),
            )
            runs = _append_tool_results(
                active_runs.select(*keys, "ts", "messages"), updates, keys, n_partitions
            )
        else:
            if closing_prompt is not None:
                closing_message = build_chat_message("user", closing_prompt)
                replies = call_model(
                    runs.withColumn(
                        "messages", array_append("messages", closing_message)
                    ),
                    max_steps + 1,
                    (),
                )
                outputs.append(
                    _build_message_rows(
                        replies, keys, max_steps + 1, lit(0), closing_message
                    )
                )
                outputs.append(
                    _build_message_rows(
                        replies.filter(has_replied),
                        keys,
                        max_steps + 1,
                        lit(1),
                        _build_assistant_message(None),
                    )
                )
        return materialize(
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outputs
            )
        )


def summarize_runs(
    conversations: DataFrame, keys: Sequence[str], max_steps: int, *aggregates: Column
) -> DataFrame:
    """Return each run's extra `aggregates`, its step, call, failed call and message counts, outcome and answer.

    Each task sorts its messages. Repeated tool results compress well, so stored size greatly understates the data to
    sort and partitions are sized by row count instead. Extra columns enter the sort only if `aggregates` use them.
    """
    parallelism = conversations.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, math.ceil(conversations.count() / SUMMARISED_ROWS_PER_TASK)
    )
    flagged = conversations.withColumns(
        {"_is_answer": is_answer(), "_answer": when(is_answer(), col("content"))}
    )
    is_failure = col("role") == FAILURE_ROLE
    n_steps = count_if(is_step())
    has_answer = bool_or("_is_answer")
    outcome = when(bool_or(is_failure), MODEL_FAILED).when(
        has_answer & (n_steps > max_steps), "forced_answer"
    )
    return (
        flagged.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .agg(
            *aggregates,
            n_steps.alias("steps"),
            count_if(is_result()).alias("calls"),
            count_if(col("status") != "ok").alias("failed_calls"),
            count_if(~is_failure).alias("message_count"),
            outcome.otherwise(
                classify_turn_outcome(has_answer, n_steps, max_steps)
            ).alias("outcome"),
            F.max("_answer").alias("answer"),
        )
    )


def _build_message_rows(
    rows: DataFrame,
    keys: Sequence[str],
    step: int,
    slot: Column,
    message: Column,
    *metadata_cols: str,
) -> DataFrame:
    position_cols = lit(step).cast("long").alias("step"), slot.alias("slot")
    message_rows = rows.select(
        *keys, *position_cols, message.alias("message"), *metadata_cols
    )
    return message_rows.select(*keys, "step", "slot", "message.*", *metadata_cols)


def _explode_tool_calls(
    replies: DataFrame, keys: Sequence[str], step: int
) -> DataFrame:
    fields = {
        "call_key": _build_step_key([*keys, "call_pos"], step),
        "call_id": col("call.id"),
        "name": col("call.name"),
        "arguments": arguments_text(col("call.arguments")),
    }
    if "recorded" in replies.columns:
        fields["recorded"] = get("recorded.results", "call_pos")
    calls = replies.select("*", posexplode("tool_calls").alias("call_pos", "call"))
    return calls.withColumns(fields).select(
        *keys, "ts", "messages", "call_pos", *fields
    )


def _append_tool_results(
    runs: DataFrame, updates: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Append each tool `message` in `updates` to its conversation, and attach the next `recorded` reply, if any.

    The aggregation, the join and the next model call share the same partitioning, so a conversation is shuffled once
    per step. Without the sort-merge hint, Spark would broadcast highly compressed results.
    """
    messages = collect_in_order(col("message"), "call_pos").alias("observed")
    recorded = (
        [first("recorded", ignorenulls=True).alias("recorded")]
        if "recorded" in updates.columns
        else []
    )
    observations = (
        updates.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .agg(messages, *recorded)
        .filter("size(observed) > 0")
    )
    joined = runs.join(observations.hint("merge"), list(keys))
    return joined.withColumn("messages", concat("messages", "observed")).drop(
        "observed"
    )


def _build_step_key(keys: Sequence[str], step: int) -> Column:
    return to_json(struct(*keys, lit(step).alias("step")))


def _build_assistant_message(calls: Column | None) -> Column:
    """Build the assistant message. With tool calls, null content becomes empty because some endpoints reject null."""
    has_calls = lit(False) if calls is None else array_size(calls) > 0
    reply = build_chat_message(
        "assistant",
        when(has_calls, null_to_empty(col("answer"))).otherwise(col("answer")),
        calls,
    )
    return when(col("error").isNull(), reply).otherwise(
        build_chat_message(FAILURE_ROLE, col("error"))
    )


def _build_tool_message() -> Column:
    return build_chat_message("tool", col("content"), tool_call_id=col("call_id"))
