"""Derive the agent loop's turns, steps, outcomes and chat responses from the message log.

A user message starts a turn, each assistant message is a step, and a step without tool calls is an answer.
Threads are ordered by `seq`, never by timestamp, and redelivered rows are deduplicated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from tracelake.functions.messages import (
    is_answer,
    is_question,
    is_result,
    is_step,
    step_call_count,
)
from tracelake.functions.text import collect_in_order, is_filled
from tracelake.functions.times import millis_between
from tracelake.plans.measures import (
    WindowMeasure,
    key_total,
    previous,
    running_count,
    running_sum,
)
from tracelake.plans.slices import Slices

MAX_STEPS = 8
ANSWERED, STEP_LIMIT, INCOMPLETE = OUTCOMES = ("answered", "step_limit", "incomplete")

TURN_EVENT_SCHEMA = (
    "thread_id string, seq bigint, ts timestamp_ntz, opens_turn boolean, reply string, names array<string>, "
    "turns bigint, tools bigint"
)


def build_thread_slices(messages: DataFrame) -> Slices:
    """Build slices that distribute very long threads across tasks, splitting at turn boundaries where possible."""
    return Slices.sample(messages, ["thread_id"], ["seq"], starts_group=is_question())


def filter_dialogue(messages: DataFrame) -> DataFrame:
    """Keep only questions and steps, which fully determine a turn's structure."""
    return messages.filter(is_question() | is_step())


def turn_is_open() -> WindowMeasure:
    """Return a window measure for whether a question is still unanswered before the current message."""
    return previous(when(is_question(), True).when(is_answer(), False))


def with_turn_no(messages: DataFrame, slices: Slices) -> DataFrame:
    """Deduplicate messages and add `turn_no`, which is 0 before a thread's first question."""
    questions = slices.distinct(messages.filter(is_question()))
    return slices.scan(
        slices.distinct(messages), questions, turn_no=running_count(is_question())
    )


def with_steps(
    messages: DataFrame, slices: Slices, **measures: WindowMeasure
) -> DataFrame:
    """Deduplicate messages and add `turn_no`, the `step` within the turn and any extra per-turn window measures."""
    numbered = with_turn_no(messages, slices)
    return slices.refine(numbered, "turn_no").scan(
        numbered, step=running_count(is_step()), **measures
    )


def label_steps(messages: DataFrame) -> DataFrame:
    """Label each message with its turn, step and loop phase: INPUT, THINK, OBSERVE or END_TURN."""
    phase = (
        when(is_answer(), "END_TURN")
        .when(is_step(), "THINK")
        .when(is_result(), "OBSERVE")
        .otherwise("INPUT")
    )
    labelled = with_steps(
        messages.withColumn("phase", phase), build_thread_slices(messages)
    )
    return labelled.select("thread_id", "seq", "role", "turn_no", "step", "phase")


def classify_turn_outcome(
    is_answered: Column, step_count: Column, max_steps: int
) -> Column:
    """Classify a turn as answered, stopped by the step cap, or incomplete if it ended before the cap."""
    return (
        when(is_answered, ANSWERED)
        .when(step_count >= max_steps, STEP_LIMIT)
        .otherwise(INCOMPLETE)
    )


def build_turn_facts(messages: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Build one row per turn with its question, tool calls and outcome. Spark prunes unused columns."""
    dialogue = filter_dialogue(messages).withColumns(
        {
            "question": when(is_question(), col("content")),
            "answer": when(is_answer(), col("content")),
            "answers": is_answer(),
            "calls": step_call_count(),
            "names": when(is_step(), col("tool_calls.name")),
        }
    )
    answer_step = when(col("answers") & (col("step") <= max_steps), col("step"))
    slices = build_thread_slices(messages)
    return (
        with_steps(dialogue, slices)
        .filter(col("turn_no") > 0)
        .groupBy(*slices.within_groups().keys, "turn_no")
        .agg(
            F.max(when(is_question(), col("ts"))).alias("asked_at"),
            F.max("question").alias("question"),
            F.max("step").alias("steps"),
            F.sum("calls").alias("calls"),
            flatten(collect_in_order(col("names"), "seq")).alias("tool_names"),
            F.min(answer_step).alias("answer_step"),
            min_by("answer", answer_step).alias("answer"),
        )
        .withColumn(
            "outcome",
            classify_turn_outcome(
                col("answer_step").isNotNull(), col("steps"), max_steps
            ),
        )
        .drop(slices.column)
    )


def run_outcomes(messages: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Return each turn's step count, call count and outcome: answered within the cap, stopped by it or incomplete."""
    return build_turn_facts(messages, max_steps).select(
        "thread_id",
        "turn_no",
        "question",
        "steps",
        "calls",
        "outcome",
        "answer_step",
        "answer",
    )


def tool_paths(messages: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Count turns, threads and turn outcomes for each distinct sequence of tool calls."""
    tool_names = transform(
        "tool_names", lambda name: when(is_filled(name), name).otherwise("?")
    )
    return (
        build_turn_facts(messages, max_steps)
        .groupBy(array_join(tool_names, " > ").alias("tool_path"))
        .agg(
            count("*").alias("turns"),
            count_distinct("thread_id").alias("threads"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
        )
    )


def compute_step_cap_tradeoff(messages: DataFrame, max_cap: int = 30) -> DataFrame:
    """For each step cap up to `max_cap`, count the turns that would be answered or cut off and the steps spent.

    Wasted steps are those of turns that end without an answer under that cap.
    """
    turn_histogram = (
        build_turn_facts(messages, max_cap).groupBy("steps", "answer_step").count()
    )
    cap = col("step_cap")
    turn_count = col("count")
    is_answered = (col("answer_step") <= cap).eqNullSafe(True)
    steps_spent = least("steps", "answer_step", cap) * turn_count
    return (
        turn_histogram.withColumn(
            "step_cap", explode(sequence(lit(1), lit(max_cap).cast("long")))
        )
        .groupBy("step_cap")
        .agg(
            F.sum(turn_count).alias("turns"),
            F.sum(when(is_answered, turn_count).otherwise(0)).alias("answered"),
            F.sum(
                when(~is_answered & (col("steps") >= cap), turn_count).otherwise(0)
            ).alias("cut_off"),
            F.sum(steps_spent).alias("steps_spent"),
            F.sum(when(is_answered, 0).otherwise(steps_spent)).alias("steps_wasted"),
        )
    )


def chat_responses(messages: DataFrame, with_all_tools: bool = False) -> DataFrame:
    """Return the chat service's response for each answered turn: reply, elapsed time and tools called.

    The service reports all tools called in the thread so far. That list grows with every turn, so by default a
    response includes only its length and the newly added names. `with_all_tools` adds the full list as `all_tools`;
    the output size is quadratic in a thread's turn count, so use it only on selected threads.
    """
    responses = build_responses(
        mark_responses(extract_turn_events(filter_dialogue(messages)))
    )
    if with_all_tools:
        cumulative_window = Window.partitionBy("thread_id").orderBy("turn_no")
        responses = responses.withColumn(
            "all_tools", flatten(collect_list("names").over(cumulative_window))
        )
    return responses.drop("names")


def extract_turn_events(messages: DataFrame) -> DataFrame:
    """Project messages to the fields that responses need. `turns` and `tools` are increments to the thread totals."""
    called_tools = when(is_step(), F.filter("tool_calls.name", is_filled))
    tool_names = coalesce(called_tools, array().cast("array<string>"))
    return messages.select(
        "thread_id",
        "seq",
        "ts",
        when(is_question(), True).when(is_answer(), False).alias("opens_turn"),
        when(is_answer(), col("content")).alias("reply"),
        tool_names.alias("names"),
        is_question().cast("long").alias("turns"),
        array_size(tool_names).cast("long").alias("tools"),
    )


def mark_responses(events: DataFrame) -> DataFrame:
    """Deduplicate events, flag each turn's first answer and assign each event to the response that reports it."""
    slices = Slices.sample(
        events, ["thread_id"], ["seq"], starts_group=col("turns") > 0
    )
    turn_boundary = when(col("opens_turn").isNotNull(), struct("opens_turn", "ts"))
    with_prev_boundary = slices.within_groups().scan(
        slices.distinct(events), border=previous(turn_boundary)
    )
    is_response = (col("border.opens_turn") & ~col("opens_turn")).eqNullSafe(True)
    marked_events = slices.scan(
        with_prev_boundary.withColumn("responds", is_response),
        turn_no=running_sum(col("turns")),
        tools_so_far=running_sum(col("tools")),
        response_no=running_count(col("responds")),
        responses=key_total(col("responds").cast("long")),
    )
    return marked_events.withColumn(
        "response_no", col("response_no") + (~col("responds")).cast("long")
    )


def build_responses(marked_events: DataFrame) -> DataFrame:
    """Aggregate marked events to one row per response, with the new tool names as text and in the `names` array."""
    elapsed_ms = millis_between(col("border.ts"), col("ts"))
    return (
        marked_events.filter(col("response_no") <= col("responses"))
        .filter(col("responds") | (col("tools") > 0))
        .groupBy("thread_id", "response_no")
        .agg(
            F.max("turn_no").alias("turn_no"),
            F.max("seq").alias("answer_seq"),
            max_by("reply", "seq").alias("reply"),
            max_by(elapsed_ms, "seq").alias("elapsed_ms"),
            flatten(collect_in_order(col("names"), "seq")).alias("names"),
            F.max("tools_so_far").alias("tools_so_far"),
        )
        .withColumn("new_tools", array_join("names", ","))
        .select(
            "thread_id",
            "turn_no",
            "answer_seq",
            "reply",
            "elapsed_ms",
            "new_tools",
            "tools_so_far",
            "names",
        )
    )


def get_unreported_events(marked_events: DataFrame) -> DataFrame:
    """Return the events that future responses depend on. A thread's last response carries its cumulative totals."""
    is_response = col("responds")
    return marked_events.filter(
        col("response_no") + is_response.cast("long") > col("responses")
    ).withColumns(
        {
            "reply": lit(None).cast("string"),
            "turns": when(is_response, col("turn_no")).otherwise(col("turns")),
            "tools": when(is_response, col("tools_so_far")).otherwise(col("tools")),
        }
    )
