"""Compute the points at which each thread's history is compacted.

After an answer, a history of `threshold` or more entries is replaced by one summary plus its last `keep` entries. A
compaction is therefore due a fixed number of messages after the previous one, and is triggered by the first answer
at or after that position.

Each compaction depends on the previous one, but the only state a span of messages needs is the offset at which the
next compaction is due, which has at most `threshold` values. A thread is therefore split into pages, each page
precomputes its state transition for every offset, and the transitions are composed in order. Very long threads
compose them in a tree, so no task handles more than `page_messages` messages or `fan_out` transitions of one thread
at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tracelake.functions.messages import is_answer, is_history_message, is_result
from tracelake.functions.numbers import integer_divide
from tracelake.operators.turns import build_thread_slices
from tracelake.plans.measures import running_count
from tracelake.plans.slices import Slices
from tracelake.session import checkpoint

COMPACTION_THRESHOLD = 12
KEEP_LAST_MESSAGES = 4


@dataclass(frozen=True)
class CompactionPolicy:
    """The history size that triggers compaction, and the number of recent entries to retain."""

    threshold: int = COMPACTION_THRESHOLD
    keep: int = KEEP_LAST_MESSAGES

    def __post_init__(self) -> None:
        if self.keep < 1 or self.threshold <= self.keep + 1:
            raise ValueError(
                "keep must be at least 1, and threshold greater than keep + 1"
            )

    @property
    def interval(self) -> int:
        """The number of new messages needed for a compacted history to reach the threshold again."""
        return self.threshold - self.keep - 1


def compaction_plan(
    messages: DataFrame,
    threshold: int = COMPACTION_THRESHOLD,
    keep: int = KEEP_LAST_MESSAGES,
    slices: Slices | None = None,
    page_messages: int = 2048,
    fan_out: int = 128,
) -> DataFrame:
    """Return one row per compaction with its triggering answer, last summarized message and compacted entry count.

    The cutoff ignores roles. `orphan` is true if the retained messages start with a tool result whose call was
    compacted.
    """
    policy = CompactionPolicy(threshold, keep)
    slices = slices or build_thread_slices(messages)
    page_size = max(page_messages, keep)
    pages = _paginate_history(messages, slices, page_size, policy)
    pages = _with_initial_state(
        pages, page_size, fan_out, slices.cuts.largest_key_rows, policy
    )

    def append_if_due(acc: Column, pos: Column) -> Column:
        return when(
            pos >= element_at(acc, -1) + policy.interval, array_append(acc, pos)
        ).otherwise(acc)

    def message_at(pos: Column) -> Column:
        return get("messages", (pos - col("messages")[0]["pos"]).cast("int"))

    def build_plan_row(pos: Column, index: Column) -> Column:
        round_no = col("state.rounds") + index + 1
        return struct(
            round_no.alias("round_no"),
            pos.alias("trigger_pos"),
            message_at(pos)["seq"].alias("trigger_seq"),
            message_at(pos - keep)["seq"].alias("cut_seq"),
            when(round_no == 1, pos - keep)
            .otherwise(pos - get("triggers", index) + 1)
            .alias("folded"),
            message_at(pos - keep + 1)["is_result"].alias("orphan"),
        )

    # Seed the array with the actual or implied position of the last compaction before this page.
    triggers = aggregate(
        "answers", array(col("state.due") - policy.interval), append_if_due
    )
    page_triggers = F.slice("triggers", 2, array_size("triggers"))
    return pages.withColumn("triggers", triggers).select(
        "thread_id", inline(transform(page_triggers, build_plan_row))
    )


def _paginate_history(
    messages: DataFrame, slices: Slices, page_size: int, policy: CompactionPolicy
) -> DataFrame:
    """Split history into pages that overlap the previous page by `keep` messages, since a cutoff may fall there."""
    history = messages.filter(is_history_message()).select(
        "thread_id",
        "seq",
        is_answer().alias("is_answer"),
        is_result().alias("is_result"),
    )
    pos, start = col("pos"), col("start")
    page_starts = sequence(
        _span_start(pos, page_size),
        _span_start(pos + policy.keep, page_size),
        lit(page_size),
    )
    pages = (
        slices.scan(slices.distinct(history), pos=running_count())
        .withColumn("start", explode(page_starts))
        .groupBy("thread_id", "start")
        .agg(
            sort_array(collect_list(struct("pos", "seq", "is_result"))).alias(
                "messages"
            ),
            sort_array(
                collect_list(when(col("is_answer") & (pos >= start), pos))
            ).alias("answers"),
            F.max("pos").alias("end"),
        )
    )

    def update_state(state: Column, answer_pos: Column) -> Column:
        compacted_state = _build_state(
            answer_pos + policy.interval, state["rounds"] + 1
        )
        return when(answer_pos >= state["due"], compacted_state).otherwise(state)

    is_full = col("end") == start + page_size - 1
    return pages.withColumn(
        "effects",
        when(is_full, _compute_transitions(col("answers"), update_state, policy)),
    )


def _with_initial_state(
    spans: DataFrame,
    span_size: int,
    fan_out: int,
    max_thread_rows: int,
    policy: CompactionPolicy,
) -> DataFrame:
    """Add the initial `state` of each span. Only full spans have or need transitions (`effects`)."""
    span = when(col("effects").isNotNull(), struct("start", "effects"))
    state = _build_state(lit(policy.threshold), lit(0))
    partition_keys = ["thread_id"]
    parent_size = span_size * fan_out
    if max_thread_rows > parent_size:
        spans = checkpoint(
            spans.withColumn("parent", _span_start(col("start"), parent_size))
        )
        partition_keys = ["thread_id", "parent"]
        parents = (
            spans.filter(col("effects").isNotNull())
            .groupBy(*partition_keys)
            .agg(sort_array(collect_list(span)).alias("children"))
            .filter(array_size("children") == fan_out)
            .withColumnRenamed("parent", "start")
            .select(
                "thread_id",
                "start",
                _compute_transitions(
                    col("children"), _apply_span_transition, policy
                ).alias("effects"),
            )
        )
        parent_states = _with_initial_state(
            parents, parent_size, fan_out, max_thread_rows, policy
        ).select(
            "thread_id",
            (col("start") + parent_size).alias("parent"),
            _apply_span_transition(col("state"), span).alias("parent_state"),
        )
        spans = spans.join(parent_states, partition_keys, "left")
        state = coalesce("parent_state", state)
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_with_preceding = spans.withColumn(
        "earlier", collect_list(span).over(preceding_window)
    )
    return spans_with_preceding.withColumn(
        "state", aggregate("earlier", state, _apply_span_transition)
    )


def _build_state(due_pos: Column, rounds: Column) -> Column:
    """Build the state struct: the position at which the next compaction is due, and the compaction count so far."""
    return struct(
        due_pos.cast("long").alias("due"), rounds.cast("long").alias("rounds")
    )


def _compute_transitions(
    steps: Column,
    update_state: Callable[[Column, Column], Column],
    policy: CompactionPolicy,
) -> Column:
    """Compute a span's final state for each offset from its start at which the next compaction could be due."""
    due_positions = sequence("start", col("start") + policy.threshold - 1)
    return transform(
        due_positions,
        lambda due_pos: aggregate(steps, _build_state(due_pos, lit(0)), update_state),
    )


def _apply_span_transition(state: Column, span: Column) -> Column:
    transition = get(
        span["effects"], greatest(state["due"] - span["start"], lit(0)).cast("int")
    )
    return when(
        transition["rounds"] > 0,
        _build_state(transition["due"], state["rounds"] + transition["rounds"]),
    ).otherwise(state)


def _span_start(pos: Column, span_size: int) -> Column:
    return integer_divide(pos - 1, span_size) * span_size + 1
