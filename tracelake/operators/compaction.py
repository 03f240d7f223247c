"""History compaction: replace a thread's older messages with one summary, followed by its recent messages."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    first,
    least,
    length,
    lit,
    max_by,
    repeat,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from tracelake.functions.messages import (
    call_count,
    is_history_message,
    format_transcript_entry,
)
from tracelake.functions.text import collect_in_order
from tracelake.operators.compaction_plan import (
    KEEP_LAST_MESSAGES,
    COMPACTION_THRESHOLD,
    compaction_plan,
)
from tracelake.operators.summarisers import (
    SUMMARY_LABEL,
    SUMMARY_PREFIX,
    Summariser,
    compute_running_summaries,
)
from tracelake.operators.turns import build_thread_slices
from tracelake.plans.measures import following, key_total, running_count, running_sum
from tracelake.plans.slices import Slices
from tracelake.session import checkpoint

TAIL_CHARS = 300
HISTORY_COLUMNS = (
    "thread_id",
    "pos",
    "seq",
    "role",
    "content",
    "tool_call_id",
    "call_count",
    "is_summary",
)


def compact_history(
    messages: DataFrame,
    summarize: Summariser | None = None,
    threshold: int = COMPACTION_THRESHOLD,
    keep: int = KEEP_LAST_MESSAGES,
) -> DataFrame:
    """Return each thread's history after all compactions, with `HISTORY_COLUMNS` and `tool_calls`.

    `summarize` maps a transcript, which begins with the previous summary, to the next summary. If omitted, the
    summary is the transcript truncated to its last `TAIL_CHARS` characters.
    """
    slices = build_thread_slices(messages)
    plan = compaction_plan(messages, threshold, keep, slices)
    if summarize is None:
        return _build_truncated_history(messages, plan, slices).select(
            *HISTORY_COLUMNS, "tool_calls"
        )

    plan = checkpoint(plan)
    summaries = compute_running_summaries(
        _build_incremental_transcripts(messages, plan, slices), summarize
    )
    latest_summaries = summaries.groupBy("thread_id").agg(
        max_by("summary", "round_no").alias("written")
    )
    cutoffs = (
        plan.groupBy("thread_id")
        .agg(F.max("cut_seq").alias("last_cut"))
        .join(latest_summaries, "thread_id")
    )
    return _build_summarised_history(messages, checkpoint(cutoffs), slices).select(
        *HISTORY_COLUMNS, "tool_calls"
    )


def compute_compaction_savings(
    messages: DataFrame,
    threshold: int = COMPACTION_THRESHOLD,
    keep: int = KEEP_LAST_MESSAGES,
) -> DataFrame:
    """Return per-thread message and character counts before and after truncation, and the fraction saved."""
    slices = build_thread_slices(messages)
    thread_stats = (
        _build_truncated_history(
            messages, compaction_plan(messages, threshold, keep, slices), slices
        )
        .groupBy("thread_id")
        .agg(
            F.max("rounds").alias("rounds"),
            F.max("messages_before").alias("messages_before"),
            count("*").alias("messages_after"),
            F.max("chars_before").alias("chars_before"),
            zeroifnull(F.sum(length("content"))).alias("chars_after"),
        )
    )
    return thread_stats.withColumn(
        "saved_share", 1 - try_divide("chars_after", "chars_before")
    )


def summarize_history(
    messages: DataFrame,
    summarize: Summariser,
    threshold: int = COMPACTION_THRESHOLD,
    keep: int = KEEP_LAST_MESSAGES,
) -> DataFrame:
    """Return the summary produced by each compaction, as `thread_id`, `round_no` and `summary`."""
    slices = build_thread_slices(messages)
    plan = compaction_plan(messages, threshold, keep, slices)
    transcripts = _build_incremental_transcripts(
        messages, checkpoint(plan) if slices.cuts else plan, slices
    )
    return compute_running_summaries(transcripts, summarize)


def _build_truncated_history(
    messages: DataFrame, plan: DataFrame, slices: Slices
) -> DataFrame:
    """Compact by truncation, adding the thread's `rounds`, `messages_before` and `chars_before` to every row."""
    cutoffs = plan.groupBy("thread_id").agg(
        count("*").alias("rounds"),
        F.min("cut_seq").alias("first_cut"),
        F.max("cut_seq").alias("last_cut"),
    )
    history = messages.filter(is_history_message()).withColumns(
        {"call_count": call_count(), "chars": length("content")}
    )
    history = slices.attach(
        slices.distinct(history), checkpoint(cutoffs) if slices.cuts else cutoffs
    )
    is_compacted = (col("seq") <= col("last_cut")).eqNullSafe(True)
    line_chars = when(
        is_compacted & (col("chars") > 0), length("role") + col("chars") + len(": \n")
    )
    history_stats = slices.scan(
        history.withColumn("line_chars", line_chars),
        kept_no=running_count(~is_compacted),
        chars_so_far=running_sum(col("line_chars")),
        folded_chars=key_total(col("line_chars")),
        messages_before=key_total(lit(1)),
        chars_before=key_total(col("chars")),
    )
    # All compacted messages in a thread have `kept_no` 0. Only those overlapping the transcript tail form the summary.
    in_tail = col("line_chars").isNotNull() & (
        col("folded_chars") - col("chars_so_far") <= TAIL_CHARS
    )
    passthrough_cols = (
        "seq",
        "role",
        "content",
        "tool_calls",
        "tool_call_id",
        "call_count",
    )
    entries = (
        history_stats.filter(~is_compacted | in_tail | (col("seq") == col("last_cut")))
        .groupBy("thread_id", "kept_no")
        .agg(
            *(
                first(when(~is_compacted, col(name))).alias(name)
                for name in passthrough_cols
            ),
            *(
                zeroifnull(F.max(name)).alias(name)
                for name in ("rounds", "messages_before", "chars_before")
            ),
            _truncated_transcript(when(is_compacted, format_transcript_entry())).alias(
                "tail"
            ),
        )
        .withColumn("is_summary", col("kept_no") == 0)
    )
    return entries.withColumns(
        {
            "pos": col("kept_no") + (col("rounds") > 0).cast("long"),
            "role": coalesce("role", lit("assistant")),
            "content": _summary_or_content(col("tail")),
            "call_count": zeroifnull("call_count"),
        }
    )


def _build_summarised_history(
    messages: DataFrame, cutoffs: DataFrame, slices: Slices
) -> DataFrame:
    """Return each thread's history from `last_cut` onward, replacing the cutoff message with the `written` summary."""
    history = slices.attach(
        slices.distinct(messages.filter(is_history_message())), cutoffs
    )
    retained = history.filter(~(col("seq") < col("last_cut")).eqNullSafe(True))
    is_cutoff = (col("seq") == col("last_cut")).eqNullSafe(True)
    masked = {
        name: when(~col("is_summary"), col(name))
        for name in ("seq", "role", "tool_calls", "tool_call_id")
    }
    entries = (
        slices.scan(retained, pos=running_count())
        .withColumn("is_summary", is_cutoff)
        .withColumns(masked)
    )
    role = coalesce("role", lit("assistant"))
    return entries.withColumns(
        {
            "role": role,
            "content": _summary_or_content(col("written")),
            "call_count": call_count(),
        }
    )


def _summary_or_content(summary: Column) -> Column:
    return when(col("is_summary"), concat(lit(SUMMARY_PREFIX), summary)).otherwise(
        col("content")
    )


def _truncated_transcript(line: Column) -> Column:
    """Aggregate a thread's last compacted lines into the summary that repeated truncation would produce.

    Truncating after every compaction is equivalent to truncating once at the end. The untruncated text would be one
    summary label per compaction after the first, then all compacted lines. Only lines from the first compaction
    follow a label without a newline.
    """
    label_count = least(
        F.max("rounds") - 1, lit(math.ceil(TAIL_CHARS / len(SUMMARY_LABEL)))
    ).cast("int")
    starts_after_first_cutoff = F.min(when(line.isNotNull(), col("seq"))) > F.max(
        "first_cut"
    )
    text = concat(
        repeat(lit(SUMMARY_LABEL), label_count),
        when(starts_after_first_cutoff, "\n").otherwise(""),
        array_join(collect_in_order(line, "seq"), "\n"),
    )
    return substring(text, -TAIL_CHARS, TAIL_CHARS)


def _build_incremental_transcripts(
    messages: DataFrame, plan: DataFrame, slices: Slices
) -> DataFrame:
    """Return one row per compaction, with the transcript of its newly compacted messages in `text`."""
    lines = (
        messages.filter(is_history_message())
        .select("thread_id", "seq", format_transcript_entry().alias("line"))
        .dropna()
    )
    cutoffs = plan.select(
        "thread_id", col("cut_seq").alias("seq"), col("round_no").alias("cut_no")
    )
    ordered_slices = slices.then_by("cut_no")
    lines_and_cutoffs = ordered_slices.distinct(
        lines.unionByName(cutoffs, allowMissingColumns=True)
    )
    return (
        ordered_slices.scan(
            lines_and_cutoffs, cutoffs, next_cut_no=following(col("cut_no"))
        )
        .withColumn("round_no", coalesce("cut_no", "next_cut_no"))
        .filter(col("round_no").isNotNull())
        .groupBy("thread_id", "round_no")
        .agg(array_join(collect_in_order(col("line"), "seq"), "\n").alias("text"))
    )
