"""Render thread memory (message history and notes) as transcripts and model context."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, concat, count, lit, when

from tracelake.functions.messages import (
    call_count,
    is_history_message,
    format_transcript_entry,
)
from tracelake.functions.numbers import integer_divide
from tracelake.functions.text import collect_in_order, is_filled
from tracelake.operators.inference import build_chat_message
from tracelake.operators.turns import build_thread_slices
from tracelake.plans.measures import running_count

SYSTEM_PROMPT = "You are the company data analyst."
NOTES_HEADING = "[Notes to remember]"
PAGE_ENTRIES = 200


def render_transcripts(messages: DataFrame, page_size: int = PAGE_ENTRIES) -> DataFrame:
    """Render each thread as 'role: content' lines, paginated so that long threads do not produce oversized rows."""
    slices = build_thread_slices(messages)
    entries = messages.filter(is_filled(col("content"))).select(
        "thread_id", "seq", format_transcript_entry().alias("entry")
    )
    page_no = integer_divide(col("pos") - 1, page_size) + 1
    return (
        slices.scan(slices.distinct(entries), pos=running_count())
        .groupBy("thread_id", page_no.alias("page_no"))
        .agg(
            count("*").alias("entry_count"),
            array_join(collect_in_order(col("entry"), "pos"), "\n").alias("transcript"),
        )
    )


def memory_stats(messages: DataFrame, notes: DataFrame) -> DataFrame:
    """Count the distinct messages and notes in each thread."""
    entries = messages.select("thread_id", "seq").unionByName(
        notes.select("thread_id", "note_seq"), allowMissingColumns=True
    )
    counts = count("seq").alias("message_count"), count("note_seq").alias("note_count")
    return entries.distinct().groupBy("thread_id").agg(*counts)


def build_context(
    messages: DataFrame, notes: DataFrame, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Build each thread's model context as rows: a system message with its notes at `pos` 0, then its full history."""
    slices = build_thread_slices(messages)
    history = slices.distinct(
        messages.filter(is_history_message()).withColumn("call_count", call_count())
    )
    numbered_history = slices.scan(history, pos=running_count())
    prompts = (
        _deduplicate_notes(notes)
        .unionByName(messages.select("thread_id").distinct(), allowMissingColumns=True)
        .groupBy("thread_id")
        .agg(_prompt_with_notes(system_prompt).alias("content"))
        .withColumns({"pos": lit(0), "role": lit("system"), "call_count": lit(0)})
    )
    columns = "thread_id", "pos", "seq", "role", "content", "tool_call_id", "call_count"
    return numbered_history.select(*columns).unionByName(
        prompts, allowMissingColumns=True
    )


def build_next_contexts(
    threads: DataFrame,
    history: DataFrame,
    notes: DataFrame,
    system_prompt: str = SYSTEM_PROMPT,
) -> DataFrame:
    """Build the next request's `messages` for each thread in any input: the system prompt with notes, then history.

    `history` should be compacted first, since each thread's history is collected into a single row.
    """
    message = build_chat_message(
        col("role"), col("content"), col("tool_calls"), col("tool_call_id")
    )
    system_message = build_chat_message("system", _prompt_with_notes(system_prompt))
    return (
        history.select("thread_id", "pos", message.alias("message"))
        .unionByName(_deduplicate_notes(notes), allowMissingColumns=True)
        .unionByName(threads.select("thread_id").distinct(), allowMissingColumns=True)
        .groupBy("thread_id")
        .agg(
            concat(
                array(system_message), collect_in_order(col("message"), "pos")
            ).alias("messages")
        )
    )


def build_system_prompts(
    notes: DataFrame, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Return `system_prompt` with the thread's notes appended, for each thread that has notes."""
    return (
        _deduplicate_notes(notes)
        .groupBy("thread_id")
        .agg(_prompt_with_notes(system_prompt).alias("system_prompt"))
    )


def _deduplicate_notes(notes: DataFrame) -> DataFrame:
    return notes.select("thread_id", "note_seq", "note").distinct()


def _prompt_with_notes(system_prompt: str) -> Column:
    bullets = array_join(collect_in_order(concat(lit("\n- "), "note"), "note_seq"), "")
    with_notes = concat(lit(f"{system_prompt}\n\n{NOTES_HEADING}"), bullets)
    return when(count("note") > 0, with_notes).otherwise(system_prompt)
