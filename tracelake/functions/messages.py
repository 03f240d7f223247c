"""The vocabulary of the message log, as expressions over its columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    lit,
    substring,
    when,
)

from tracelake.functions.text import ascii_lower, is_filled

ROLES = ("system", "user", "assistant", "tool")
ERROR_PREFIX = "error:"

# Tool names with a fixed meaning. The database tools are remote; the others run inside the agent.
QUERY_TOOL = "execute_query_tool"
SCHEMA_TOOL = "get_database_context"
PREVIEW_TOOL = "preview_table"
CLOCK_TOOL = "get_time"
CALCULATOR_TOOL = "calculate"
PLAN_WRITE_TOOL = "todo_write"
PLAN_UPDATE_TOOL = "todo_update"
PLAN_TOOLS = (PLAN_WRITE_TOOL, PLAN_UPDATE_TOOL)
LOCAL_TOOLS = (CLOCK_TOOL, CALCULATOR_TOOL, *PLAN_TOOLS)


def is_question() -> Column:
    """A user message, which starts a turn."""
    return col("role") == "user"


def is_step() -> Column:
    """An assistant message: one step of the agent loop."""
    return col("role") == "assistant"


def is_result() -> Column:
    """A tool message."""
    return col("role") == "tool"


def is_history_message() -> Column:
    """Any message but a system prompt, which is not part of a thread's memory."""
    return col("role") != "system"


def is_answer() -> Column:
    """A step that calls no tool, whatever its content."""
    return is_step() & (call_count() == 0)


def call_count() -> Column:
    """The length of `tool_calls`, with null as 0. Counting the names keeps the scan from reading the arguments."""
    return coalesce(array_size("tool_calls.name"), lit(0)).cast("long")


def step_call_count() -> Column:
    """The number of calls that count as made: those of assistant messages."""
    return when(is_step(), call_count()).otherwise(0)


def has_tool_call(*names: str) -> Column:
    """A step with at least one call to any of the tools."""
    return is_step() & arrays_overlap("tool_calls.name", lit(list(names)))


def arguments_text(arguments: Column) -> Column:
    """A call's arguments as received; null and empty text mean no arguments."""
    return when(is_filled(arguments), arguments).otherwise("{}")


def is_error(content: Column) -> Column:
    """A tool result that reports a failure; never null."""
    return ascii_lower(substring(content, 1, len(ERROR_PREFIX))).eqNullSafe(
        ERROR_PREFIX
    )


def format_transcript_entry() -> Column:
    """The message as 'role: content'; null if it has no content."""
    return when(is_filled(col("content")), concat("role", lit(": "), "content"))
