"""Incremental views of conversations and plans that match the batch operators' output for the log processed so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from tracelake.operators import todos, turns
from tracelake.operators.compaction import HISTORY_COLUMNS, compact_history
from tracelake.operators.compaction_plan import (
    KEEP_LAST_MESSAGES,
    COMPACTION_THRESHOLD,
    CompactionPolicy,
)
from tracelake.operators.summarisers import Summariser
from tracelake.session import checkpoint, run_concurrently
from tracelake.sources.schemas import TOOL_CALLS
from tracelake.sources.stored import AppendTable, UpsertTable
from tracelake.streaming.job import OrderedStreamJob

RESPONSE_SCHEMA = (
    "thread_id string, turn_no bigint, answer_seq bigint, reply string, elapsed_ms bigint, new_tools string, "
    "tools_so_far bigint"
)
HISTORY_SCHEMA = (
    "thread_id string, pos bigint, seq bigint, role string, content string, tool_call_id string, call_count bigint, "
    f"is_summary boolean, tool_calls {TOOL_CALLS}"
)
PLAN_SCHEMA = "run_id string, idx bigint, task string, status string"
MIN_SEQ = -(2**63)


class ChatResponseStream(OrderedStreamJob):
    """Consumes the message log and appends a chat response to `target`/responses for each completed turn."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target, "thread_id")
        self.responses = AppendTable(spark, f"{target}/responses", RESPONSE_SCHEMA)
        self.open_turns = UpsertTable(
            spark, f"{target}/open_turns", turns.TURN_EVENT_SCHEMA, ["thread_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return turns.extract_turn_events(stream_df)

    def apply(self, new_rows: DataFrame, batch_id: int) -> None:
        events = new_rows.filter(col("opens_turn").isNotNull() | (col("tools") > 0))
        marked_events = checkpoint(
            turns.mark_responses(
                events.unionByName(self.open_turns.read_keys(events, batch_id))
            )
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.responses.write(
                    turns.build_responses(marked_events), batch_id
                ),
                lambda: self.open_turns.write(
                    turns.get_unreported_events(marked_events), batch_id
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.responses.read()


class MemoryStream(OrderedStreamJob):
    """Consumes the message log and maintains each thread's compacted history in `target`/history.

    A stored summary is treated as the first message of its thread, so compacting the stored history together with
    the new messages resumes exactly where the previous batch stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        summarize: Summariser | None = None,
        threshold: int = COMPACTION_THRESHOLD,
        keep: int = KEEP_LAST_MESSAGES,
    ):
        super().__init__(spark, target, "thread_id")
        self.summarize = summarize
        self.policy = CompactionPolicy(threshold, keep)
        self.history = UpsertTable(
            spark, f"{target}/history", HISTORY_SCHEMA, ["thread_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "thread_id", "seq", "role", "content", "tool_calls", "tool_call_id"
        )

    def apply(self, new_rows: DataFrame, batch_id: int) -> None:
        stored_history = checkpoint(self.history.read_keys(new_rows, before=batch_id))
        stored_history = stored_history.withColumn("seq", coalesce("seq", lit(MIN_SEQ)))
        messages = new_rows.unionByName(stored_history.select(*new_rows.columns))
        history = compact_history(
            messages, self.summarize, self.policy.threshold, self.policy.keep
        )
        history = history.withColumn("seq", nullif("seq", lit(MIN_SEQ)))
        self.history.write(
            history.withColumn("is_summary", col("seq").isNull()), batch_id
        )

    def result(self) -> DataFrame:
        return self.history.read().select(*HISTORY_COLUMNS)


class PlanStream(OrderedStreamJob):
    """Consumes the plan log and maintains each run's current plan in `target`/plans."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target, "run_id")
        self.plans = UpsertTable(spark, f"{target}/plans", PLAN_SCHEMA, ["run_id"])

    def apply(self, new_rows: DataFrame, batch_id: int) -> None:
        plans = todos.replay_todos(
            new_rows, self.plans.read_keys(new_rows, before=batch_id)
        )
        # A write operation may leave the plan empty, with no rows to upsert, so emit tombstones for the old items.
        tombstones = (
            new_rows.filter(col("op") == todos.WRITE)
            .select("run_id", lit(True).alias("deleted"))
            .distinct()
        )
        self.plans.write(
            plans.unionByName(tombstones, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        return self.plans.read()
