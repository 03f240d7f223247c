"""Streaming chat service that turns raw requests into responses and persists each thread's memory across batches."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when
from pyspark.sql.streaming import StreamingQuery

from tracelake.operators.chat import (
    MEMORY_SCHEMA,
    ChatAgent,
    build_initial_memories,
    serve_threads,
)
from tracelake.operators.inference import Model
from tracelake.operators.memory import build_system_prompts
from tracelake.operators.threads import REQUEST_ORDER, parse_requests, request_id_bucket
from tracelake.operators.turns import ANSWERED
from tracelake.plans.measures import running_count, running_sum
from tracelake.plans.slices import Slices
from tracelake.session import checkpoint
from tracelake.sources.schemas import get_schema_ddl
from tracelake.sources.stored import AppendTable, UpsertTable
from tracelake.sources.tables import empty_table, read_increment
from tracelake.streaming.job import StreamJob

HTTP_OK = 200
HTTP_INVALID = 422
HTTP_AGENT_FAILED = 502

RESPONSE_COLUMNS = (
    "request_id",
    "http_status",
    "thread_id",
    "opened_thread",
    "reply",
    "history_size",
    "elapsed_ms",
)
EXCHANGE_SCHEMA = (
    "request_id bigint, http_status int, thread_id string, opened_thread boolean, message string, reply string, "
    "tools_used array<string>, error string, history_size bigint, elapsed_ms bigint"
)
THREAD_SCHEMA = f"{MEMORY_SCHEMA}, system_prompt string, message_count bigint"


class ChatService(StreamJob):
    """Answers each chat request once and appends the exchange, including the tools used, to `target`/exchanges.

    Thread state is initialised on the first start from `history` and `notes` (DataFrames or table paths) and is then
    maintained in `target`/threads. The agent always receives the system prompt with the thread's notes, a summary of
    older messages, and all later messages. Invalid requests get status 422 and unanswered turns get 502; neither
    stops the stream. `history_size` is the thread's total message count, including summarised messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        agent: ChatAgent | Model,
        history: DataFrame | str,
        notes: DataFrame | str | None = None,
    ):
        super().__init__(spark, target)
        self.agent = agent if isinstance(agent, ChatAgent) else ChatAgent(agent)
        self.history, self.notes = self._table(history, "messages"), self._table(
            notes, "memory_notes"
        )
        self.exchanges = AppendTable(
            spark, f"{target}/exchanges", EXCHANGE_SCHEMA, [request_id_bucket()]
        )
        self.threads = UpsertTable(
            spark, f"{target}/threads", THREAD_SCHEMA, ["thread_id"]
        )

    def start(
        self,
        stream_df: DataFrame,
        settings: dict[str, str] | None = None,
        **trigger: Any,
    ) -> StreamingQuery:
        if not self.threads.has_batch(0):
            message_counts = self.history.groupBy("thread_id").agg(
                count_distinct("seq").alias("message_count")
            )
            memories = message_counts.join(
                build_initial_memories(self.history, self.agent), "thread_id", "left"
            )
            prompts = build_system_prompts(self.notes, self.agent.system_prompt)
            self.threads.write(memories.join(prompts, "thread_id", "full"), 0)
        return super().start(stream_df, settings, **trigger)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Answer a micro-batch of requests, writing the exchanges last to mark the batch as committed.

        Thread state is written as `batch_id + 1` because batch 0 holds the initial load.
        """
        if self.exchanges.has_batch(batch_id):
            return
        duplicates = self.exchanges.read_matching(
            batch_df, ["request_id"], before=batch_id
        )
        requests = checkpoint(
            parse_requests(batch_df).join(duplicates, "request_id", "anti").drop("body")
        )
        valid_requests = requests.filter(col("reason").isNull())
        prior_state = checkpoint(
            self.threads.read_keys(valid_requests, before=batch_id + 1)
        )
        turns, memories = serve_threads(valid_requests, prior_state, self.agent)

        exchanges = checkpoint(
            _build_exchanges(
                turns.join(valid_requests.drop("thread_id"), "request_id"), prior_state
            )
        )
        message_counts = exchanges.groupBy("thread_id").agg(
            F.max("history_size").alias("message_count")
        )
        prompts = prior_state.select("thread_id", "system_prompt")
        self.threads.write(
            memories.join(message_counts, "thread_id").join(
                prompts, "thread_id", "left"
            ),
            batch_id + 1,
        )
        rejected_requests = requests.filter(col("reason").isNotNull()).select(
            "request_id",
            lit(HTTP_INVALID).alias("http_status"),
            col("reason").alias("error"),
        )
        self.exchanges.write(
            exchanges.unionByName(rejected_requests, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        return self.exchanges.read().select(*RESPONSE_COLUMNS)

    def _table(self, df_or_path: DataFrame | str | None, table_name: str) -> DataFrame:
        if df_or_path is None:
            return empty_table(self.spark, get_schema_ddl(table_name))
        return (
            read_increment(self.spark, df_or_path, table_name)
            if isinstance(df_or_path, str)
            else df_or_path
        )


def _build_exchanges(turns: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Add each turn's HTTP status and the thread's message count after that turn."""
    slices = Slices.sample(turns, ["thread_id"], REQUEST_ORDER)
    with_prior_counts = slices.attach(
        turns, prior_state.select("thread_id", "message_count")
    )
    with_totals = slices.scan(
        with_prior_counts,
        request_no=running_count(),
        added=running_sum(col("messages_added")),
    )
    return with_totals.withColumns(
        {
            "http_status": when(col("outcome") == ANSWERED, HTTP_OK).otherwise(
                HTTP_AGENT_FAILED
            ),
            "opened_thread": col("message_count").isNull() & (col("request_no") == 1),
            "reply": col("answer"),
            # A new thread's count starts at 1 to include its system message.
            "history_size": coalesce("message_count", lit(1)) + col("added"),
        }
    )
