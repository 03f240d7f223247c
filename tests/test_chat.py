"""Tests for serving long threads in batches. All requests and transcripts are synthetic."""

from collections import Counter

from pyspark import TaskContext

from tests.support import make_chat_request, create_dataframe
from tracelake.offline import create_offline_model
from tracelake.operators import chat, summarisers
from tracelake.operators.agent import Toolbox
from tracelake.operators.inference import Reply
from tracelake.operators.threads import parse_requests
from tracelake.sources.tables import empty_table


def test_long_thread_is_served_in_growing_batches_and_skips_unused_tools(
    spark, monkeypatch
):
    def client(_):
        return Reply(str(TaskContext.get().stageId()))

    def fail_if_called(_):
        raise AssertionError("no thread has called a tool")

    monkeypatch.setattr(chat, "LEG_REQUESTS", 2)
    monkeypatch.setattr(chat, "MAX_LEG_REQUESTS", 20)
    monkeypatch.setattr(chat, "LEG_SECONDS", 2**20)
    requests_df = parse_requests(
        create_dataframe(
            spark,
            "chat_requests",
            [make_chat_request(i, message="And?") for i in range(45)],
        )
    )
    memories_df = empty_table(spark, f"{chat.MEMORY_SCHEMA}, system_prompt string")
    turns_df, _ = chat.serve_threads(
        requests_df,
        memories_df,
        chat.ChatAgent(create_offline_model(client), Toolbox((), fail_if_called)),
    )
    rows = turns_df.orderBy("request_id").collect()
    assert [(row.request_id, row.outcome) for row in rows] == [
        (i, "answered") for i in range(45)
    ]
    assert list(Counter(row.answer for row in rows).values()) == [2, 16, 20, 7]


def test_batches_stay_small_for_slow_models_and_threads_waiting_for_tools():
    assert (
        chat._next_batch_size(chat.LEG_REQUESTS, 10 * chat.LEG_SECONDS)
        == chat.LEG_REQUESTS
    )
    assert chat._next_batch_size(3, 0.0) == chat.LEG_REQUESTS


def test_summarizing_a_single_thread_uses_one_task_per_batch(odd, monkeypatch):
    monkeypatch.setattr(summarisers, "RELAY_LENGTH", 2)
    for thread_id in "ab":
        transcripts_df = odd.spark.range(1, 4).selectExpr(
            f"'{thread_id}' AS thread_id", "id AS round_no", "'talk' AS text"
        )
        summaries_df = summarisers.compute_running_summaries(
            transcripts_df, lambda _: str(TaskContext.get().partitionId())
        )
        assert [row.summary for row in summaries_df.collect()] == ["0"] * 3
