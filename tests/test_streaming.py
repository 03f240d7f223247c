"""Test streaming jobs with late data, duplicates, crashes and restarts. All rows are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import START
from tests.support import (
    assert_same_rows,
    call,
    make_chat_request,
    create_dataframe,
    listing,
    message,
    write_tables,
)
from tracelake.cli import main
from tracelake.offline import create_offline_model
from tracelake.operators.agent import Toolbox
from tracelake.operators.chat import ChatAgent
from tracelake.operators.inference import Reply
from tracelake.queries import threads as thread_queries
from tracelake.sources.tables import read_stream
from tracelake.streaming.chat_service import ChatService
from tracelake.streaming.job import StreamJob
from tracelake.streaming.monitors import (
    SessionStream,
    TokenUsageStream,
    ToolOwnerStream,
    ToolTimeoutStream,
)
from tracelake.streaming.threads import ChatResponseStream, PlanStream


def run_micro_batch(
    job: StreamJob, table: str, rows: list[dict], crash: bool = False
) -> None:
    """Add an input file and run the job. With `crash`, fail once after the writes, before Spark commits the batch."""
    input_dir = Path(job.target, "inbox")
    write_tables(input_dir / str(len(list(input_dir.glob("*")))), **{table: rows})
    stream = read_stream(job.spark, str(input_dir), table)
    process = job.process

    def process_then_fail(batch, batch_id):
        process(batch, batch_id)
        raise RuntimeError("machine lost")

    if crash:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="machine lost"
        ):
            patch.setattr(job, "process", process_then_fail)
            job.start(stream).awaitTermination()
    job.start(stream).awaitTermination()


def test_turn_spans_batches_and_crash_recovery_is_idempotent(spark, tmp_path):
    job = ChatResponseStream(spark, str(tmp_path))
    question = message(1, "user")
    step = message(3, "assistant", None, call("f"))
    answer = message(4, "assistant", "ok")
    run_micro_batch(job, "messages", [step, question])
    run_micro_batch(
        job,
        "messages",
        [answer, answer, step, message(2, "user", "too late")],
        crash=True,
    )
    assert_same_rows(job.result(), [("t", 1, 4, "ok", 3000, "f", 1)])
    assert job.dropped_rows() == 3


def test_plan_stream_ignores_duplicate_writes_and_deletes_cleared_plans(
    spark, tmp_path
):
    def make_event(run_id: str, seq: int, op: str, **fields) -> dict:
        return {"run_id": run_id, "seq": seq, "ts": START, "op": op} | fields

    job = PlanStream(spark, str(tmp_path))
    writes = [
        make_event(run_id, 1, "write", items=["a", "b"])
        for run_id in ("kept", "cleared", "shortened")
    ]
    run_micro_batch(
        job,
        "todo_events",
        [*writes, make_event("kept", 2, "update", idx=0, status="done")],
    )
    second_batch = [
        *writes,
        make_event("cleared", 2, "write"),
        make_event("shortened", 2, "write", items=["c"]),
    ]
    write_tables(tmp_path / "inbox" / "later", todo_events=second_batch)
    assert main(["stream", "plans", str(tmp_path / "inbox"), str(tmp_path)]) == 0
    assert_same_rows(
        job.result(),
        [
            ("kept", 1, "a", "done"),
            ("kept", 2, "b", "todo"),
            ("shortened", 1, "c", "todo"),
        ],
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = SessionStream(spark, str(tmp_path))
    run_micro_batch(job, "messages", [message(0, "user"), message(3600, "user")])
    assert job.result().count() == 2
    run_micro_batch(
        job, "messages", [message(1800, "tool"), message(0, "user")], crash=True
    )
    assert_same_rows(job.result(), [("t", START, START + timedelta(hours=1), 3, 2, 0)])


@pytest.mark.parametrize(
    "max_lateness, first_hour_attempts", [(None, 2), ("1 hour", 1)]
)
def test_late_call_is_counted_unless_it_exceeds_max_lateness(
    spark, tmp_path, max_lateness, first_hour_attempts
):
    def make_attempt(completion_id: int, hours: int) -> dict:
        return {
            "completion_id": completion_id,
            "model": "m",
            "called_at": START + timedelta(hours=hours),
        }

    job = TokenUsageStream(spark, str(tmp_path), max_lateness)
    run_micro_batch(job, "completions", [make_attempt(1, 0), make_attempt(2, 9)])
    run_micro_batch(
        job, "completions", [make_attempt(1, 0), make_attempt(2, 9), make_attempt(3, 0)]
    )
    assert [row.attempts for row in job.result().orderBy("hour_start").collect()] == [
        first_hour_attempts,
        1,
    ]


def test_late_result_retracts_timeout_only_if_event_time_is_within_deadline(
    spark, tmp_path
):
    job = ToolTimeoutStream(spark, str(tmp_path))
    step = message(0, "assistant", None, call("f", "in time"), call("f", "too slow"))
    run_micro_batch(job, "messages", [step])
    assert job.result().count() == 2
    results = [
        message(60, "tool", tool_call_id="in time"),
        message(61, "tool", tool_call_id="too slow"),
    ]
    run_micro_batch(job, "messages", [step, *results])
    assert_same_rows(job.result().select("call_id"), [("too slow",)])


def test_delisted_tool_reverts_to_previous_owner_or_is_deleted(spark, tmp_path):
    job = ToolOwnerStream(spark, str(tmp_path))
    run_micro_batch(
        job, "rpc_responses", [listing(2, "a", "x"), listing(3, "b", "x", "y")]
    )
    run_micro_batch(
        job, "rpc_responses", [listing(4, "b"), listing(1, "a", "outdated")]
    )
    assert_same_rows(job.result(), [("x", "a", "", 1)])


def test_chat_service_persists_history_across_requests_and_restarts(spark, tmp_path):
    def echo_history(attempt):
        contents = [entry["content"] for entry in attempt.request["messages"][1:]]
        return Reply(
            str(1 / 0)
            if contents[-1] == "boom"
            else "+".join(text[:4] for text in contents)
        )

    log = [
        message(1, "user", "old"),
        message(2, "user", "q"),
        message(3, "tool", "x"),
        message(4, "assistant", "a"),
    ]

    def create_service() -> ChatService:
        return ChatService(
            spark,
            str(tmp_path),
            create_offline_model(echo_history),
            create_dataframe(spark, "messages", log),
        )

    first = [
        make_chat_request(1, message="one", thread_id="t"),
        make_chat_request(2, message="boom"),
        make_chat_request(3),
    ]
    run_micro_batch(create_service(), "chat_requests", first, crash=True)
    anonymous = [make_chat_request(5, message="hi"), make_chat_request(6, message="yo")]
    run_micro_batch(
        create_service(),
        "chat_requests",
        [*first, make_chat_request(4, message="two", thread_id="t"), *anonymous],
    )
    assert_same_rows(
        create_service()
        .result()
        .select("request_id", "http_status", "opened_thread", "reply", "history_size"),
        [
            (1, 200, False, "old+q+x+a+one", 6),
            (2, 502, True, None, 2),
            (3, 422, None, None, None),
            (4, 200, False, "old+q+x+a+one+old++two", 8),
            (5, 200, False, "boom+hi", 4),
            (6, 200, False, "boom+hi+boom+yo", 6),
        ],
    )
    history = (
        create_service().threads.read().filter("thread_id = 'default'").first().history
    )
    assert [entry.role for entry in history] == [
        "user",
        "user",
        "assistant",
        "user",
        "assistant",
    ]


def test_stream_chat_service_keeps_early_fact_in_summary_for_every_request(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        thread_queries,
        "strict_echo",
        lambda attempt: Reply(str(attempt.request["messages"][:2])),
    )
    filler_messages = [
        message(seq, "user" if seq % 2 else "assistant", "small talk")
        for seq in range(2, 200)
    ]
    requests = [make_chat_request(i, message="And?", thread_id="t") for i in range(12)]
    write_tables(
        tmp_path,
        messages=[message(1, "user", "My desk is 417."), *filler_messages],
        chat_requests=requests,
    )
    replies = thread_queries.stream_chat_service(spark, str(tmp_path)).collect()
    assert ["[Summary] user: My desk is 417." in row.reply for row in replies] == [
        True
    ] * 12


def test_chat_turn_uses_notes_and_reports_tools_used(spark, tmp_path):
    calls = [call("calculate", expression="6*7"), call("absent")]

    def fake_client(attempt):
        contents = [entry["content"] for entry in attempt.request["messages"]]
        return (
            Reply(None, calls)
            if len(contents) == 2
            else Reply(f"{contents[0][-4:]}{contents[3:]}")
        )

    notes = create_dataframe(
        spark, "memory_notes", [{"thread_id": "default", "note_seq": 1, "note": "Hi"}]
    )
    agent = ChatAgent(create_offline_model(fake_client), Toolbox.of())
    service = ChatService(
        spark, str(tmp_path), agent, create_dataframe(spark, "messages", []), notes
    )
    run_micro_batch(service, "chat_requests", [make_chat_request(1, message="6*7?")])
    exchanges = service.exchanges.read().select(
        "reply", "tools_used", "opened_thread", "history_size"
    )
    assert_same_rows(
        exchanges,
        [("- Hi['42', 'error: unknown tool']", ["calculate", "absent"], True, 6)],
    )
