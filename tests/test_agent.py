"""Tests for model calls, tools and the live agent loop. All questions and replies are synthetic."""

import json
import re

import pytest
from pyspark.sql.functions import array, col, lit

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
from tracelake.jobs.agents import answer_database_questions
from tracelake.offline import create_offline_model, recorded_reply
from tracelake.operators import agent
from tracelake.operators.agent import Toolbox, replay_agent, run_agent, summarize_runs
from tracelake.operators.calls import tool_calls
from tracelake.operators.inference import (
    Model,
    Reply,
    build_chat_message,
    complete,
    parse_completion,
    build_request_json,
)
from tracelake.operators.local_tools import (
    BUILT_IN_TOOLS,
    build_function_spec,
    python_tool,
    run_tools,
)
from tracelake.operators.registry import get_available_tools
from tracelake.operators.toolboxes import build_remote_toolbox, configure_tool_servers
from tracelake.operators.turns import chat_responses
from tracelake.sources.schemas import BUSINESS_TABLES, TOOL_CALLS

CLOCK_AND_CALCULATOR_CALLS = [
    call("get_time", "a"),
    call("calculate", "b", expression="15*4"),
]


def test_retries_back_off_exponentially_without_sleeping_after_last_attempt():
    def raise_timeout(_):
        raise TimeoutError("slow")

    delays = []
    result = Model(lambda: raise_timeout, sleep=delays.append).send(
        raise_timeout, "key", {}
    )
    assert delays == [1.5, 2.25, 3.375]
    assert (result["attempts"], result["error"], result["wait_seconds"]) == (
        4,
        "slow",
        sum(delays),
    )


def test_concurrent_completions_match_their_input_rows(spark):
    def client(attempt):
        tool_call = {"id": attempt.key, "function": {"name": "f", "arguments": "{}"}}
        reply = {"content": json.dumps(attempt.request), "tool_calls": [tool_call]}
        usage = {"prompt_tokens": 42, "completion_tokens": 68}
        return parse_completion({"choices": [{"message": reply}], "usage": usage})

    request = build_request_json(
        "m", array(build_chat_message("user", 'a "b"\n')), options={"seed": col("id")}
    )
    rows = complete(
        spark.range(20), create_offline_model(client, concurrency=4), col("id"), request
    ).collect()
    assert len(rows) == 20
    for row in rows:
        messages = [{"role": "user", "content": 'a "b"\n'}]
        assert json.loads(row.answer) == {
            "model": "m",
            "messages": messages,
            "seed": row.id,
        }
        assert (row.tool_calls[0].id, row.total_tokens, row.error) == (
            str(row.id),
            110,
            None,
        )


def test_custom_tools_run_and_failed_calls_return_error_messages(spark):
    calls = [
        call("invert", x=4),
        call("invert", x=0),
        call("invert") | {"arguments": "["},
        call("other"),
    ]
    tools = [
        *BUILT_IN_TOOLS,
        python_tool(
            build_function_spec("invert", "1 / x", x={"type": "number"}),
            lambda x: 1 / x,
        ),
    ]
    results_df = run_tools(
        tool_calls(
            create_dataframe(spark, "messages", [message(1, "assistant", None, *calls)])
        ),
        tools,
    )
    assert [
        (row.status, row.content) for row in results_df.orderBy("call_pos").collect()
    ] == [
        ("ok", "0.25"),
        ("failed", "error: division by zero"),
        ("bad_arguments", "error: arguments are missing or malformed"),
        ("unknown_tool", "error: unknown tool"),
    ]


def test_replay_orders_tool_results_after_their_calls(spark):
    messages = [
        message(1, "user", "Time, and 15*4?"),
        message(2, "assistant", None, *CLOCK_AND_CALCULATOR_CALLS),
        message(3, "tool", "stale", tool_call_id="b"),
        message(4, "assistant", "60"),
        message(5, "assistant", "again"),
    ]
    replayed_df = replay_agent(
        create_dataframe(spark, "messages", messages), system_prompt="Hi"
    ).orderBy("step", "slot")
    assert [
        (row.role, row.content, row.tool_call_id) for row in replayed_df.collect()
    ] == [
        ("system", "Hi", None),
        ("user", "Time, and 15*4?", None),
        ("assistant", None, None),
        ("tool", "2026-03-08 01:59:32", "a"),
        ("tool", "60", "b"),
        ("assistant", "60", None),
    ]


@pytest.mark.parametrize(
    "closing_prompt, at_the_cap",
    [
        (None, (2, 4, 0, 8, "step_limit", None)),
        ("Answer now.", (3, 4, 0, 10, "forced_answer", "Answer now.")),
    ],
)
def test_live_runs_end_on_answer_step_limit_or_model_failure(
    spark, closing_prompt, at_the_cap
):
    calls = CLOCK_AND_CALCULATOR_CALLS

    def client(attempt):
        messages = attempt.request["messages"]
        if messages[1]["content"] == "down":
            raise ConnectionError("no route")
        should_call_tools = "tools" in attempt.request and (
            len(messages) == 2 or messages[1]["content"] == "loop"
        )
        return (
            Reply(None, calls) if should_call_tools else Reply(messages[-1]["content"])
        )

    rows = [(i, question, START) for i, question in enumerate(["sum", "loop", "down"])]
    questions_df = spark.createDataFrame(
        rows, "id bigint, question string, ts timestamp_ntz"
    )
    runs_df = run_agent(
        questions_df,
        ["id"],
        create_offline_model(client),
        Toolbox.of(),
        2,
        closing_prompt=closing_prompt,
    )
    expected = [
        (0, 2, 2, 0, 6, "answered", "60"),
        (1, *at_the_cap),
        (2, 0, 0, 0, 2, "model_failed", None),
    ]
    assert_same_rows(summarize_runs(runs_df, ["id"], 2), expected)


def test_each_step_excludes_later_recorded_replies_and_starts_no_idle_tasks(
    odd, tmp_path, monkeypatch
):
    connection_log = tmp_path / "connections"
    replies_per_step = []

    def connect():
        with connection_log.open("a") as file:
            file.write("task\n")
        return recorded_reply

    def complete_spy(df, *args):
        replies_per_step.append(re.findall(r"reply \d", str(df.collect())))
        return complete(df, *args)

    monkeypatch.setattr(agent, "complete", complete_spy)
    recording = [
        (f"reply {i}", [call("get_time")] if i < 3 else [], None) for i in (1, 2, 3)
    ]
    recording_ddl = f"recording array<struct<content: string, tool_calls: {TOOL_CALLS}, results: array<string>>>"
    schema = f"id bigint, question string, ts timestamp_ntz, {recording_ddl}"
    questions_df = odd.spark.createDataFrame([(1, "Time?", START, recording)], schema)
    runs_df = run_agent(questions_df, ["id"], Model(connect), Toolbox.of())
    assert_same_rows(
        summarize_runs(runs_df, ["id"], 6), [(1, 3, 2, 0, 7, "answered", "reply 3")]
    )
    assert replies_per_step == [
        [f"reply {i}" for i in range(1, step + 1)] for step in (1, 2, 3)
    ]
    assert connection_log.read_text().split() == ["task"] * 3


def test_summarize_runs_uses_small_partitions_without_shuffling_tool_results(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(agent, "SUMMARISED_ROWS_PER_TASK", 40)
    turn = [
        ("user", "Time?"),
        ("assistant", None, call("get_time")),
        ("tool", "noon " * 1000),
        ("assistant", "Noon."),
    ]
    messages = [
        message(seq, *fields, thread_id=str(i))
        for i in range(100)
        for seq, fields in enumerate(turn)
    ]
    messages_df = (
        write_tables(tmp_path, messages=messages)
        .read(spark, "messages")
        .withColumn("status", lit("ok"))
    )
    summaries_df = summarize_runs(messages_df, ["thread_id"], 6)
    summaries_df.explain("formatted")
    sort_and_shuffle_inputs = re.findall(
        r"\) (?:Sort|Exchange)\nInput (.*)", capsys.readouterr().out
    )
    assert sort_and_shuffle_inputs and not any(
        "content" in columns for columns in sort_and_shuffle_inputs
    )
    assert summaries_df.rdd.getNumPartitions() == 10
    assert_same_rows(
        summaries_df, [(str(i), 2, 1, 0, 4, "answered", "Noon.") for i in range(100)]
    )


def test_remote_calls_are_routed_to_the_owning_server_exactly_once(spark, tmp_path):
    calls = [
        call("x", a=1),
        call("down"),
        call("unlisted"),
        call("x") | {"arguments": "["},
    ]
    request_log = tmp_path / "sent"

    def send(server, request):
        with request_log.open("a") as file:
            file.write(f"{request['params']['name']}\n")
        if request["params"]["name"] == "down":
            raise ConnectionError("refused")
        text = f"{server} {request['method']} {request['params']['arguments']}"
        return "data: " + json.dumps(
            {"result": {"content": [{"type": "text", "text": text}]}}
        )

    def client(attempt):
        with request_log.open("a") as file:
            file.write("model\n")
        return (
            Reply("done")
            if len(attempt.request["messages"]) > 2
            else Reply(None, calls)
        )

    responses_df = create_dataframe(
        spark, "rpc_responses", [listing(1, "a", "x", "down"), listing(2, "b", "x")]
    )
    toolbox = build_remote_toolbox(
        get_available_tools(responses_df), configure_tool_servers(lambda: send)
    )
    questions_df = spark.createDataFrame(
        [(1, "go", START)], "id bigint, question string, ts timestamp_ntz"
    )
    results_df = (
        run_agent(questions_df, ["id"], create_offline_model(client), toolbox)
        .filter("role = 'tool'")
        .orderBy("slot")
    )
    assert [spec["function"]["name"] for spec in toolbox.specs] == ["x", "down"]
    assert [row.status for row in results_df.collect()] == [
        "ok",
        "failed",
        "unknown_tool",
        "bad_arguments",
    ]
    assert [row.content for row in results_df.take(2)] == [
        "b tools/call {'a': 1}",
        "error: refused",
    ]
    assert sorted(request_log.read_text().split()) == ["down", "model", "model", "x"]


def test_planning_agent_loads_skill_updates_checklist_and_forces_answer(
    spark, tmp_path
):
    steps = [
        [
            call("todo_write", items=["count", "report"]),
            call("todo_update", index=1, status="doing"),
        ],
        [
            call("execute_query_tool", query="SELECT 1 AS n"),
            call("todo_update", index=0, status="done"),
        ],
    ]

    def client(attempt):
        messages = attempt.request["messages"]
        if "max_tokens" in attempt.request:
            return Reply("SKILL: hr" if "- hr: " in messages[0]["content"] else "none")
        step = sum(msg["role"] == "assistant" for msg in messages)
        return (
            Reply(None, steps[step])
            if "tools" in attempt.request
            else Reply(messages[0]["content"].split("\n")[-1])
        )

    (tmp_path / "skills" / "hr").mkdir(parents=True)
    (tmp_path / "skills" / "hr" / "SKILL.md").write_text("Count with care.")
    source = write_tables(
        tmp_path,
        **dict.fromkeys(BUSINESS_TABLES, []),
        chat_requests=[make_chat_request(1, message="?")],
    )
    settings = {"max_steps": 2, "skill_folder": f"{tmp_path}/skills", "plan": True}
    runs_df = answer_database_questions(
        spark.newSession(),
        source,
        f"{tmp_path}/out",
        create_offline_model(client),
        **settings,
    )
    assert_same_rows(
        runs_df.select("outcome", "answer"), [("forced_answer", "Count with care.")]
    )
    results_df = (
        spark.read.parquet(f"{tmp_path}/out/conversations")
        .filter("role = 'tool'")
        .orderBy("step", "slot")
    )
    checklists = [f"{mark} 1. count\n[ ] 2. report" for mark in ("[ ]", "[~]", "[x]")]
    assert [row.content for row in results_df.collect()] == [
        *checklists[:2],
        "n\n1",
        checklists[2],
    ]


def test_cumulative_tool_list_includes_unanswered_turns(spark):
    messages = [
        message(1, "user"),
        message(2, "assistant", None, call("a")),
        message(3, "assistant", "first"),
        message(4, "user"),
        message(5, "assistant", None, call("b"), call("")),
        message(6, "user"),
        message(7, "assistant", None, call("a")),
        message(8, "assistant", "second"),
    ]
    responses_df = chat_responses(
        create_dataframe(spark, "messages", messages), with_all_tools=True
    )
    expected = [("first", "a", ["a"]), ("second", "b,a", ["a", "b", "a"])]
    assert_same_rows(responses_df.select("reply", "new_tools", "all_tools"), expected)
