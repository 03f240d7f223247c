"""Tests for batch job outputs and idempotency. All rows are synthetic."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.odd_tables import START
from tests.support import (
    assert_same_rows,
    call,
    make_chat_request,
    listing,
    message,
    response,
    write_tables,
)
from tracelake.cli import main
from tracelake.jobs import agents, inference, threads, tools, workforce
from tracelake.offline import echo, create_offline_model
from tracelake.operators.inference import Reply
from tracelake.operators.threads import merge_messages
from tracelake.sources.stored import AppendTable
from tracelake.sources.tables import Source, read_tables


def read_parquet_rows(directory: Path, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(directory, columns=list(columns)).to_pylist()
    ]


def read_json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]


@pytest.fixture
def target(tmp_path) -> Path:
    return tmp_path / "target"


def test_workforce_load_is_idempotent(spark, odd, target):
    session = spark.newSession()
    for _ in range(2):
        workforce.load_workforce_tables(
            session, Source(odd.folder), str(target), ["employee_records"]
        )
    for view, kind in (
        ("skills", "skills"),
        ("rejected_records", "Skills"),
        ("education", "education"),
    ):
        assert_same_rows(
            session.table(view),
            odd.duckdb.sql(f"FROM employee_records WHERE kind = '{kind}'").fetchall(),
        )


def test_invalid_extract_fails_without_writing_output(spark, tmp_path, target):
    source = write_tables(
        tmp_path, employees=[{"employee_id": 1}] * 2, projects=[{"project_id": 1}]
    )
    projects_path = tmp_path / "projects.parquet"
    pq.write_table(
        pq.read_table(projects_path).drop_columns("started_on"), projects_path
    )
    for table, expected_error in (
        ("employees", "repeats the primary key"),
        ("projects", "started_on"),
    ):
        with pytest.raises(workforce.LoadError, match=expected_error):
            workforce.load_workforce_tables(spark, source, str(target), [table])
    assert not target.exists()


def test_hr_report_overwrites_previous_output(spark, odd, target):
    workforce.write_hr_report(spark, Source(odd.folder), str(target))
    assert (
        main(
            [
                "job",
                "write_hr_report",
                odd.folder,
                str(target),
                "--set",
                "k=1",
                "--set",
                "active_status=none",
            ]
        )
        == 0
    )
    assert read_parquet_rows(target / "report", "section", "rank") == [
        ("top_employees", 1)
    ]


def test_environment_check_sets_exit_code(spark, tmp_path, target):
    probe = {"completion_id": 1, "purpose": "probe", "called_at": START}
    responses = [response(1, "a", "initialize", {}), listing(2, "a", "x")]
    write_tables(tmp_path, rpc_responses=responses, completions=[probe])
    command = ["job", "check_environment", str(tmp_path), str(target)]
    assert main([*command, "--set", 'required_tools=["x"]']) == 0
    assert main(command) == 1
    assert read_parquet_rows(target / "servers", "missing_tools") == [
        ("execute_query_tool,get_database_context",)
    ]


def test_discovery_keeps_overridden_specs_and_quarantines_invalid_records(
    spark, tmp_path, target
):
    responses = [
        listing(1, "b", "x"),
        listing(2, "a", "x", None, "y"),
        listing(3, "a", body="{cut"),
    ]
    source = write_tables(tmp_path, rpc_responses=responses * 2)
    tools.discover_tools(spark, source, str(target / "catalog"))
    tools.build_tool_registry(spark, source, str(target))
    assert read_parquet_rows(
        target / "catalog" / "quarantine", "response_id", "reason"
    ) == [(3, "malformed")]
    assert read_parquet_rows(target / "specs", "spec_no", "server", "name") == [
        (1, "a", "x"),
        (2, "a", "y"),
        (3, "b", "x"),
    ]
    assert read_parquet_rows(target / "quarantine", "server", "tool_pos") == [("a", 1)]


def test_rerun_delivers_pending_calls_without_duplicates(spark, tmp_path, target):
    def make_tool_response(response_id: int, call_id: str, text: str) -> dict:
        content = {"content": [{"type": "text", "text": text}]}
        return response(
            response_id, "a", "tools/call", content, thread_id="t", call_id=call_id
        )

    messages = [
        message(
            1,
            "assistant",
            None,
            call("x", "early"),
            call("x", "late"),
            call("get_time"),
        )
    ]
    responses = [listing(1, "a", "x"), make_tool_response(5, "early", "first")]
    tools.dispatch_pending_calls(
        spark,
        write_tables(tmp_path, messages=messages, rpc_responses=responses),
        str(target),
    )
    assert read_parquet_rows(target / "waiting", "call_id") == [("late",)]

    source = write_tables(
        tmp_path,
        rpc_responses=[
            *responses,
            make_tool_response(2, "early", "again"),
            make_tool_response(6, "late", "second"),
        ],
    )
    results_df = tools.dispatch_pending_calls(spark, source, str(target))
    assert_same_rows(
        results_df.select("call_id", "content"),
        [("early", "first"), ("late", "second")],
    )


def test_plan_report_quarantines_type_mismatches_and_marks_answer_past_step_limit_as_forced(
    spark, tmp_path, target
):
    updates = [
        call("todo_update", index=index, status=status)
        for index, status in ((0, "done"), (2, "doing"), ("3", "done"))
    ]
    messages = [
        message(1, "assistant", None, call("todo_write", items=list("abc")), *updates),
        message(2, "assistant"),
    ]
    agents.report_planned_runs(
        spark, write_tables(tmp_path, messages=messages), str(target), max_steps=1
    )
    assert read_parquet_rows(target / "runs", "checklist", "outcome") == [
        ("[x] 1. a\n[~] 2. b\n[ ] 3. c", "forced_answer")
    ]
    assert read_parquet_rows(target / "quarantine", "call_pos") == [(3,)]


def test_local_agents_can_call_a_live_model(spark, tmp_path, target):
    source = write_tables(
        tmp_path, messages=[message(1, "user", "one"), message(2, "user", "two")]
    )
    runs_df = agents.run_local_agents(
        spark, source, str(target), create_offline_model(echo)
    )
    assert_same_rows(runs_df.select("turn_no", "answer"), [(1, "one"), (2, "two")])


def test_inference_sends_only_requests_without_a_result(spark, tmp_path, target):
    requests = [make_chat_request(i, message=f"q{i}") for i in range(6)] + [
        make_chat_request(9, message=None)
    ]
    source = write_tables(tmp_path, chat_requests=requests[:4])
    inference.batch_inference(
        spark, source, str(target), create_offline_model(echo), requests_per_commit=2
    )

    prompt_echo_model = create_offline_model(
        lambda attempt: Reply(attempt.request["messages"][0]["content"])
    )
    source = write_tables(tmp_path, chat_requests=requests)
    results_df = inference.batch_inference(
        spark, source, str(target), prompt_echo_model, system_prompt="new"
    )
    assert_same_rows(
        results_df.select("request_id", "answer"),
        enumerate(["q0", "q1", "q2", "q3", "new", "new"]),
    )
    assert read_parquet_rows(target / "quarantine", "request_id") == [(9,)]


def test_worker_crash_does_not_drop_or_duplicate_results(spark, tmp_path, target):
    def crash_once(attempt):
        if attempt.key == "3" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return Reply(attempt.key)

    source = write_tables(
        tmp_path, chat_requests=[make_chat_request(i, message="q") for i in range(6)]
    )
    results_df = inference.batch_inference(
        spark, source, str(target), create_offline_model(crash_once)
    )
    assert_same_rows(
        results_df.select("request_id", "answer"), [(i, str(i)) for i in range(6)]
    )


def test_one_failing_model_does_not_stop_the_comparison(spark, tmp_path, target):
    prompt = {
        "completion_id": 1,
        "request_id": 7,
        "purpose": "compare",
        "model": "logged",
        "question": "Why?",
    }
    models = [
        create_offline_model(echo, name="good"),
        create_offline_model(lambda attempt: 1 / 0, name="bad"),
    ]
    comparison_df = inference.model_comparison_run(
        spark, write_tables(tmp_path, completions=[prompt]), str(target), models
    )
    assert_same_rows(
        comparison_df.select("model", "note"),
        [("good", "Why?..."), ("bad", "ERROR: division by zero")],
    )
    request = {
        "model": "good",
        "messages": [{"role": "user", "content": "Why?"}],
        "max_tokens": 200,
    }
    assert {"request_id": 7, "request": request} in read_json_lines(target / "requests")


def test_serialized_requests_omit_inapplicable_keys(spark, tmp_path, target):
    messages = [
        message(1, "user", 'ก "x"\n'),
        message(2, "assistant", None, call("f")),
        message(3, "tool", "", tool_call_id="c"),
    ]
    source = write_tables(
        tmp_path,
        messages=messages,
        memory_notes=[{"thread_id": "t", "note_seq": 1, "note": "IT"}],
    )
    inference.write_chat_requests(
        spark, source, str(target), options={"model": "other"}, system_prompt="Hi"
    )
    expected_call = {
        "id": "c",
        "type": "function",
        "function": {"name": "f", "arguments": "{}"},
    }
    expected_messages = [
        {"role": "system", "content": "Hi\n\n[Notes to remember]\n- IT"},
        {"role": "user", "content": 'ก "x"\n'},
        {"role": "assistant", "content": None, "tool_calls": [expected_call]},
        {"role": "tool", "content": "", "tool_call_id": "c"},
    ]
    assert read_json_lines(target / "requests") == [
        {"thread_id": "t", "request": {"model": "other", "messages": expected_messages}}
    ]


def test_archive_is_partitioned_by_day_and_deduplicated(spark, tmp_path, target):
    messages = [
        message(1, "user", "a"),
        message(90_000, "user", "b"),
        message(2, "robot", "c"),
    ]
    for _ in range(2):
        threads.archive_traces(
            spark, write_tables(tmp_path, messages=messages * 2), str(target)
        )
    assert sorted(read_parquet_rows(target / "archive", "day", "content")) == [
        ("2026-03-08", "a"),
        ("2026-03-09", "b"),
    ]
    assert read_parquet_rows(target / "quarantine", "content", "verdict") == [
        ("c", "unknown_role")
    ]


def test_merge_messages_is_idempotent(spark, odd, target):
    for _ in range(2):
        merged_df = threads.merge_messages(spark, Source(odd.folder), str(target))
    assert_same_rows(
        merged_df,
        merge_messages(*read_tables(spark, odd.folder, "messages", "message_updates")),
    )


def test_new_requests_are_appended_to_thread_without_duplicates(
    spark, tmp_path, target
):
    requests = [
        make_chat_request(1, message="a"),
        make_chat_request(2, message="b"),
        make_chat_request(3, message="", thread_id=None),
    ]
    for received_requests in (requests[:1], requests):
        appended_df = threads.open_threads(
            spark,
            write_tables(tmp_path, messages=[], chat_requests=received_requests),
            str(target),
            "Hi",
        )
    assert_same_rows(
        appended_df.select("seq", "role", "content"),
        [(0, "system", "Hi"), (1, "user", "a"), (2, "user", "b")],
    )
    assert read_parquet_rows(target / "quarantine", "request_id", "reason") == [
        (3, "thread_id is not a string")
    ]


def test_summary_upsert_recovers_from_failure_before_ledger_write(
    spark, tmp_path, target, monkeypatch
):
    batches = {
        "first": [message(5, "assistant", "newest")],
        "late": [message(1, "user"), message(2, "assistant", "old")],
    }
    first_path, late_path = (
        f"{write_tables(tmp_path / name, messages=batches[name]).location}/messages.parquet"
        for name in batches
    )
    threads.upsert_thread_summaries(spark, [first_path], str(target))
    original_write = AppendTable.write

    def fail_on_ledger_write(table, *args):
        if table.path == f"{target}/ledger":
            raise InterruptedError
        original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", fail_on_ledger_write)
        threads.upsert_thread_summaries(spark, [late_path], str(target))
    summaries_df = threads.upsert_thread_summaries(
        spark, [late_path, first_path], str(target)
    )
    assert_same_rows(
        summaries_df.select("message_count", "turns", "last_reply"), [(3, 1, "newest")]
    )


def test_cli_lists_queries_and_writes_results(spark, odd, target, capsys):
    assert main(["list"]) == 0
    assert "largest_department_members" in capsys.readouterr().out
    main(["query", "workforce_totals", odd.folder, "--output", str(target / "totals")])
    query = "SELECT count(*) + :n AS n FROM projects"
    main(["sql", query, odd.folder, "--set", "n=1", "--output", str(target / "sql")])
    assert read_parquet_rows(target / "totals", "employee_count") + read_parquet_rows(
        target / "sql", "n"
    ) == [(60,), (121,)]
    assert main(["sql", "SELECT salary FROM employees", odd.folder]) == 2
