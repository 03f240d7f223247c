"""Tests for the database tools and the agents that use them. All people, questions and replies are synthetic."""

import json
import re
from decimal import Decimal
from operator import itemgetter

import pytest

from tests import agents_step_by_step
from tests.support import (
    assert_same_rows,
    call,
    make_chat_request,
    create_dataframe,
    message,
    write_tables,
)
from tracelake.jobs.agents import answer_database_questions, answer_follow_up_questions
from tracelake.offline import create_offline_model
from tracelake.operators import chat
from tracelake.operators.calls import tool_calls
from tracelake.operators.database_tools import DatabaseTools, read_result
from tracelake.operators.guarded_sql import GuardedSql
from tracelake.operators.inference import Reply

STAFF = [
    ("Ann", "IT"),
    ("Bo", "IT"),
    ("Cy", "IT"),
    ("Di", "HR"),
    ("Ed", "HR"),
    ("Flo", "HR"),
    ("Gus", "HR"),
]
COMPANY_TABLES = {
    "employees": [
        {
            "employee_id": i,
            "name": name,
            "department": department,
            "status": "active" if i < 5 else "left",
        }
        for i, (name, department) in enumerate(STAFF)
    ],
    "projects": [
        {"project_id": i, "employee_id": employee_id, "project_value": Decimal(value)}
        for i, (employee_id, value) in enumerate(
            [(0, 10), (0, 15), (1, 40), (2, 5), (3, 20), (4, 1), (6, 30)]
        )
    ],
    "employee_records": [
        {"record_id": 1, "employee_id": 0, "kind": "skills", "detail": "SQL"}
    ],
    "service_cases": [{"case_id": i, "customer_id": 7 + i // 2} for i in range(3)],
}


def execute_tool_calls(tools: DatabaseTools, *calls: dict) -> list:
    messages_df = create_dataframe(
        tools.spark, "messages", [message(1, "assistant", None, *calls)]
    )
    return (
        tools.run(tool_calls(messages_df).withColumnRenamed("call_pos", "call_key"))
        .orderBy("call_key")
        .collect()
    )


def numbers(session):
    return {"numbers": session.range(0, 500, 1, 3)}


def test_database_tools_only_read_allowlisted_tables(spark, odd, tmp_path):
    spark.range(3).createOrReplaceGlobalTempView("private")
    spark.range(3).createOrReplaceTempView("of_the_caller")
    file_relation = f"parquet.`{odd.folder}/messages.parquet`"
    failing_queries = [
        "DROP VIEW numbers",
        f"SELECT * FROM {file_relation}",
        f"SELECT (SELECT count(*) FROM {file_relation})",
        "WITH t AS (SELECT (SELECT max(id) FROM global_temp.private)) SELECT * FROM t",
        "SELECT * FROM numbers WHERE id IN (SELECT id FROM IDENTIFIER('global_temp.' || 'private'))",
        "SELECT * FROM of_the_caller",
        "SELECT reflect('java.lang.System', 'lineSeparator')",
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'lineSeparator')",
        "SELECT TRANSFORM(id) USING 'cat' FROM numbers",
        "SELECT 1 / (id - id) FROM numbers",
    ]
    allowed_queries = {
        "SELECT sum(id) AS total FROM numbers;": "total\n124750",
        "SELECT 'identifier' AS a, 'reflect' AS a": "a | a\nidentifier | reflect",
        "WITH t AS (SELECT id FROM numbers) SELECT * FROM t JOIN t u USING (id) WHERE id < 0": "id",
    }
    calls = [
        call("execute_query_tool", query=query)
        for query in [*failing_queries, *allowed_queries]
    ]
    *results, schema = execute_tool_calls(
        DatabaseTools(spark, numbers, str(tmp_path), ()),
        *calls,
        call("get_database_context"),
    )
    assert [(row.status, row.result_id) for row in results[: len(failing_queries)]] == [
        ("failed", None)
    ] * len(failing_queries)
    assert [row.content for row in results[len(failing_queries) :]] == list(
        allowed_queries.values()
    )
    assert schema.content == "numbers(id bigint): 500 rows"


@pytest.mark.parametrize("below, is_broadcast", [(100_000, False), (10, True)])
def test_ad_hoc_sql_broadcasts_only_small_join_sides(
    spark, tmp_path, capsys, below, is_broadcast
):
    spark.range(100_000).write.parquet(f"{tmp_path}/numbers")
    sql = GuardedSql(
        spark, lambda session: {"numbers": session.read.parquet(f"{tmp_path}/numbers")}
    )
    result_df = sql.query(
        f"SELECT count(*) FROM numbers a JOIN numbers b USING (id) WHERE b.id < {below}"
    )
    assert_same_rows(result_df, [(below,)])
    result_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast


def test_large_result_is_stored_in_full_and_paginated(odd, tmp_path):
    tools = DatabaseTools(odd.spark, numbers, str(tmp_path), ())
    query_call = call(
        "execute_query_tool", query="SELECT id FROM numbers ORDER BY id DESC"
    )
    first_page, preview = execute_tool_calls(
        tools, query_call, call("preview_table", table_name="numbers")
    )
    assert first_page.content.endswith(
        f"\n450\n(result {first_page.result_id}, page 1 of 10, 500 rows)"
    )
    assert (first_page.result_rows, preview.content.count("\n"), preview.result_id) == (
        500,
        10,
        None,
    )

    expected_ids = [str(i) for i in reversed(range(500))]
    assert [
        row.id
        for row in read_result(odd.spark, str(tmp_path), first_page.result_id).collect()
    ] == expected_ids
    *pages, out_of_range_page = execute_tool_calls(
        tools,
        *(
            call("read_result", result_id=first_page.result_id, page=i)
            for i in range(1, 12)
        ),
    )
    assert [
        line for page in pages for line in page.content.split("\n")[1:-1]
    ] == expected_ids
    assert out_of_range_page.content == "error: no such page"


def test_reports_are_served_without_running_sql(spark, tmp_path):
    tools = DatabaseTools(
        spark,
        write_tables(tmp_path, **COMPANY_TABLES).analyst_tables,
        f"{tmp_path}/results",
    )
    tools.sql = None
    results = execute_tool_calls(
        tools,
        *(call("top_employees", k=k) for k in (1, 10**12, -1, "2")),
        *(call("headcount", by=group_by) for group_by in ("status", "shoe size")),
        *(call("department_members", department=name) for name in ("HR", "Space")),
        call("case_history", customer_id=7),
    )
    assert [row.result_rows for row in results] == [1, 6, 0, None, 2, None, 2, 0, 2]
    assert (
        results[0].content
        == "employee_id | name | department | total_value\n1 | Bo | IT | 40.00"
    )
    assert (
        results[6].content
        == "employee_id | name | position\n3 | Di | NULL\n4 | Ed | NULL"
    )


def test_business_question_answers_match_manually_computed_results(spark, tmp_path):
    top_five_template = (
        "SELECT {} name, department, sum(project_value) AS total FROM employees JOIN projects USING (employee_id) "
        "GROUP BY name, department ORDER BY total DESC {}"
    )
    calls_by_question = {
        "Active staff per department?": [call("headcount", by="department")],
        "Top five by project value?": [
            call("execute_query_tool", query=top_five_template.format("TOP 5", "")),
            call("get_database_context"),
            call("execute_query_tool", query=top_five_template.format("", "LIMIT 5")),
        ],
        "Who has skills?": [
            call(
                "execute_query_tool",
                query="SELECT name FROM skills NATURAL JOIN employees",
            )
        ],
        "Will it rain?": [call("execute_query_tool", query="SELECT * FROM weather")],
    }

    def client(attempt):
        messages = attempt.request["messages"]
        remaining_calls = calls_by_question[messages[1]["content"]][
            len(messages) // 2 - 1 :
        ]
        return (
            Reply(None, remaining_calls[:1])
            if remaining_calls
            else Reply(messages[-1]["content"].partition("\n")[2])
        )

    requests = [
        make_chat_request(i, message=question)
        for i, question in enumerate(calls_by_question)
    ]
    source = write_tables(tmp_path, **COMPANY_TABLES, chat_requests=requests)
    runs_df = answer_database_questions(
        spark, source, f"{tmp_path}/out", create_offline_model(client)
    )
    expected_ranking = "Bo | IT | 40.00\nGus | HR | 30.00\nAnn | IT | 25.00\nDi | HR | 20.00\nCy | IT | 5.00"
    assert_same_rows(
        runs_df.select(
            "request_id", "outcome", "failed_calls", "result_rows", "answer"
        ),
        [
            (0, "answered", 0, 2, "IT | 3\nHR | 2"),
            (1, "answered", 1, 5, expected_ranking),
            (2, "answered", 0, 1, "Ann"),
            (3, "unsupported", 1, None, ""),
        ],
    )


def test_follow_up_uses_memory_note_and_answer_from_previous_run(
    spark, tmp_path, monkeypatch
):
    request_log = tmp_path / "asked"

    def client(attempt):
        with request_log.open("a") as file:
            file.write(f"{attempt.key}\n")
        system_message, *history, last_message = attempt.request["messages"]
        if last_message["role"] == "tool":
            return Reply(
                f"{system_message['content'].rpartition('Call me ')[2]}: {last_message['content']}"
            )
        department_match = re.search(
            r"headcount\n(\w+)", " ".join(msg["content"] or "" for msg in history)
        )
        name, arguments = (
            ("department_members", {"department": department_match[1]})
            if department_match
            else ("headcount", {})
        )
        return Reply(
            None,
            [
                {
                    "id": "c",
                    "name": name,
                    "arguments": json.dumps(arguments | {"by": "department"}),
                }
            ],
        )

    monkeypatch.setattr(chat, "LEG_REQUESTS", 1)
    monkeypatch.setattr(chat, "SHARED_RESULTS", 0)
    questions = [
        "Which department is the largest?",
        "Who works in that one?",
        "Who, again?",
    ]
    requests = [
        make_chat_request(i, message=question, thread_id="t")
        for i, question in enumerate(questions)
    ]
    memory_tables = {
        "messages": [],
        "memory_notes": [{"thread_id": "t", "note_seq": 1, "note": "Call me Kim"}],
    }
    for received_requests in (requests[:1], requests):
        source = write_tables(
            tmp_path / str(len(received_requests)),
            **COMPANY_TABLES,
            **memory_tables,
            chat_requests=received_requests,
        )
        responses_df = answer_follow_up_questions(
            spark, source, f"{tmp_path}/out", create_offline_model(client)
        )
    members_answer = "Kim: employee_id | name | position\n0 | Ann | NULL\n1 | Bo | NULL\n2 | Cy | NULL"
    assert_same_rows(
        responses_df.select(
            "request_id",
            "answer",
            "tools_used",
            "context_messages",
            "compacted",
            "history_size",
        ),
        [
            (
                0,
                "Kim: group_value | headcount\nIT | 3\nHR | 2",
                "headcount",
                2,
                False,
                4,
            ),
            (1, members_answer, "department_members", 6, False, 8),
            (2, members_answer, "department_members", 10, True, 5),
        ],
    )
    assert request_log.read_text().split() == ["0/1", "0/2", "1/1", "1/2", "2/1", "2/2"]


@pytest.mark.parametrize("query", ["answer_database_questions"])
def test_replayed_answers_match_reference_database(data, query):
    rows = map(
        itemgetter(
            "request_id", "question", "steps", "outcome", "answer", "result_rows"
        ),
        data.result(query),
    )
    expected_runs = agents_step_by_step.expected_database_runs(data)
    assert_same_rows(
        rows,
        [
            (request_id, question, len(replies), *result_fields)
            for request_id, _, question, replies, *result_fields in expected_runs
        ],
    )


@pytest.mark.parametrize(
    "query", ["answer_follow_up_questions", "skill_agent_runs", "run_planning_agent"]
)
def test_replayed_runs_match_reference_implementations(data, query):
    rows = data.result(query)
    assert (
        rows or not data.tables["messages"]
    ), "the data set does not exercise this query"
    assert_same_rows(rows, getattr(agents_step_by_step, query)(data))
