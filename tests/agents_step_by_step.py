"""Reference implementations of the agent queries, replaying each run in plain Python with DuckDB as the database."""

from collections import defaultdict
from functools import cache

import duckdb

from tests.step_by_step import (
    get_typed_value,
    build_tool_registry,
    get_tool_calls,
    format_checklist,
    distinct,
    apply_plan_call,
    simulate_compaction,
    group_sorted_rows,
    parse_strict_json,
    turns,
)
from tests.support import create_arrow_table
from tracelake.queries.calls import PAIR_TOOL_RESULTS_SQL
from tracelake.queries.skills import ATTACH_SKILLS_SQL
from tracelake.sources.schemas import RECORD_KINDS

PLAN_TOOLS = ("todo_write", "todo_update")


def taken(replies, max_steps):
    """Return the replies a run consumes within `max_steps`, along with its outcome and answer."""
    for count, reply in enumerate(replies[:max_steps], start=1):
        if not get_tool_calls(reply):
            return replies[:count], "answered", reply["content"]
    return (
        replies[:max_steps],
        "step_limit" if len(replies) >= max_steps else "incomplete",
        None,
    )


def expected_database_runs(data):
    """Yield each valid request's id, thread, message, consumed replies, outcome, answer and last row count in order."""
    connection = duckdb.connect()
    for table in ("employees", "projects", "service_cases"):
        connection.register(table, create_arrow_table(table, data.tables[table]))
    for kind in RECORD_KINDS:
        records = [
            row for row in data.tables["employee_records"] if row["kind"] == kind
        ]
        connection.register(kind, create_arrow_table("employee_records", records))

    @cache
    def count_rows(query):
        try:
            [statement] = connection.extract_statements(query)
            is_select = (
                statement.type == duckdb.StatementType.SELECT
                and not query.startswith("SHOW")
            )
            return len(connection.sql(query).fetchall()) if is_select else None
        except (duckdb.Error, ValueError):
            return None

    replies_by_request = defaultdict(list)
    for reply in distinct(data.tables["model_replies"], "request_id", "reply_seq"):
        replies_by_request[reply["request_id"]].append(reply | {"role": "assistant"})
    for request in distinct(data.tables["chat_requests"], "received_at", "request_id"):
        fields = {"thread_id": "default"} | (
            get_typed_value(parse_strict_json(request["body"]), dict) or {}
        )
        message = get_typed_value(fields, str, "message")
        thread_id = get_typed_value(fields, str, "thread_id")
        if message is not None and thread_id is not None:
            replies, outcome, answer = taken(
                replies_by_request[request["request_id"]], 8
            )
            calls = [
                call
                for reply in replies
                for call in get_tool_calls(reply)
                if call["name"] == "execute_query_tool"
            ]
            row_counts = [
                count_rows(
                    get_typed_value(parse_strict_json(call["arguments"]), str, "query")
                    or ""
                )
                for call in calls
            ]
            row_count = next(
                (count for count in reversed(row_counts) if count is not None), None
            )
            outcome = (
                "unsupported"
                if outcome == "answered" and row_count is None
                else outcome
            )
            yield request[
                "request_id"
            ], thread_id, message, replies, outcome, answer, row_count


def answer_follow_up_questions(data):
    histories = {
        thread_id: simulate_compaction(rows)[0]
        for thread_id, rows in group_sorted_rows(
            data.tables["messages"], "thread_id"
        ).items()
    }
    notes = defaultdict(str)
    for row in distinct(data.tables["memory_notes"], "thread_id", "note_seq"):
        notes[row["thread_id"]] += "" if row["note"] is None else f"\n- {row['note']}"
    for (
        request_id,
        thread_id,
        message,
        replies,
        outcome,
        answer,
        row_count,
    ) in expected_database_runs(data):
        history = histories.setdefault(thread_id, [])
        history.append({"role": "user", "content": message, "seq": 0})
        thread_notes = notes[thread_id]
        prompt = "You are the company data analyst." + (
            thread_notes and f"\n\n[Notes to remember]{thread_notes}"
        )
        contents = [
            entry["content"] or ""
            for entry in history
            if entry["seq"] is not None and entry["role"] != "tool"
        ]
        context_stats = (
            1 + len(history),
            len(prompt + "".join(contents)),
            history[0]["seq"] is None,
        )
        for reply in replies:
            history += [reply | {"seq": 0}] + [{"role": "tool", "seq": 0}] * len(
                get_tool_calls(reply)
            )
        if compacted := outcome in ("answered", "unsupported") and len(history) >= 12:
            history[:-4] = [{"seq": None}]
        tools = ",".join(
            call["name"]
            for reply in replies
            for call in get_tool_calls(reply)
            if call["name"]
        )
        yield request_id, thread_id, outcome, answer, row_count, tools, *context_stats, compacted, len(
            history
        )


def make_remote_result_lookup(data):
    """Return a function that looks up the server and result of a logged tool call."""
    server_by_tool = {
        name: server for name, _, _, server, *_ in build_tool_registry(data.tables)
    }
    pairs = data.duckdb.sql(
        f"SELECT thread_id, seq, call_pos, result_content FROM ({PAIR_TOOL_RESULTS_SQL})"
    )
    results = {row[:3]: row[3] for row in pairs.fetchall() if row[3] is not None}

    def lookup_result(reply, call_pos):
        server = server_by_tool.get(get_tool_calls(reply)[call_pos]["name"])
        result = results.get(
            (reply["thread_id"], reply["seq"], call_pos), "error: no response"
        )
        return server, "error: unknown tool" if server is None else result

    return lookup_result


def skill_agent_runs(data):
    lookup_result = make_remote_result_lookup(data)
    thread_by_completion = {
        row["completion_id"]: row["thread_id"] for row in data.tables["completions"]
    }
    first_turns = {
        thread_id: replies
        for thread_id, turn_no, replies in turns(data.tables)
        if turn_no == 1
    }
    for completion_id, _, question, route, status, prompt in data.duckdb.sql(
        ATTACH_SKILLS_SQL
    ).fetchall():
        if (thread_id := thread_by_completion[completion_id]) is not None:
            replies, outcome, answer = taken(first_turns.get(thread_id, []), 8)
            results = [
                lookup_result(reply, pos)
                for reply in replies
                for pos in range(len(get_tool_calls(reply)))
            ]
            n_errors = sum(text[:6].lower() == "error:" for _, text in results)
            servers = ",".join(sorted({server for server, _ in results} - {None}))
            texts = [
                prompt,
                question,
                *(reply["content"] for reply in replies),
                *(text for _, text in results),
            ]
            run_stats = (
                len(replies),
                len(results),
                n_errors,
                servers,
                sum(len(text or "") for text in texts),
            )
            yield completion_id, thread_id, (
                route if status == "loaded" else None
            ), *run_stats, outcome, answer


def run_planning_agent(data):
    lookup_result = make_remote_result_lookup(data)
    for thread_id, messages in group_sorted_rows(
        data.tables["messages"], "thread_id"
    ).items():
        steps, plan = [
            message for message in messages if message["role"] == "assistant"
        ], []
        if not any(
            call["name"] in PLAN_TOOLS
            for step in steps
            for call in get_tool_calls(step)
        ):
            continue
        question = next(
            (message["content"] for message in messages if message["role"] == "user"),
            None,
        )
        rows, (replies, outcome, _) = [
            ("system", "Plan first."),
            ("user", question),
        ], taken(steps, 30)
        for reply in replies:
            rows.append(
                (
                    "assistant",
                    (
                        reply["content"] or ""
                        if get_tool_calls(reply)
                        else reply["content"]
                    ),
                )
            )
            for call_pos, call in enumerate(get_tool_calls(reply)):
                if call["name"] not in PLAN_TOOLS:
                    server, text = lookup_result(reply, call_pos)
                elif (updated_plan := apply_plan_call(plan, call)) is None:
                    server, text = None, "error: bad arguments"
                else:
                    server = None
                    text = format_checklist(updated_plan)
                    plan = updated_plan
                rows.append(("tool", text, call["id"], call["name"], server))
        if outcome == "step_limit":
            rows += [
                ("user", "Summarise now."),
                *(("assistant", step["content"]) for step in steps[30:31]),
            ]
        yield from (
            (thread_id, pos, *row, None, None, None)[:7]
            for pos, row in enumerate(rows, start=1)
        )
