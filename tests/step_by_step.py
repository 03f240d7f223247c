"""Pure Python reference implementations that compute expected query results one conversation at a time."""

import json
import re
from collections import Counter, defaultdict
from itertools import groupby
from operator import itemgetter

from tracelake.functions.text import WHITE_SPACE

NO_PARAMETERS = {"type": "object", "properties": {}}
BROKEN = object()


def distinct(rows, *key):
    return [
        row for _, row in sorted({itemgetter(*key)(row): row for row in rows}.items())
    ]


def group_sorted_rows(rows, key):
    return {
        name: list(group)
        for name, group in groupby(distinct(rows, key, "seq"), itemgetter(key))
    }


def turns(tables):
    for thread_id, messages in group_sorted_rows(
        tables["messages"], "thread_id"
    ).items():
        replies_by_turn = []
        for message in messages:
            if message["role"] == "user":
                replies_by_turn.append([])
            elif message["role"] == "assistant" and replies_by_turn:
                replies_by_turn[-1].append(message)
        for turn_no, replies in enumerate(replies_by_turn, start=1):
            yield thread_id, turn_no, replies


def get_tool_calls(message):
    entries = message["tool_calls"] if message["role"] == "assistant" else None
    return [
        entry or dict.fromkeys(("id", "name", "arguments")) for entry in entries or ()
    ]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return BROKEN


def get_typed_value(value, kind, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, kind) else None


def decode(response):
    if not 200 <= (response["http_status"] or 0) <= 299:
        return "http_error", None
    body = (response["body"] or "").strip(WHITE_SPACE)
    lines = [line.strip(WHITE_SPACE) for line in re.split("[\r\n]", body)]
    events = [line[5:].strip(WHITE_SPACE) for line in lines if line.startswith("data:")]
    candidates = (
        [body]
        if body.startswith("{")
        else [data for data in events if data not in ("", "[DONE]")]
    )
    if not candidates:
        return "empty", None
    return (
        ("malformed", None)
        if parse_strict_json(candidates[0]) is BROKEN
        else ("ok", candidates[0])
    )


def decode_rpc(tables):
    responses = distinct(tables["rpc_responses"], "response_id")
    return [
        (row["response_id"], row["server"], row["method"], *decode(row))
        for row in responses
    ]


def tool_catalog(tables):
    responses = distinct(tables["rpc_responses"], "received_at", "response_id")
    decoded = [
        (
            row,
            get_typed_value(parse_strict_json(decode(row)[1]), list, "result", "tools"),
        )
        for row in responses
    ]
    listings = [
        (row, tools)
        for row, tools in decoded
        if row["method"] == "tools/list" and tools is not None
    ]
    latest_by_server = {row["server"]: row for row, _ in listings}
    for row, tools in listings:
        for pos, tool in enumerate(tools):
            fields = (
                get_typed_value(tool, str, "name"),
                get_typed_value(tool, str, "description"),
                get_typed_value(tool, object, "inputSchema"),
            )
            yield row["response_id"], pos, row["server"], row[
                "server_order"
            ], *fields, latest_by_server[row["server"]] is row


def function_specs(tables):
    for _, pos, server, _, name, description, schema, is_current in sorted(
        tool_catalog(tables), key=itemgetter(3, 2, 1)
    ):
        if is_current and name is not None:
            parameters = NO_PARAMETERS if schema is None else schema
            function = {
                "name": name,
                "description": description or "",
                "parameters": parameters,
            }
            yield server, pos, name, {"type": "function", "function": function}


def build_tool_registry(tables):
    specs_by_name = defaultdict(list)
    for server, _, name, spec in function_specs(tables):
        specs_by_name[name].append((server, spec))
    for name_order, (name, entries) in enumerate(specs_by_name.items(), start=1):
        server, spec = entries[-1]
        properties = (
            get_typed_value(spec, dict, "function", "parameters", "properties") or {}
        )
        yield name, name_order, len(entries), server, spec["function"][
            "description"
        ], len(properties), spec


def reference_evaluate(expression):
    """Evaluate an expression with a recursive descent parser, as an independent check on the calculator."""
    tokens = [*re.findall(r"\d+\.?\d*|\.\d+|\*\*|//|\S", expression), "end"][::-1]

    def validate(value):
        if isinstance(value, complex) or abs(value) > 1e100:
            raise ValueError(expression)
        return value

    def parse_binary(parse_operand, operations):
        value = parse_operand()
        while tokens[-1] in operations:
            value = validate(operations[tokens.pop()](value, parse_operand()))
        return value

    def parse_sum():
        return parse_binary(
            parse_product, {"+": lambda a, b: a + b, "-": lambda a, b: a - b}
        )

    def parse_product():
        return parse_binary(
            parse_factor,
            {
                "*": lambda a, b: a * b,
                "/": lambda a, b: a / b,
                "//": lambda a, b: a // b,
            },
        )

    def parse_factor():
        if tokens[-1] in "+-":
            return parse_factor() if tokens.pop() == "+" else -parse_factor()
        base = parse_atom()
        if tokens[-1] != "**":
            return base
        tokens.pop()
        exponent = parse_factor()
        validate(float(base) ** exponent / 2)
        return validate(base**exponent)

    def parse_atom():
        token = tokens.pop()
        if token != "(":
            return validate(float(token) if "." in token else int(token, 0))
        value = parse_sum()
        if tokens.pop() != ")":
            raise ValueError(expression)
        return value

    try:
        result = parse_sum()
    except (ValueError, ArithmeticError):
        return None
    return result if tokens == ["end"] else None


def execute_tool_call(call, ts):
    """Return a tool call's status, timestamp, value and content, with error messages truncated to their prefix."""
    expression = get_typed_value(
        parse_strict_json(call["arguments"]), str, "expression"
    )
    if call["name"] == "get_time":
        return "ok", f"{ts:%Y-%m-%d %H:%M:%S}", None, f"{ts:%Y-%m-%d %H:%M:%S}"
    if call["name"] != "calculate":
        return "unknown_tool", None, None, "error:"
    if expression is None or expression.strip("0123456789+-*/(). "):
        return (
            "bad_arguments" if expression is None else "forbidden",
            None,
            None,
            "error:",
        )
    value = reference_evaluate(expression)
    return (
        ("failed", None, None, "error:")
        if value is None
        else ("ok", None, float(value), str(value))
    )


def run_tools(tables):
    for message in distinct(tables["messages"], "thread_id", "seq"):
        for pos, call in enumerate(get_tool_calls(message)):
            yield message["thread_id"], message["seq"], pos, call["id"], call[
                "name"
            ], *execute_tool_call(call, message["ts"])


def local_agent_runs(tables):
    for thread_id, turn_no, replies in turns(tables):
        n_steps = 0
        statuses = []
        outcome = "step_limit" if len(replies) >= 6 else "incomplete"
        answer = None
        for reply in replies[:6]:
            n_steps += 1
            statuses += [
                execute_tool_call(call, reply["ts"])[0]
                for call in get_tool_calls(reply)
            ]
            if not get_tool_calls(reply):
                outcome, answer = "answered", reply["content"]
                break
        n_calls = len(statuses)
        yield thread_id, turn_no, n_steps, n_calls, n_calls - statuses.count(
            "ok"
        ), 2 + n_steps + n_calls, outcome, answer


def apply_plan_event(plan, op, items, idx, status):
    if op == "write":
        return [(task, "todo") for task in items or ()]
    candidates = [
        pos
        for pos in ((idx, idx + 1) if op == "update" and idx is not None else ())
        if 1 <= pos <= len(plan)
    ]
    return [
        (task, status if [pos] == candidates[:1] else old_status)
        for pos, (task, old_status) in enumerate(plan, start=1)
    ]


def replay_todos(tables):
    for run_id, events in group_sorted_rows(tables["todo_events"], "run_id").items():
        plan = []
        for event in events:
            plan = apply_plan_event(
                plan, event["op"], event["items"], event["idx"], event["status"]
            )
        yield from ((run_id, pos, *item) for pos, item in enumerate(plan, start=1))


def apply_plan_call(plan, call):
    """Return the plan after applying a todo tool call, or None if the call's arguments are invalid."""
    arguments = parse_strict_json(call["arguments"] or "{}")
    op = call["name"].removeprefix("todo_")
    items, idx, status = (
        get_typed_value(arguments, object, key) for key in ("items", "index", "status")
    )
    if op == "write":
        is_valid = items is None or (
            isinstance(items, list) and all(isinstance(item, str) for item in items)
        )
    else:
        is_valid = type(idx) in (int, type(None)) and isinstance(status, str | None)
    return (
        apply_plan_event(plan, op, items, idx, status)
        if is_valid and isinstance(arguments, dict)
        else None
    )


def format_checklist(plan):
    markers = {"doing": "[~]", "done": "[x]"}
    return "\n".join(
        f"{markers.get(status, '[ ]')} {pos}. {task}"
        for pos, (task, status) in enumerate(plan, start=1)
    )


def planned_agent_runs(tables):
    for thread_id, messages in group_sorted_rows(
        tables["messages"], "thread_id"
    ).items():
        steps = [message for message in messages if message["role"] == "assistant"]
        calls = [
            call
            for step in steps
            for call in get_tool_calls(step)
            if call["name"] in ("todo_write", "todo_update")
        ]
        plan, n_rejected = [], 0
        for call in calls:
            updated_plan = apply_plan_call(plan, call)
            plan, n_rejected = (
                (plan, n_rejected + 1)
                if updated_plan is None
                else (updated_plan, n_rejected)
            )
        n_done = sum(status == "done" for _, status in plan)
        answers = [
            (i, step["content"])
            for i, step in enumerate(steps)
            if not get_tool_calls(step)
        ]
        outcomes = [
            ("answered" if i < 30 else "forced_answer", text) for i, text in answers
        ] + [("incomplete", None)]
        if calls:
            yield thread_id, format_checklist(plan), len(plan), n_done, n_rejected, len(
                steps
            ), *outcomes[0]


def simulate_compaction(
    messages, summarize=lambda text: text[-300:], threshold=12, keep=4
):
    """Return a thread's final history, along with the metadata and summary of each compaction."""
    history, compactions = [], []
    for pos, message in enumerate(
        (row for row in messages if row["role"] != "system"), start=1
    ):
        history.append(message)
        if (
            message["role"] == "assistant"
            and not message["tool_calls"]
            and len(history) >= threshold
        ):
            compacted, retained = history[:-keep], history[-keep:]
            summary = summarize(
                "\n".join(
                    f"{row['role']}: {row['content']}"
                    for row in compacted
                    if row["content"]
                )
            )
            metadata = (
                pos,
                message["seq"],
                compacted[-1]["seq"],
                len(compacted),
                retained[0]["role"] == "tool",
            )
            compactions.append((len(compactions) + 1, *metadata, summary))
            history = [
                dict.fromkeys(message)
                | {"role": "assistant", "content": f"[Summary] {summary}"},
                *retained,
            ]
    return history, compactions


def compaction_plan(tables, **policy):
    for thread_id, messages in group_sorted_rows(
        tables["messages"], "thread_id"
    ).items():
        yield from (
            (thread_id, *compaction[:-1])
            for compaction in simulate_compaction(messages, **policy)[1]
        )


def compact_history(tables, **policy):
    for thread_id, messages in group_sorted_rows(
        tables["messages"], "thread_id"
    ).items():
        for pos, row in enumerate(simulate_compaction(messages, **policy)[0], start=1):
            fields = itemgetter("seq", "role", "content", "tool_call_id")(row)
            yield thread_id, pos, *fields, len(row["tool_calls"] or ()), row[
                "seq"
            ] is None


def expected_retry_result(message):
    n_failures = len(message) % 5
    answer = message[:200]
    total_backoff = float(
        sum(1.5**attempt for attempt in range(1, min(n_failures, 3) + 1))
    )
    if n_failures == 4:
        return 4, None, None, None, None, "busy", total_backoff
    return (
        n_failures + 1,
        answer,
        len(message),
        len(answer),
        len(message) + len(answer),
        None,
        total_backoff,
    )


def batch_inference(tables):
    for request in distinct(tables["chat_requests"], "request_id"):
        if (
            message := get_typed_value(
                parse_strict_json(request["body"]), str, "message"
            )
        ) is not None:
            yield request["request_id"], *expected_retry_result(message)


def complete(tables):
    attempts = [
        row
        for row in distinct(tables["completions"], "completion_id")
        if row["purpose"] == "compare"
    ]
    for request_id in {row["request_id"] for row in attempts}:
        questions = [
            row["question"] for row in attempts if row["request_id"] == request_id
        ]
        reply = expected_retry_result(
            next((question for question in questions if question is not None), "")
        )
        yield from (
            (request_id, model, *reply) for model in {row["model"] for row in attempts}
        )


def stream_chat_service(tables):
    message_counts = Counter(
        row["thread_id"] for row in distinct(tables["messages"], "thread_id", "seq")
    )
    for request in distinct(tables["chat_requests"], "received_at", "request_id"):
        fields = {"thread_id": "default"} | (
            get_typed_value(parse_strict_json(request["body"]), dict) or {}
        )
        message = get_typed_value(fields, str, "message")
        thread_id = get_typed_value(fields, str, "thread_id")
        if message is None or thread_id is None:
            yield request["request_id"], 422, None, None, None, None
            continue
        is_new_thread = not message_counts[thread_id]
        succeeded = bool(message.strip(WHITE_SPACE))
        message_counts[thread_id] += is_new_thread + 1 + succeeded
        status, reply = (200, message[:200]) if succeeded else (502, None)
        yield request[
            "request_id"
        ], status, thread_id, is_new_thread, reply, message_counts[thread_id]


def answer_chance_by_tool(tables, horizon=30):
    visits, successors = Counter(), defaultdict(list)
    for _, _, replies in turns(tables):
        states = [
            (get_tool_calls(reply)[0]["name"] or "") if get_tool_calls(reply) else None
            for reply in replies
        ]
        for pos, state in enumerate(states[: [*states, None].index(None)]):
            visits[state] += 1
            successors[state] += states[pos + 1 : pos + 2]
    answer_probs = dict.fromkeys(visits, 0.0)
    for steps_left in range(1, horizon + 1):
        answer_probs = {
            name: sum(answer_probs.get(state, 1.0) for state in successors[name])
            / visits[name]
            for name in visits
        }
        yield from (
            (name, steps_left, visits[name], answer_probs[name]) for name in visits
        )
