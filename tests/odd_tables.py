"""Generate small tables of edge-case test data. All people, chat turns and malformed strings are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

# Just before the one-hour daylight saving gap in the alternate time zone used by the tests.
START = datetime(2026, 3, 8, 1, 59, 30)

LONG_TEXT = "🙂e\N{COMBINING ACUTE ACCENT} " * 55
TEXTS = [
    None,
    "",
    " ",
    "ok",
    "Count staff by department",
    "สวัสดี ครับ",
    'say "hi"\r\nto \\ all',
    LONG_TEXT,
]
RESULTS = [
    *TEXTS,
    "error: no such column",
    "ERROR: timeout",
    " error: not at the start",
    "errors: none",
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "{",
    "[]",
    "7",
    "null",
    "{} x",
    "{}{}",
    "{},0",
    "{}]",
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": NaN}',
]
EXPRESSIONS = [
    "15*4",
    "4/2",
    "7//2",
    "-7//2",
    "2**3**2",
    "-2**2",
    "2**-1",
    " 1 + .5 ",
    "1.",
    "--3",
    "00",
    "10**100",
    "0.1+0.2",
    "",
    " ",
    "01",
    "2(3)",
    "(1",
    "()",
    "...",
    "1 2",
    "1/0",
    "0**-1",
    "(-8)**.5",
    "9**9**9",
    "10**101/10",
    "2.**9999",
    "1e3",
    "1+1\n",
    "๑+1",
    "abs(1)",
    "5%2",
    "1+🙂",
]
QUERIES = [
    "SELECT TOP 5 * FROM t",
    "select  top 5 *\nfrom T ",
    "SELECT * FROM t LIMIT 5",
    "select 1 limit\v\t2",
    "SELECT credit_limit 5",
    "SELECT 'LIMIT 5'",
    "SELECT [now()]",
    "SELECT now ( )",
    "SELECT NOW/**/()",
    "SELECT `a`",
    "-- `a`\nSELECT 1",
    "/* ' */ LIMIT 1",
    "/*/ LIMIT 1",
    "'it''s' LIMIT'x'3",
    "[ LIMIT 1",
    "éLIMIT 1",
    "LIMIT x",
    "",
    "SELECT [from x], 'from y' FROM [dbo].[Employees] e JOIN dbo.projects p JOIN employees -- join z",
]
STATEMENTS = [
    "SELECT * FROM projects",
    "SELECT department, count(*) FROM employees GROUP BY 1;",
    "SELECT * FROM education",
    "-- don't\nSELECT detail AS a, 'x; drop' AS a FROM skills",
    "SELECT pay FROM employees",
    "SELECT 1; SELECT 2",
    "",
    "SELECT (SELECT count(*) FROM messages)",
    "DELETE FROM projects",
    "SHOW TABLES",
]
ARGUMENTS = {
    "calculate": [
        *(json.dumps({"expression": text}) for text in EXPRESSIONS),
        '{"expression": 42}',
        '{"Expression": "1"}',
        '{"expression": "x", "expression": "1+2"}',
        '\n{"expression": "3"} ',
    ],
    "execute_query_tool": [
        *(json.dumps({"query": text}) for text in QUERIES),
        '{"query": null}',
        '{"query": 1, "rows": 1.0}',
        '{"query": "q", "rows": 1e2, "share": 3, "deep": [], "other": 1}',
        '{"rows": 123456789012345678901234567890123456789012, "flag": "true", "filter": {"a": 1, "a": 2}}',
    ],
    "todo_write": [
        '{"items": ["a", "b", "c"]}',
        json.dumps({"items": list("abcdefghijk")}),
        '{"items": []}',
        '{"items": null}',
        '{"items": ["a", null]}',
        '{"items": ["a", 1]}',
        '{"items": "a"}',
        '{"items": 1, "items": ["x\\ny", ""]}',
    ],
    "todo_update": [
        *(
            json.dumps({"index": index, "status": status})
            for index in range(-1, 4)
            for status in ("doing", "done")
        ),
        '{"index": 1.0, "status": "done"}',
        '{"index": "1", "status": "done"}',
        '{"index": true}',
        '{"index": 2}',
        '{"index": 1, "status": 5}',
        '{"index": 99999999999999999999999, "status": "done"}',
        '{"status": "done"}',
    ],
}
OTHER_TOOL_NAMES = [
    "get_database_context",
    "get_database_context",
    "get_time",
    "search",
    "nowhere",
    "Calculate",
    "",
    None,
]
QUERY_SCHEMA = {
    "type": "object",
    "required": ["query", "rows", "query", 7],
    "properties": {
        "query": {"type": "string"},
        "rows": {"type": "integer"},
        "share": {"type": "number"},
        "flag": {"type": "boolean"},
        "filter": {"type": "object"},
        "deep": {"type": "array"},
        "other": {"type": ["null"]},
    },
}
SCHEMAS = [
    None,
    QUERY_SCHEMA,
    {"properties": {}, "type": "object"},
    {"properties": ["a"], "required": "a"},
    "text",
    {},
]
SKILL_FILES = {
    "hr/SKILL.md": "---\nname: hr\ndescription:  Staff questions\xa0\nname: late\n---\nBody",
    "zz last/SKILL.md": '---\r\nname: hr\r\ndescription: "Newer"\r\n---\r\nBody\rmore',
    "Sql/SKILL.md": "---\ndescription:\nname:\n---",
    "_hidden/SKILL.md": "\N{ZERO WIDTH NO-BREAK SPACE}---\nname: marked\n---",
    "100% ไทย/SKILL.md": "---\nname: unclosed\n",
    "a=b/SKILL.md": "---\n name: indented\nName: upper\nname: travel-desk\n----",
    "hr: old/SKILL.md": "A colon in the name",
    "{a,b}*[c]/SKILL.md": "Wildcards in the name",
    "empty/SKILL.md": "",
    "bare/SKILL.md": "---\n---\nname: inner\n---",
    "SKILL.md": "top",
    "deep/er/SKILL.md": "deep",
    "lower/skill.md": "lower",
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables as lists of rows. In each log table, one hot key holds about a third of the rows."""
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    tables = {
        "messages": messages,
        "message_updates": [
            row
            for thread in ("default", "t1", "t2", "new")
            for row in _generate_thread(rng, thread, 25)
        ],
        "memory_notes": _generate_notes(rng),
        "chat_requests": _generate_chat_requests(rng),
        "todo_events": _generate_todo_events(rng),
        "completions": _generate_completions(rng, messages),
        "rpc_responses": _generate_rpc_responses(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    files = [
        {"path": path, "content": content} for path, content in SKILL_FILES.items()
    ]
    return (
        tables
        | _generate_business_tables(rng)
        | {"skill_files": files, "model_replies": _generate_model_replies(rng)}
    )


def with_oversized_groups(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables with the hot thread collapsed into one turn with one call ID, and the hot run into one plan."""

    def merge_into_single_turn(row: dict) -> dict:
        calls = row["tool_calls"] and [
            (call or {}) | {"id": "call_0"} for call in row["tool_calls"]
        ]
        return row | {
            "role": row["role"].replace("user", "tool"),
            "tool_calls": calls,
            "tool_call_id": "call_0",
        }

    messages = [
        merge_into_single_turn(row) if row["thread_id"] == "default" else row
        for row in tables["messages"]
    ]
    events = [
        row | {"op": "update", "idx": 1} if row["run_id"] == "r0" else row
        for row in tables["todo_events"]
    ]
    user_message = {
        "thread_id": "default",
        "seq": -9,
        "ts": START,
        "role": "user",
        "content": "once",
    }
    write_event = {
        "run_id": "r0",
        "seq": -9,
        "ts": START,
        "op": "write",
        "items": ["a"],
    }
    return tables | {
        "messages": [*messages, user_message],
        "todo_events": events + [write_event] * 300,
    }


def _generate_tool_call(rng: random.Random) -> dict | None:
    name = rng.choice(
        [*ARGUMENTS, *ARGUMENTS, "execute_query_tool", "calculate", *OTHER_TOOL_NAMES]
    )
    arguments = rng.choice(
        ARGUMENTS[name] if name in ARGUMENTS and rng.random() < 0.9 else MALFORMED_JSON
    )
    return (
        None
        if rng.random() < 0.01
        else {"id": _generate_call_id(rng), "name": name, "arguments": arguments}
    )


def _generate_call_id(rng: random.Random) -> str | None:
    return rng.choice(
        ["call_0", "call_0", "call_0", "call_0", "call_1", "CALL_0", "", None]
    )


def _generate_thread(
    rng: random.Random, thread_id: str, length: int, asks: int = 3, silence: float = 0.0
) -> list[dict]:
    rows = []
    seq = rng.choice([-5, 0, 2**40])
    ts = START
    calls = None
    for _ in range(length):
        seq += rng.choice([1, 1, 2, 10**9])
        ts += timedelta(
            seconds=rng.choice(
                [0, 0.0015, 1, 30, 60, 60.000001, 1800, 1800.000001, -2.0007, 40000]
            )
        )
        role = rng.choices(
            ["user", "assistant", "tool", "system", "User"], [asks, 10, 6, 1, 0.3]
        )[0]
        if rng.random() < 0.6:
            calls = rng.choice(
                [
                    None,
                    [],
                    [_generate_tool_call(rng)],
                    [_generate_tool_call(rng)],
                    [_generate_tool_call(rng) for _ in range(3)],
                ]
            )
        rows.append(
            {
                "thread_id": thread_id,
                "seq": seq,
                "msg_id": rng.choice(
                    [None, "", f"m{rng.randrange(30)}", f"u{rng.random()}"]
                ),
                "ts": ts,
                "role": role,
                "content": (
                    None
                    if rng.random() < silence
                    else rng.choice(RESULTS if role == "tool" else TEXTS)
                ),
                "tool_calls": (
                    calls if role == "assistant" or rng.random() < 0.1 else None
                ),
                "tool_call_id": (
                    _generate_call_id(rng)
                    if role == "tool" or rng.random() < 0.1
                    else None
                ),
            }
        )
    return rows


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = (
        _generate_thread(rng, "default", 600)
        + _generate_thread(rng, "Default", 13)
        + _generate_thread(rng, "", 12)
    )
    rows += _generate_thread(rng, "one endless turn", 200, asks=0)
    rows += _generate_thread(rng, "silent", 60, silence=1) + _generate_thread(
        rng, "nearly silent", 220, silence=0.98
    )
    rows += [
        row | {"role": "system"} for row in _generate_thread(rng, "only prompts", 2)
    ]
    rows += _generate_step_limit_turns(rng)
    return rows + [
        row
        for i in range(40)
        for row in _generate_thread(
            rng, f"t{i}", 1 + i, silence=rng.choice([0, 0, 0.9])
        )
    ]


def _generate_step_limit_turns(rng: random.Random) -> list[dict]:
    """Generate turns that reach a final answer at steps 6, 7, 8, 9 and 31, spread over several weeks."""
    message_specs = [
        spec
        for steps in (9, 8, 31, 7, 6)
        for spec in [
            ("user", None),
            *[("assistant", [_generate_tool_call(rng)])] * (steps - 1),
            ("assistant", None),
        ]
    ]
    return [
        row | {"role": role, "tool_calls": calls, "ts": START + timedelta(hours=12 * i)}
        for i, (row, (role, calls)) in enumerate(
            zip(_generate_thread(rng, "long turns", len(message_specs)), message_specs)
        )
    ]


def _generate_notes(rng: random.Random) -> list[dict]:
    note_counts = {"default": 12, "t1": 1, "t2": 3, "notes only": 2}
    notes = [
        (thread, i * 7, rng.choice(TEXTS))
        for thread, count in note_counts.items()
        for i in range(count)
    ]
    return [
        dict(zip(("thread_id", "note_seq", "note"), note))
        for note in [*notes, ("t3", 0, None)]
    ]


def _generate_chat_requests(rng: random.Random) -> list[dict]:
    def generate_body() -> str | None:
        fields = {
            "message": rng.choice(
                [
                    *TEXTS,
                    "a",
                    "abc",
                    "\xa0\n",
                    "project status",
                    "complaint by department",
                    5,
                ]
            )
        }
        if rng.random() < 0.6:
            fields["thread_id"] = rng.choice(
                ["t1", "t2", "new", "newer", "New", "", "default", None, 7]
            )
        duplicate_keys = (
            '{"message": 1, "thread_id": null, "message": "last", "thread_id": "t5"}'
        )
        return (
            rng.choice([*MALFORMED_JSON, duplicate_keys])
            if rng.random() < 0.15
            else json.dumps(fields)
        )

    timestamps = [START + timedelta(seconds=rng.randrange(40)) for _ in range(160)]
    return [
        {"request_id": i, "received_at": ts, "body": generate_body()}
        for i, ts in enumerate(timestamps)
    ]


def _generate_model_replies(rng: random.Random) -> list[dict]:
    def generate_call() -> dict | None:
        if rng.random() < 0.7:
            return {
                "id": "q",
                "name": "execute_query_tool",
                "arguments": json.dumps({"query": rng.choice(STATEMENTS)}),
            }
        name = rng.choice(["execute_query_tool", "preview_table", *OTHER_TOOL_NAMES])
        arguments = rng.choice(
            [
                *MALFORMED_JSON,
                '{"table_name": "skills"}',
                '{"query": 1, "query": "SELECT 1"}',
            ]
        )
        return (
            None
            if rng.random() < 0.1
            else {"id": _generate_call_id(rng), "name": name, "arguments": arguments}
        )

    rows = []
    for request_id in range(-2, 150):
        for i in range(rng.choice([0, 1, 2, 3, 3, 10])):
            calls = (
                rng.choice([None, []])
                if rng.random() < 0.25
                else [generate_call() for _ in range(rng.choice([1, 1, 3]))]
            )
            reply = {"content": rng.choice(TEXTS), "tool_calls": calls}
            rows.append({"request_id": request_id, "reply_seq": 3 * i} | reply)
    return rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))


def _generate_todo_events(rng: random.Random) -> list[dict]:
    item_lists = [
        None,
        [],
        ["only"],
        ["only"],
        ["a", None, "", "a"],
        ["x\ny", "z"],
        list("abcdefghijk"),
    ]
    return [
        {
            "run_id": f"r{run}",
            "seq": i * 3 - 4,
            "ts": START,
            "op": rng.choices(["write", "update", "Write"], [1, 6, 0.3])[0],
            "items": rng.choice(item_lists),
            "idx": rng.choice([None, -1, 0, 0, 1, 1, 2, 3, 5, 11, 12, 2**63 - 1]),
            "status": rng.choice(["doing", "done", "done", "todo", "Done", None]),
        }
        for run in range(30)
        for i in range(200 if run == 0 else run)
    ]


def _generate_completions(rng: random.Random, messages: list[dict]) -> list[dict]:
    routes = [
        "SKILL: hr",
        "SKILL:\n\xa0hr2",
        "SKILL: - SKILL:Sql",
        "skill: hr",
        "SKILL: travel-desk",
        "SKILL: empty",
    ]
    rows = []
    for completion_id in range(500):
        message = rng.choice(messages)
        row = {
            "completion_id": completion_id,
            "request_id": rng.randrange(25),
            "thread_id": rng.choice([message["thread_id"]] * 4 + [None, "unknown"]),
            "seq": rng.choice(
                [message["seq"], message["seq"] + 1, message["seq"] - 1, None]
            ),
            "purpose": rng.choice(
                ["step", "step", "route", "compare", "probe", "Step"]
            ),
            "model": rng.choice(["small", "small", "large", "Large"]),
            "attempt": rng.choice([0, 1, 1, 2, 3, 4, 7]),
            "called_at": START
            + timedelta(
                minutes=rng.choice([0.5, 17, 30, 61]), days=rng.choice([0, 0, 20])
            ),
            "question": rng.choice(TEXTS),
            "answer": rng.choice(
                [*TEXTS, *routes, "\n padded\nanswer\N{IDEOGRAPHIC SPACE}"]
            ),
            "error": rng.choice([None, None, None, "", "busy"]),
        }
        metric_cols = (
            "prompt_tokens",
            "completion_tokens",
            "total_tokens",
            "elapsed_ms",
        )
        rows.append(
            row
            | {
                name: rng.choice([None, 0, 5, 1005, 2344, rng.randrange(9000)])
                for name in metric_cols
            }
        )
    return rows


def _generate_rpc_responses(rng: random.Random) -> list[dict]:
    def generate_tool() -> object:
        name = rng.choice(
            [
                "execute_query_tool",
                "get_database_context",
                "search",
                "todo_write",
                "",
                "é",
                None,
                5,
            ]
        )
        entry = {
            "name": name,
            "description": rng.choice(["a", "ข", "", None, 1]),
            "inputSchema": rng.choice(SCHEMAS),
        }
        fields = rng.sample(list(entry.items()), rng.randint(2, 3))
        return rng.choice([None, "x"]) if rng.random() < 0.1 else dict(fields)

    def generate_body(method: str) -> str | None:
        parts = [
            *({"type": "text", "text": text} for text in ("a\nb", 1)),
            {"type": "text"},
            {"type": "Text"},
            "text",
        ]
        result = {
            "initialize": {"serverInfo": {"name": rng.choice(["db", "", 3])}},
            "tools/list": {
                "tools": rng.choice(
                    [{}, [], *[[generate_tool() for _ in range(4)]] * 5]
                )
            },
        }.get(method, {"content": rng.sample(parts, rng.randrange(3))})
        response = {"error": {"code": 1}} if rng.random() < 0.1 else {"result": result}
        text = json.dumps(response, ensure_ascii=rng.random() < 0.5)
        variants = [
            f"event: message\r\ndata: {text}\r\n\r\n",
            f"data: [DONE] \rdata:\n  data:{text} \ndata: 1",
            '{"result": 1, ' + text[1:],
            f"data: {text[:9]}\ndata: {text[9:]}",
            f"DATA: {text}",
            f"[{text}]",
            f"\xa0{text}\n",
            text + "}",
            "data: null",
            "data: [DONE]x",
            "data: 1 2",
            f": data: {text}",
            rng.choice(MALFORMED_JSON),
        ]
        return text if rng.random() < 0.4 else rng.choice(variants)

    rows = []
    for response_id in range(400):
        server = rng.choice([0, 0, 0, 0, *range(8)])
        method = rng.choice(
            [
                "initialize",
                "notifications/initialized",
                "tools/list",
                "tools/list",
                "tools/call",
            ]
        )
        rows.append(
            {
                "response_id": response_id,
                "server": f"s{server}",
                "server_order": 3 - server // 2,
                "method": method,
                "received_at": START + timedelta(seconds=rng.randrange(60)),
                "http_status": rng.choice(
                    [500, None, 300, 199]
                    if rng.random() < 0.1 * (server + 1)
                    else [200, 299]
                ),
                "thread_id": rng.choice(["default", "default", "t30", None]),
                "call_id": _generate_call_id(rng),
                "body": generate_body(method),
            }
        )
    listing = json.dumps(
        {
            "result": {
                "tools": [{"name": "execute_query_tool", "inputSchema": QUERY_SCHEMA}]
            }
        }
    )
    latest_response = {
        "server": "s1",
        "server_order": 3,
        "received_at": START + timedelta(hours=1),
        "http_status": 200,
    }
    return [
        *rows,
        rows[0]
        | latest_response
        | {"response_id": 400, "method": "tools/list", "body": listing},
        rows[0] | {"response_id": 401, "server": "calls only", "method": "tools/call"},
    ]


def _generate_business_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_table(key_col: str, num_rows: int, **choices: list) -> list[dict]:
        return [
            {key_col: i}
            | {name: rng.choice(values) for name, values in choices.items()}
            for i in range(num_rows)
        ]

    foreign_keys = [None, 999, *[1] * 20, *range(40)]
    dates = [
        None,
        *(
            date(2025, 3, 1) + timedelta(days=offset)
            for offset in (-400, -1, 0, 1, 400)
        ),
    ]
    timestamps = [
        None,
        *(START + timedelta(hours=offset) for offset in (0, 0.5, 1.25, 30, 900)),
    ]
    amounts = [None, *map(Decimal, ("0", "1.01", "-1.01", "3.50", "9999.99"))]
    kinds = [
        "performance_reviews",
        "skills",
        "training_records",
        "certifications",
        "position_history",
        "Skills",
    ]
    return {
        "employees": generate_table(
            "employee_id",
            60,
            name=["Ann", "Bo", None],
            department=["Engineering", "IT", "it", "", None, "ฝ่าย"],
            position=["Lead", "lead ", None],
            status=[*["active"] * 4, "Active", "left", None],
            hired_on=dates,
        ),
        "projects": generate_table(
            "project_id",
            120,
            employee_id=foreign_keys,
            project_name=TEXTS,
            project_value=amounts,
            started_on=dates,
        ),
        "employee_records": generate_table(
            "record_id",
            300,
            employee_id=foreign_keys,
            kind=kinds,
            detail=[*TEXTS, "SQL", " sql\xa0", "É", "é"],
            amount=amounts,
            recorded_on=dates,
        ),
        "service_cases": generate_table(
            "case_id",
            150,
            customer_id=foreign_keys,
            opened_at=timestamps,
            closed_at=timestamps,
            category=["billing", "Billing", None],
            status=["open", "closed", "escalated", "Escalated", None],
            description=TEXTS,
        ),
    }
