"""Declared schemas of the input tables. Timestamps are timezone-naive and interpreted as UTC."""

TOOL_CALLS = "array<struct<id: string, name: string, arguments: string>>"

_MESSAGE_COLUMNS = {
    "thread_id": "string",
    "seq": "bigint",
    "msg_id": "string",
    "ts": "timestamp_ntz",
    "role": "string",
    "content": "string",
    "tool_calls": TOOL_CALLS,
    "tool_call_id": "string",
}

COLUMNS = {
    "employees": {
        "employee_id": "bigint",
        "name": "string",
        "department": "string",
        "position": "string",
        "status": "string",
        "hired_on": "date",
    },
    "projects": {
        "project_id": "bigint",
        "employee_id": "bigint",
        "project_name": "string",
        "project_value": "decimal(18,2)",
        "started_on": "date",
    },
    "employee_records": {
        "record_id": "bigint",
        "employee_id": "bigint",
        "kind": "string",
        "detail": "string",
        "amount": "decimal(6,2)",
        "recorded_on": "date",
    },
    "service_cases": {
        "case_id": "bigint",
        "customer_id": "bigint",
        "opened_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "category": "string",
        "status": "string",
        "description": "string",
    },
    "messages": _MESSAGE_COLUMNS,
    "message_updates": _MESSAGE_COLUMNS,
    "memory_notes": {"thread_id": "string", "note_seq": "bigint", "note": "string"},
    "chat_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "model_replies": {
        "request_id": "bigint",
        "reply_seq": "bigint",
        "content": "string",
        "tool_calls": TOOL_CALLS,
    },
    "todo_events": {
        "run_id": "string",
        "seq": "bigint",
        "ts": "timestamp_ntz",
        "op": "string",
        "items": "array<string>",
        "idx": "bigint",
        "status": "string",
    },
    "completions": {
        "completion_id": "bigint",
        "request_id": "bigint",
        "thread_id": "string",
        "seq": "bigint",
        "purpose": "string",
        "model": "string",
        "attempt": "int",
        "called_at": "timestamp_ntz",
        "question": "string",
        "answer": "string",
        "prompt_tokens": "bigint",
        "completion_tokens": "bigint",
        "total_tokens": "bigint",
        "elapsed_ms": "bigint",
        "error": "string",
    },
    "rpc_responses": {
        "response_id": "bigint",
        "server": "string",
        "server_order": "bigint",
        "method": "string",
        "received_at": "timestamp_ntz",
        "http_status": "int",
        "thread_id": "string",
        "call_id": "string",
        "body": "string",
    },
    "skill_files": {"path": "string", "content": "string"},
}

PRIMARY_KEYS = {
    "employees": ["employee_id"],
    "projects": ["project_id"],
    "employee_records": ["kind", "record_id"],
    "service_cases": ["case_id"],
}
BUSINESS_TABLES = tuple(PRIMARY_KEYS)

# Child tables of `employees` that are unioned into `employee_records`, with `kind` as the discriminator column.
RECORD_KINDS = (
    "performance_reviews",
    "skills",
    "training_records",
    "certifications",
    "education",
    "position_history",
)

# Maps (child table, column) to (parent table, column).
FOREIGN_KEYS = {
    (child, "employee_id"): ("employees", "employee_id")
    for child in ("projects", "employee_records", *RECORD_KINDS)
}


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )
