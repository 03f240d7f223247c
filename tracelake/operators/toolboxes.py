"""Additional toolboxes for the live agent loop: remote server tools and plan tools."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from tracelake.functions.messages import (
    PLAN_TOOLS,
    PLAN_UPDATE_TOOL,
    PLAN_WRITE_TOOL,
    is_error,
)
from tracelake.operators import registry, rpc, todos
from tracelake.operators.agent import Toolbox
from tracelake.operators.calls import with_parsed_arguments
from tracelake.operators.inference import Client, Model, Reply, complete, spread
from tracelake.operators.local_tools import (
    bad_arguments,
    build_function_spec,
    build_tool_outcome,
    unknown_tool,
)
from tracelake.plans.barriers import with_optimizer_barrier
from tracelake.session import checkpoint

# Every request includes all specs, so this limit is already far above what models accept.
MAX_SPEC_BYTES = 32 * 1024 * 1024
CLOSING_PROMPT = (
    "You have used all your steps. Call no more tools, and report what you have found."
)
PLAN_RULES = (
    f"For a task of three or more steps, first write a plan with {PLAN_WRITE_TOOL}. With {PLAN_UPDATE_TOOL}, mark "
    f"each item '{todos.DOING}' before you start it and '{todos.DONE}' afterwards. Items count from 1."
)
PLAN_TOOL_SPECS = (
    build_function_spec(
        PLAN_WRITE_TOOL,
        "Replace the plan.",
        items={"type": "array", "items": {"type": "string"}},
    ),
    build_function_spec(
        PLAN_UPDATE_TOOL,
        "Set the status of one item of the plan.",
        index={"type": "integer"},
        status={"type": "string", "enum": [todos.TODO, todos.DOING, todos.DONE]},
    ),
)
JSONRPC_ENVELOPE = {"jsonrpc": "2.0", "method": rpc.CALL_TOOL}

# Sends a JSON-RPC request to a server address and returns the response body, or raises on failure.
Transport = Callable[[str, dict[str, Any]], str]


def configure_tool_servers(
    connect: Callable[[], Transport], concurrency: int = 1
) -> Model:
    """Configure a tool server client that connects once per task. Calls may have side effects, so are not retried."""

    def connect_client() -> Client:
        send = connect()
        return lambda call: Reply(
            send(
                call.request.pop("server"),
                JSONRPC_ENVELOPE | {"id": call.key, "params": call.request},
            )
        )

    return Model(connect_client, attempts=1, concurrency=concurrency)


def build_remote_toolbox(
    tools: DataFrame, servers: Model, check_arguments: bool = True
) -> Toolbox:
    """Build a toolbox from `registry.get_available_tools` that routes each call by tool name to the owning `server`.

    Arguments that are not a JSON object are rejected or, if `check_arguments` is false, sent as text for the server
    to validate.
    """
    owners = checkpoint(
        registry.with_function_specs(registry.tool_owners(tools)).drop(
            "input_schema", "description"
        )
    )
    if (
        owners.agg(F.sum(octet_length(concat("spec", "server")))).first()[0] or 0
    ) > MAX_SPEC_BYTES:
        raise ValueError(
            "the specs do not fit into a request; pass only the tools of the servers that the agent needs"
        )
    specs = [
        json.loads(row.spec)
        for row in sorted(owners.collect(), key=lambda row: row.first_place)
    ]

    can_be_sent = col("server").isNotNull() & (
        col("parsed").isNotNull() | lit(not check_arguments)
    )
    arguments = coalesce("parsed", col("arguments").cast("variant")).alias("arguments")
    request = when(can_be_sent, to_json(struct("server", "name", arguments))).alias(
        "request"
    )
    result = build_tool_outcome(lit("ok"), col("result_text"))
    outcome = (
        when(col("server").isNull(), unknown_tool())
        .when(col("attempts").isNull(), bad_arguments())
        .when(
            ~rpc.is_readable(),
            build_tool_outcome(
                lit("failed"), coalesce("error", lit("malformed reply"))
            ),
        )
        .when(is_error(col("result_text")), result.withField("status", lit("failed")))
        .otherwise(result)
    )

    def execute_calls(calls: DataFrame) -> DataFrame:
        calls = calls.drop("messages")
        routed_calls = with_parsed_arguments(
            calls.join(broadcast(owners.select("name", "server")), "name", "left")
        )
        requests = spread(
            routed_calls.select(*calls.columns, "server", request),
            "call_key",
            callers=calls.count(),
        )
        recorded = col("recorded") if "recorded" in calls.columns else None
        replies = complete(
            requests, servers, col("call_key"), col("request"), recorded=recorded
        ).withColumns(
            {"http_status": when(col("error").isNull(), 200), "body": col("answer")}
        )
        with_outcome = rpc.with_result_text(replies).withColumn("outcome", outcome)
        return with_outcome.select(
            *calls.columns, "server", "outcome.status", "outcome.content"
        )

    return Toolbox(specs, execute_calls, {"server": "string"})


def with_plan_tools(toolbox: Toolbox) -> Toolbox:
    """Prepend the plan tools to a toolbox. A plan tool call returns the checklist with that call applied.

    A run's plan is derived from the calls in its conversation rather than stored, so no shuffle is needed.
    """
    is_plan_call = col("name").isin(*PLAN_TOOLS).eqNullSafe(True)
    all_calls = flatten(array_compact("messages.tool_calls"))
    later_call_count = (
        array_size(element_at("messages.tool_calls", -1)) - col("call_pos") - 1
    )
    events = todos.parse_plan_events(
        F.slice(all_calls, 1, array_size(all_calls) - later_call_count)
    )
    ok_outcome = build_tool_outcome(lit("ok"), todos.render_checklist(col("events")))
    error_outcome = build_tool_outcome(lit("bad_arguments"), lit("bad arguments"))
    outcome = when(element_at("events", -1)["accepted"], ok_outcome).otherwise(
        error_outcome
    )

    def execute_calls(calls: DataFrame) -> DataFrame:
        plan_calls = with_optimizer_barrier(
            calls.filter(is_plan_call), "events", events
        ).withColumn("outcome", outcome)
        plan_results = plan_calls.select(
            *calls.columns, "outcome.status", "outcome.content"
        )
        return plan_results.unionByName(
            toolbox.run(calls.filter(~is_plan_call)), allowMissingColumns=True
        )

    return Toolbox([*PLAN_TOOL_SPECS, *toolbox.specs], execute_calls, toolbox.details)
