"""Tool server jobs: check readiness, discover tools, build the registry and dispatch pending calls."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count_if, lit, when

from tracelake.functions.strict_json import get_variant_array
from tracelake.operators import calls, registry, rpc
from tracelake.plans.slices import with_row_number
from tracelake.session import checkpoint, run_concurrently
from tracelake.sources.stored import AppendTable
from tracelake.sources.tables import Source, publish

logger = logging.getLogger(__name__)

TOOL_MESSAGE_SCHEMA = (
    "thread_id string, seq bigint, call_pos bigint, call_id string, name string, server string, status string, "
    "response_id bigint, role string, content string"
)


class Readiness(NamedTuple):
    """The overall result of a readiness check and its per-server details."""

    ready: bool
    rows: DataFrame


def check_environment(
    spark: SparkSession,
    source: Source,
    target: str,
    required_tools: tuple[str, ...] = rpc.REQUIRED_TOOLS,
) -> Readiness:
    """Check that the model responds and that every server connects and provides the required tools.

    `ready` is true only if every check passes. Results for all servers are written to `target`/servers either way.
    """
    responses = source.read(spark, "rpc_responses")
    completions = source.read(spark, "completions")
    servers = publish(
        rpc.environment_check(responses, completions, required_tools),
        f"{target}/servers",
    )
    failed_count, model_ready = servers.agg(
        count_if(~col("server_ready")), bool_and("model_ready")
    ).first()
    ready = bool(model_ready) and not failed_count
    if not ready:
        logger.warning(
            "environment not ready: %d servers fail the check, model ready: %s",
            failed_count,
            model_ready,
        )
    return Readiness(ready, servers)


def discover_tools(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Write every listed tool to `target`/catalog, and responses with no parseable tool list to `target`/quarantine."""
    responses = source.read(spark, "rpc_responses")
    reason = when(col("status") == "ok", "no_tool_list").otherwise(col("status"))
    invalid_responses = (
        rpc.with_payload(registry.filter_tool_list_responses(responses))
        .filter(get_variant_array(col("reply"), "$.result.tools").isNull())
        .select(*responses.columns, reason.alias("reason"))
        .distinct()
    )
    catalog, _ = run_concurrently(
        spark,
        [
            lambda: publish(registry.tool_catalog(responses), f"{target}/catalog"),
            lambda: publish(invalid_responses, f"{target}/quarantine"),
        ],
    )
    return catalog


def build_tool_registry(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Write the registry of currently available tools, and return its owner table.

    `target`/specs contains every spec in registration order, including overridden ones. `target`/owners has one row
    per tool name. Entries without a name are written to `target`/quarantine.
    """
    listings = checkpoint(
        registry.get_latest_listings(source.read(spark, "rpc_responses"))
    )
    tools = registry.get_named_entries(listings)
    unnamed_entries = registry.explode_listings(listings).filter(col("name").isNull())

    def write_specs() -> None:
        specs = registry.with_function_specs(tools).select(
            *registry.REGISTRATION_ORDER, "name", "spec"
        )
        publish(
            with_row_number(specs, "spec_no", registry.REGISTRATION_ORDER).orderBy(
                "spec_no"
            ),
            f"{target}/specs",
        )

    owners, *_ = run_concurrently(
        spark,
        [
            lambda: publish(registry.tool_registry(tools), f"{target}/owners"),
            lambda: publish(unnamed_entries, f"{target}/quarantine"),
            write_specs,
        ],
    )
    return owners


def dispatch_pending_calls(
    spark: SparkSession, source: Source, target: str
) -> DataFrame:
    """Convert captured server responses into tool messages for the pending calls of stopped agents.

    Each call gets at most one message in `target`/results, even across reruns. Calls with no response yet are
    written to `target`/waiting and retried on the next run. Returns the union of both tables.
    """
    responses = source.read(spark, "rpc_responses")
    owners = registry.tool_owners(registry.get_available_tools(responses))
    results_table = AppendTable(spark, f"{target}/results", TOOL_MESSAGE_SCHEMA)
    pending_calls = calls.find_pending_calls(source.read(spark, "messages")).join(
        results_table.read(), calls.CALL_KEY, "anti"
    )
    dispatched_calls = checkpoint(
        calls.dispatch_calls(pending_calls, owners, responses)
    )
    tool_messages = dispatched_calls.filter(col("content").isNotNull()).withColumn(
        "role", lit("tool")
    )
    unanswered_calls, _ = run_concurrently(
        spark,
        [
            lambda: publish(
                dispatched_calls.filter(col("content").isNull()), f"{target}/waiting"
            ),
            lambda: results_table.write(tool_messages, results_table.next_batch()),
        ],
    )
    return results_table.read().drop("role").unionByName(unanswered_calls)
