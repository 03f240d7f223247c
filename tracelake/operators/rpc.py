"""Decode captured JSON-RPC responses from tool servers, extract result text and report server health."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    regexp_extract,
    struct,
    transform,
    when,
    zeroifnull,
)

from tracelake.functions.messages import QUERY_TOOL, SCHEMA_TOOL
from tracelake.functions.strict_json import (
    get_variant_array,
    protect_numbers,
    string_at,
    with_parsed_json,
)
from tracelake.functions.text import null_to_empty, strip
from tracelake.plans.barriers import with_optimizer_barrier
from tracelake.plans.measures import following
from tracelake.plans.slices import Slices

INITIALIZE = "initialize"
LIST_TOOLS = "tools/list"
CALL_TOOL = "tools/call"
ARRIVAL_ORDER = ("received_at", "response_id")
REQUIRED_TOOLS = (QUERY_TOOL, SCHEMA_TOOL)

_INLINE_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}&&[^\r\n]]*+"
# Captures the value of the first server-sent event `data:` line that is neither empty nor the [DONE] marker.
_SSE_DATA_PATTERN = rf"(?:^|[\r\n]){_INLINE_WHITESPACE_PATTERN}data:{_INLINE_WHITESPACE_PATTERN}(?!\[DONE\]{_INLINE_WHITESPACE_PATTERN}(?:[\r\n]|\z))([^\r\n]++)"


def _is_http_success() -> Column:
    return col("http_status").isNotNull() & col("http_status").between(200, 299)


def is_readable() -> Column:
    """Return whether a decoded response has a valid or empty payload."""
    return col("status").isin("ok", "empty")


def with_payload(responses: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Add each response's `status`, raw JSON `payload` and parsed `reply`.

    If `exact_numbers` is set, `protect_numbers` is applied before parsing.
    """
    is_plain_json = col("body").rlike(r"\A\p{IsWhite_Space}*+\{")
    text = when(is_plain_json, col("body")).otherwise(
        regexp_extract("body", _SSE_DATA_PATTERN, 1)
    )
    raw_payload = when(_is_http_success(), strip(text))
    json_text = protect_numbers(col("payload")) if exact_numbers else col("payload")
    parsed = with_parsed_json(
        with_optimizer_barrier(responses, "payload", raw_payload), "reply", json_text
    )
    status = (
        when(~_is_http_success(), "http_error")
        .when(null_to_empty(col("payload")) == "", "empty")
        .when(col("reply").isNull(), "malformed")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).withColumn(
        "payload", when(col("status") == "ok", col("payload"))
    )


def decode_rpc(responses: DataFrame) -> DataFrame:
    """Extract each response's payload from plain JSON or server-sent events.

    `status` is ok, empty, malformed or http_error; an invalid body never fails the job.
    """
    decoded = with_payload(
        responses.select(
            "response_id", "server", "method", "http_status", "body"
        ).distinct()
    )
    return decoded.select("response_id", "server", "method", "status", "payload")


def with_result_text(responses: DataFrame) -> DataFrame:
    """Add `status`, the `text_parts` count and `result_text` to tool call responses."""
    parts = F.filter(
        get_variant_array(col("reply"), "$.result.content"),
        lambda part: string_at(part, "$.type") == "text",
    )
    texts = transform(parts, lambda part: null_to_empty(string_at(part, "$.text")))
    text_part_count = zeroifnull(array_size("texts")).cast("long")
    result_text = when(text_part_count > 0, array_join("texts", "\n")).otherwise(
        coalesce("payload", lit("null"))
    )
    decoded = with_optimizer_barrier(with_payload(responses), "texts", texts)
    return decoded.withColumns(
        {"text_parts": text_part_count, "result_text": result_text}
    ).drop("reply", "texts")


def tool_result_text(responses: DataFrame) -> DataFrame:
    """Return the text sent to the model for each tool response: its text parts, or the full payload if it has none."""
    call_responses = responses.filter(col("method") == CALL_TOOL).select(
        "response_id", "server", "http_status", "body"
    )
    readable = with_result_text(call_responses.distinct()).filter(is_readable())
    return readable.select("response_id", "server", "text_parts", "result_text")


def check_server_readiness(
    responses: DataFrame, required_tools: Sequence[str] = REQUIRED_TOOLS
) -> DataFrame:
    """Check whether each server's latest handshake succeeded and its latest tool list has the required tools.

    Only those two responses per server are decoded.
    """
    is_setup_method = col("method").isin(INITIALIZE, LIST_TOOLS)
    response = when(is_setup_method, struct("http_status", "body"))
    latest_responses = (
        responses.groupBy(
            "server", when(is_setup_method, col("method")).alias("request")
        )
        .agg(max_by(response, struct(*ARRIVAL_ORDER)).alias("response"))
        .select("server", "request", "response.*")
    )
    handshake = when(col("request") == INITIALIZE, col("reply"))
    tools = get_variant_array(
        when(col("request") == LIST_TOOLS, col("reply")), "$.result.tools"
    )
    servers = (
        with_payload(latest_responses)
        .groupBy("server")
        .agg(
            bool_or(handshake.isNotNull()).alias("connected"),
            F.max(string_at(handshake, "$.result.serverInfo.name")).alias(
                "server_name"
            ),
            coalesce(
                F.max(transform(tools, lambda tool: string_at(tool, "$.name"))), array()
            ).alias("names"),
        )
    )
    missing = array_except(lit(list(required_tools)).cast("array<string>"), "names")
    return servers.select(
        "server",
        "connected",
        coalesce("server_name", lit("(unknown)")).alias("server_name"),
        array_size("names").cast("long").alias("tool_count"),
        missing.alias("missing_tools"),
        (col("connected") & (array_size(missing) == 0)).alias("server_ready"),
    )


def missing_tools(
    responses: DataFrame, required_tools: Sequence[str] = REQUIRED_TOOLS
) -> DataFrame:
    """Return one row per server and required tool missing from its latest tool list."""
    return check_server_readiness(responses, required_tools).select(
        "server", explode("missing_tools").alias("name")
    )


def environment_check(
    responses: DataFrame,
    completions: DataFrame,
    required_tools: Sequence[str] = REQUIRED_TOOLS,
) -> DataFrame:
    """Return each server's readiness, with `model_ready` indicating whether the latest model probe succeeded."""
    probes = completions.filter(col("purpose") == "probe")
    latest_probe_succeeded = probes.agg(
        max_by(col("error").isNull(), struct("called_at", "completion_id"))
    )
    return check_server_readiness(responses, required_tools).withColumns(
        {
            "missing_tools": array_join("missing_tools", ","),
            "model_ready": coalesce(latest_probe_succeeded.scalar(), lit(False)),
        }
    )


def server_outages(responses: DataFrame, min_failures: int = 4) -> DataFrame:
    """Find outages of at least `min_failures` consecutive failures per server, with their recovery times.

    Failures are grouped into outages by the next successful response.
    """
    slices = Slices.sample(responses, ["server"], ARRIVAL_ORDER)
    arrival_order = struct(*ARRIVAL_ORDER)
    return (
        slices.scan(
            slices.distinct(responses),
            recovery=following(when(_is_http_success(), arrival_order)),
        )
        .filter(~_is_http_success())
        .groupBy("server", "recovery")
        .agg(
            F.min(arrival_order).alias("first"),
            F.max("received_at").alias("last"),
            count("*").alias("failures"),
        )
        .filter(col("failures") >= min_failures)
        .select(
            col("first.response_id").alias("first_response_id"),
            "server",
            col("first.received_at").alias("started_at"),
            col("last").alias("last_failed_at"),
            "failures",
            col("recovery.received_at").alias("recovered_at"),
        )
    )
