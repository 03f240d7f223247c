"""Queries over captured tool server responses: payloads, health checks, the tool catalog and the registry."""

from pyspark.sql import DataFrame, SparkSession

from tracelake.functions.text import WHITE_SPACE
from tracelake.jobs import tools as jobs
from tracelake.operators import registry, rpc
from tracelake.queries.json_sql import (
    entries,
    json_field,
    strict_json,
    get_string_field,
)
from tracelake.session import new_temp_path, prepare_session
from tracelake.sources.tables import Source, read_table
from tracelake.streaming.monitors import ToolOwnerStream
from tracelake.streaming.replay import replay


def decode_rpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload and decode status of each response, parsed from plain JSON or server-sent events."""
    prepare_session(spark)
    return rpc.decode_rpc(read_table(spark, data_dir, "rpc_responses"))


# Deduplicated responses with their decode status, payload and the payload's `result` field.
DECODED_RESPONSES = f"""(
    WITH split AS (
        SELECT *, trim(body, '{WHITE_SPACE}') AS whole,
               [trim(line, '{WHITE_SPACE}') FOR line IN regexp_split_to_array(body, '[\\r\\n]')] AS lines
        FROM (SELECT DISTINCT * FROM rpc_responses)
    ), events AS (
        SELECT *, [trim(line[6:], '{WHITE_SPACE}') FOR line IN lines IF starts_with(line, 'data:')] AS rests FROM split
    ), chosen AS (
        SELECT *, if(starts_with(whole, '{{'), whole, [r FOR r IN rests IF r NOT IN ('', '[DONE]')][1]) AS candidate
        FROM events
    ), judged AS (
        SELECT *, CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
                       WHEN candidate IS NULL THEN 'empty'
                       WHEN {strict_json("candidate")} IS NULL THEN 'malformed' ELSE 'ok' END AS status
        FROM chosen
    )
    SELECT *, {json_field("payload", "result")} AS result
    FROM (SELECT *, if(status = 'ok', candidate, NULL) AS payload FROM judged)
)"""
DECODE_RPC_SQL = (
    f"SELECT response_id, server, method, status, payload FROM {DECODED_RESPONSES}"
)


def tool_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the result text passed back to the model from each tool response."""
    prepare_session(spark)
    return rpc.tool_result_text(read_table(spark, data_dir, "rpc_responses"))


TOOL_RESULT_TEXT_SQL = f"""
SELECT response_id, server, coalesce(len(texts), 0) AS text_parts,
       if(len(texts) > 0, array_to_string(texts, chr(10)), coalesce(payload, 'null')) AS result_text
FROM (
    SELECT *, [coalesce({get_string_field("part", "text")}, '') FOR part IN parts IF {get_string_field("part", "type")} = 'text'] AS texts
    FROM (SELECT *, {entries("result", "content")} AS parts FROM {DECODED_RESPONSES})
    WHERE method = 'tools/call' AND status IN ('ok', 'empty')
)
"""


def environment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each server connects and provides both database tools, and whether the model responds."""
    prepare_session(spark)
    return jobs.check_environment(
        spark, Source(data_dir), new_temp_path(spark, "environment")
    ).rows


ENVIRONMENT_CHECK_SQL = f"""
WITH newest AS (
    SELECT *, {json_field("result", "serverInfo")} AS info, {entries("result", "tools")} AS tools FROM {DECODED_RESPONSES}
    QUALIFY row_number() OVER (PARTITION BY server, method ORDER BY received_at DESC, response_id DESC) = 1
), servers AS (
    SELECT server, bool_or(method = 'initialize' AND status = 'ok') AS connected,
           coalesce(max({get_string_field("info", "name")}) FILTER (method = 'initialize'), '(unknown)') AS server_name,
           coalesce(max([{get_string_field("tool", "name")} FOR tool IN tools]) FILTER (method = 'tools/list'), []) AS names
    FROM newest GROUP BY server
)
SELECT server, connected, server_name, len(names) AS tool_count,
       coalesce(array_to_string(missing, ','), '') AS missing_tools, connected AND len(missing) = 0 AS server_ready,
       coalesce((
           SELECT error IS NULL FROM completions WHERE purpose = 'probe'
           ORDER BY called_at DESC, completion_id DESC LIMIT 1
       ), false) AS model_ready
FROM (
    SELECT *, [t FOR t IN ['execute_query_tool', 'get_database_context'] IF NOT list_contains(names, t)] AS missing
    FROM servers
)
"""


def missing_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per server and missing required database tool, including servers with no tools."""
    prepare_session(spark)
    return rpc.missing_tools(read_table(spark, data_dir, "rpc_responses"))


MISSING_TOOLS_SQL = f"""
SELECT server, unnest(string_split(missing_tools, ',')) AS name FROM ({ENVIRONMENT_CHECK_SQL}) WHERE missing_tools <> ''
"""


def server_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect server outages: four or more consecutive failures, enough to exhaust a client's retries."""
    return rpc.server_outages(read_table(spark, data_dir, "rpc_responses"))


SERVER_OUTAGES_SQL = """
WITH ordered AS (
    SELECT *, count(*) FILTER (worked) OVER arrival AS successes, lead(received_at) OVER arrival AS next_at
    FROM (SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS worked FROM rpc_responses)
    WINDOW arrival AS (PARTITION BY server ORDER BY received_at, response_id)
)
SELECT first(response_id ORDER BY received_at, response_id) AS first_response_id, server,
       min(received_at) AS started_at, max(received_at) AS last_failed_at, count(*) AS failures,
       last(next_at ORDER BY received_at, response_id) AS recovered_at
FROM ordered WHERE NOT worked GROUP BY server, successes HAVING failures >= 4
"""


def tool_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalog of all tools ever listed by any server, with names, descriptions and schemas."""
    prepare_session(spark)
    return jobs.discover_tools(
        spark, Source(data_dir), new_temp_path(spark, "tool-catalog")
    )


# Tool listings numbered per server, then exploded into one row per named tool.
_LISTINGS = f"""(
    SELECT *, row_number() OVER (PARTITION BY server ORDER BY received_at, response_id) AS listing_no,
           count(*) OVER (PARTITION BY server) AS listings
    FROM (SELECT *, {entries("result", "tools")} AS tools FROM {DECODED_RESPONSES} WHERE method = 'tools/list')
    WHERE tools IS NOT NULL
)"""
_NAMED_ENTRIES = f"""(
    SELECT server, server_order, listing_no, listings, tool_pos, {get_string_field("tool", "name")} AS name,
           coalesce({get_string_field("tool", "description")}, '') AS description,
           coalesce(nullif({json_field("tool", "inputSchema")}, 'null'), '{{"type": "object", "properties": {{}}}}')
               AS parameters
    FROM (SELECT *, unnest(tools) AS tool, generate_subscripts(tools, 1) AS tool_pos FROM {_LISTINGS})
    WHERE name IS NOT NULL
)"""
# Currently available tools, in registration order.
OFFERED_TOOLS = f"""(
    SELECT *, place = max(place) OVER (PARTITION BY name) AS is_owner, count(*) OVER (PARTITION BY name) AS offers
    FROM (
        SELECT *, row_number() OVER (ORDER BY server_order, server, tool_pos) AS place
        FROM {_NAMED_ENTRIES} WHERE listing_no = listings
    )
)"""


def function_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each available tool's function-calling spec, with defaults for missing descriptions and schemas."""
    prepare_session(spark)
    specs = registry.with_function_specs(
        registry.get_available_tools(read_table(spark, data_dir, "rpc_responses"))
    )
    return specs.select("server", "tool_pos", "name", "spec")


def build_tool_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tool registry for all servers and return each tool name's owner and function-calling spec."""
    prepare_session(spark)
    return jobs.build_tool_registry(
        spark, Source(data_dir), new_temp_path(spark, "tool-registry")
    )


def tool_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tool name to the server that handles its calls. The last registration takes precedence."""
    prepare_session(spark)
    owners = registry.tool_owners(
        registry.get_available_tools(read_table(spark, data_dir, "rpc_responses"))
    )
    return owners.select("name", "server", "description", "offers")


TOOL_OWNERS_SQL = (
    f"SELECT name, server, description, offers FROM {OFFERED_TOOLS} WHERE is_owner"
)


def stream_tool_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream server responses in any order and maintain the tool owner table. Output matches `tool_owners`."""
    prepare_session(spark)
    return replay(
        ToolOwnerStream(spark, new_temp_path(spark, "tool-owners")),
        Source(data_dir),
        "rpc_responses",
    )


STREAM_TOOL_OWNERS_SQL = TOOL_OWNERS_SQL


def combine_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the planning agent's tool list: its two plan tools, then all server tools in registration order."""
    prepare_session(spark)
    return registry.combine_tools(
        registry.get_available_tools(read_table(spark, data_dir, "rpc_responses"))
    )


COMBINE_TOOLS_SQL = f"""
SELECT place + 2 AS list_pos, server, name, description,
       is_owner AND name NOT IN ('todo_write', 'todo_update') AS reachable
FROM {OFFERED_TOOLS}
UNION ALL VALUES (1, NULL, 'todo_write', '', true), (2, NULL, 'todo_update', '', true)
"""


def tool_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, removed and modified tools between each server's consecutive listings."""
    prepare_session(spark)
    return registry.tool_catalog_changes(read_table(spark, data_dir, "rpc_responses"))


TOOL_CATALOG_CHANGES_SQL = f"""
WITH versions AS (
    SELECT server, listing_no, name, description, json_normalize(parameters) AS parameters FROM {_NAMED_ENTRIES}
    QUALIFY row_number() OVER (PARTITION BY server, listing_no, name ORDER BY tool_pos DESC) = 1
), compared AS (
    SELECT server, listing_no, name,
           CASE WHEN earlier.parameters IS NULL THEN 'added' WHEN later.parameters IS NULL THEN 'removed'
                WHEN earlier.parameters <> later.parameters THEN 'schema'
                WHEN earlier.description <> later.description THEN 'description' END AS change
    FROM versions AS later
    FULL JOIN (SELECT * REPLACE (listing_no + 1 AS listing_no) FROM versions) AS earlier
        USING (server, listing_no, name)
)
SELECT response_id, name, server, received_at, change FROM compared JOIN {_LISTINGS} USING (server, listing_no)
WHERE listing_no > 1 AND change IS NOT NULL
"""
