"""Queries over tool calls in the message log: extraction, server resolution, result matching and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tracelake.functions.messages import CLOCK_TOOL
from tracelake.jobs import tools as jobs
from tracelake.operators import audits, calls, estimates, local_tools, registry
from tracelake.queries.json_sql import (
    entries,
    json_field,
    json_field_by_expr,
    strict_object,
    get_string_field,
)
from tracelake.queries.servers import (
    OFFERED_TOOLS,
    TOOL_OWNERS_SQL,
    TOOL_RESULT_TEXT_SQL,
)
from tracelake.queries.turns import LABELLED_CALLS, LABELLED_MESSAGES
from tracelake.session import new_temp_path, prepare_session
from tracelake.sources.tables import Source, read_table
from tracelake.streaming.monitors import ToolTimeoutStream
from tracelake.streaming.replay import replay

# Tool calls with a `parsed` column holding the arguments if they are a strictly valid JSON object, otherwise null.
PARSED_CALLS = (
    f"(SELECT *, {strict_object('arguments')} AS parsed FROM {LABELLED_CALLS})"
)
_IS_LOCAL = (
    "coalesce(name IN ('get_time', 'calculate', 'todo_write', 'todo_update'), false)"
)
_IS_FAILED = "coalesce(regexp_matches(result_content, '^[Ee][Rr][Rr][Oo][Rr]:'), false)"


def explode_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tool call, with a validity flag and a short preview of its arguments."""
    prepare_session(spark)
    return calls.explode_tool_calls(read_table(spark, data_dir, "messages"))


EXPLODE_TOOL_CALLS_SQL = f"""
SELECT thread_id, seq, call_pos, call_id, name, arguments, parsed IS NOT NULL AS valid_arguments,
       if(length(arguments) > 80, left(arguments, 80) || '...', arguments) AS preview
FROM {PARSED_CALLS}
"""


def resolve_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tool call as local, remote (with its owning server) or unknown."""
    prepare_session(spark)
    return calls.resolve_tool_calls(
        _load_tool_calls(spark, data_dir), _load_tool_owners(spark, data_dir)
    )


RESOLVE_TOOL_CALLS_SQL = f"""
SELECT thread_id, seq, call_pos, name,
       CASE WHEN {_IS_LOCAL} THEN 'local' WHEN owners.server IS NOT NULL THEN 'remote' ELSE 'unknown' END AS target,
       if({_IS_LOCAL}, NULL, owners.server) AS server
FROM {LABELLED_CALLS} LEFT JOIN ({TOOL_OWNERS_SQL}) AS owners USING (name)
"""


def tool_argument_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each remote call's arguments against the schema declared by the owning server."""
    prepare_session(spark)
    return calls.validate_tool_arguments(
        _load_tool_calls(spark, data_dir), _load_tool_owners(spark, data_dir)
    )


TOOL_ARGUMENT_VALIDATION_SQL = f"""
WITH remote AS (
    SELECT *, {entries("parameters", "required")} AS required, {json_field("parameters", "properties")} AS properties
    FROM {PARSED_CALLS} JOIN {OFFERED_TOOLS} USING (name) WHERE is_owner AND NOT {_IS_LOCAL}
), given AS (
    SELECT thread_id, seq, call_pos, key, {json_field_by_expr("parsed", "key")} AS value,
           {json_field_by_expr("properties", "key")} AS declared
    FROM (SELECT *, unnest(list_distinct(json_keys(parsed))) AS key FROM remote)
), wrong AS (
    SELECT thread_id, seq, call_pos, list(key ORDER BY key) AS wrong_keys FROM given
    WHERE NOT CASE {get_string_field("declared", "type")}
        WHEN 'string' THEN json_type(value) = 'VARCHAR' WHEN 'boolean' THEN json_type(value) = 'BOOLEAN'
        WHEN 'array' THEN json_type(value) = 'ARRAY' WHEN 'object' THEN json_type(value) = 'OBJECT'
        WHEN 'number' THEN regexp_matches(value::VARCHAR, '^-?[0-9]')
        WHEN 'integer' THEN regexp_matches(value::VARCHAR, '^-?[0-9]+$') END
    GROUP BY ALL
), checked AS (
    SELECT *, [key FOR key IN required_keys IF NOT list_contains(json_keys(parsed), key)] AS missing_keys
    FROM (
        SELECT *, coalesce([json_extract_string(k, '$') FOR k IN required IF json_type(k) = 'VARCHAR'], [])
            AS required_keys
        FROM remote LEFT JOIN wrong USING (thread_id, seq, call_pos)
    )
)
SELECT thread_id, seq, call_pos, name, server,
       CASE WHEN parsed IS NULL THEN 'malformed' WHEN len(missing_keys) = 0 AND wrong_keys IS NULL THEN 'ok'
            ELSE 'invalid' END AS verdict,
       if(parsed IS NULL, NULL, coalesce(array_to_string(list_sort(list_distinct(missing_keys)), ','), '')) AS missing,
       if(parsed IS NULL, NULL, coalesce(array_to_string(wrong_keys, ','), '')) AS mistyped
FROM checked
"""


def screen_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all calculator calls, flagging expressions that contain characters outside the allowlist."""
    prepare_session(spark)
    return local_tools.screen_expressions(read_table(spark, data_dir, "messages"))


SCREEN_EXPRESSIONS_SQL = f"""
SELECT thread_id, seq, call_pos, expression,
       CASE WHEN expression IS NULL THEN 'bad_arguments' WHEN rest <> '' THEN 'forbidden' ELSE 'allowed' END AS verdict,
       nullif(left(rest, 1), '') AS first_forbidden
FROM (
    SELECT *, ltrim(expression, '0123456789+-*/(). ') AS rest
    FROM (SELECT *, {get_string_field("parsed", "expression")} AS expression FROM {PARSED_CALLS} WHERE name = 'calculate')
)
"""


def run_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each call against the local tools (clock and calculator) and return it with the tool message content."""
    prepare_session(spark)
    results_df = local_tools.run_tools(_load_tool_calls(spark, data_dir))
    clock = when(col("name") == CLOCK_TOOL, col("content")).alias("clock")
    return results_df.select(
        *calls.CALL_KEY, "call_id", "name", "status", clock, "value", "content"
    )


def pair_tool_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tool calls to their results, including unanswered calls, orphan results and out-of-order results."""
    return calls.pair_tool_results(read_table(spark, data_dir, "messages"))


PAIR_TOOL_RESULTS_SQL = f"""
WITH c AS (
    SELECT *, row_number() OVER (PARTITION BY thread_id, turn_no, call_id ORDER BY seq, call_pos) AS nth
    FROM {LABELLED_CALLS}
), r AS (
    SELECT *, tool_call_id AS call_id,
           row_number() OVER (PARTITION BY thread_id, turn_no, tool_call_id ORDER BY seq) AS nth
    FROM {LABELLED_MESSAGES} WHERE role = 'tool'
)
SELECT thread_id, coalesce(c.seq, r.seq) AS seq, coalesce(call_pos, -1) AS call_pos, turn_no, call_id, name,
       CASE WHEN c.seq IS NULL THEN 'orphan' WHEN r.seq IS NULL THEN 'unanswered'
            WHEN r.seq < c.seq THEN 'out_of_order' ELSE 'paired' END AS status,
       r.seq AS result_seq, r.content AS result_content, (epoch_us(r.ts) - epoch_us(c.ts)) // 1000 AS latency_ms
FROM c FULL JOIN r USING (thread_id, turn_no, call_id, nth)
"""


def dispatch_pending_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unanswered remote call to the recorded response from the server that owns the tool."""
    prepare_session(spark)
    return jobs.dispatch_pending_calls(
        spark, Source(data_dir), new_temp_path(spark, "dispatch")
    )


DISPATCH_PENDING_CALLS_SQL = f"""
WITH replies AS (
    SELECT server, thread_id, call_id, response_id, result_text
    FROM ({TOOL_RESULT_TEXT_SQL}) JOIN rpc_responses USING (response_id, server)
    QUALIFY row_number() OVER (PARTITION BY server, thread_id, call_id ORDER BY received_at, response_id) = 1
)
SELECT thread_id, seq, call_pos, call_id, name, server,
       CASE WHEN server IS NULL THEN 'unknown_tool' WHEN response_id IS NULL THEN 'no_response' ELSE 'delivered' END
           AS status,
       response_id, if(server IS NULL, 'error: unknown tool', result_text) AS content
FROM ({PAIR_TOOL_RESULTS_SQL}) AS pairs
LEFT JOIN ({TOOL_OWNERS_SQL}) USING (name) LEFT JOIN replies USING (server, thread_id, call_id)
WHERE pairs.status = 'unanswered' AND NOT {_IS_LOCAL}
"""


def stream_tool_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return calls with no result within 60 seconds, regardless of arrival order."""
    return replay(
        ToolTimeoutStream(spark, new_temp_path(spark, "tool-timeouts")),
        Source(data_dir),
        "messages",
    )


STREAM_TOOL_TIMEOUTS_SQL = f"""
SELECT thread_id, seq, call_pos, call_id, name, ts AS called_at FROM {LABELLED_CALLS} AS c
WHERE NOT EXISTS (
    FROM messages r
    WHERE r.role = 'tool' AND r.thread_id = c.thread_id AND r.tool_call_id = c.call_id
      AND r.ts BETWEEN c.ts AND c.ts + INTERVAL 60 SECOND
)
"""


def tool_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's total, failed and unanswered call counts, and its latency percentiles."""
    return audits.compute_tool_reliability(read_table(spark, data_dir, "messages"))


TOOL_RELIABILITY_SQL = f"""
SELECT * EXCLUDE (times), times[(len(times) + 1) // 2] AS p50_ms, times[(len(times) * 95 + 99) // 100] AS p95_ms
FROM (
    SELECT name, count(*) AS calls, count(DISTINCT thread_id) AS threads,
           count(*) FILTER (status = 'unanswered') AS unanswered, count(*) FILTER ({_IS_FAILED}) AS errors,
           list(latency_ms ORDER BY latency_ms) FILTER (status = 'paired' AND latency_ms >= 0) AS times
    FROM ({PAIR_TOOL_RESULTS_SQL}) WHERE status <> 'orphan' GROUP BY name
)
"""


def schema_first_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each thread fetched the database schema before its first query."""
    return audits.audit_schema_first(read_table(spark, data_dir, "messages"))


SCHEMA_FIRST_AUDIT_SQL = f"""
SELECT thread_id, count(*) AS queries, min(seq) AS first_query_seq, first_lookup_seq,
       count(*) FILTER (first_lookup_seq IS NULL OR seq <= first_lookup_seq) AS blind_queries,
       CASE WHEN first_lookup_seq < min(seq) THEN 'followed' WHEN first_lookup_seq = min(seq) THEN 'same_step'
            WHEN first_lookup_seq > min(seq) THEN 'late' ELSE 'never' END AS verdict
FROM (
    SELECT *, min(seq) FILTER (name = 'get_database_context') OVER (PARTITION BY thread_id) AS first_lookup_seq
    FROM {LABELLED_CALLS}
) WHERE name = 'execute_query_tool' GROUP BY thread_id, first_lookup_seq
"""


def sql_dialect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check model-generated queries for syntax that T-SQL does not support: LIMIT, NOW() and backticks."""
    prepare_session(spark)
    return audits.sql_dialect_audit(read_table(spark, data_dir, "messages"))


SQL_DIALECT_AUDIT_SQL = rf"""
SELECT thread_id, seq, call_pos, query, regexp_matches(code, '(?i)\blimit[[:space:]]+[0-9]') AS uses_limit,
       regexp_matches(code, '(?i)\bnow[[:space:]]*\([[:space:]]*\)') AS uses_now, contains(code, '`') AS uses_backtick,
       NOT (uses_limit OR uses_now OR uses_backtick) AS compliant
FROM (
    SELECT *, regexp_replace(query, '(?s)''[^'']*''?|\[[^\]]*\]?|--[^\n]*|/\*.*?(\*/|$)', ' ', 'g') AS code
    FROM (SELECT *, {get_string_field("parsed", "query")} AS query FROM {PARSED_CALLS} WHERE name = 'execute_query_tool')
) WHERE query IS NOT NULL
"""


def queried_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables read by model-generated queries, including those that do not exist in the database."""
    prepare_session(spark)
    return audits.queried_tables(read_table(spark, data_dir, "messages"))


def unused_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered tools that were never called, as candidates for removal from requests."""
    prepare_session(spark)
    return audits.find_unused_tools(
        read_table(spark, data_dir, "messages"), _load_tool_owners(spark, data_dir)
    )


UNUSED_TOOLS_SQL = f"SELECT name, server, offers FROM ({TOOL_OWNERS_SQL}) ANTI JOIN {LABELLED_CALLS} USING (name)"


def approx_frequent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which database queries account for at least 1% of the total, as candidates for predefined reports."""
    prepare_session(spark)
    return estimates.approx_frequent_queries(read_table(spark, data_dir, "messages"))


def query_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the agent rechecked the schema, retried and succeeded after each failed database query."""
    return audits.query_repair_report(read_table(spark, data_dir, "messages"))


QUERY_REPAIR_REPORT_SQL = f"""
WITH pairs AS (SELECT *, {_IS_FAILED} AS failed FROM ({PAIR_TOOL_RESULTS_SQL})),
queries AS (FROM pairs WHERE name = 'execute_query_tool'),
retried AS (
    SELECT q.thread_id, q.seq, q.call_pos, q.turn_no, q.result_content AS error, r.seq AS retry_seq,
           CASE WHEN r.seq IS NULL THEN 'no_retry' WHEN r.status = 'unanswered' THEN 'unanswered'
                WHEN r.failed THEN 'failed_again' ELSE 'repaired' END AS outcome
    FROM queries q LEFT JOIN queries r ON r.thread_id = q.thread_id AND r.turn_no = q.turn_no AND r.seq > q.seq
    WHERE q.failed
    QUALIFY row_number() OVER (PARTITION BY q.thread_id, q.seq, q.call_pos ORDER BY r.seq, r.call_pos) = 1
)
SELECT * EXCLUDE (outcome),
       if(retry_seq IS NULL, NULL, EXISTS (
           FROM pairs l
           WHERE l.name = 'get_database_context' AND l.thread_id = q.thread_id AND l.seq > q.seq AND l.seq < q.retry_seq
       )) AS schema_rechecked,
       outcome
FROM retried q
"""


def repeated_call_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive identical tool calls."""
    return audits.repeated_call_loops(read_table(spark, data_dir, "messages"))


REPEATED_CALL_LOOPS_SQL = f"""
SELECT thread_id, min(seq) AS first_seq, first(call_pos ORDER BY seq, call_pos) AS first_pos, turn_no,
       max(seq) AS last_seq, name, arguments, count(*) AS repeats
FROM (
    SELECT *, row_number() OVER (PARTITION BY thread_id, turn_no ORDER BY seq, call_pos)
              - row_number() OVER (PARTITION BY thread_id, turn_no, name, arguments ORDER BY seq, call_pos) AS stretch
    FROM {LABELLED_CALLS}
) GROUP BY thread_id, turn_no, name, arguments, stretch HAVING repeats >= 3
"""


def _load_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.tool_calls(read_table(spark, data_dir, "messages"))


def _load_tool_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.tool_owners(
        registry.get_available_tools(read_table(spark, data_dir, "rpc_responses"))
    )
