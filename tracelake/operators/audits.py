"""Audits of agent tool usage: reliability, SQL dialect and schema lookup compliance, query retries and call loops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    posexplode_outer,
    regexp_replace,
    struct,
    when,
)

from tracelake.functions.messages import (
    ERROR_PREFIX,
    QUERY_TOOL,
    SCHEMA_TOOL,
    arguments_text,
    has_tool_call,
    is_error,
    is_question,
    is_step,
    step_call_count,
)
from tracelake.functions.strict_json import string_at
from tracelake.functions.table_names import extract_table_names
from tracelake.operators.calls import (
    CALL_KEY,
    pair_tool_results_in_slices,
    pair_tool_results,
    tool_calls,
    with_parsed_arguments,
)
from tracelake.operators.turns import build_thread_slices, with_turn_no
from tracelake.plans.barriers import with_optimizer_barrier
from tracelake.plans.joins import null_safe_join
from tracelake.plans.measures import following, latest, previous
from tracelake.plans.quantiles import nearest_rank, get_values_at_ranks
from tracelake.session import checkpoint
from tracelake.sources.schemas import BUSINESS_TABLES, RECORD_KINDS

# String literals, bracketed identifiers, and line and block comments. Unterminated ones match to the end of the query.
_NON_CODE_PATTERN = r"(?s)'[^']*+'?|\[[^\]]*+\]?|--[^\n]*+|/\*.*?(?:\*/|\z)"
# T-SQL uses TOP instead of LIMIT, GETDATE() instead of NOW() and square brackets instead of backticks.
DIALECT_VIOLATION_PATTERNS = {
    "uses_limit": r"(?i)(?<!\w)limit\s++[0-9]",
    "uses_now": r"(?i)(?<!\w)now\s*+\(\s*+\)",
    "uses_backtick": "`",
}


def extract_database_queries(messages: DataFrame) -> DataFrame:
    """Return the tool calls that query the database, with the SQL text in `query`."""
    calls = with_parsed_arguments(tool_calls(messages, QUERY_TOOL))
    queries = with_optimizer_barrier(
        calls, "query", string_at(col("parsed"), "$.query")
    )
    return queries.select(*CALL_KEY, "query").filter(col("query").isNotNull())


def sql_dialect_audit(messages: DataFrame) -> DataFrame:
    """Flag model-written queries that use LIMIT, NOW() or backticks outside quotes, brackets and comments."""
    queries = extract_database_queries(messages).withColumn(
        "code", regexp_replace("query", _NON_CODE_PATTERN, " ")
    )
    flagged = queries.withColumns(
        {
            violation: col("code").rlike(pattern)
            for violation, pattern in DIALECT_VIOLATION_PATTERNS.items()
        }
    )
    return flagged.withColumn("compliant", ~greatest(*DIALECT_VIOLATION_PATTERNS)).drop(
        "code"
    )


def queried_tables(
    messages: DataFrame, known_tables: Sequence[str] = (*BUSINESS_TABLES, *RECORD_KINDS)
) -> DataFrame:
    """Count the model-written queries and threads that read each table, and flag whether it is in `known_tables`."""
    return (
        extract_database_queries(messages)
        .select(
            "thread_id", explode(extract_table_names(col("query"))).alias("table_name")
        )
        .groupBy("table_name")
        .agg(count("*").alias("queries"), count_distinct("thread_id").alias("threads"))
        .withColumn("is_known", col("table_name").isin(list(known_tables)))
    )


def find_unused_tools(messages: DataFrame, tool_registry: DataFrame) -> DataFrame:
    """Return the registered tools that no agent ever called. Their specs add needless overhead to every request."""
    called_tools = (
        messages.filter(is_step())
        .select(explode("tool_calls.name").alias("name"))
        .distinct()
    )
    return tool_registry.join(called_tools, "name", "anti").select(
        "name", "server", "offers"
    )


def audit_schema_first(messages: DataFrame) -> DataFrame:
    """Report whether each querying thread fetched the schema first, and count its queries with no prior lookup."""
    steps = messages.filter(has_tool_call(QUERY_TOOL, SCHEMA_TOOL)).select(
        "thread_id",
        "seq",
        array_size(F.filter("tool_calls.name", lambda name: name == QUERY_TOOL)).alias(
            "queries"
        ),
        when(has_tool_call(SCHEMA_TOOL), col("seq")).alias("lookup_seq"),
    )
    slices = build_thread_slices(messages)
    threads = (
        slices.scan(slices.distinct(steps), earlier_lookup=previous(col("lookup_seq")))
        .groupBy("thread_id")
        .agg(
            F.sum("queries").alias("queries"),
            F.min(when(col("queries") > 0, col("seq"))).alias("first_query_seq"),
            F.min("lookup_seq").alias("first_lookup_seq"),
            F.sum(
                when(col("earlier_lookup").isNull(), col("queries")).otherwise(0)
            ).alias("blind_queries"),
        )
    )
    query_seq = col("first_query_seq")
    lookup_seq = col("first_lookup_seq")
    verdict = (
        when(lookup_seq < query_seq, "followed")
        .when(lookup_seq == query_seq, "same_step")
        .when(lookup_seq > query_seq, "late")
    )
    return threads.filter(col("queries") > 0).withColumn(
        "verdict", verdict.otherwise("never")
    )


def compute_tool_reliability(messages: DataFrame) -> DataFrame:
    """Return each tool's call, thread, unanswered call and error counts, and its exact p50 and p95 latency."""
    stripped_messages = messages.withColumn(
        "content", when(is_error(col("content")), ERROR_PREFIX)
    )
    status = col("status")
    latency = col("latency_ms")
    calls = checkpoint(
        pair_tool_results(stripped_messages)
        .filter(status != "orphan")
        .select(
            "name",
            "thread_id",
            (status == "unanswered").alias("unanswered"),
            col("result_content").isNotNull().alias("failed"),
            when((status == "paired") & (latency >= 0), latency).alias("latency_ms"),
        )
    )
    counts = calls.groupBy("name").agg(
        count("*").alias("calls"),
        count_distinct("thread_id").alias("threads"),
        count_if("unanswered").alias("unanswered"),
        count_if("failed").alias("errors"),
    )
    percentiles = get_values_at_ranks(
        calls, ["name"], "latency_ms", p50_ms=nearest_rank(50), p95_ms=nearest_rank(95)
    )
    return null_safe_join(counts, percentiles, ["name"], "left")


def query_repair_report(messages: DataFrame) -> DataFrame:
    """Report each failed query's same-turn retry, if any, its outcome, and whether the schema was refetched first."""
    slices = build_thread_slices(messages)
    stripped_messages = messages.withColumn(
        "content", when(is_error(col("content")), col("content"))
    )
    calls = pair_tool_results_in_slices(stripped_messages, slices).filter(
        col("name").isin(QUERY_TOOL, SCHEMA_TOOL)
    )

    is_query = col("name") == QUERY_TOOL
    error = col("result_content")
    retry_outcome = when(col("result_seq").isNull(), "unanswered").when(
        error.isNotNull(), "failed_again"
    )
    query = struct(
        "call_pos",
        "seq",
        "turn_no",
        retry_outcome.otherwise("repaired").alias("outcome"),
    )
    failure = when(
        is_query & error.isNotNull(), struct("call_pos", error.alias("error"))
    )
    turn_slices = slices.within_groups()
    steps = calls.groupBy(*turn_slices.keys, "seq", "turn_no").agg(
        F.min(when(is_query, query)).alias("first_query"),
        F.max(when(~is_query, col("seq"))).alias("lookup_seq"),
        collect_list(failure).alias("failures"),
    )
    with_lookahead = turn_slices.scan(
        steps,
        retry=following(col("first_query")),
        next_lookup=following(col("lookup_seq")),
    )
    retry = when(col("retry.turn_no") == col("turn_no"), col("retry"))
    return with_lookahead.select("*", inline("failures")).select(
        *CALL_KEY,
        "turn_no",
        "error",
        retry["seq"].alias("retry_seq"),
        (coalesce("next_lookup", retry["seq"]) < retry["seq"]).alias(
            "schema_rechecked"
        ),
        coalesce(retry["outcome"], lit("no_retry")).alias("outcome"),
    )


def repeated_call_loops(messages: DataFrame, min_repeats: int = 3) -> DataFrame:
    """Find streaks of at least `min_repeats` consecutive identical tool calls within a turn."""
    slices = build_thread_slices(messages)
    questions_and_calls = with_turn_no(
        messages.filter(is_question() | (step_call_count() > 0)), slices
    )
    # Keep questions in the sequence so that streaks end at turn boundaries.
    entry = struct(
        "role", "call.name", arguments_text(col("call.arguments")).alias("arguments")
    )
    calls = posexplode_outer(when(is_step(), col("tool_calls"))).alias(
        "call_pos", "call"
    )
    entries = questions_and_calls.select("*", calls).withColumn("entry", entry)

    call_slices = slices.within_groups().then_by("call_pos")
    with_previous = call_slices.scan(entries, before=previous(col("entry")))
    streak_start = when(
        ~col("entry").eqNullSafe(col("before")), struct("seq", "call_pos")
    )
    return (
        call_slices.scan(with_previous, start=latest(streak_start))
        .filter(is_step() & streak_start.isNull())
        .groupBy(
            "thread_id",
            col("start.seq").alias("first_seq"),
            col("start.call_pos").cast("long").alias("first_pos"),
            "turn_no",
            "entry.name",
            "entry.arguments",
        )
        .agg(F.max("seq").alias("last_seq"), (count("*") + 1).alias("repeats"))
        .filter(col("repeats") >= min_repeats)
        .select(
            "thread_id",
            "first_seq",
            "first_pos",
            "turn_no",
            "last_seq",
            "name",
            "arguments",
            "repeats",
        )
    )
