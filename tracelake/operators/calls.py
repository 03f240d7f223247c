"""Tool call operators: extract calls, resolve their servers, validate arguments and match calls to results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    map_filter,
    map_keys,
    min_by,
    parse_json,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    transform_values,
    try_element_at,
    when,
)

from tracelake.functions.messages import (
    ERROR_PREFIX,
    LOCAL_TOOLS,
    arguments_text,
    is_question,
    is_result,
    is_step,
)
from tracelake.functions.strict_json import (
    get_variant_array,
    is_integer_literal,
    json_type,
    get_variant_object,
    string_at,
    with_parsed_json_object,
)
from tracelake.functions.times import millis_between
from tracelake.operators.rpc import (
    ARRIVAL_ORDER,
    CALL_TOOL,
    is_readable,
    with_result_text,
)
from tracelake.operators.turns import build_thread_slices, with_turn_no
from tracelake.plans.joins import skew_aware_join
from tracelake.plans.measures import running_count
from tracelake.plans.slices import Slices
from tracelake.session import checkpoint

CALL_KEY = ["thread_id", "seq", "call_pos"]
PREVIEW_CHARS = 80
UNKNOWN_TOOL = "unknown tool"
CHECKED_TYPES = ("string", "boolean", "array", "object", "number", "integer")


def tool_calls(messages: DataFrame, *names: str) -> DataFrame:
    """Return one row per distinct tool call in assistant messages, optionally filtered to the tools in `names`."""
    calls = (
        messages.filter(is_step())
        .select(
            "thread_id", "seq", "ts", posexplode("tool_calls").alias("call_pos", "call")
        )
        .select(
            "thread_id",
            "seq",
            col("call_pos").cast("long"),
            col("call.id").alias("call_id"),
            "call.name",
            arguments_text(col("call.arguments")).alias("arguments"),
            "ts",
        )
    )
    return (calls.filter(col("name").isin(*names)) if names else calls).distinct()


def with_parsed_arguments(calls: DataFrame) -> DataFrame:
    """Add the VARIANT column `parsed`, which is null unless the arguments are a single strict JSON object."""
    return with_parsed_json_object(calls, "parsed", col("arguments"))


def explode_tool_calls(messages: DataFrame) -> DataFrame:
    """Return one row per tool call, with a validity flag and a truncated preview of its arguments."""
    truncated = concat(substring("arguments", 1, PREVIEW_CHARS), lit("..."))
    return with_parsed_arguments(tool_calls(messages)).select(
        *CALL_KEY,
        "call_id",
        "name",
        "arguments",
        col("parsed").isNotNull().alias("valid_arguments"),
        when(length("arguments") > PREVIEW_CHARS, truncated)
        .otherwise(col("arguments"))
        .alias("preview"),
    )


def resolve_tool_calls(
    calls: DataFrame, owners: DataFrame, local_names: Sequence[str] = LOCAL_TOOLS
) -> DataFrame:
    """Classify each call as local, remote (with its owning server) or unknown. Local tools shadow remote ones."""
    resolved = skew_aware_join(
        calls,
        _filter_remote_calls(owners, local_names).select("name", "server"),
        ["name"],
        CALL_KEY,
    )
    target = when(col("name").isin(list(local_names)), "local").when(
        col("server").isNotNull(), "remote"
    )
    return resolved.select(
        *CALL_KEY, "name", target.otherwise("unknown").alias("target"), "server"
    )


def validate_tool_arguments(
    calls: DataFrame, owners: DataFrame, local_names: Sequence[str] = LOCAL_TOOLS
) -> DataFrame:
    """Validate top-level arguments of remote calls against the required keys and types in the tool's input schema."""
    schema = parse_json("input_schema")
    required = array_compact(
        transform(get_variant_array(schema, "$.required"), lambda key: string_at(key))
    )
    types = transform_values(
        get_variant_object(schema, "$.properties"),
        lambda _, prop: string_at(prop, "$.type"),
    )
    rules = _filter_remote_calls(owners, local_names).select(
        "name",
        "server",
        coalesce(required, array()).alias("required"),
        map_filter(
            types, lambda _, expected_type: expected_type.isin(*CHECKED_TYPES)
        ).alias("types"),
    )

    def has_type_mismatch(key: Column, value: Column) -> Column:
        expected_type = try_element_at("types", key)
        is_integer = is_integer_literal(value, col("arguments"), key)
        return when(expected_type == "integer", ~is_integer).otherwise(
            expected_type != json_type(value)
        )

    remote_calls = skew_aware_join(
        _filter_remote_calls(calls, local_names), rules, ["name"], CALL_KEY, "inner"
    )
    parsed_calls = with_parsed_arguments(remote_calls).withColumn(
        "given", get_variant_object(col("parsed"))
    )
    validated = parsed_calls.withColumns(
        {
            "missing": array_except("required", map_keys("given")),
            "mistyped": map_keys(map_filter("given", has_type_mismatch)),
        }
    )
    error_count = array_size("missing") + array_size("mistyped")
    return validated.select(
        *CALL_KEY,
        "name",
        "server",
        when(error_count == 0, "ok")
        .when(error_count > 0, "invalid")
        .otherwise("malformed")
        .alias("verdict"),
        *(
            array_join(sort_array(col_name), ",").alias(col_name)
            for col_name in ("missing", "mistyped")
        ),
    )


def pair_tool_results(messages: DataFrame) -> DataFrame:
    """Match calls to results, flagging unanswered calls, orphan results and out-of-order results.

    Call IDs can be reused, so within a turn the n-th call with an ID matches the n-th result with that ID. Both
    sides are numbered and then grouped, which avoids the fan-out of joining on a duplicate ID.
    """
    slices = build_thread_slices(messages)
    return pair_tool_results_in_slices(messages, slices).drop(slices.column)


def pair_tool_results_in_slices(messages: DataFrame, slices: Slices) -> DataFrame:
    """Match calls to results as in `pair_tool_results`, keeping the `slices.within_groups()` keys for later steps."""
    turn_messages = messages.filter(
        is_question() | is_step() | is_result()
    ).withColumns(
        {
            "content": when(is_result(), col("content")),
            "ids": when(is_result(), array("tool_call_id")).when(
                is_step(), col("tool_calls.id")
            ),
            "names": when(is_step(), col("tool_calls.name")),
        }
    )
    exploded = (
        with_turn_no(turn_messages, slices)
        .select("*", posexplode("ids").alias("call_pos", "call_id"))
        .withColumn("name", get("names", "call_pos"))
    )
    call_id_slices = slices.refine(exploded, "turn_no", "call_id").then_by("call_pos")
    numbered = call_id_slices.scan(
        exploded,
        nth_call=running_count(is_step()),
        nth_result=running_count(is_result()),
    )
    # Results with a null ID get a negative number so that they never match a call.
    occurrence = (
        when(is_step(), col("nth_call"))
        .when(col("call_id").isNull(), -col("nth_result"))
        .otherwise(col("nth_result"))
    )
    pairs = numbered.groupBy(*call_id_slices.keys, occurrence.alias("nth")).agg(
        F.max(when(is_step(), col("seq"))).alias("call_seq"),
        F.max(when(is_step(), col("call_pos"))).alias("call_pos"),
        F.max(when(is_step(), col("ts"))).alias("call_ts"),
        F.max("name").alias("name"),
        F.max(when(is_result(), col("seq"))).alias("result_seq"),
        F.max(when(is_result(), col("ts"))).alias("result_ts"),
        F.max("content").alias("result_content"),
    )
    status = (
        when(col("call_seq").isNull(), "orphan")
        .when(col("result_seq").isNull(), "unanswered")
        .when(col("result_seq") < col("call_seq"), "out_of_order")
        .otherwise("paired")
    )
    return pairs.select(
        *slices.within_groups().keys,
        coalesce("call_seq", "result_seq").alias("seq"),
        coalesce("call_pos", lit(-1)).cast("long").alias("call_pos"),
        "turn_no",
        "call_id",
        "name",
        status.alias("status"),
        "result_seq",
        "result_content",
        millis_between(col("call_ts"), col("result_ts")).alias("latency_ms"),
    )


def find_pending_calls(
    messages: DataFrame, local_names: Sequence[str] = LOCAL_TOOLS
) -> DataFrame:
    """Return calls that have no result, excluding calls to local tools."""
    unanswered = pair_tool_results(messages).filter(col("status") == "unanswered")
    return _filter_remote_calls(unanswered, local_names).select(
        *CALL_KEY, "call_id", "name"
    )


def dispatch_calls(
    calls: DataFrame, owners: DataFrame, responses: DataFrame
) -> DataFrame:
    """Join each call to its server's earliest readable response, if any. Only matching responses are decoded."""
    join_keys = ["server", "thread_id", "call_id"]
    routed_calls = checkpoint(
        skew_aware_join(
            checkpoint(calls), owners.select("name", "server"), ["name"], CALL_KEY
        )
    )
    tool_responses = responses.filter(
        (col("method") == CALL_TOOL) & col("call_id").isNotNull()
    )
    routed_keys = routed_calls.select(*join_keys).distinct()
    matched_responses = skew_aware_join(
        tool_responses.distinct(), routed_keys, join_keys, ["response_id"], "semi"
    )
    earliest = min_by(struct("response_id", "result_text"), struct(*ARRIVAL_ORDER))
    replies = (
        with_result_text(matched_responses)
        .filter(is_readable())
        .groupBy(*join_keys)
        .agg(earliest.alias("reply"))
    )
    is_unknown = col("server").isNull()
    status = (
        when(is_unknown, "unknown_tool")
        .when(col("reply").isNull(), "no_response")
        .otherwise("delivered")
    )
    return skew_aware_join(routed_calls, replies, join_keys, CALL_KEY).select(
        *CALL_KEY,
        "call_id",
        "name",
        "server",
        status.alias("status"),
        "reply.response_id",
        when(is_unknown, f"{ERROR_PREFIX} {UNKNOWN_TOOL}")
        .otherwise(col("reply.result_text"))
        .alias("content"),
    )


def _filter_remote_calls(df: DataFrame, local_names: Sequence[str]) -> DataFrame:
    return df.filter(col("name").isNull() | ~col("name").isin(list(local_names)))
