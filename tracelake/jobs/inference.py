"""Jobs that run model inference or prepare inference requests."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    transform,
    zeroifnull,
)

from tracelake.operators import usage
from tracelake.operators.compaction import compact_history
from tracelake.operators.inference import (
    DEFAULT_MODEL,
    Model,
    build_chat_message,
    complete,
    build_request_json,
    build_request_line,
    spread,
)
from tracelake.operators.memory import SYSTEM_PROMPT, build_next_contexts
from tracelake.operators.summarisers import Summariser
from tracelake.operators.threads import parse_requests
from tracelake.session import checkpoint, run_concurrently
from tracelake.sources.stored import AppendTable
from tracelake.sources.tables import Source, publish

ANSWER_SCHEMA = (
    "request_id bigint, attempts bigint, answer string, prompt_tokens bigint, completion_tokens bigint, "
    "total_tokens bigint, error string, wait_seconds double, elapsed_ms bigint"
)
REQUEST_LINE_SCHEMA = """
    thread_id string,
    request struct<
        model: string,
        tools: array<struct<type: string, function: struct<name: string, description: string, parameters: string>>>,
        messages: array<struct<
            role: string,
            content: string,
            tool_calls: array<struct<id: string, type: string, function: struct<name: string, arguments: string>>>,
            tool_call_id: string
        >>
    >
"""


def batch_inference(
    spark: SparkSession,
    source: Source,
    target: str,
    model: Model,
    system_prompt: str = SYSTEM_PROMPT,
    requests_per_commit: int = 5_000_000,
) -> DataFrame:
    """Send each chat request with no result in `target`/results to `model`, using its retry and backoff settings.

    A request that exhausts its retries gets an error row. Results are committed in batches of about
    `requests_per_commit`, so an interrupted job loses at most one batch. Requests without a message are written to
    `target`/quarantine.
    """
    results_table = AppendTable(spark, f"{target}/results", ANSWER_SCHEMA)
    requests = parse_requests(source.read(spark, "chat_requests"))
    requests = checkpoint(requests.join(results_table.read(), "request_id", "anti"))
    pending_requests = requests.filter(col("message").isNotNull()).select(
        "request_id", "message"
    )
    pending_count, _ = run_concurrently(
        spark,
        [
            pending_requests.count,
            lambda: publish(
                requests.filter(col("message").isNull()), f"{target}/quarantine"
            ),
        ],
    )
    messages = array(
        build_chat_message("system", system_prompt),
        build_chat_message("user", col("message")),
    )
    num_batches = math.ceil(pending_count / requests_per_commit)
    for batch in (
        pending_requests.randomSplit([1.0] * num_batches, seed=0)
        if num_batches > 1
        else [pending_requests] * num_batches
    ):
        responses = complete(
            spread(batch, "request_id"),
            model,
            col("request_id"),
            build_request_json(model.name, messages),
        )
        results_table.write(responses, results_table.next_batch())
    return results_table.read()


def model_comparison_run(
    spark: SparkSession,
    source: Source,
    target: str,
    models: Sequence[Model] = (),
    max_tokens: int = usage.COMPARISON_MAX_TOKENS,
) -> DataFrame:
    """Send every comparison prompt to every model and write the results to `target`/comparison.

    The requests are also written to `target`/requests as JSON Lines. If `models` is empty, the models and their
    responses are read from the log. A failing model produces error rows and does not stop the others.
    """
    completions = source.read(spark, "completions")
    model_names = [model.name for model in models] or usage.filter_comparison_attempts(
        completions
    )
    grid = usage.build_model_grid(
        checkpoint(usage.extract_comparison_prompts(completions)),
        model_names,
        max_tokens,
    )
    messages = array(build_chat_message("user", col("question")))
    request = build_request_json(
        col("model"), messages, options={"max_tokens": max_tokens}
    )

    def run_inference(model: Model) -> DataFrame:
        model_prompts = spread(grid.filter(col("model") == model.name), "request_id")
        return complete(
            model_prompts, model, concat_ws("/", "model", "request_id"), request
        )

    responses = (
        reduce(DataFrame.unionByName, map(run_inference, models))
        if models
        else usage.get_recorded_replies(completions)
    )
    comparison, _ = run_concurrently(
        spark,
        [
            lambda: publish(
                usage.build_comparison_table(grid, responses), f"{target}/comparison"
            ),
            lambda: grid.select(build_request_line("request_id", request))
            .write.mode("overwrite")
            .text(f"{target}/requests"),
        ],
    )
    return comparison


def write_chat_requests(
    spark: SparkSession,
    source: Source,
    target: str,
    model_name: str = DEFAULT_MODEL,
    tools: Sequence[Mapping[str, Any]] = (),
    options: Mapping[str, Any] | None = None,
    summarize: Summariser | None = None,
    system_prompt: str = SYSTEM_PROMPT,
) -> DataFrame:
    """Write each thread's next model request, with its notes and compacted history, to `target`/requests as JSON Lines.

    Reads the output back and returns one row per request describing its size and structure.
    """
    messages = source.read(spark, "messages")
    output_path = f"{target}/requests"
    history = compact_history(messages, summarize)
    contexts = build_next_contexts(
        messages, history, source.read(spark, "memory_notes"), system_prompt
    )
    request = build_request_json(model_name, col("messages"), tools, options)
    contexts.select(build_request_line("thread_id", request)).write.mode(
        "overwrite"
    ).text(output_path)

    def sum_over_messages(size_fn: Callable[[Column], Column]) -> Column:
        sizes = transform(
            "request.messages", lambda message: coalesce(size_fn(message), lit(0))
        )
        return aggregate(sizes, lit(0).cast("long"), lambda acc, size: acc + size)

    return spark.read.json(output_path, REQUEST_LINE_SCHEMA, mode="FAILFAST").select(
        "thread_id",
        "request.model",
        zeroifnull(array_size("request.tools")).cast("long").alias("tool_count"),
        array_size("request.messages").cast("long").alias("message_count"),
        array_join("request.messages.role", ",").alias("roles"),
        get("request.messages.content", 0).alias("system_content"),
        sum_over_messages(lambda message: length(message["content"])).alias(
            "content_chars"
        ),
        sum_over_messages(lambda message: array_size(message["tool_calls"])).alias(
            "call_count"
        ),
    )
