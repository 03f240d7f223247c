"""Batch inference over DataFrames, sending chat-completions requests through a user-supplied client."""

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    lit,
    overlay,
    regexp_extract,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracelake.plans.sizes import is_small
from tracelake.session import get_shuffle_partitions
from tracelake.sources.schemas import TOOL_CALLS

DEFAULT_MODEL = "base-model"
# Try each call up to MAX_ATTEMPTS times, waiting BACKOFF ** n seconds after the n-th failure unless it is the last.
MAX_ATTEMPTS = 4
BACKOFF = 1.5
NO_REPLY = "no reply"
CALLERS_PER_TASK = 10_000

RESULT_SCHEMA = (
    f"attempts bigint, answer string, tool_calls {TOOL_CALLS}, prompt_tokens bigint, completion_tokens bigint, "
    "total_tokens bigint, error string, wait_seconds double, elapsed_ms bigint"
)


class Call(NamedTuple):
    """A single request attempt. `key` is stable across task retries, so it can be used as an idempotency key.

    `recorded` holds the logged reply when the job is replaying a recording.
    """

    key: str
    attempt: int
    request: dict[str, Any]
    recorded: Any = None


class Reply(NamedTuple):
    """A model's reply. Each tool call is a mapping with `id`, `name` and `arguments` (a JSON string)."""

    answer: str | None
    tool_calls: Sequence[Mapping[str, str]] = ()
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


# A client raises if an attempt fails, and returns None if no reply will ever arrive, e.g. at the end of a recording.
Client = Callable[[Call], Reply | None]


@dataclass(frozen=True)
class Model:
    """Model connection settings. `connect` is called once per task, and `concurrency` threads share its client."""

    connect: Callable[[], Client]
    name: str = DEFAULT_MODEL
    attempts: int = MAX_ATTEMPTS
    backoff: float = BACKOFF
    concurrency: int = 1
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.concurrency < 1:
            raise ValueError("attempts and concurrency must be at least 1")

    def send(
        self, client: Client, key: str, request: dict[str, Any], recorded: Any = None
    ) -> dict[str, Any]:
        """Send one request, retrying with exponential backoff, and return a dict of `RESULT_SCHEMA` fields."""
        start_time, wait_seconds = time.monotonic(), 0.0
        for attempt in range(1, self.attempts + 1):
            try:
                reply = client(Call(key, attempt, request, recorded))
                result = (
                    {"error": NO_REPLY}
                    if reply is None
                    else reply._asdict() | {"error": None}
                )
                break
            except Exception as error:
                result = {"error": str(error)}
                if attempt < self.attempts:
                    self.sleep(self.backoff**attempt)
                    wait_seconds += self.backoff**attempt
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        return result | {
            "attempts": attempt,
            "wait_seconds": wait_seconds,
            "elapsed_ms": elapsed_ms,
        }


def parse_completion(response: Mapping[str, Any]) -> Reply:
    """Parse a decoded chat-completions response into a `Reply`, for use in client implementations."""
    message = response["choices"][0]["message"]
    usage = response.get("usage") or {}
    calls = [
        {"id": call.get("id"), **call["function"]}
        for call in message.get("tool_calls") or ()
    ]
    return Reply(
        message.get("content"),
        calls,
        usage.get("prompt_tokens"),
        usage.get("completion_tokens"),
    )


def build_chat_message(
    role: Column | str,
    content: Column | str,
    tool_calls: Column | None = None,
    tool_call_id: Column | None = None,
) -> Column:
    """Build a chat message struct. Strings are treated as literals, not column names."""
    return struct(
        lit(role).alias("role"),
        lit(content).alias("content"),
        lit(tool_calls).cast(TOOL_CALLS).alias("tool_calls"),
        lit(tool_call_id).cast("string").alias("tool_call_id"),
    )


def build_request_json(
    model: Column | str,
    messages: Column,
    tools: Sequence[Mapping[str, Any]] = (),
    options: Mapping[str, Any] | None = None,
) -> Column:
    """Build a JSON request body from an array of `build_chat_message` structs.

    The `tools` key is omitted when there are no tools. Options, which may be constants or columns, are merged last
    and can override any key.
    """
    messages_json = concat(
        lit("["), array_join(transform(messages, _message_json), ","), lit("]")
    )
    fields = {"model": _value_json(model), "messages": messages_json}
    if tools:
        fields["tools"] = _value_json(list(tools))
    fields |= {key: _value_json(value) for key, value in (options or {}).items()}
    return _object_json(fields)


def build_request_line(key_column: str, request: Column) -> Column:
    """Build a JSON Lines record containing the value of `key_column` and the request."""
    return _object_json({key_column: _value_json(col(key_column)), "request": request})


def complete(
    df: DataFrame,
    model: Model,
    key: Column,
    request: Column,
    tools: Sequence[Mapping[str, Any]] = (),
    recorded: Column | None = None,
) -> DataFrame:
    """Send each row's request and add the answer, tool calls, token counts and latency, or `error` on failure.

    A failed request does not affect the others, and null requests are skipped. `tools` are included in every request
    but shipped to executors once per task. Requests are resent each time the result is evaluated, so write or
    checkpoint it before reuse.
    """
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(result_schema)
    call_cols = {"_key": key.cast("string"), "_request": request} | (
        {} if recorded is None else {"_recorded": recorded}
    )
    requests = df.withColumns(call_cols).drop(*result_schema.names)
    call_col_names = list(call_cols)
    input_schema = requests.drop(*call_cols).schema
    tools_field = {"tools": list(tools)} if tools else {}

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = model.connect()

        def send_request(row: dict[str, str]) -> dict[str, Any]:
            if row["_request"] is None:
                return {}
            return model.send(
                client,
                row["_key"],
                json.loads(row["_request"]) | tools_field,
                row.get("_recorded"),
            )

        with ThreadPoolExecutor(model.concurrency) as pool:
            map_fn = pool.map if model.concurrency > 1 else map
            for batch in batches:
                outcomes = list(
                    map_fn(send_request, batch.select(call_col_names).to_pylist())
                )
                results, inputs = pa.RecordBatch.from_pylist(
                    outcomes, arrow_schema
                ), batch.select(input_schema.names)
                yield pa.record_batch(
                    inputs.columns + results.columns,
                    input_schema.names + arrow_schema.names,
                )

    responses = requests.mapInArrow(
        send_batches, StructType(input_schema.fields + result_schema.fields)
    )
    return responses.withColumn(
        "total_tokens", col("prompt_tokens") + col("completion_tokens")
    )


def spread(df: DataFrame, *keys: str, callers: int | None = None) -> DataFrame:
    """Repartition rows across all cores. Calls are slow per byte, so size-based partitioning would use too few tasks.

    `callers` is the number of distinct keys, if known. Passing it avoids launching nearly empty tasks.
    """
    spark = df.sparkSession
    if callers is None:
        num_tasks = max(
            1 if is_small(df) else get_shuffle_partitions(spark),
            spark.sparkContext.defaultParallelism,
        )
    else:
        num_tasks = compute_num_tasks(spark, callers)
    # Partition by a hash of the keys, because Spark would optimize away a shuffle on the keys of an upstream join.
    return df.repartition(num_tasks, xxhash64(*keys))


def compute_num_tasks(spark: SparkSession, callers: int) -> int:
    """Size tasks at up to `CALLERS_PER_TASK` keys, rounding their count up to full waves and capping at `callers`."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(callers, cores * math.ceil(callers / (cores * CALLERS_PER_TASK))))


def _value_json(value: Any) -> Column:
    if not isinstance(value, Column):
        return lit(json.dumps(value, ensure_ascii=False))
    return regexp_extract(
        to_json(array(value), {"ignoreNullFields": "false"}), r"(?s)\[(.*)\]", 1
    )


def _object_json(fields: Mapping[str, Column]) -> Column:
    """Build a JSON object from a mapping of keys to JSON-encoded values."""
    members = (
        concat(lit(f"{json.dumps(key)}:"), value) for key, value in fields.items()
    )
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def _message_json(message: Column) -> Column:
    """Serialize a message to JSON, keeping `content` even if null but omitting unpopulated tool fields."""
    calls = transform(
        when(array_size(message["tool_calls"]) > 0, message["tool_calls"]),
        lambda call: struct(
            call["id"].alias("id"),
            lit("function").alias("type"),
            struct(
                call["name"].alias("name"), call["arguments"].alias("arguments")
            ).alias("function"),
        ),
    )
    encoded = to_json(
        message.withField("tool_calls", calls), {"ignoreNullFields": "true"}
    )
    return when(
        message["content"].isNull(), overlay(encoded, lit('{"content":null,'), 1, 1)
    ).otherwise(encoded)
