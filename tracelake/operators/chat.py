"""Stateful chat turns: each request's context includes the thread's notes, compacted history and all previous turns.

Requests within a thread therefore run sequentially, while threads run in parallel. Processing is split into batches
(see the `LEG_*` constants), each one materialized Spark job. In a batch, a thread processes a bounded number of
requests and stops early at a tool call whose result is not yet available. Between batches, the toolbox executes the
pending calls of all threads as one DataFrame. Each thread's state is carried forward as a single row, so no task
holds an entire long thread and an executor failure loses at most one batch.
"""

import json
import time
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracelake.functions.text import collect_in_order
from tracelake.operators.agent import MODEL_FAILED, Toolbox
from tracelake.operators.compaction import TAIL_CHARS, compact_history
from tracelake.operators.compaction_plan import CompactionPolicy
from tracelake.operators.inference import (
    NO_REPLY,
    Client,
    Model,
    build_chat_message,
    spread,
)
from tracelake.operators.memory import SYSTEM_PROMPT
from tracelake.operators.summarisers import SUMMARY_PREFIX, Summariser
from tracelake.operators.threads import REQUEST_ORDER
from tracelake.operators.turns import ANSWERED, INCOMPLETE, MAX_STEPS, STEP_LIMIT
from tracelake.plans.joins import skew_aware_join
from tracelake.plans.slices import with_row_number
from tracelake.session import materialize, materialized
from tracelake.sources.schemas import TOOL_CALLS

# To amortize fixed batch overhead, requests per thread grow within these bounds while batches take under LEG_SECONDS.
LEG_REQUESTS = 2_000
MAX_LEG_REQUESTS = 50_000
LEG_GROWTH = 8
LEG_SECONDS = 120
ROWS_PER_BATCH = 1_000
# Max count and size of the recent results a repeatable toolbox caches in every task, so threads need not wait for them.
SHARED_RESULTS = 1_024
SHARED_RESULT_BYTES = 32 * 1024

_HISTORY = f"array<struct<role: string, content: string, tool_calls: {TOOL_CALLS}, tool_call_id: string, is_summary: boolean>>"
MEMORY_SCHEMA = f"thread_id string, history {_HISTORY}"
_TURN = """struct<
    request_id: bigint, outcome: string, answer: string, error: string, steps: bigint, tools_used: array<string>,
    result_id: string, result_rows: bigint, context_messages: bigint, context_chars: bigint, had_summary: boolean,
    compacted: boolean, history_size: bigint, messages_added: bigint, elapsed_ms: bigint
>"""
# A batch emits one row with `ended` per completed turn, and one state row with the other columns per thread.
_LEG_SCHEMA = f"""
    thread_id string, ended {_TURN}, system_prompt string, history {_HISTORY}, served bigint, requests bigint,
    turn {_TURN}, open_calls array<struct<call_key: string, name: string, arguments: string, ts: timestamp_ntz>>,
    advance bigint
"""


@dataclass(frozen=True)
class ChatAgent:
    """Agent configuration: model, tools, step limit and compaction. Without `summarize`, compaction truncates."""

    model: Model
    toolbox: Toolbox = field(default_factory=lambda: Toolbox.of(()))
    summarize: Summariser | None = None
    policy: CompactionPolicy = CompactionPolicy()
    max_steps: int = MAX_STEPS
    system_prompt: str = SYSTEM_PROMPT


def build_initial_memories(messages: DataFrame, agent: ChatAgent) -> DataFrame:
    """Return one row per thread in the message log with its compacted `history`, matching `MEMORY_SCHEMA`."""
    history = compact_history(
        messages, agent.summarize, agent.policy.threshold, agent.policy.keep
    )
    message = build_chat_message(
        *map(col, ("role", "content", "tool_calls", "tool_call_id"))
    )
    entries = collect_in_order(
        message.withField("is_summary", col("is_summary")), "pos"
    )
    return history.groupBy("thread_id").agg(entries.alias("history"))


def serve_threads(
    requests: DataFrame, memories: DataFrame, agent: ChatAgent
) -> tuple[DataFrame, DataFrame]:
    """Process valid parsed `requests` in arrival order within each thread. Return the turns and updated memories.

    `memories` provides each thread's `history` and `system_prompt`. Missing or null values default to an empty
    history and the agent's prompt. A request may include a `recording` for the model to replay.
    """
    schema = StructType.fromDDL(_LEG_SCHEMA)
    columns = [
        name
        for name in ("request_id", "received_at", "message", "recording")
        if name in requests.columns
    ]
    with ExitStack() as stack:
        numbered = with_row_number(
            requests.select("thread_id", *columns),
            "request_no",
            REQUEST_ORDER,
            ["thread_id"],
        )
        queue = stack.enter_context(
            materialized(numbered.sortWithinPartitions("request_no"))
        )
        threads = queue.groupBy("thread_id").agg(
            count("*").alias("requests"), lit(0).cast("long").alias("served")
        )
        threads = threads.join(
            memories.select("thread_id", "history", "system_prompt"),
            "thread_id",
            "left",
        )
        pending, num_active = (
            queue.where(col("request_no") <= LEG_REQUESTS),
            queue.where("request_no = 1").count(),
        )
        shared_results, batch_outputs = {}, []
        while True:
            runner, start_time = (
                _BatchRunner(agent, shared_results, to_arrow_schema(schema)),
                time.monotonic(),
            )
            rows = spread(
                threads.unionByName(pending, allowMissingColumns=True),
                "thread_id",
                callers=num_active,
            )
            sorted_rows = rows.sortWithinPartitions("thread_id", "request_no")
            batch_outputs.append(
                stack.enter_context(
                    materialized(sorted_rows.mapInArrow(runner.run, schema))
                )
            )
            threads = batch_outputs[-1].where("served < requests").drop("ended")
            progress = _collect_progress(threads)
            if not (num_active := progress.threads):
                break
            pending = _get_next_requests(
                threads,
                queue,
                progress,
                _next_batch_size(progress.advance, time.monotonic() - start_time),
            )
            if not progress.calling:
                continue
            calls = threads.select("thread_id", inline("open_calls"))
            results = stack.enter_context(
                materialized(_execute_tool_calls(calls, agent.toolbox))
            )
            completed_calls = skew_aware_join(
                calls, results, ["call_key"], ["thread_id"]
            )
            thread_results = completed_calls.groupBy("thread_id").agg(
                collect_list("result").alias("results")
            )
            threads = threads.join(thread_results.hint("merge"), "thread_id", "left")
            if agent.toolbox.repeatable:
                cacheable_results = results.where(
                    octet_length(to_json("result")) <= SHARED_RESULT_BYTES
                )
                latest_results = {
                    row.call_key: row.result.asDict()
                    for row in cacheable_results.take(SHARED_RESULTS)
                }
                shared_results = dict(
                    islice((latest_results | shared_results).items(), SHARED_RESULTS)
                )

        output = reduce(DataFrame.union, batch_outputs)
        turns = output.where("ended IS NOT NULL").select("thread_id", "ended.*")
        return materialize(turns), materialize(
            output.where("served = requests").select("thread_id", "history")
        )


def _collect_progress(threads: DataFrame) -> Row:
    """Return the number of unfinished threads, how many are waiting on tools, and their request progress."""
    return threads.agg(
        count("*").alias("threads"),
        count_if(array_size("open_calls") > 0).alias("calling"),
        F.min("served").alias("least_served"),
        F.max("served").alias("most_served"),
        F.max("advance").alias("advance"),
    ).first()


def _next_batch_size(advance: int, seconds: float) -> int:
    """Return the next per-thread batch size, given that the fastest thread served `advance` requests in `seconds`."""
    growth_factor = LEG_SECONDS / max(seconds, LEG_SECONDS / LEG_GROWTH)
    return max(LEG_REQUESTS, min(MAX_LEG_REQUESTS, int(advance * growth_factor)))


def _get_next_requests(
    threads: DataFrame, queue: DataFrame, progress: Row, length: int
) -> DataFrame:
    """Return the next `length` requests for each thread."""
    candidates = queue.where(
        col("request_no").between(
            progress.least_served + 1, progress.most_served + length
        )
    )
    joined = skew_aware_join(
        candidates,
        threads.select("thread_id", "served"),
        ["thread_id"],
        ["request_no"],
        "inner",
    )
    return joined.where((col("request_no") - col("served")).between(1, length)).select(
        *queue.columns
    )


def _execute_tool_calls(calls: DataFrame, toolbox: Toolbox) -> DataFrame:
    results = toolbox.run(
        calls.groupBy("call_key", "name", "arguments").agg(F.min("ts").alias("ts"))
    )
    return results.select(
        "call_key", struct("call_key", "content", *toolbox.details).alias("result")
    )


class _BatchRunner:
    """Processes a task's threads for one batch. Does not capture the toolbox's function, which launches Spark jobs."""

    def __init__(
        self, agent: ChatAgent, shared_results: Mapping[str, dict], schema: pa.Schema
    ):
        self.model = agent.model
        self.policy = agent.policy
        self.max_steps = agent.max_steps
        self.summarize = agent.summarize or (
            lambda transcript: transcript[-TAIL_CHARS:]
        )
        self.system_prompt = agent.system_prompt
        self.shared_results = shared_results
        self.schema = schema
        self.offer = {"tools": list(agent.toolbox.specs)} if agent.toolbox.specs else {}
        functions = [spec["function"] for spec in agent.toolbox.specs]
        self.parameters = {
            tool["name"]: tool["parameters"].get("properties", {}) for tool in functions
        }
        self.repeatable = agent.toolbox.repeatable

    def run(self, record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = self.model.connect()
        rows = chain.from_iterable(batch.to_pylist() for batch in record_batches)
        output_rows = (
            row
            for _, group in groupby(rows, itemgetter("thread_id"))
            for row in self._serve(client, group)
        )
        while chunk := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, self.schema)

    def _serve(self, client: Client, rows: Iterator[dict]) -> Iterator[dict]:
        thread = next(rows)
        thread |= {
            "history": thread["history"] or [],
            "system_prompt": thread["system_prompt"] or self.system_prompt,
        }
        served_before = thread["served"]
        for request in rows:
            thread["turn"] = thread.get("turn") or _open_turn(thread, request)
            if not self._finish_turn(client, thread, request):
                break
            thread["served"] += 1
            thread["turn"]["history_size"] = len(thread["history"])
            yield {"thread_id": thread["thread_id"], "ended": thread.pop("turn")}
        yield thread | {"advance": thread["served"] - served_before}

    def _finish_turn(self, client: Client, thread: dict, request: dict) -> bool:
        """Run steps until the turn has an outcome. Return False if it is blocked on pending tool results."""
        turn = thread["turn"]
        thread_results = {
            result["call_key"]: result for result in thread.get("results") or ()
        }
        while not turn.get("outcome"):
            keys = [call["call_key"] for call in thread.get("open_calls") or ()]
            results = [
                thread_results.get(key) or self.shared_results.get(key) for key in keys
            ]
            if None in results:
                return False
            _append_tool_results(thread, results)
            if turn["steps"] < self.max_steps:
                self._step(client, thread, request)
            else:
                turn["outcome"] = STEP_LIMIT
        return True

    def _step(self, client: Client, thread: dict, request: dict) -> None:
        turn = thread["turn"]
        key = f"{request['request_id']}/{thread['turn']['steps'] + 1}"
        messages = [
            {"role": "system", "content": thread["system_prompt"]},
            *map(_to_chat_message, thread["history"]),
        ]
        recorded = next(
            islice(request.get("recording") or (), turn["steps"], None), None
        )
        reply = self.model.send(
            client,
            key,
            {"model": self.model.name, "messages": messages} | self.offer,
            recorded,
        )
        turn["elapsed_ms"] += reply["elapsed_ms"]
        if reply["error"] is not None:
            turn |= {
                "outcome": INCOMPLETE if reply["error"] == NO_REPLY else MODEL_FAILED,
                "error": reply["error"],
            }
            return
        turn["steps"] += 1
        calls = [call or {} for call in reply["tool_calls"]]
        _append_message(
            thread, role="assistant", content=reply["answer"], tool_calls=calls
        )
        turn["tools_used"] += [call["name"] for call in calls if call.get("name")]
        thread["open_calls"] = [
            self._open_call(call, f"{key}/{index}", request)
            for index, call in enumerate(calls)
        ]
        if not calls:
            turn |= {
                "outcome": ANSWERED,
                "answer": reply["answer"],
                "compacted": self._compact(thread["history"]),
            }

    def _open_call(
        self, call: Mapping[str, str], key: str, request: dict
    ) -> dict[str, Any]:
        """Build a pending call. Repeatable calls get a canonical key, so equivalent calls share one result."""
        name = call.get("name")
        arguments = call.get("arguments") or "{}"
        if self.repeatable:
            name = name if name in self.parameters else None
            arguments = _canonicalize_arguments(
                arguments, self.parameters.get(name, ())
            )
            key = json.dumps([name, arguments])
        return {
            "call_key": key,
            "name": name,
            "arguments": arguments,
            "ts": request["received_at"],
        }

    def _compact(self, history: list[dict]) -> bool:
        if len(history) < self.policy.threshold:
            return False
        lines = [
            f"{entry['role']}: {entry['content']}"
            for entry in history[: -self.policy.keep]
            if entry["content"]
        ]
        summary = SUMMARY_PREFIX + self.summarize("\n".join(lines))
        history[: -self.policy.keep] = [
            {"role": "assistant", "content": summary, "is_summary": True}
        ]
        return True


def _open_turn(thread: dict, request: dict) -> dict[str, Any]:
    history = thread["history"]
    history.append({"role": "user", "content": request["message"]})
    contents = [
        entry["content"] or ""
        for entry in history
        if entry["role"] != "tool" and not entry.get("is_summary")
    ]
    return {
        "request_id": request["request_id"],
        "steps": 0,
        "tools_used": [],
        "context_messages": 1 + len(history),
        "context_chars": len(thread["system_prompt"]) + sum(map(len, contents)),
        "had_summary": bool(history[0].get("is_summary")),
        "compacted": False,
        "messages_added": 1,
        "elapsed_ms": 0,
    }


def _append_message(thread: dict, **message: Any) -> None:
    thread["history"].append(message)
    thread["turn"]["messages_added"] += 1


def _append_tool_results(thread: dict, results: list[dict]) -> None:
    """Append the results of the pending tool calls, which belong to the last message in the history."""
    thread["open_calls"] = []
    for result, call in zip(results, thread["history"][-1].get("tool_calls") or ()):
        _append_message(
            thread, role="tool", content=result["content"], tool_call_id=call.get("id")
        )
        if result.get("result_id"):
            thread["turn"] |= {
                "result_id": result["result_id"],
                "result_rows": result["result_rows"],
            }


def _to_chat_message(entry: Mapping[str, Any]) -> dict[str, Any]:
    """Convert a history entry to the chat-completions message format."""
    calls = [
        {
            "id": call.get("id"),
            "type": "function",
            "function": {key: call.get(key) for key in ("name", "arguments")},
        }
        for call in filter(None, entry.get("tool_calls") or ())
    ]
    optional = {"tool_calls": calls or None, "tool_call_id": entry.get("tool_call_id")}
    return {"role": entry["role"], "content": entry["content"]} | {
        k: v for k, v in optional.items() if v is not None
    }


def _canonicalize_arguments(arguments: str, parameters: Mapping[str, Any]) -> str:
    """Return the declared arguments as normalized JSON, or JSON null if the input is not a strict JSON object."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = json.loads(arguments, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        parsed = None
    return json.dumps(
        {key: parsed[key] for key in parameters if key in parsed}
        if isinstance(parsed, dict)
        else None
    )
