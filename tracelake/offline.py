"""Stub language model and tool server clients, for dry runs of the jobs without an endpoint or its cost.

The stubs do no inference. Each echoes its input or replays a recording, which exercises a job's real code paths.
"""

import json

from tracelake.functions.text import WHITE_SPACE
from tracelake.operators.inference import Call, Client, Model, Reply
from tracelake.operators.summarisers import SUMMARY_LABEL

ECHO_CHARS = 200


def create_offline_model(client: Client, **settings) -> Model:
    """Create a model backed by a stub client. Retry delays are reported without actually sleeping."""
    return Model(lambda: client, sleep=lambda seconds: None, **settings)


def echo(call: Call) -> Reply:
    """Echo the start of the last message, counting characters as tokens."""
    message = _get_last_message_text(call)
    answer = message[:ECHO_CHARS]
    return Reply(answer, prompt_tokens=len(message), completion_tokens=len(answer))


def busy_echo(call: Call) -> Reply:
    """Like `echo`, but first raises `ConnectionError` for up to four attempts, depending on the message length."""
    if call.attempt <= len(_get_last_message_text(call)) % 5:
        raise ConnectionError("busy")
    return echo(call)


def strict_echo(call: Call) -> Reply:
    """Like `echo`, but fails on a blank message."""
    if not _get_last_message_text(call).strip(WHITE_SPACE):
        raise ValueError("blank message")
    return echo(call)


def start_and_end(call: Call) -> Reply:
    """Return the head and tail of a transcript as a stub summary, treating `max_tokens` as a byte limit."""
    text = _get_last_message_text(call).removeprefix(SUMMARY_LABEL).encode()
    half_budget = (call.request["max_tokens"] - 1) // 2
    summary = (
        text
        if len(text) <= 2 * half_budget
        else text[:half_budget] + b" " + text[-half_budget:]
    )
    return Reply(summary.decode(errors="ignore"))


def recorded_reply(call: Call) -> Reply | None:
    """Replay the recorded model reply, or return None once the recording is exhausted."""
    return call.recorded and Reply(
        call.recorded["content"], call.recorded.get("tool_calls") or ()
    )


def recorded_result(call: Call) -> Reply:
    """Replay the recorded result as a tool server response, or raise `TimeoutError` if there is none."""
    if call.recorded is None:
        raise TimeoutError("no response")
    return Reply(
        json.dumps({"result": {"content": [{"type": "text", "text": call.recorded}]}})
    )


def _get_last_message_text(call: Call) -> str:
    return call.request["messages"][-1]["content"] or ""
