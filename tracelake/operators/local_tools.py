"""Tools that run inside the job: the clock, the calculator, and any that a caller adds."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pandas_udf,
    regexp_substr,
    struct,
    to_json,
    when,
)

from tracelake.functions.arithmetic import calculate
from tracelake.functions.messages import CALCULATOR_TOOL, CLOCK_TOOL, ERROR_PREFIX
from tracelake.functions.strict_json import string_at
from tracelake.functions.times import format_timestamp
from tracelake.operators.calls import (
    CALL_KEY,
    UNKNOWN_TOOL,
    tool_calls,
    with_parsed_arguments,
)

# Any character that the calculator does not accept.
FORBIDDEN_CHARACTER_PATTERN = r"[^0-9+\-*/(). ]"


@dataclass(frozen=True)
class Tool:
    """A `function_spec`, and a function from a call's parsed arguments (null if broken) and time to its outcome."""

    spec: Mapping[str, Any]
    run: Callable[[Column, Column], Column]

    @property
    def name(self) -> str:
        """The name that calls use."""
        return self.spec["function"]["name"]


def build_function_spec(
    name: str, description: str, /, **parameters: Mapping[str, Any]
) -> dict[str, Any]:
    """The function-calling spec of a tool whose required `parameters` have the given JSON Schemas."""
    schema = {"type": "object", "properties": parameters} | (
        {"required": list(parameters)} if parameters else {}
    )
    return {
        "type": "function",
        "function": {"name": name, "description": description, "parameters": schema},
    }


def build_tool_outcome(
    status: Column, text: Column, value: Column | None = None
) -> Column:
    """What a tool returns. Unless the status is 'ok', `text` is the reason and is marked as an error."""
    content = when(status == "ok", text).otherwise(
        concat(lit(f"{ERROR_PREFIX} "), text)
    )
    return struct(
        status.alias("status"),
        lit(value).cast("double").alias("value"),
        content.alias("content"),
    )


def unknown_tool() -> Column:
    """The outcome of a call that no tool answers to."""
    return build_tool_outcome(lit("unknown_tool"), lit(UNKNOWN_TOOL))


def bad_arguments() -> Column:
    """The outcome of a call whose arguments cannot be used."""
    return build_tool_outcome(
        lit("bad_arguments"), lit("arguments are missing or malformed")
    )


def python_tool(spec: Mapping[str, Any], function: Callable[..., Any]) -> Tool:
    """A tool that calls `function` with the arguments as keywords. An exception fails that call only."""

    def attempt(arguments: str | None) -> tuple[str | None, str | None]:
        if arguments is None:
            return None, None
        try:
            return "ok", str(function(**json.loads(arguments)))
        except Exception as error:
            return "failed", str(error)

    def run(arguments: Column, ts: Column) -> Column:
        @pandas_udf("status string, text string")
        def call(batch: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(map(attempt, batch), columns=["status", "text"])

        result = call(to_json(arguments))
        return when(arguments.isNull(), bad_arguments()).otherwise(
            build_tool_outcome(result["status"], result["text"])
        )

    return Tool(spec, run)


def _validate_expression(expression: Column) -> Column:
    verdict = when(expression.isNull(), "bad_arguments").when(
        expression.rlike(FORBIDDEN_CHARACTER_PATTERN), "forbidden"
    )
    return verdict.otherwise("allowed")


def _get_time(arguments: Column, ts: Column) -> Column:
    return build_tool_outcome(lit("ok"), format_timestamp(ts))


def _calculate(arguments: Column, ts: Column) -> Column:
    expression = string_at(arguments, "$.expression")
    verdict = _validate_expression(expression)
    result = calculate(when(verdict == "allowed", expression))
    computed = build_tool_outcome(
        when(result["value"].isNull(), "failed").otherwise("ok"),
        result["text"],
        result["value"],
    )
    refused = build_tool_outcome(
        verdict, lit("expected an expression made of digits and + - * / ( ) .")
    )
    return when(result["text"].isNotNull(), computed).otherwise(refused)


# The clock reads the time of the calling message, so that a rerun gives the same result.
CLOCK_TOOL_DEFINITION = Tool(
    build_function_spec(CLOCK_TOOL, "Tell the current date and time."), _get_time
)
CALCULATOR_TOOL_DEFINITION = Tool(
    build_function_spec(
        CALCULATOR_TOOL, "Evaluate arithmetic.", expression={"type": "string"}
    ),
    _calculate,
)
BUILT_IN_TOOLS = (CLOCK_TOOL_DEFINITION, CALCULATOR_TOOL_DEFINITION)


def screen_expressions(messages: DataFrame) -> DataFrame:
    """Mark every calculator call as allowed, forbidden or bad_arguments, without evaluating anything."""
    calls = with_parsed_arguments(tool_calls(messages, CALCULATOR_TOOL))
    return calls.select(
        *CALL_KEY, string_at(col("parsed"), "$.expression").alias("expression")
    ).withColumns(
        {
            "verdict": _validate_expression(col("expression")),
            "first_forbidden": regexp_substr(
                "expression", lit(FORBIDDEN_CHARACTER_PATTERN)
            ),
        }
    )


def run_tools(calls: DataFrame, tools: Sequence[Tool] = BUILT_IN_TOOLS) -> DataFrame:
    """Run calls, given by `name`, `arguments` and `ts`, and add their `status`, numeric `value` and `content`.

    An unknown or failing tool gives an error text for the model to read, never a failed job. Of two tools with
    one name, the later is used.
    """
    outcome = build_tool_outcome(lit("unknown_tool"), lit(UNKNOWN_TOOL))
    for name, tool in {tool.name: tool for tool in tools}.items():
        is_called = col("name") == name
        outcome = when(
            is_called, tool.run(when(is_called, col("parsed")), col("ts"))
        ).otherwise(outcome)
    return (
        with_parsed_arguments(calls)
        .withColumn("outcome", outcome)
        .select(*calls.columns, "outcome.*")
    )
