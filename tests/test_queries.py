"""Compare each query that has an exact result with its SQL or Python reference implementation on every data set."""

import inspect
import json

import pytest

from tests import step_by_step
from tests.support import assert_same_rows
from tracelake.cli import get_query_functions

REFERENCE_SQL = {
    name: statement
    for name, function in get_query_functions().items()
    if (statement := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
PYTHON_REFERENCE_QUERIES = [
    name for name in get_query_functions() if hasattr(step_by_step, name)
]
# These queries use a different code path when a single turn or plan is too large for one slice.
SUBGROUPED_QUERIES = {
    "answer_chance_by_tool",
    "chat_responses",
    "label_steps",
    "local_agent_runs",
    "pair_tool_results",
    "plan_discipline_audit",
    "query_repair_report",
    "repeated_call_loops",
    "tool_paths",
    "turn_token_usage",
}


def parametrize_data_sets(queries):
    cases = [(data, query) for data in ("sample", "odd", "empty") for query in queries]
    cases += [("endless", query) for query in queries if query in SUBGROUPED_QUERIES]
    return pytest.mark.parametrize("data, query", cases, indirect=["data"])


def get_comparable_rows(data, query):
    rows = data.result(query)
    assert (
        rows or not data.tables["messages"]
    ), "the data set does not exercise this query"
    return rows


@parametrize_data_sets(REFERENCE_SQL)
def test_query_matches_sql_reference(data, query):
    rows = get_comparable_rows(data, query)
    expected = data.duckdb.sql(REFERENCE_SQL[query])
    assert all(list(row.asDict()) == expected.columns for row in rows[:1])
    assert_same_rows(rows, expected.fetchall())


@parametrize_data_sets(PYTHON_REFERENCE_QUERIES)
def test_query_matches_python_reference(data, query):
    def normalize_row(row):
        values = row.asDict()
        assert (values.pop("elapsed_ms", None) or 0) >= 0
        values |= {
            name: json.loads(values[name])
            for name in ("spec", "input_schema")
            if values.get(name)
        }
        if query == "run_tools" and row.status != "ok":
            values["content"] = row.content[: len("error:")]
        return values.values()

    assert_same_rows(
        map(normalize_row, get_comparable_rows(data, query)),
        getattr(step_by_step, query)(data.tables),
    )
