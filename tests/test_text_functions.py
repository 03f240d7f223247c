"""Test SQL table name extraction and JSON number parsing against hand-written expected results."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, sort_array

from tests.support import assert_same_rows, call, create_dataframe, message, response
from tracelake.functions.strict_json import with_parsed_json
from tracelake.functions.table_names import extract_table_names
from tracelake.operators import registry
from tracelake.operators.audits import queried_tables
from tracelake.session import REQUIRED_SETTINGS

EXPECTED_TABLES_BY_QUERY = {
    "SELECT 1 FROM employees e, projects p WHERE a IN (1, 2) ORDER BY a, b": [
        "employees",
        "projects",
    ],
    "SELECT * FROM [พนักงาน] JOIN โครงการ ON 1 = 1": ["พนักงาน", "โครงการ"],
    "SELECT * FROM [Order Details], db..[a, b (where)] x": [
        "a, b (where)",
        "order details",
    ],
    "WITH t AS (SELECT * FROM a), [u v](x, y) AS (SELECT 1, 2) SELECT * FROM t, [u v] JOIN b ON 1 = 1": [
        "a",
        "b",
    ],
    "SELECT TRIM(' ' FROM name), EXTRACT(year FROM (SELECT d FROM a)) FROM b WHERE x IS DISTINCT FROM y": [
        "a",
        "b",
    ],
    "SELECT [from x], 'from y' FROM [dbo].[Employees] e JOIN dbo.projects p -- join z": [
        "employees",
        "projects",
    ],
    "SELECT 1 FROM (SELECT a, f(b, c) FROM x) s JOIN y ON g(s.a, y.a) = 1, z WITH (NOLOCK, INDEX(1))": [
        "x",
        "y",
        "z",
    ],
    'SELECT valid_from, 1 FROM "A"/* , b */, explode(c) UNION SELECT 1, 2 FROM (d JOIN `e` USING (k))': [
        "a",
        "d",
        "e",
    ],
    "SELECT 1 FROM fromage, joiner, orders; SELECT a, b": [
        "fromage",
        "joiner",
        "orders",
    ],
    "SELECT " + "(1), " * 20_000 + "2 FROM": [],
}


def test_extract_table_names(spark):
    queries = spark.createDataFrame(
        [(text,) for text in EXPECTED_TABLES_BY_QUERY], "query string"
    )
    assert (
        dict(
            queries.select(
                "query", sort_array(extract_table_names(queries.query))
            ).collect()
        )
        == EXPECTED_TABLES_BY_QUERY
    )


def test_queried_tables_counts_each_query_once(spark):
    self_join, unknown = (
        call("execute_query_tool", query=f"SELECT 1 FROM skills, {name}")
        for name in ("Skills", "pay")
    )
    log = [
        message(1, "assistant", None, self_join, self_join),
        message(1, "assistant", None, unknown, thread_id="other"),
    ]
    assert_same_rows(
        queried_tables(create_dataframe(spark, "messages", log * 2)),
        [("skills", 3, 2, True), ("pay", 1, 1, False)],
    )


@pytest.mark.parametrize("query", ["queried_tables"])
def test_logged_queries_reference_employees_table(data, query):
    known_tables = {row.table_name for row in data.result(query) if row.is_known}
    assert ("employees" in known_tables) == bool(data.tables["messages"])


def test_extreme_numbers_in_json_schema_are_preserved(spark):
    def parse_exact(text: str):
        return json.loads(text, parse_float=Decimal)

    numbers = f'[1e999, -1E-400, {"9" * 40}, 0.{"3" * 50}, 1.23456789012345678901e5, 7, 2.5e3, "1e999, \\"1e999]"]'
    schema = f'{{"properties": {{"n": {{"enum": {numbers}, "maximum":1e999}}}}}}'
    body = f'{{"result": {{"tools": [{{"name": "f", "description": 1e999, "inputSchema": {schema}}}]}}}}'
    responses = create_dataframe(
        spark, "rpc_responses", [response(1, "a", "tools/list", {}, body=body)]
    )
    catalog_entry = registry.tool_catalog(responses).first()
    tools = registry.get_available_tools(responses)
    assert (parse_exact(catalog_entry.input_schema), catalog_entry.description) == (
        parse_exact(schema),
        None,
    )
    for specs in (registry.with_function_specs(tools), registry.tool_registry(tools)):
        assert parse_exact(specs.first().spec)["function"]["parameters"] == parse_exact(
            schema
        )


def test_building_a_plan_does_not_modify_session_config(spark):
    session = spark.newSession()
    for name in REQUIRED_SETTINGS:
        session.conf.unset(name)
    with pytest.raises(RuntimeError, match="prepare_session"):
        with_parsed_json(session.range(1), "parsed", lit("1"))
