"""Helpers that write test tables and compare rows."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.odd_tables import START
from tracelake.sources.schemas import get_schema_ddl
from tracelake.sources.tables import Source


def create_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(get_schema_ddl(table)))
    )


def create_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), get_schema_ddl(table))


def write_tables(directory: Path, **tables: list[dict]) -> Source:
    directory.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(create_arrow_table(table, rows), directory / f"{table}.parquet")
    return Source(str(directory))


def message(
    seq: int,
    role: str,
    content: str | None = None,
    *calls: dict,
    thread_id: str = "t",
    **fields,
) -> dict:
    row = {
        "thread_id": thread_id,
        "seq": seq,
        "ts": START + timedelta(seconds=seq),
        "role": role,
        "content": content,
    }
    return row | {"tool_calls": list(calls), "tool_call_id": None} | fields


def call(name: str, call_id: str = "c", **arguments) -> dict:
    return {"id": call_id, "name": name, "arguments": json.dumps(arguments)}


def make_chat_request(request_id: int, **body) -> dict:
    return {
        "request_id": request_id,
        "received_at": START + timedelta(seconds=request_id),
        "body": json.dumps(body),
    }


def response(
    response_id: int, server: str, method: str, result: dict, **fields
) -> dict:
    row = {
        "response_id": response_id,
        "server": server,
        "server_order": ord(server),
        "method": method,
    }
    received_at = START + timedelta(seconds=response_id)
    return (
        row
        | {
            "received_at": received_at,
            "http_status": 200,
            "body": json.dumps({"result": result}),
        }
        | fields
    )


def listing(response_id: int, server: str, *tool_names: str | None, **fields) -> dict:
    return response(
        response_id,
        server,
        "tools/list",
        {"tools": [{"name": name} for name in tool_names]},
        **fields,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, counting duplicates. Floats use a relative tolerance of 1e-9."""

    def comparison_key(row: tuple) -> str:
        return json.dumps(
            [0.0 if isinstance(value, float) else value for value in row],
            sort_keys=True,
            default=str,
        )

    def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
        return sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=comparison_key,
        )

    def extract_floats(rows: list[tuple]) -> list[float]:
        return [value for row in rows for value in row if isinstance(value, float)]

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    actual_counts = Counter(map(comparison_key, actual))
    expected_counts = Counter(map(comparison_key, expected))
    if actual_counts != expected_counts:
        pytest.fail(
            f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
        )
    assert extract_floats(actual) == pytest.approx(extract_floats(expected), rel=1e-9)
