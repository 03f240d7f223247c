"""Command-line interface for listing and running queries, batch jobs and streaming jobs."""

import argparse
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tracelake import queries
from tracelake.jobs import agents, inference, threads, tools, workforce
from tracelake.operators.database import QueryError, execute_query
from tracelake.session import build_session
from tracelake.sources.tables import Source, load_tables, read_stream
from tracelake.streaming.chat_service import ChatService
from tracelake.streaming.monitors import (
    SessionStream,
    TokenUsageStream,
    ToolOwnerStream,
    ToolTimeoutStream,
)
from tracelake.streaming.threads import ChatResponseStream, MemoryStream, PlanStream

# Maps each stream name to its job class and source table.
STREAMS = {
    "chat_responses": (ChatResponseStream, "messages"),
    "chat_service": (ChatService, "chat_requests"),
    "memory": (MemoryStream, "messages"),
    "plans": (PlanStream, "todo_events"),
    "sessions": (SessionStream, "messages"),
    "token_usage": (TokenUsageStream, "completions"),
    "tool_owners": (ToolOwnerStream, "rpc_responses"),
    "tool_timeouts": (ToolTimeoutStream, "messages"),
}


def get_query_functions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return _discover_entry_points(
        map(importlib.import_module, module_names), "data_dir"
    )


def get_job_functions() -> dict[str, Callable[..., Any]]:
    """Return the batch job functions that read a `Source`, keyed by name."""
    return _discover_entry_points(
        (agents, inference, threads, tools, workforce), "source"
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 for a failed readiness check, 2 for invalid SQL."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(args) or 0
    except QueryError as error:
        print(f"tracelake: {error}", file=sys.stderr)
        return 2


def _discover_entry_points(
    modules: Iterable[ModuleType], second_parameter: str
) -> dict[str, Callable[..., Any]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2]
        == ["spark", second_parameter]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tracelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int | None]
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        return sub

    add_command("list", _list)
    query = add_command("query", _query)
    sql = add_command("sql", _sql)
    job = add_command("job", _job)
    stream = add_command("stream", _stream)
    query.add_argument("name", choices=get_query_functions(), metavar="name")
    sql.add_argument("text")
    job.add_argument("name", choices=get_job_functions(), metavar="name")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch at this interval",
    )
    for sub in (query, sql, job, stream):
        sub.add_argument("source", help="the folder to read")
    for sub in (job, stream):
        sub.add_argument("target", help="the folder that holds the output tables")
    for sub in (query, sql):
        sub.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    for sub in (sql, job):
        sub.add_argument(
            "--format", default="parquet", help="parquet, orc, json, csv or jdbc"
        )
    for sub in (sql, job, stream):
        help_text = "a parameter; the value is JSON, plain text, or @module:name for a Python object"
        sub.add_argument(
            "--set",
            action="append",
            default=[],
            type=_setting,
            metavar="NAME=VALUE",
            help=help_text,
        )
    return parser


def _setting(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    if value.startswith("@"):
        return name, pkgutil.resolve_name(value[1:])
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list(args: argparse.Namespace) -> None:
    """List the queries, jobs and streams."""
    streams = {name: job_cls for name, (job_cls, _) in STREAMS.items()}
    for heading, items in {
        "Queries": get_query_functions(),
        "Jobs": get_job_functions(),
        "Streams": streams,
    }.items():
        print(f"{heading}:")
        for name in sorted(items):
            print(f"  {name:32}{inspect.getdoc(items[name]).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of Parquet tables."""
    _write_or_show(
        get_query_functions()[args.name](build_session(), args.source), args.output
    )


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL with :name parameters on the business tables."""
    spark = build_session()
    load_tables(spark, Source(args.source, args.format))
    _write_or_show(execute_query(spark, args.text, dict(args.set)), args.output)


def _job(args: argparse.Namespace) -> int:
    """Run a batch job and show the first rows of its result."""
    job = get_job_functions()[args.name]
    result = job(
        build_session(), Source(args.source, args.format), args.target, **dict(args.set)
    )
    is_ready, df = result if isinstance(result, tools.Readiness) else (True, result)
    _write_or_show(df, None)
    return 0 if is_ready else 1


def _stream(args: argparse.Namespace) -> None:
    """Process new Parquet files in a folder and update the streaming job's output tables."""
    spark, (job_cls, table) = build_session(), STREAMS[args.name]
    trigger = {"processingTime": args.every} if args.every else {}
    query = job_cls(spark, args.target, **dict(args.set)).start(
        read_stream(spark, args.source, table), **trigger
    )
    query.awaitTermination()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
