"""The command line: run a ready-made corpus query on a folder of Parquet tables and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from tracelake.llm import queries
from tracelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m tracelake.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("source", help="the folder to read")
            subparser.add_argument("output", help="the new Parquet folder to write")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
