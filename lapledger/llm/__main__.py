"""Run one of the corpus queries: show its first rows, or write all of them as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from lapledger.llm import queries
from lapledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: fn
        for name, fn in functions
        if fn.__module__ == queries.__name__ and name[0] != "_"
    }
    parser = argparse.ArgumentParser(
        prog="python -m lapledger.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents, pages and labels"
    )
    parser.add_argument("--output", help="new folder for the result")
    args = parser.parse_args(argv)
    result = queries_by_name[args.query](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
