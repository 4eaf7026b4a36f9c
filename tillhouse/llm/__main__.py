"""Run a ready-made corpus query on a data folder, and write its rows as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import get_or_create_session
from tillhouse.sources.scratch import scratch_scope

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="a folder with one NAME.parquet per table"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = get_or_create_session(f"tillhouse {args.query}")
    with scratch_scope(spark):
        QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
