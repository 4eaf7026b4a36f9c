"""Run sales warehouse jobs.

Exit codes for schedulers: 0 for success, 1 for a potentially retryable failure, 2 for a usage error, and 3 for data
rejected by the email quality gate or the data tests, which requires manual intervention.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalogue import QUERIES
from tillhouse.commands import CHARTS, COMMANDS
from tillhouse.functions.dates import GRAINS
from tillhouse.plans.daily import DataQualityFailed, RunFailed, report_to_dataframe
from tillhouse.plans.seed import ShopRecipe
from tillhouse.quality.suite import SuiteFailed
from tillhouse.session import get_or_create_session
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.shop import open_shop_source
from tillhouse.sources.table import TableNotFoundError
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.jobs import STREAM_JOBS

log = logging.getLogger(__name__)

SUCCEEDED, FAILED, REJECTED = 0, 1, 3

# Keyword arguments for argparse's `add_argument`, keyed by command parameter name.
_POSITIONALS = {
    "table": dict(choices=("customers", "products", "order_items")),
    "job": dict(choices=STREAM_JOBS),
    "chart": dict(choices=CHARTS),
    "name": dict(choices=QUERIES, metavar="name", help="one of: %(choices)s"),
    "target": dict(help="the name of a table of the warehouse"),
    "namespace": dict(help="the catalog's database for the views"),
    "statement": dict(help="a Spark SQL query"),
}
_OPTIONS = {
    "source": dict(
        required=True,
        help="the shop: a JDBC address, or a folder of src_*.parquet tables",
    ),
    "warehouse": dict(required=True, help="the warehouse's folder"),
    "data": dict(required=True, help="a folder with one NAME.parquet per table"),
    "files": dict(required=True, help="a folder of CSV exports"),
    "now": dict(
        type=datetime.fromisoformat, help="the time to take as the current one"
    ),
    "customers": dict(
        type=int,
        default=ShopRecipe.customers,
        help="how many to make (default: %(default)s)",
    ),
    "products": dict(
        type=int,
        default=ShopRecipe.products,
        help="how many to make (default: %(default)s)",
    ),
    "orders": dict(
        type=int,
        default=ShopRecipe.orders,
        help="how many to make (default: %(default)s)",
    ),
    "random_seed": dict(
        type=int, default=ShopRecipe.seed, help="equal seeds make equal shops"
    ),
    "reload_orders": dict(
        action="store_true",
        help="replace the raw orders instead of appending the new ones",
    ),
    "new_lines_only": dict(
        action="store_true", help="load the lines of new orders instead of all lines"
    ),
    "rebuild": dict(
        action="store_true",
        help="start from a full build, as needed after any other job changed orders",
    ),
    "with_lines": dict(action="store_true", help="load the lines of these orders too"),
    "lookback_days": dict(
        type=int, help="also reload this many days before the cursor"
    ),
    "start_date": dict(type=date.fromisoformat, help="the first day to reload"),
    "end_date": dict(type=date.fromisoformat, help="the last day to reload"),
    "every": dict(help="keep running at this interval, such as '5 minutes'"),
    "grain": dict(
        choices=GRAINS, default="day", help="the time grain of the revenue trend"
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in `argv`, which defaults to the process arguments, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = get_or_create_session(f"tillhouse {args.command}")
    try:
        with scratch_scope(spark):
            _output_result(_invoke_command(COMMANDS[args.command], spark, args), args)
    except RunFailed as exc:
        _output_result(report_to_dataframe(spark, exc.steps), args)
        return REJECTED if isinstance(exc, DataQualityFailed) else FAILED
    except (SuiteFailed, TableNotFoundError) as exc:
        log.error("%s", exc)
        return REJECTED if isinstance(exc, SuiteFailed) else FAILED
    return SUCCEEDED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        _add_arguments(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    for name in signature.parameters:
        if name in _POSITIONALS:
            parser.add_argument(name, **_POSITIONALS[name])
        elif name in _OPTIONS:
            parser.add_argument("--" + name.replace("_", "-"), **_OPTIONS[name])
    if "source" in signature.parameters:
        parser.add_argument(
            "--jdbc-properties",
            type=_read_properties,
            help="a file of user=, password= and the like",
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--rows",
            type=int,
            default=30,
            help="how many rows to print (default: %(default)s)",
        )
        parser.add_argument(
            "--output", help="write all rows to this new folder as Parquet instead"
        )
    parser.set_defaults(now=datetime.now())


def _read_properties(path: str) -> dict[str, str]:
    """Parse a file of `name=value` properties. Using a file keeps passwords out of the process list."""
    lines = (
        line.partition("=")
        for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return {
        name.strip(): value.strip()
        for name, separator, value in lines
        if separator and not name.startswith("#")
    }


def _invoke_command(
    command: Callable, spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    values = {"spark": spark, **vars(args)}
    if "source" in args:
        values["source"] = open_shop_source(spark, args.source, args.jdbc_properties)
    if "warehouse" in args:
        values["warehouse"] = Warehouse(spark, args.warehouse)
    return command(
        **{name: values[name] for name in inspect.signature(command).parameters}
    )


def _output_result(result: DataFrame | None, args: argparse.Namespace) -> None:
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=100)
