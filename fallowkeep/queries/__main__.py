"""Command-line interface for the queries: ``python -m fallowkeep.queries NAME --export DIR``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fallowkeep import queries
from fallowkeep.session import build_session

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> list[Query]:
    """Return the functions in ``module`` whose parameters are exactly ``(spark, data_dir)``."""
    functions = filter(inspect.isfunction, vars(module).values())
    return [
        f
        for f in functions
        if list(inspect.signature(f).parameters) == ["spark", "data_dir"]
    ]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and show its result or write it to Parquet. ``--help`` lists all queries."""
    parser = argparse.ArgumentParser(
        prog="fallowkeep.queries",
        description="Run a report, or rehearse a job, on an export.",
    )
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for query in discover_queries(import_module(module.name)):
            subparser = subparsers.add_parser(
                query.__name__, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "--export", required=True, help="folder of <table>.parquet"
            )
            subparser.add_argument(
                "--output", help="new Parquet folder for the whole result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result_df = args.query(build_session(), args.export)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
