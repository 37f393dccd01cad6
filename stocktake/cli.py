"""Command-line interface to export the report or a saved query, compare exports, or run a query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from stocktake.jobs.comparisons import compare_snapshots
from stocktake.jobs.exports import export_report, export_saved_query
from stocktake.jobs.normalization import normalize_snapshot
from stocktake.queries import QUERIES
from stocktake.session import get_or_create_session
from stocktake.sources.csv_files import write_csv
from stocktake.sources.inventory import Inventory

_OPTION_PARSERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}


def _run_export(arguments: argparse.Namespace) -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = get_or_create_session("stocktake export")
    run_at = arguments.run_at or datetime.now(UTC)
    if arguments.query_file is None:
        export = export_report(spark, arguments.settings, run_at)
    else:
        export = export_saved_query(
            spark, arguments.settings, arguments.query_file, run_at
        )
    print(export.path)


def _parse_options(query: Callable, assignments: Sequence[str]) -> dict:
    """Parse ``name=value`` strings into keyword arguments for the query."""
    parameters = inspect.signature(query).parameters.values()
    types = {p.name: p.annotation for p in parameters if p.kind is p.KEYWORD_ONLY}
    options = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in types:
            raise ValueError(
                f"no option '{name}'; this query takes: {', '.join(types) or 'none'}"
            )
        options[name] = _OPTION_PARSERS.get(types[name], str)(value)
    return options


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES.get(arguments.name)
    if query is None:
        raise ValueError(f"no query is named '{arguments.name}'; 'list' shows them all")
    options = _parse_options(query, arguments.option)

    spark = get_or_create_session(f"stocktake {arguments.name}")
    tables = Inventory(spark, arguments.data)
    tables.check(tables.stored_tables())
    _output_result(query(spark, arguments.data, **options), arguments)


def _run_compare(arguments: argparse.Namespace) -> None:
    spark = get_or_create_session("stocktake compare")
    _output_result(
        compare_snapshots(spark, arguments.old, arguments.new, arguments.key), arguments
    )


def _run_normalize(arguments: argparse.Namespace) -> None:
    normalize_snapshot(
        get_or_create_session("stocktake normalize"),
        arguments.snapshot,
        arguments.output,
    )


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output is None:
        df.show(truncate=60)
    elif arguments.format == "csv":
        write_csv(df, arguments.output)
    else:
        df.write.parquet(arguments.output)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:29} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stocktake", description="IT asset inventory on Spark."
    )
    commands = parser.add_subparsers(required=True)

    report = commands.add_parser(
        "report", help="save the all-devices report as a CSV snapshot"
    )
    report.set_defaults(query_file=None)
    query = commands.add_parser(
        "query", help="save the result of a .sql file as a CSV snapshot"
    )
    query.add_argument("query_file")
    for export in (report, query):
        export.add_argument(
            "--settings", default="settings.json", help="default: %(default)s"
        )
        export.add_argument(
            "--run-at", type=datetime.fromisoformat, help="default: now, in UTC"
        )
        export.set_defaults(command=_run_export)

    run = commands.add_parser("run", help="run a query or job by name")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="the folder of Parquet tables")
    run.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
    run.set_defaults(command=_run_query)

    compare = commands.add_parser(
        "compare", help="list the values that differ in two snapshots"
    )
    compare.add_argument("old")
    compare.add_argument("new")
    compare.add_argument("--key", default="device_pk", help="default: %(default)s")
    compare.set_defaults(command=_run_compare)
    for command in (run, compare):
        command.add_argument(
            "--output", help="a new folder; default: show the first rows"
        )
        command.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    normalize = commands.add_parser(
        "normalize", help="split a report snapshot into typed tables"
    )
    normalize.add_argument("snapshot")
    normalize.add_argument("--output", required=True, help="an existing folder")
    normalize.set_defaults(command=_run_normalize)

    commands.add_parser("list", help="show all queries and jobs").set_defaults(
        command=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On failure, print the error and return exit code 1."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except Py4JJavaError as error:
        message = error.java_exception.toString()
    except (ValueError, OSError, RuntimeError, PySparkException) as error:
        message = str(error)
    else:
        return 0
    print(f"error: {message}", file=sys.stderr)
    return 1
