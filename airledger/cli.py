"""Command-line interface. Run ``python -m airledger --help`` to list the commands."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airledger.analytics import jobs as analytics
from airledger.ingest import jobs as ingest
from airledger.plans import jobs as plans
from airledger.plans.views import register_views
from airledger.quality import jobs as quality
from airledger.quality.checks import DataCheckError
from airledger.session import build_session
from airledger.sources import exports
from airledger.sources.warehouse import Warehouse
from airledger.streaming import jobs as streaming

# Register every public function defined in a ``jobs`` module as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingest, plans, quality, streaming, analytics)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


class UsageError(Exception):
    """Raised when a command receives invalid arguments."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "replace", False) and not options.database:
        parser.error("--replace needs --database")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))
    except (FileNotFoundError, DataCheckError) as error:
        sys.exit(str(error))


def _list_jobs(_: argparse.Namespace) -> None:
    """list the jobs"""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """run a job"""
    job = JOBS[options.job]
    job_kwargs = dict(options.set)
    if options.warehouse:
        job_kwargs["warehouse_dir"] = options.warehouse
    try:
        inspect.signature(job).bind(None, options.folder, **job_kwargs)
    except TypeError as error:
        raise UsageError(f"{options.job}: {error}") from error
    _output_result(
        job(build_session(options.master), options.folder, **job_kwargs), options
    )


def _run_sql(options: argparse.Namespace) -> None:
    """query a folder's raw tables, models and stored tables with Spark SQL"""
    spark = build_session(options.master)
    register_views(spark, options.folder)
    _output_result(spark.sql(options.query), options)


def _list_tables(options: argparse.Namespace) -> None:
    """list a warehouse's tables with their row counts and the folders that they no longer use"""
    warehouse = Warehouse(build_session(options.master), options.warehouse)
    for table in warehouse.tables():
        print(f"{table:40}{warehouse.read(table).count():>16,} rows")
        for folder in warehouse.unused_folders(table):
            print(f"    unused: {folder}")


def _compact(options: argparse.Namespace) -> None:
    """rewrite a table that many appends have scattered into few files"""
    Warehouse(build_session(options.master), options.warehouse).compact(options.table)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        exports.write_files(result, options.output, options.format)
    elif options.database:
        exports.to_database(result, *options.database, replace=options.replace)
    else:
        result.show(options.rows, truncate=False)
    if options.fail_if and (failed_row_count := result.filter(options.fail_if).count()):
        sys.exit(f"{failed_row_count:,} rows meet the condition {options.fail_if}")


def _build_parser() -> argparse.ArgumentParser:
    cluster_parser = argparse.ArgumentParser(add_help=False)
    cluster_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    output_parser.add_argument(
        "--format",
        choices=exports.FILE_FORMATS,
        default="parquet",
        help="the format for --output",
    )
    output_parser.add_argument(
        "--fail-if",
        metavar="CONDITION",
        help="exit with status 1 if any row meets this SQL condition",
    )
    destination_group = output_parser.add_mutually_exclusive_group()
    destination_group.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to a new folder"
    )
    destination_group.add_argument(
        "--database",
        nargs=2,
        metavar=("URL", "TABLE"),
        help="append the whole result over JDBC",
    )
    output_parser.add_argument(
        "--replace",
        action="store_true",
        help="replace the table of --database instead of appending",
    )

    parser = argparse.ArgumentParser(
        "airledger", description="Load, model, check and analyse greenhouse-gas data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    run_parser = add_command("run", _run_job, cluster_parser, output_parser)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "folder", help="the landing zone or the folder of raw tables that the job reads"
    )
    run_parser.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where a job that writes tables keeps them",
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )

    sql_parser = add_command("sql", _run_sql, cluster_parser, output_parser)
    sql_parser.add_argument("folder", help="a warehouse or a folder of raw tables")
    sql_parser.add_argument("query")

    add_command("tables", _list_tables, cluster_parser).add_argument("warehouse")

    compact_parser = add_command("compact", _compact, cluster_parser)
    compact_parser.add_argument("warehouse")
    compact_parser.add_argument("table")
    return parser


def _setting(text: str) -> tuple[str, object]:
    """Parse a ``NAME=VALUE`` pair, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
