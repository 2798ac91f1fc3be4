"""Command-line interface: `python -m hireledger <command>`. Failed commands log the error and exit with status 1."""

import argparse
import inspect
import logging
import shlex
import subprocess
from collections.abc import Callable, Sequence
from importlib import import_module
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession

from hireledger.functions.times import run_date_or_today
from hireledger.jobs import analyst
from hireledger.jobs.daily_refresh import run_daily_refresh
from hireledger.jobs.fleet_job import run_fleet_job
from hireledger.jobs.history import job_outcomes, run_history
from hireledger.jobs.landing import Landing
from hireledger.jobs.release import JobOptions
from hireledger.jobs.runs import FailureCallback, Retry
from hireledger.jobs.user_job import run_user_job
from hireledger.plans.dimensions import Cleaning
from hireledger.session import build_session
from hireledger.sources.csv_files import Dialect
from hireledger.sources.feeds import LOCATIONS, RENTALS, USERS, VEHICLES, Feed
from hireledger.storage.catalog import register_existing_tables
from hireledger.storage.warehouse import DEFAULT_DATABASE, Warehouse

log = logging.getLogger(__name__)

_NOTIFY_TIMEOUT_SECONDS = 60
_QUERY_PACKAGES = (
    "plans",
    "jobs",
    "quality",
    "uploads",
    "incremental",
    "streaming",
    "reports",
    "network",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module. Each takes a session and a data directory."""
    modules = (
        import_module(f"hireledger.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_job_options(args: argparse.Namespace) -> JobOptions:
    cleaning_options = Cleaning(
        valid_only=args.valid_dimensions, unique_ids=args.unique_ids
    )
    return JobOptions(
        cleaning_options,
        allow_empty=args.allow_empty,
        distinct_rejects=not args.all_rejects,
        max_rejected_share=args.max_rejected_share,
    )


def _dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(args.separator, args.escape, args.multiline)


def _build_failure_callback(args: argparse.Namespace) -> FailureCallback | None:
    def notify(stage: str, error: Exception) -> None:
        command = [*shlex.split(args.on_failure), stage]
        subprocess.run(
            command,
            input=str(error),
            text=True,
            check=True,
            timeout=_NOTIFY_TIMEOUT_SECONDS,
        )

    return notify if args.on_failure else None


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    landing = Landing(
        spark,
        {feed.name: getattr(args, feed.name) for feed in args.feeds},
        _dialect(args),
    )
    warehouse = Warehouse(spark, args.output)
    retry = Retry(args.retries)
    args.job(
        landing,
        warehouse,
        args.run_date,
        _build_job_options(args),
        retry,
        _build_failure_callback(args),
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    landing = Landing.under(spark, args.raw, _dialect(args))
    warehouse = Warehouse(spark, args.output, args.database)
    retry = Retry(args.retries)
    run_daily_refresh(
        landing,
        warehouse,
        args.run_date,
        _build_job_options(args),
        retry,
        _build_failure_callback(args),
    ).show(truncate=False)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        analyst.save_result(result, args.save)
    else:
        result.show(args.rows, truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.output, args.database)
    register_existing_tables(warehouse)
    statement = analyst.KPIS.get(args.statement, args.statement)
    _output_result(
        analyst.execute_sql(
            warehouse, statement, run_date=run_date_or_today(args.run_date)
        ),
        args,
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    report = job_outcomes if args.jobs else run_history
    _output_result(report(Warehouse(spark, args.output)), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    parameters = inspect.signature(query).parameters.values()
    numeric_types = {
        param.name: param.annotation
        for param in parameters
        if param.annotation in (int, float)
    }
    query_kwargs = {
        name: numeric_types.get(name, str)(value) for name, value in args.set
    }
    _output_result(query(spark, args.data, **query_kwargs), args)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    date_opts, job_opts, catalog_opts, result_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    date_opts.add_argument(
        "--run-date", type=run_date_or_today, help="yyyy-MM-dd; by default the UTC day"
    )
    for flag, help_text in {
        "--multiline": "allow line breaks inside quoted CSV fields",
        "--allow-empty": "publish tables even if they have no rows",
        "--valid-dimensions": "join only complete vehicles and locations",
        "--unique-ids": "join only one row per user, vehicle and location id",
        "--all-rejects": "keep every copy of a rejected row",
    }.items():
        job_opts.add_argument(flag, action="store_true", help=help_text)
    job_opts.add_argument(
        "--separator",
        default=Dialect.separator,
        help="the character between CSV fields",
    )
    job_opts.add_argument(
        "--escape",
        default=Dialect.escape,
        help="the character before a quote inside a quoted field",
    )
    job_opts.add_argument(
        "--max-rejected-share",
        type=float,
        metavar="0..1",
        help="halt if more of any feed is rejected",
    )
    job_opts.add_argument(
        "--retries", type=int, default=Retry.times, help="retries of a failed stage"
    )
    job_opts.add_argument(
        "--on-failure",
        metavar="COMMAND",
        help="run with a failed stage's name, and the reason as input",
    )
    catalog_opts.add_argument(
        "--database",
        default=DEFAULT_DATABASE,
        help="the catalog database for the tables",
    )
    result_opts.add_argument(
        "--save", metavar="FOLDER", help="save the whole result as CSV in FOLDER/result"
    )
    result_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows to print if it is not saved"
    )

    parser = argparse.ArgumentParser(
        prog="hireledger", description="Analytics for a vehicle hire business."
    )
    parser.add_argument(
        "--conf", type=_pair, action="append", default=[], metavar="SPARK_SETTING=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_parser(
        name: str, help_text: str, job_fn: Callable, *feeds: Feed
    ) -> None:
        job_parser = subparsers.add_parser(
            name, parents=[date_opts, job_opts], help=help_text
        )
        for feed in feeds:
            job_parser.add_argument(
                feed.name, help="a headered CSV file, or a folder of them"
            )
        job_parser.add_argument("output", help="the folder for tables and dead letters")
        job_parser.set_defaults(run=_run_job, job=job_fn, feeds=feeds)

    add_job_parser(
        "user-job", "publish the three customer tables", run_user_job, USERS, RENTALS
    )
    add_job_parser(
        "fleet-job",
        "publish the two fleet tables",
        run_fleet_job,
        VEHICLES,
        LOCATIONS,
        RENTALS,
    )

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[date_opts, job_opts, catalog_opts],
        help="the whole daily run",
    )
    refresh_parser.add_argument(
        "raw", help="the folder that holds one folder of CSV files per feed"
    )
    refresh_parser.add_argument(
        "output", help="the folder for tables, dead letters and previews"
    )
    refresh_parser.set_defaults(run=_refresh)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[date_opts, catalog_opts, result_opts],
        help="query the published tables",
    )
    sql_parser.add_argument("output", help="the folder that the jobs published to")
    sql_parser.add_argument(
        "statement",
        help=f"SQL, which may use :run_date, or one of {', '.join(analyst.KPIS)}",
    )
    sql_parser.set_defaults(run=_sql)

    history_parser = subparsers.add_parser(
        "history", parents=[result_opts], help="the stages of past runs, latest first"
    )
    history_parser.add_argument("output", help="the folder that the runs published to")
    history_parser.add_argument(
        "--jobs",
        action="store_true",
        help="show only how each job ended on each run date",
    )
    history_parser.set_defaults(run=_history)

    query_parser = subparsers.add_parser(
        "query", parents=[result_opts], help="run a named query over Parquet tables"
    )
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command 'list'",
    )
    query_parser.add_argument("data", help="the folder that holds <dataset>.parquet")
    query_parser.add_argument(
        "--set", type=_pair, action="append", default=[], metavar="PARAMETER=VALUE"
    )
    query_parser.set_defaults(run=_query)

    list_parser = subparsers.add_parser(
        "list", help="list the named queries, or explain one"
    )
    list_parser.add_argument(
        "name", nargs="?", choices=discover_queries(), metavar="name"
    )
    return parser


def _print_queries(query_name: str | None) -> None:
    """Print each query's parameters and summary, or only `query_name` with its full docstring if given."""
    for name, query in discover_queries().items():
        if query_name in (None, name):
            _, _, *parameters = inspect.signature(query).parameters.values()
            description = inspect.getdoc(query)
            print(
                f"{name}({', '.join(f'{param.name}={param.default}' for param in parameters)})"
            )
            print(
                indent(
                    description if query_name else description.splitlines()[0], "    "
                )
            )


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_queries(args.name)
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hireledger").setLevel(logging.INFO)
    try:
        args.run(build_session(f"hireledger {args.command}", dict(args.conf)), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
