"""Load, publish and maintain a retail sales mart."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import JOBS
from tillhouse.maintenance.tables import recluster
from tillhouse.mart import Mart
from tillhouse.payments.ingest import ingest_payment_files
from tillhouse.plans.publish_lists import MART_RUNS, RETENTION_DATE_COLUMNS
from tillhouse.publishing.retention import purge
from tillhouse.publishing.runs import publish_waves
from tillhouse.publishing.warehouse import (
    DEFAULT_REPROCESS_DAYS,
    Warehouse,
    resolve_run_window,
)
from tillhouse.sales.catch_up import load_sales_incrementally
from tillhouse.session import build_session
from tillhouse.settings import (
    SAMPLE_KEY,
    SAMPLE_NEXT_KEY,
    SOURCES,
    DateWindow,
    Mode,
    RunSettings,
    local_today,
)
from tillhouse.storage.area import TableArea

# Read encryption keys from the environment, since command-line arguments are visible to every user on the host.
KEY_ENV_VAR = "TILLHOUSE_CIPHER_KEY"
NEW_KEY_ENV_VAR = "TILLHOUSE_NEW_CIPHER_KEY"

# Parsers for `--set` values, keyed by parameter type.
VALUE_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}

# Options that are passed to a job only through its `settings` parameter.
SETTINGS_OPTIONS = ("source", "start", "end", "days", "mode", "tenant")


def _key(env_var: str, dry_run_key: str | None = None) -> str:
    """Read an encryption key from the environment.

    Only a dry run may fall back to the sample key, which would decrypt real data to null.
    """
    if key := os.environ.get(env_var, dry_run_key):
        return key
    raise ValueError(f"set {env_var} to the cipher key")


def _build_window(options: argparse.Namespace) -> DateWindow:
    days = DEFAULT_REPROCESS_DAYS if options.days is None else options.days
    return resolve_run_window(options.start, options.end, options.today, days)


def _build_settings(options: argparse.Namespace, cipher_key: str) -> RunSettings:
    sources = (options.source,) if options.source in SOURCES else SOURCES
    mode = options.mode or Mode.OPERATIONAL
    return RunSettings(
        sources,
        _build_window(options),
        mode,
        dict(options.tenant or ()),
        cipher_key,
        options.now,
    )


def _parse_value(parameter: inspect.Parameter, text: str) -> object:
    candidate_types = (type(parameter.default), *get_args(parameter.annotation))
    return next(
        (VALUE_PARSERS[type_] for type_ in candidate_types if type_ in VALUE_PARSERS),
        str,
    )(text)


def _build_job_arguments(job: Callable, options: argparse.Namespace) -> dict:
    """Convert CLI options to job arguments. Unsupported settings or `--set` options are rejected, not ignored."""
    parameters = inspect.signature(job).parameters
    unsupported = [name for name, _ in options.set if name not in parameters]
    if "settings" not in parameters:
        unsupported += [
            f"--{name}"
            for name in SETTINGS_OPTIONS
            if getattr(options, name) is not None
        ]
    if unsupported:
        raise ValueError(f"{job.__name__} doesn't take {', '.join(unsupported)}")

    overrides = {
        name: _parse_value(parameters[name], text) for name, text in options.set
    }
    is_dry_run = not (options.mart or options.output or overrides.get("warehouse_dir"))
    argument_factories = {
        "mart_dir": lambda: options.mart,
        "today": lambda: options.today,
        "cipher_key": lambda: _key(KEY_ENV_VAR, SAMPLE_KEY if is_dry_run else None),
        "new_key": lambda: _key(
            NEW_KEY_ENV_VAR, SAMPLE_NEXT_KEY if is_dry_run else None
        ),
        "settings": lambda: _build_settings(
            options, argument_factories["cipher_key"]()
        ),
    }
    return {
        name: factory()
        for name, factory in argument_factories.items()
        if name in parameters
    } | overrides


def _output_result(result: DataFrame, options: argparse.Namespace, name: str) -> None:
    if options.output:
        result.write.parquet(f"{options.output}/{name}")
    else:
        result.show(options.rows, truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run jobs sequentially on the raw tables."""
    arguments = {
        name: _build_job_arguments(JOBS[name], options) for name in options.jobs
    }
    for name in options.jobs:
        _output_result(JOBS[name](spark, options.raw, **arguments[name]), options, name)


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the sales fact rows affected by newly arrived data, regardless of their date."""
    print(
        load_sales_incrementally(Mart(spark, options.raw, options.mart)),
        "rows made anew",
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a predefined list of mart tables to the warehouse."""
    mart = TableArea(spark, options.mart)
    warehouse = Warehouse(spark, options.warehouse, _key(KEY_ENV_VAR))
    report = publish_waves(
        mart,
        warehouse,
        MART_RUNS[options.run],
        _build_window(options),
        initial=options.initial,
    )
    report.show(truncate=False)


def _publish_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish one table: a date window if a date column is given, otherwise the full table."""
    window = _build_window(options)
    Warehouse(spark, options.warehouse, _key(KEY_ENV_VAR)).publish(
        TableArea(spark, options.mart),
        options.table,
        target=options.target,
        initial=options.initial,
        start=window.start,
        end=window.end,
        date_column=options.date_column,
        source=options.source,
    )


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete a date range from the published sales and orders, defaulting to the years past retention."""
    if options.start and not options.table:
        raise ValueError("name the tables to delete a range from with --table")
    warehouse = TableArea(spark, options.warehouse)
    for table, date_column in dict(options.table or RETENTION_DATE_COLUMNS).items():
        purge(warehouse, table, date_column, options.now, options.start, options.end)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new card gateway files and show cumulative record counts by rejection reason."""
    ingest_payment_files(spark, options.files, options.mart).groupBy(
        "reason"
    ).count().show()


def _recluster(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recluster a stored table by the given columns so that filters on them scan fewer files."""
    print(
        recluster(
            TableArea(spark, options.folder).table(options.table), options.columns
        ),
        "rows rewritten",
    )


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List unreferenced data folders for external cleanup. Run this only when no writes are in progress."""
    tables = TableArea(spark, options.folder)
    for name in tables.names():
        for folder in tables.table(name).superseded():
            print(folder)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Query the tables of a mart or warehouse with Spark SQL."""
    TableArea(spark, options.folder).register_views()
    _output_result(spark.sql(options.query), options, "result")


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_range_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=date.fromisoformat, help="the first day, as YYYY-MM-DD"
    )
    parser.add_argument("--end", type=date.fromisoformat, help="the last day")


def _add_window_args(parser: argparse.ArgumentParser, today: date) -> None:
    _add_range_args(parser)
    parser.add_argument(
        "--days",
        type=int,
        help=f"without a range, the days to reprocess ({DEFAULT_REPROCESS_DAYS})",
    )
    parser.add_argument(
        "--today",
        type=date.fromisoformat,
        default=today,
        help="the day to count back from",
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a folder to write results to as Parquet, instead of showing them",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _add_publish_args(parser: argparse.ArgumentParser, today: date) -> None:
    parser.add_argument("--mart", required=True)
    parser.add_argument("--warehouse", required=True)
    parser.add_argument(
        "--initial", action="store_true", help="replace everything, whatever the window"
    )
    _add_window_args(parser, today)


def build_parser(now: datetime) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    parser.set_defaults(now=now, action=None, start=None, end=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    today = local_today(now)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("jobs", nargs="+", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--raw", required=True, help="the folder of raw tables")
    run_parser.add_argument(
        "--mart", help="the folder of stored tables; without it the run is a trial"
    )
    run_parser.add_argument("--source", choices=[*SOURCES, "all"])
    run_parser.add_argument(
        "--mode",
        type=Mode,
        choices=list(Mode),
        help="reprocess also reads historical web costs",
    )
    run_parser.add_argument(
        "--tenant", type=_pair, action="append", metavar="SOURCE=TENANT"
    )
    run_parser.add_argument(
        "--set",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's parameter",
    )
    _add_window_args(run_parser, today)
    _add_output_args(run_parser)

    catch_up_parser = add_command("catch-up", _catch_up)
    catch_up_parser.add_argument("--raw", required=True)
    catch_up_parser.add_argument("--mart", required=True)

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("run", choices=MART_RUNS)
    _add_publish_args(publish_parser, today)

    publish_table_parser = add_command("publish-table", _publish_table)
    publish_table_parser.add_argument("table")
    publish_table_parser.add_argument(
        "--target", help="its name in the warehouse, if another"
    )
    publish_table_parser.add_argument("--date-column")
    publish_table_parser.add_argument(
        "--source",
        choices=SOURCES,
        help="replace only this source's part of the window",
    )
    _add_publish_args(publish_table_parser, today)

    purge_parser = add_command("purge", _purge)
    purge_parser.add_argument("--warehouse", required=True)
    purge_parser.add_argument(
        "--table", type=_pair, action="append", metavar="TABLE=DATE_COLUMN"
    )
    _add_range_args(purge_parser)

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("files", help="the folder that the gateway delivers to")
    ingest_parser.add_argument("--mart", required=True)

    recluster_parser = add_command("recluster", _recluster)
    recluster_parser.add_argument("folder", help="a mart or warehouse")
    recluster_parser.add_argument("table")
    recluster_parser.add_argument("columns", nargs="+")

    add_command("superseded", _superseded).add_argument(
        "folder", help="a mart or warehouse"
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("folder", help="a mart or warehouse")
    sql_parser.add_argument("query")
    _add_output_args(sql_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser(datetime.now(UTC))
    options = parser.parse_args(argv)
    if bool(options.start) != bool(options.end):
        parser.error("a range needs both --start and --end")
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.action(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"tillhouse: {error}") from error
