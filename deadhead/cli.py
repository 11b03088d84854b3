"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from deadhead.catalog import JOBS, Job
from deadhead.operators.scope import BRANCHES, COMPLETED, Scope
from deadhead.session import build_session
from deadhead.sources.database import Database
from deadhead.sources.editions import Edition
from deadhead.sources.files import replace_csv, replace_table
from deadhead.sources.tables import DispatchTables, Source

_WRITERS = {"parquet": replace_table, "csv": replace_csv}
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date | None: _DATE_OPTION,
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Mapping[str, str] | None: {"type": json.loads, "metavar": "JSON"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named in ``argv``, then write its result or show the first rows."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    if args.job == "published":
        _print_edition(Edition.open(spark, args.output, args.edition), args.keep)
        return
    job = JOBS[args.job]
    job_kwargs = {
        name: _build_scope(args) if name == "scope" else getattr(args, name)
        for name in _get_job_parameters(job)
    }
    result = job(
        spark,
        _resolve_source(spark, job, args, _get_weeks_to_read(job, job_kwargs)),
        **job_kwargs,
    )
    if args.result:
        _WRITERS[args.result_format](result, f"{args.result}/{args.job}")
    else:
        result.show(truncate=False)


def _print_edition(edition: Edition, n_retained: int | None) -> None:
    for table in edition.tables:
        for partition in edition.parts(table):
            print(table, edition.folder(table, partition), sep="\t")
    for folder in edition.expirable(n_retained) if n_retained else ():
        print("expirable", folder, sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deadhead", description="Audit truck legs for unrecorded drives."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    list_parser = subparsers.add_parser(
        "published", help="List the folders of the tables that a job has committed."
    )
    list_parser.add_argument("--output", required=True, help="the job's output folder")
    edition_group = list_parser.add_mutually_exclusive_group()
    edition_group.add_argument("--edition", type=int, help="default: the latest")
    edition_group.add_argument(
        "--keep",
        type=int,
        help="also list the folders that the last KEEP editions don't need",
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--input", help="folder that holds the tables as <name>.parquet"
        )
        source_group.add_argument(
            "--catalog-database",
            help="database of the session's catalog that holds the tables",
        )
        source_group.add_argument("--jdbc-url", help="URL of the dispatch database")
        command.add_argument(
            "--jdbc-properties",
            type=Path,
            help="file of name=value lines, such as the login",
        )
        command.add_argument(
            "--jdbc-version-query",
            help="SQL whose row changes with each commit; saves a second read",
        )
        command.add_argument(
            "--result",
            help="store the returned rows in RESULT/JOB, instead of showing some",
        )
        command.add_argument("--result-format", choices=_WRITERS, default="parquet")
        for parameter in _get_job_parameters(job).values():
            _add_option(command, parameter)
    return parser


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if name not in ("spark", "source")
    }


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "output":
        command.add_argument(
            flag, required=True, help="folder for the datasets that the job keeps"
        )
    elif parameter.name in ("as_of", "until"):
        command.add_argument(
            flag, default=date.today(), help="default: today", **_DATE_OPTION
        )
    elif parameter.name == "scope":
        as_of, default = (
            (date.today(), "today")
            if parameter.default is None
            else (None, "all weeks")
        )
        command.add_argument(
            "--as-of",
            default=as_of,
            help=f"audit this run date's week (default: {default})",
            **_DATE_OPTION,
        )
        command.add_argument(
            "--branches", nargs="+", default=BRANCHES, help="default: %(default)s"
        )
        command.add_argument("--status", default=COMPLETED, help="default: %(default)s")
        command.add_argument(
            "--only-drivers", nargs="+", help="hide all other drivers from the audit"
        )
    elif parameter.default is parameter.empty:
        command.add_argument(
            flag, required=True, **_OPTIONS_BY_TYPE[parameter.annotation]
        )
    else:
        option_kwargs = _OPTIONS_BY_TYPE[parameter.annotation]
        command.add_argument(
            flag,
            default=parameter.default,
            help="default: %(default)s",
            **option_kwargs,
        )


def _build_scope(args: argparse.Namespace) -> Scope:
    filters = {
        "branches": args.branches,
        "status": args.status,
        "drivers": args.only_drivers,
    }
    return Scope.of_run(args.as_of, **filters) if args.as_of else Scope(**filters)


def _get_weeks_to_read(
    job: Job, job_kwargs: dict[str, object]
) -> Sequence[date] | None:
    """Return the week a single-week job reads, else None, as other jobs may need legs outside their reported weeks."""
    if "as_of" in job_kwargs:
        return Scope.of_run(job_kwargs["as_of"]).weeks
    if "scope" in job_kwargs and _get_job_parameters(job)["scope"].default is None:
        return job_kwargs["scope"].weeks
    return None


def _resolve_source(
    spark: SparkSession,
    job: Job,
    args: argparse.Namespace,
    weeks: Sequence[date] | None,
) -> Source | Database:
    if args.input:
        return args.input
    if args.catalog_database:
        return DispatchTables.from_catalog(spark, args.catalog_database)
    lines = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    database = Database(
        args.jdbc_url, properties, version_query=args.jdbc_version_query
    )
    accepts_database = issubclass(
        Database, inspect.signature(job, eval_str=True).parameters["source"].annotation
    )
    return database if accepts_database else database.tables(spark, weeks)
