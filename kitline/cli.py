"""Run a job from the command line: ``python -m kitline JOB SOURCE [options]``.

For jobs that support a database, pass ``db:FILE`` as a source and ``db:FILE#TABLE`` as a target. FILE holds the
connection settings as JSON, which keeps them out of the command line and the logs.
"""

import argparse
import inspect
import json
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from kitline.catalog import JOBS
from kitline.session import build_session
from kitline.sources.csv_files import publish_csv
from kitline.sources.database import Database, DatabaseTable
from kitline.sources.stored import Target, as_target

_CONVERTERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    float: float,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then show its first rows or publish the full result."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    csv_folder = options.pop("to_csv")
    table = options.pop("to_table")
    spark = build_session()
    parameters = inspect.signature(job).parameters
    table = _resolve_db_argument(spark, table, Target)
    options = {
        name: _resolve_db_argument(spark, value, parameters[name].annotation)
        for name, value in options.items()
    }
    result = job(spark, **options)
    if result is None:
        return
    if csv_folder:
        publish_csv(result, csv_folder)
    elif table:
        as_target(spark, table).replace(result)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="kitline", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, **_argparse_options(parameter.annotation)
                )
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                default = parameter.default
                subparser.add_argument(
                    flag, default=default, **_argparse_options(parameter.annotation)
                )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--to-csv", metavar="FOLDER", help="publish the result as CSV"
        )
        output_group.add_argument(
            "--to-table",
            metavar="TARGET",
            help="publish the result to a folder or database",
        )
    return parser


def _resolve_db_argument(spark: SparkSession, value: Any, annotation: Any) -> Any:
    """Resolve ``db:FILE`` or ``db:FILE#TABLE`` to a database or table, validating it against ``annotation``."""
    if not (isinstance(value, str) and value.startswith("db:")):
        return value
    settings_path, _, table = value.removeprefix("db:").partition("#")
    if (Target if table else Database) not in (
        annotation,
        *typing.get_args(annotation),
    ):
        raise SystemExit(
            f"{value} does not fit here; see the job's --help for what it reads and writes."
        )
    database = Database.from_file(settings_path)
    return DatabaseTable(spark, database, table) if table else database


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for a type annotation. Paths and unrecognised types stay strings."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", **_argparse_options(typing.get_args(annotation)[0])}
    if typing.get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if typing.get_origin(annotation) is typing.Literal:
        return {"choices": typing.get_args(annotation)}
    if type_args := typing.get_args(annotation):
        return _argparse_options(type_args[0])
    return {"type": _CONVERTERS.get(annotation, str)}
