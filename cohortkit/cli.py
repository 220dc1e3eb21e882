"""Run a cohortkit job. `cohortkit JOB --help` tells what the job does and lists its settings."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from importlib import import_module
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from cohortkit import plans, streaming
from cohortkit.functions.dates import Period
from cohortkit.operators.models import Learner
from cohortkit.operators.sampling import Share
from cohortkit.session import build_session
from cohortkit.sources.database import Connection, Slicing
from cohortkit.sources.delimited import write_csv

Job = Callable[..., DataFrame]

# Option parsers, keyed by the setting's type hint. Other collections are passed as JSON.
_TYPE_PARSERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    Share: Fraction,
    Period: Period.parse,
    Connection: Connection,
    Slicing | None: Slicing.parse,
}
_NON_CLI_TYPES = {DataFrame, Learner}


def find_jobs() -> dict[str, Job]:
    """Discover the public functions in the job packages that take a session, a source and keyword-only settings."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help and its settings as options."""
    parser = argparse.ArgumentParser("cohortkit", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job, setting_names=_add_job_options(subparser, job))
        _add_run_options(subparser)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write its result or show the first rows."""
    settings = {name: getattr(args, name) for name in args.setting_names}
    result_df = args.job(spark, args.source, **settings)
    if not args.result:
        result_df.show(truncate=False)
    elif args.format == "csv":
        write_csv(result_df, args.result)
    else:
        result_df.write.parquet(args.result)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job in a new Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(
        args.master, dict(entry.split("=", 1) for entry in args.conf)
    ) as spark:
        run(spark, args)


def _is_job(function: Job) -> bool:
    parameters = inspect.signature(function).parameters.values()
    positional = [
        parameter.name
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]
    return len(positional) == 2 and positional[0] == "spark"


def _walk_type_hint(hint: Any) -> Iterator[Any]:
    if not isinstance(hint, list):
        yield hint
    for type_arg in get_args(hint):
        yield from _walk_type_hint(type_arg)


def _argparse_kwargs(hint: Any) -> Mapping[str, Any]:
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if hint in _TYPE_PARSERS:
        return {"type": _TYPE_PARSERS[hint]}
    if get_origin(hint) is Sequence and get_args(hint)[0] in _TYPE_PARSERS:
        return {"type": _TYPE_PARSERS[get_args(hint)[0]], "nargs": "*"}
    return {"type": json.loads, "metavar": "JSON"}


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> list[str]:
    """Add arguments for the job's source and CLI-compatible settings, and return the names of those settings."""
    hints = get_type_hints(job)
    _, source, *settings = inspect.signature(job).parameters.values()
    parser.add_argument(
        "source", metavar=source.name.upper(), **_argparse_kwargs(hints[source.name])
    )
    cli_settings = [
        setting
        for setting in settings
        if _NON_CLI_TYPES.isdisjoint(_walk_type_hint(hints[setting.name]))
    ]
    group = parser.add_argument_group("settings")
    for setting in cli_settings:
        required = setting.default is setting.empty
        group.add_argument(
            f"--{setting.name.replace('_', '-')}",
            required=required,
            default=setting.default,
            help=(
                "required"
                if required
                else f"default: {setting.default}".replace("%", "%%")
            ),
            **_argparse_kwargs(hints[setting.name]),
        )
    return [setting.name for setting in cli_settings]


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("running")
    group.add_argument(
        "--result",
        metavar="PATH",
        help="new folder for the main result; without it, rows are shown",
    )
    group.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="format of --result",
    )
    group.add_argument("--master", help="Spark master, unless spark-submit sets it")
    group.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
