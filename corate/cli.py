"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from corate.plans import (
    als_evaluation,
    als_serving,
    als_training,
    comparison,
    erasure,
    filtering,
    graphs,
    holdout,
    ingest,
    maintenance,
    matrix,
    neighbors,
    profiling,
    serving,
)
from corate.session import get_job_session
from corate.sources.files import InputError
from corate.streaming import models, ratings

JOB_MODULES = (
    ingest,
    profiling,
    matrix,
    neighbors,
    filtering,
    serving,
    holdout,
    als_training,
    als_evaluation,
    als_serving,
    comparison,
    graphs,
    maintenance,
    erasure,
    ratings,
    models,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that take a session and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all jobs, using their docstrings as help. Settings with the same name share an option."""
    parser = argparse.ArgumentParser(
        prog="corate", description="Recommendation jobs for rating tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            conflict_handler="resolve",
        )
        _, location, *params = inspect.signature(job).parameters.values()
        subparser.add_argument("location", metavar=location.name.upper())
        subparser.add_argument(
            "--result",
            help="write the returned rows here as Parquet instead of showing the first",
        )
        for param in params:
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write or show its result."""
    job, arg_values = discover_jobs()[args.job], vars(args)
    _, _, *params = inspect.signature(job).parameters.values()

    def resolve_param(param: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(param.default):
            return arg_values[param.name]
        return type(param.default)(
            **{
                field.name: arg_values[field.name]
                for field in dataclasses.fields(param.default)
            }
        )

    result_df = job(
        spark, args.location, **{param.name: resolve_param(param) for param in params}
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the session configured by ``spark-submit``, or in a local session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("corate").setLevel(logging.INFO)
    with get_job_session() as spark:
        try:
            run_job(spark, args)
        except InputError as error:
            raise SystemExit(f"corate: {error}") from error


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add an option for a parameter with a scalar, optional or sequence type."""
    value_type = (typing.get_args(annotation) or [annotation])[0]
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        is_sequence = typing.get_origin(annotation) is Sequence
        kwargs = {
            "type": _instant if value_type is datetime else value_type,
            "nargs": "+" if is_sequence else None,
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
