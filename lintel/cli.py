"""Command-line interface: ``python -m lintel <job> <data_dir> [options]``.

A job's keyword parameters become its options. A dataclass parameter, such as a ``Gate``,
is expanded into one option per field.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from lintel.plans import (
    datasets,
    evaluation,
    experiments,
    lifecycle,
    logs,
    monitoring,
    registry,
    selection,
    serving,
    training,
    tuning,
)
from lintel.session import build_session
from lintel.sources import sinks
from lintel.streaming import (
    alerts,
    dashboard,
    drift,
    limiter,
    panels,
    quality,
    rollouts,
    scoring,
    silence,
    status,
)
from lintel.streaming import logs as log_streams

_MODEL_MODULES = (
    datasets,
    training,
    tuning,
    selection,
    experiments,
    evaluation,
    registry,
    lifecycle,
)
_SERVICE_MODULES = (serving, logs, monitoring)
_STREAMING_MODULES = (
    scoring,
    log_streams,
    dashboard,
    panels,
    alerts,
    silence,
    drift,
    quality,
    rollouts,
    limiter,
    status,
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find the public functions in ``modules`` that take ``spark`` and ``data_dir`` first and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


JOBS = discover_jobs(*_MODEL_MODULES, *_SERVICE_MODULES, *_STREAMING_MODULES)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _flatten_options(
    name: str, annotation: type, default: object
) -> Iterator[tuple[str, type, object]]:
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            yield from _flatten_options(
                field.name, field.type, getattr(default, field.name)
            )
    else:
        yield name, annotation, default


def _resolve_argument(name: str, default: object, args: argparse.Namespace) -> object:
    if not dataclasses.is_dataclass(default):
        return getattr(args, name)
    fields = {
        field.name: getattr(default, field.name)
        for field in dataclasses.fields(default)
    }
    return dataclasses.replace(
        default,
        **{
            field: _resolve_argument(field, value, args)
            for field, value in fields.items()
        },
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    arg_type = next(iter(typing.get_args(annotation)), annotation)
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    if typing.get_origin(annotation) is Sequence:
        kwargs["nargs"] = "*"
    elif typing.get_origin(annotation) is Mapping:
        kwargs["type"] = json.loads
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lintel", description="Run one Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder of the input tables or files"
        )
        for parameter in _get_job_parameters(job):
            for option in _flatten_options(
                parameter.name, parameter.annotation, parameter.default
            ):
                _add_option(subparser, *option)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result there as Parquet"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows of the result to print",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    job = jobs[args.job]
    options = {
        parameter.name: _resolve_argument(parameter.name, parameter.default, args)
        for parameter in _get_job_parameters(job)
    }
    result_df = job(build_session(f"lintel {args.job}"), args.data_dir, **options)
    if args.save:
        result_df = sinks.write(result_df, args.save)
    if args.show:
        result_df.show(args.show, truncate=60)
