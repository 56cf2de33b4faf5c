"""Run a job from the command line: `python -m grantscope JOB SOURCE TARGET [options]`."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from grantscope.jobs import (
    access,
    changes,
    checks,
    handover,
    history,
    ingest,
    inventory,
    learning,
    reconcile,
    roles,
    state,
    storage,
    streams,
)
from grantscope.jobs.publishing import publish
from grantscope.session import build_session
from grantscope.sources.tables import Tables
from grantscope.sources.versions import VersionedOutput
from grantscope.streaming.runner import StreamOptions

_MANAGEMENT_MODULES = (ingest, checks, reconcile, changes, state, handover, inventory)
_REPORTING_MODULES = (roles, access, storage, history, streams, learning)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_MANAGEMENT_MODULES, *_REPORTING_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def _is_streaming_job(job: Callable) -> bool:
    return job.__module__ == streams.__name__


def _get_job_options(job: Callable) -> list[tuple[str, type, object]]:
    """Return the name, type and default value of each job option."""
    if _is_streaming_job(job):
        return [
            (field.name, field.type, field.default)
            for field in dataclasses.fields(StreamOptions)
        ]
    parameters = inspect.signature(job).parameters.values()
    return [
        (param.name, param.annotation, param.default)
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_type = next(iter(get_args(annotation)), annotation)
    parser.add_argument(
        flag,
        type=datetime.fromisoformat if value_type is datetime else value_type,
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=default,
        help="default: %(default)s",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="grantscope", description="Reconcile and audit access to a table catalog."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("source", help="the folder of input tables")
        subparser.add_argument(
            "target", help="the folder in which to publish this job's output"
        )
        subparser.add_argument(
            "--after",
            nargs="+",
            default=[],
            metavar="TARGET",
            help="read the tables that these earlier jobs published",
        )
        for option in _get_job_options(job):
            _add_option(subparser, *option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If the job writes no output itself, publish its result as the `report` table."""
    args = _build_parser().parse_args(argv)
    job = JOBS[args.job]
    options = {name: getattr(args, name) for name, _, _ in _get_job_options(job)}
    spark = build_session()
    tables = Tables(spark, args.source, after=args.after)
    if _is_streaming_job(job):
        job(spark, tables, args.target, options=StreamOptions(**options))
    elif "target" in inspect.signature(job).parameters:
        job(spark, tables, args.target, **options)
    else:
        publish(
            tables,
            args.target,
            args.job,
            lambda: {"report": job(spark, tables, **options)},
            **options
        )
    latest_version = VersionedOutput(spark, args.target).latest()
    print(latest_version.folder.path if latest_version else "nothing to process yet")
