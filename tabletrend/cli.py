"""Run any job from the command line: ``python -m tabletrend JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tabletrend.plans import (
    analytics,
    decoding,
    learning,
    pages,
    quality,
    reports,
    stores,
    streams,
    workbooks,
)
from tabletrend.session import build_session, discarding_intermediates

JobRegistry = dict[str, Callable[..., DataFrame]]

_JOB_MODULES = (
    pages,
    decoding,
    reports,
    workbooks,
    stores,
    streams,
    analytics,
    quality,
    learning,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> JobRegistry:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _infer_argument_options(default: object) -> dict:
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"nargs": "+", "default": default}
    if default is None:
        return {}
    return {"type": type(default), "default": default, "help": "default: %(default)s"}


def build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of the job's keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="tabletrend", description="Turn captured HTML tables into time series."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "`")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save-as",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_infer_argument_options(parameter.default),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(discover_jobs(modules)).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_as")
    spark = build_session()
    with discarding_intermediates(spark):
        result = job(spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=40)
