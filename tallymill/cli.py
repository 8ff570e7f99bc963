"""Command-line interface: one subcommand per job, with the job's keyword arguments exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallymill.plans import (
    archives,
    authors,
    corpus,
    feeds,
    learning,
    library,
    matches,
    pairs,
    sheets,
    states,
    titles,
    web,
)
from tallymill.session import build_session
from tallymill.streaming import books as book_streams
from tallymill.streaming import ratings as rating_streams
from tallymill.streaming import states as state_streams

_BATCH_MODULES = (
    archives,
    web,
    corpus,
    library,
    authors,
    feeds,
    states,
    sheets,
    pairs,
    titles,
    matches,
    learning,
)
_STREAM_MODULES = (book_streams, state_streams, rating_streams)
_MODULES = _BATCH_MODULES + _STREAM_MODULES


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions in ``modules`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job in ``modules``."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="how many rows to print"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder instead",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    n_rows = options.pop("show")
    output_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows, truncate=60)


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = next(
            member for member in get_args(arg_type) if member is not NoneType
        )
    options = {
        "default": parameter.default,
        "help": None if parameter.default is None else "default: %(default)s",
    }
    if arg_type is bool:
        return options | {"action": "store_true"}
    if get_origin(arg_type) is Sequence:
        return options | {"nargs": "+", "type": get_args(arg_type)[0]}
    return options | {"type": arg_type}
