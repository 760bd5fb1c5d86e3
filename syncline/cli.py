"""Command-line interface: ``python -m syncline JOB --input FOLDER [--output FOLDER] [options]``.

Each job's options are generated from its keyword arguments, and its help text from its docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from syncline.catalog import JOBS
from syncline.session import build_session
from syncline.settings import (
    SECRET_VARIABLE,
    MissingSetting,
    endpoint_secret,
    require_settings,
)
from syncline.sources.tables import Workspace
from syncline.streaming.runner import Pace

# Required on the command line because their Python defaults only apply to the example deployment.
REQUIRED_OPTIONS = ("link_base", "new_base", "restore_time", "holdout_start")

_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("syncline").setLevel(logging.INFO)
    try:
        job_kwargs = _get_job_kwargs(args)
        spark = build_session(args.master)
        result_df = args.job(spark, **job_kwargs)
    except MissingSetting as exc:
        parser.error(str(exc))
    if args.output_dir and "output_dir" not in job_kwargs:
        result_df = Workspace(spark, args.input_dir, args.output_dir).write(
            args.job.__name__, result_df
        )
    result_df.show(args.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="syncline", description="Incremental content synchronisation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        _add_job_options(
            subparsers.add_parser(
                job.__name__, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    parser.set_defaults(job=job)
    parser.add_argument(
        "--input",
        dest="input_dir",
        required=True,
        help="folder with the tables to read",
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        required="output_dir" in parameters,
        help="folder to write to",
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    for name, parameter in parameters.items():
        flag = "--" + name.replace("_", "-")
        arg_type = _PARSERS.get(parameter.annotation, str)
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        if name == "secret":
            parser.epilog = f"The endpoint's secret is read from the environment variable {SECRET_VARIABLE}."
        elif name == "pace":
            parser.add_argument(
                "--interval-s",
                type=int,
                default=Pace.interval_s,
                help="default: %(default)s",
            )
            parser.add_argument(
                "--bytes-per-batch",
                type=int,
                default=Pace.bytes_per_batch,
                help="default: %(default)s",
            )
            parser.add_argument(
                "--once",
                action="store_true",
                help="work off what has landed, then stop",
            )
        elif name in REQUIRED_OPTIONS or parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        elif parameter.annotation is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build and validate the job's keyword arguments before a Spark session is started."""
    parameters = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in parameters and value is not None
    }
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(
            None if args.once else args.interval_s, args.bytes_per_batch
        )
    if "secret" in parameters:
        job_kwargs["secret"] = endpoint_secret(None)
    require_settings(**job_kwargs)
    return job_kwargs
