"""Command-line interface: ``fairfold JOB --input FOLDER [--output FOLDER] [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from fairfold.errors import VerificationError
from fairfold.jobs import JOBS, Job
from fairfold.session import build_session
from fairfold.sources.results import publish

MAX_DISPLAY_ROWS = 20


def main(
    arguments: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "fairfold",
) -> int:
    """Run one job and show the first rows of its result. Return exit code 1 on invalid input or failed verification."""
    options = vars(_build_parser(jobs, program).parse_args(arguments))
    job_name = options.pop("job")
    data_dir = options.pop("input")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fairfold").setLevel(logging.INFO)
    spark = build_session(options.pop("master"), dict(options.pop("conf")))

    job = jobs[job_name]
    try:
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, data_dir, output_dir, **options)
        else:
            result = job(spark, data_dir, **options)
            if output_dir:
                with publish(spark, job_name, output_dir) as run:
                    result = run.write("result", result)
    except (ValueError, FileNotFoundError, VerificationError) as error:
        print(f"{job_name} failed: {error}", file=sys.stderr)
        return 1
    result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0


def _build_parser(jobs: Mapping[str, Job], program: str) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="folder that holds the input tables"
    )
    common.add_argument("--output", help="folder that receives the results")
    common.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog=program, description="Run one job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(
                name, parents=[common], help=summary, description=description
            ),
            job,
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each of the job's keyword-only parameters that has a supported type."""
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY and (
            kwargs := _argparse_kwargs(parameter.annotation)
        ):
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _argparse_kwargs(annotation: Any) -> dict[str, Any] | None:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if annotation in (int, float, str):
        return {"type": annotation}
    if origin is UnionType:
        return _argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "*"}
    return {"choices": type_args} if origin is Literal else None


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
