"""Run jobs from a shell or a scheduler.

``validate`` and ``verify-checksums`` report their result as an exit code. ``run`` executes any job
by name, exposes its parameters as command-line options, and prints or saves the result.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession

from wardflow.errors import WardflowError
from wardflow.jobs import JOBS
from wardflow.plans.quality.validation import validate
from wardflow.plans.releases.manifests import (
    MATCHES,
    MISMATCH,
    NO_MANIFEST,
    verify_checksums,
)
from wardflow.session import build_session
from wardflow.sources.tables import write_table

_CHECKSUM_MESSAGES = {
    MATCHES: "the manifest matches the files",
    MISMATCH: "the manifest does not match the files; the job manifest_file_status shows where",
    NO_MANIFEST: "there is no manifest; the job manifest_build writes one",
}


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    result = validate(spark, args.data_dir, args.strict)
    for warning in result.warnings:
        print(f"warning: {warning}", file=sys.stderr)
    if not result.passed:
        print(f"failed: {result.failure}", file=sys.stderr)
        return 1
    print("passed")
    return 0


def _verify_checksums(spark: SparkSession, args: argparse.Namespace) -> int:
    exit_code = verify_checksums(spark, args.data_dir)
    print(_CHECKSUM_MESSAGES[exit_code])
    return exit_code


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    parameters = inspect.signature(args.job).parameters
    result = args.job(
        spark, **{k: value for k, value in vars(args).items() if k in parameters}
    )
    if args.result:
        write_table(result, f"{args.result}/{args.job.__name__}.parquet")
    else:
        result.show(args.show)
    return 0


def _add_job_parser(subparsers: argparse.Action, job: Callable) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__, help=description.split("\n")[0], description=description
    )
    parser.set_defaults(command=_run, job=job)
    parser.add_argument("data_dir", help="the folder that holds the input")
    parser.add_argument(
        "--result", metavar="FOLDER", help="store the result there as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=60, metavar="ROWS", help="else print this many"
    )

    _, _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if isinstance(parameter.default, bool):
            option_kwargs = {"action": "store_true"}
        elif parameter.annotation.startswith("str"):
            option_kwargs = {"metavar": "TEXT"}
        else:
            option_kwargs = {"type": json.loads, "metavar": "JSON"}
        option = "--" + parameter.name.replace("_", "-")
        help_text = f"default: {parameter.default}"
        parser.add_argument(
            option, default=parameter.default, help=help_text, **option_kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    validate_parser = subparsers.add_parser(
        "validate", help="exit with 0 if a cohort is valid, else 1"
    )
    validate_parser.set_defaults(command=_validate)
    validate_parser.add_argument(
        "data_dir", help="the folder with patients, vitals and labs"
    )
    validate_parser.add_argument(
        "--strict", action="store_true", help="let warnings fail too"
    )

    verify_parser = subparsers.add_parser(
        "verify-checksums",
        help="exit with 0 if the manifest matches, 1 if not, 2 without one",
    )
    verify_parser.set_defaults(command=_verify_checksums)
    verify_parser.add_argument(
        "data_dir", help="a release folder, or a folder of numbered ones"
    )

    run_parser = subparsers.add_parser("run", help="run a job by name")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_job_parser(job_subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        return args.command(build_session(), args)
    except (WardflowError, SparkRuntimeException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
