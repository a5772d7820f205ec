"""CLI entry point: ``python -m isopleth list`` and ``python -m isopleth run JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from isopleth.plans import Job, discover_jobs
from isopleth.session import get_session
from isopleth.storage.tables import overwrite_table


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """List the available jobs or run one. ``jobs`` defaults to those discovered in ``plans``."""
    parser = _build_parser()
    jobs = jobs or discover_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32} {job.__doc__.splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; 'list' names them all")
    job, options = jobs[args.job], dict(args.set)
    try:
        inspect.signature(job).bind_partial(**options)
    except TypeError as exc:
        parser.error(f"{args.job} {exc}")
    spark = get_session(f"isopleth {args.job}", settings=dict(args.conf))
    _run_job(spark, job, args.data_dir, args.output, options)


def _run_job(
    spark: SparkSession,
    job: Job,
    data_dir: str,
    output: str | None,
    options: dict[str, Any],
) -> None:
    if "output" in inspect.signature(job).parameters:
        result = job(spark, data_dir, output=output, **options)
    else:
        result = job(spark, data_dir, **options)
        if output:
            result = overwrite_table(result, output, job.__name__)
    result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="isopleth")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder of source tables")
    run_parser.add_argument(
        "--output", help="the folder for what the job stores, or else for its result"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="an option of the job; the value is JSON or plain text",
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_pair,
        metavar="NAME=VALUE",
        help="a Spark setting; it overrides the ones that isopleth chooses",
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _option(text: str) -> tuple[str, Any]:
    name, value = _pair(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
