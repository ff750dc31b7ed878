"""Run one job from the command line: `python -m lakeferry JOB --input FOLDER [options]`."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeferry import (
    Run,
    build_session,
    inventory,
    migration,
    plans,
    streaming,
    verification,
)
from lakeferry.migration.copies import count_failed_copies, make_folder_transfer
from lakeferry.operators.lineage import releasing_tables
from lakeferry.sources.folders import open_folder

Job = Callable[..., DataFrame]


def available_jobs() -> dict[str, Job]:
    """Return the jobs that take an `input_dir` parameter, keyed by name."""
    packages = (inventory, plans, migration, verification, streaming)
    exported = {
        name: getattr(package, name) for package in packages for name in package.__all__
    }
    return {
        name: job
        for name, job in exported.items()
        if "input_dir" in inspect.signature(job).parameters
    }


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="lakeferry",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--export", help="folder for exports, plans, logs and quarantined rows"
    )
    parser.add_argument(
        "--destination", help="folder that holds the state of the new side"
    )
    parser.add_argument("--run-id", help="give the id of a stopped run to resume it")
    parser.add_argument(
        "--result",
        help="new folder for the result as Parquet; otherwise its first rows are shown",
    )
    parser.add_argument(
        "--copy-objects",
        nargs=2,
        metavar=("FROM", "TO"),
        help="also copy the bytes of synced objects, between trees laid out as <workspace id>/<container>/<path>",
    )
    parser.add_argument(
        "--fail-if",
        metavar="CONDITION",
        help="exit with status 1 if a result row meets this SQL",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def _get_usage_error(job: Job, arguments: argparse.Namespace) -> str | None:
    """Validate the job's arguments before starting a Spark session. Return an error message, or None if valid."""
    signature = inspect.signature(job)
    try:
        signature.bind(None, arguments.input, **dict(arguments.set))
    except TypeError as error:
        return str(error)
    if {"run", "run_id"} & signature.parameters.keys() and not (
        arguments.export and arguments.destination
    ):
        return "writes tables and needs --export and --destination"
    if arguments.copy_objects and "transfer" not in signature.parameters:
        return "syncs no objects, so --copy-objects does not apply"
    return None


def _run_job(job: Job, spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    parameters = inspect.signature(job).parameters
    job_kwargs = dict(arguments.set)
    run_kwargs = {
        "export_dir": arguments.export,
        "destination_dir": arguments.destination,
        "run_id": arguments.run_id,
    }
    if "run" in parameters:
        job_kwargs["run"] = Run.start(spark, **run_kwargs)
    elif "run_id" in parameters:
        job_kwargs |= run_kwargs
    if arguments.copy_objects:
        job_kwargs["transfer"] = make_folder_transfer(
            *(open_folder(spark, path) for path in arguments.copy_objects)
        )
    return job(spark, arguments.input, **job_kwargs)


def _count_failed_copies(spark: SparkSession, arguments: argparse.Namespace) -> int:
    if not arguments.copy_objects:
        return 0
    return count_failed_copies(
        Run(spark, arguments.export, arguments.destination, "reader")
    )


@releasing_tables()
def _run(job: Job, spark: SparkSession, arguments: argparse.Namespace) -> list[str]:
    """Run the job, write or show its result, and return any error messages that should fail the command."""
    failed_before = _count_failed_copies(spark, arguments)
    result_df = _run_job(job, spark, arguments)
    if arguments.result:
        result_df.write.parquet(arguments.result)
        result_df = spark.read.parquet(arguments.result)
    else:
        result_df.show()
    errors = []
    if arguments.fail_if and (
        violation_count := result_df.filter(arguments.fail_if).count()
    ):
        errors.append(f"{violation_count} rows meet the condition {arguments.fail_if}")
    if failed_count := _count_failed_copies(spark, arguments) - failed_before:
        errors.append(f"{failed_count} objects were not copied")
    return errors


def main(argv: Sequence[str] | None = None) -> None:
    jobs = available_jobs()
    parser = _build_parser(jobs)
    arguments = parser.parse_args(argv)
    if usage_error := _get_usage_error(jobs[arguments.job], arguments):
        parser.error(f"{arguments.job}: {usage_error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lakeferry").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    if errors := _run(jobs[arguments.job], spark, arguments):
        sys.exit("; ".join(errors))


if __name__ == "__main__":
    main()
