"""CLI for running jobs as standalone applications: ``python -m tarnworks <job> --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tarnworks.commands import catalog, checks, loads, reports, streams, tables
from tarnworks.commands.common import ChecksFailed, JobRegistry
from tarnworks.session import get_session

log = logging.getLogger(__name__)

LAKEHOUSE_JOBS = JobRegistry(
    job
    for module in (loads, streams, tables, checks, catalog, reports)
    for job in module.jobs
)


def build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tarnworks", description="Data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job, options in jobs:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = LAKEHOUSE_JOBS) -> int:
    """Run one job and return its exit code: 0 on success, 1 if data quality checks fail. Other errors propagate."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tarnworks").setLevel(logging.INFO)
    existing_session = SparkSession.getActiveSession()
    spark = existing_session or get_session(f"tarnworks {args.command}")
    try:
        args.job(spark, args)
    except ChecksFailed as exc:
        log.error("%s", exc)
        return 1
    finally:
        if not existing_session:
            spark.stop()
    return 0
