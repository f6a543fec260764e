"""Jobs that save and run data quality checks. Jobs that run checks exit with status 1 if any check fails."""

import json
from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from tarnworks.commands.common import (
    REGISTER_OPTION,
    RESULT_PATH_OPTION,
    ChecksFailed,
    JobRegistry,
    write_or_show,
    option,
    register,
    required_option,
    show,
)
from tarnworks.quality.checkpoints import CheckStore, parse_check
from tarnworks.quality.checks import run_sql_check

jobs = JobRegistry()

STORE_PATH_OPTION = required_option(
    "--store-path", "the folder of saved suites, checkpoints and results"
)
NAME = required_option("--name", "what it is called")


@jobs.add(
    "save-suite",
    STORE_PATH_OPTION,
    NAME,
    required_option("--checks", "a JSON file with a list of checks", type=Path),
)
def save_suite(spark: SparkSession, args: Namespace) -> None:
    """Save checks such as {"check_type": "not_null", "column_name": "user_id"} as a suite."""
    checks = [
        parse_check(check_config)
        for check_config in json.loads(args.checks.read_text("utf-8"))
    ]
    CheckStore(spark, args.store_path).save_suite(args.name, checks)


@jobs.add(
    "save-checkpoint",
    STORE_PATH_OPTION,
    NAME,
    required_option(
        "--run",
        "a suite and its table",
        nargs=2,
        action="append",
        metavar=("SUITE", "SCHEMA.TABLE"),
    ),
)
def save_checkpoint(spark: SparkSession, args: Namespace) -> None:
    """Save a checkpoint that defines which suites to run on which tables."""
    CheckStore(spark, args.store_path).save_checkpoint(args.name, args.run)


@jobs.add("checkpoint", STORE_PATH_OPTION, NAME, REGISTER_OPTION)
def checkpoint(spark: SparkSession, args: Namespace) -> None:
    """Run a saved checkpoint and store its results."""
    register(spark, args)
    results_df = CheckStore(spark, args.store_path).run_checkpoint(args.name)
    show(results_df)
    if not results_df.first().run_success:
        raise ChecksFailed(f"Checkpoint {args.name} failed")


@jobs.add(
    "check-sql",
    NAME,
    option("query", "selects the rows that are wrong"),
    REGISTER_OPTION,
    RESULT_PATH_OPTION,
)
def check_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL check, treating every returned row as a failure."""
    register(spark, args)
    result = run_sql_check(spark, args.name, args.query)
    write_or_show(result.failures, args)
    if not result.passed:
        raise ChecksFailed(f"Check {args.name} failed")
