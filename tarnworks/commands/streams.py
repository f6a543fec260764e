"""Streaming jobs that process CSV files added since the last run exactly once, then stop."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from tarnworks.commands.common import (
    CSV_OPTIONS,
    INPUT_PATH_OPTION,
    LAKE_ROOT_OPTION,
    OUTPUT_PATH_OPTION,
    JobRegistry,
    build_csv_reader,
    option,
    required_option,
)
from tarnworks.datasets import SCHEMAS
from tarnworks.plans.medallion import Medallion
from tarnworks.streaming.arrivals import Arrivals, read_landing_stream
from tarnworks.streaming.jobs import (
    keep_latest_deliveries,
    maintain_daily_revenue,
    maintain_quote_checks,
    refresh_silver_and_gold,
)
from tarnworks.tables.versioned import VersionedTable

jobs = JobRegistry()

LANDING_OPTIONS = (
    INPUT_PATH_OPTION,
    *CSV_OPTIONS,
    required_option("--checkpoint-path", "where the job notes which files it has read"),
    option(
        "--files-per-batch", "commit a backlog in parts of this many files", type=int
    ),
    option(
        "--by-position",
        "take columns in their usual order, however the header spells them",
        action="store_true",
    ),
)


def _read_landing_stream(
    spark: SparkSession, args: Namespace, dataset: str
) -> Arrivals:
    reader = replace(build_csv_reader(args), by_position=args.by_position)
    return read_landing_stream(
        spark, args.input_path, SCHEMAS[dataset], "csv", args.files_per_batch, reader
    )


@jobs.add("on-arrival", *LANDING_OPTIONS, LAKE_ROOT_OPTION)
def on_arrival(spark: SparkSession, args: Namespace) -> None:
    """Append new purchase line items to silver and refresh gold."""
    layers = Medallion.under(spark, args.lake_root)
    refresh_silver_and_gold(
        _read_landing_stream(spark, args, "transaction_data"),
        layers.silver,
        layers.gold,
        args.checkpoint_path,
    )


@jobs.add("latest-deliveries", *LANDING_OPTIONS, OUTPUT_PATH_OPTION)
def latest_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Upsert new delivery line items into a table, keeping the latest delivery for each transaction."""
    table = VersionedTable(spark, args.output_path)
    keep_latest_deliveries(
        _read_landing_stream(spark, args, "transaction_deliveries"),
        table,
        args.checkpoint_path,
    )


@jobs.add("daily-revenue", *LANDING_OPTIONS, OUTPUT_PATH_OPTION)
def daily_revenue(spark: SparkSession, args: Namespace) -> None:
    """Incrementally aggregate new purchase line items into a table of revenue by day and country."""
    revenue_table = VersionedTable(spark, args.output_path)
    maintain_daily_revenue(
        _read_landing_stream(spark, args, "transaction_data"),
        revenue_table,
        args.checkpoint_path,
    )


@jobs.add("quote-checks", *LANDING_OPTIONS, OUTPUT_PATH_OPTION)
def quote_checks(spark: SparkSession, args: Namespace) -> None:
    """Update each ticker's closing price check with new quotes."""
    results_table = VersionedTable(spark, args.output_path)
    maintain_quote_checks(
        _read_landing_stream(spark, args, "stock_prices"),
        results_table,
        args.checkpoint_path,
    )
