"""Jobs that inspect or modify a stored table."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from tarnworks.commands.common import (
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    REGISTER_OPTION,
    RESULT_PATH_OPTION,
    TABLE_PATH_OPTION,
    JobRegistry,
    write_or_show,
    option,
    register,
    required_option,
    show,
)
from tarnworks.operators.profile import describe
from tarnworks.sources.exports import CsvExports
from tarnworks.tables import changes, diffs
from tarnworks.tables.statements import DEFAULT_ROW_LIMIT, run_sql
from tarnworks.tables.versioned import VersionedTable

jobs = JobRegistry()

VERSION_OPTION = option(
    "--version", "a version number; by default the current one", type=int
)


def _add_time_travel_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--version", type=int, help="a version number")
    group.add_argument(
        "--timestamp",
        type=datetime.fromisoformat,
        help="ISO time; UTC unless it has an offset",
    )


@jobs.add(
    "sql",
    option("statements", "run in this order", nargs="+"),
    option(
        "--limit", "the most rows shown of a query", type=int, default=DEFAULT_ROW_LIMIT
    ),
    REGISTER_OPTION,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL statements, which may create tables and modify rows."""
    register(spark, args)
    for statement in args.statements:
        show(run_sql(spark, statement, args.limit), args.limit)


@jobs.add("history", TABLE_PATH_OPTION, RESULT_PATH_OPTION)
def history(spark: SparkSession, args: Namespace) -> None:
    """List a table's versions, newest first, with total and changed row counts."""
    write_or_show(
        VersionedTable(spark, args.table_path)
        .history()
        .drop("inputs", "schema_fields", "partition_by"),
        args,
    )


@jobs.add("describe", TABLE_PATH_OPTION, VERSION_OPTION, RESULT_PATH_OPTION)
def describe_columns(spark: SparkSession, args: Namespace) -> None:
    """Compute summary statistics for every column of a table's current or specified version."""
    write_or_show(
        describe(VersionedTable(spark, args.table_path).read(args.version)), args
    )


@jobs.add("files", TABLE_PATH_OPTION, VERSION_OPTION, RESULT_PATH_OPTION)
def files(spark: SparkSession, args: Namespace) -> None:
    """List the data files in a table version, with their partitions, sizes and row counts."""
    write_or_show(VersionedTable(spark, args.table_path).files(args.version), args)


@jobs.add(
    "diff",
    TABLE_PATH_OPTION,
    required_option("--since", "the version to compare with", type=int),
    VERSION_OPTION,
    RESULT_PATH_OPTION,
)
def diff(spark: SparkSession, args: Namespace) -> None:
    """List the rows removed and added between two versions of a table."""
    write_or_show(
        diffs.stored_version_diff(
            VersionedTable(spark, args.table_path), args.since, args.version
        ),
        args,
    )


@jobs.add("restore", TABLE_PATH_OPTION, _add_time_travel_options)
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a table to an earlier version or timestamp."""
    table = VersionedTable(spark, args.table_path)
    print(
        table.restore_to_time(args.timestamp)
        if args.timestamp
        else table.restore(args.version)
    )


@jobs.add("compact", TABLE_PATH_OPTION)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and commit the result as a new version."""
    changes.compact(VersionedTable(spark, args.table_path))


@jobs.add(
    "export-csv",
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    option("--header", "a header line", action=BooleanOptionalAction, default=True),
)
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export a table as CSV to a new output subdirectory, mark it as the current export and print its path."""
    print(
        CsvExports(spark, args.output_path).write(
            VersionedTable(spark, args.input_path).read(), args.header
        )
    )
