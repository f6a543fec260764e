"""Catalog and lineage jobs that operate on all tables under a lake root."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from tarnworks.catalog import files, lake, lineage, schemas
from tarnworks.commands.common import (
    LAKE_ROOT_OPTION,
    OUTPUT_PATH_OPTION,
    RESULT_PATH_OPTION,
    JobRegistry,
    write_or_show,
    option,
    required_option,
)
from tarnworks.storage import Folder
from tarnworks.tables.versioned import VersionedTable

jobs = JobRegistry()

KEEP_VERSIONS_OPTION = option(
    "--keep-versions",
    "how many of each table's last versions must stay readable",
    type=int,
    default=2,
)


@jobs.add("crawl", LAKE_ROOT_OPTION, OUTPUT_PATH_OPTION)
def crawl_lake(spark: SparkSession, args: Namespace) -> None:
    """Crawl the tables under a lake root and write their metadata to a catalog table."""
    VersionedTable(spark, args.output_path).overwrite(
        lake.stored_tables(lake.read_commits(spark, args.lake_root))
    )


@jobs.add("lake-history", LAKE_ROOT_OPTION, RESULT_PATH_OPTION)
def lake_history(spark: SparkSession, args: Namespace) -> None:
    """List every version of every table with its file, byte and row counts."""
    write_or_show(lake.stored_history(lake.read_commits(spark, args.lake_root)), args)


@jobs.add("schema-changes", LAKE_ROOT_OPTION, RESULT_PATH_OPTION)
def schema_changes(spark: SparkSession, args: Namespace) -> None:
    """List the columns added, dropped or retyped across all table versions."""
    write_or_show(
        schemas.schema_changes(lake.read_commits(spark, args.lake_root)), args
    )


@jobs.add("expired-files", LAKE_ROOT_OPTION, KEEP_VERSIONS_OPTION, RESULT_PATH_OPTION)
def expired_files(spark: SparkSession, args: Namespace) -> None:
    """List the data files referenced only by expired versions, with the versions that added and removed them."""
    write_or_show(
        files.expired_files(*lake.read_log(spark, args.lake_root), args.keep_versions),
        args,
    )


@jobs.add(
    "unused-files",
    LAKE_ROOT_OPTION,
    KEEP_VERSIONS_OPTION,
    option(
        "--older-than-days",
        "spare younger files",
        type=float,
        default=lake.GRACE_PERIOD.days,
    ),
    RESULT_PATH_OPTION,
)
def unused_files(spark: SparkSession, args: Namespace) -> None:
    """List all data files eligible for deletion, including orphan files from interrupted jobs."""
    write_or_show(
        lake.find_unreferenced_files(
            spark, args.lake_root, args.keep_versions, timedelta(args.older_than_days)
        ),
        args,
    )


@jobs.add(
    "lineage",
    LAKE_ROOT_OPTION,
    required_option("--dataset", "the path of a table or of raw files"),
    option("--upstream", "search towards the sources", action="store_true"),
    RESULT_PATH_OPTION,
)
def trace_lineage(spark: SparkSession, args: Namespace) -> None:
    """List a dataset's downstream or upstream lineage."""
    traverse = lineage.find_upstream if args.upstream else lineage.find_downstream
    lineage_df = traverse(
        lake.read_lineage(spark, args.lake_root), Folder(spark, args.dataset).path
    )
    write_or_show(lineage_df.orderBy("distance"), args)


@jobs.add("build-order", LAKE_ROOT_OPTION, RESULT_PATH_OPTION)
def build_order(spark: SparkSession, args: Namespace) -> None:
    """Topologically sort the datasets into build stages, each depending only on earlier stages."""
    write_or_show(
        lineage.build_order(lake.read_lineage(spark, args.lake_root)).orderBy("stage"),
        args,
    )


@jobs.add("refresh-plan", LAKE_ROOT_OPTION, RESULT_PATH_OPTION)
def refresh_plan(spark: SparkSession, args: Namespace) -> None:
    """List stale tables, whose inputs changed since their last commit, and their downstream datasets."""
    plan = lineage.refresh_plan(
        lake.read_lineage(spark, args.lake_root),
        lake.read_commits(spark, args.lake_root),
    )
    write_or_show(plan.orderBy("distance"), args)
