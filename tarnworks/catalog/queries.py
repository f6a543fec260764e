"""Predefined catalog and lineage queries. Each takes a SparkSession and a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarnworks.catalog import files, lineage, schemas
from tarnworks.catalog.crawl import crawl
from tarnworks.datasets import read_dataset
from tarnworks.tables.versioned import create_scratch_table

LAKE_ROOT = "/lake/"
RAW_TRANSACTIONS = "/lake/shared/raw/transactions.csv"
RESTORE_MOMENT = datetime(2023, 12, 1)
SCHEMA_CHANGES_SINCE = datetime(2023, 10, 1)


def _read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "table_commits")


def _log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_commits(spark, data_dir), read_dataset(
        spark, data_dir, "table_file_actions"
    )


def _read_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "lineage_edges")


def catalog_crawl(
    spark: SparkSession, data_dir: str, root: str = LAKE_ROOT
) -> DataFrame:
    """Crawl the lake root and return the resulting catalog table."""
    catalog_table = create_scratch_table(spark, "catalogue")
    crawl(*_log(spark, data_dir), root, catalog_table)
    return catalog_table.read()


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current columns of every table."""
    return schemas.current_columns(_read_commits(spark, data_dir))


def catalog_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every column added, dropped or retyped by a schema overwrite."""
    return schemas.schema_changes(_read_commits(spark, data_dir))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, byte and record counts of every table version."""
    return files.version_history(*_log(spark, data_dir))


def catalog_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data files in each table's current version."""
    return files.current_files(*_log(spark, data_dir))


def catalog_expired_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data files eligible for cleanup if each table retains its last two versions."""
    return files.expired_files(*_log(spark, data_dir), keep_versions=2)


def catalog_compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables that would benefit from small-file compaction, with file counts before and after."""
    return files.compaction_plan(*_log(spark, data_dir))


def catalog_restore_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = RESTORE_MOMENT
) -> DataFrame:
    """Return the per-table changes required for a point-in-time restore of the whole lake."""
    return files.restore_plan(*_log(spark, data_dir), as_of)


def lineage_downstream(
    spark: SparkSession, data_dir: str, dataset: str = RAW_TRANSACTIONS
) -> DataFrame:
    """Return all datasets downstream of ``dataset``, which defaults to the raw transactions file."""
    return lineage.find_downstream(_read_lineage_edges(spark, data_dir), dataset)


def lineage_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream lineage of every dataset, back to the raw sources."""
    return lineage.find_all_upstream(_read_lineage_edges(spark, data_dir))


def lineage_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's build stage, which is null if a cycle prevents the build."""
    return lineage.build_order(_read_lineage_edges(spark, data_dir))


def lineage_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stale tables and the downstream datasets that would also need a refresh."""
    return lineage.refresh_plan(
        _read_lineage_edges(spark, data_dir), _read_commits(spark, data_dir)
    )


def lineage_schema_impact(
    spark: SparkSession, data_dir: str, since: datetime = SCHEMA_CHANGES_SINCE
) -> DataFrame:
    """Return every dataset that a recently dropped or retyped column may have broken."""
    return lineage.schema_change_impact(
        _read_lineage_edges(spark, data_dir), _read_commits(spark, data_dir), since
    )
