"""Build the lake catalog: one row per table with its version, schema, partitioning and size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    max_by,
    when,
)

from tarnworks.catalog.files import table_sizes
from tarnworks.tables.version import Version
from tarnworks.tables.versioned import VersionedTable


def summarise_tables(
    commits: DataFrame, file_actions: DataFrame, root: str
) -> DataFrame:
    """Return one summary row per table under ``root``, as of its latest version."""
    commits = commits.filter(col("table_path").startswith(f"{root.rstrip('/')}/"))
    schema_version = when(col("schema_fields").isNotNull(), col("version_no"))
    partition_columns = max_by(array_join("partition_by", ","), schema_version)
    tables = commits.groupBy("table_path").agg(
        F.max("version_no").alias("version_no"),
        max_by("operation_name", "version_no").alias("operation_name"),
        max_by("committed_at", "version_no").alias("committed_at"),
        max_by(array_size("schema_fields"), schema_version).alias("column_count"),
        coalesce(partition_columns, lit("")).alias("partition_columns"),
    )
    sizes = table_sizes(commits, file_actions)
    return tables.join(sizes, "table_path", "left").fillna(
        0, ["file_count", "size_bytes", "num_records"]
    )


def crawl(
    commits: DataFrame,
    file_actions: DataFrame,
    root: str,
    catalog_table: VersionedTable,
) -> Version:
    """Overwrite the catalog table with a summary of the tables currently under ``root``."""
    return catalog_table.overwrite(summarise_tables(commits, file_actions, root))
