"""Discover the versioned tables under a root path and load their metadata for catalog and lineage queries.

Sizes and histories come from commit metadata alone. Only file-level queries list files, and they do so on executors.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    create_map,
    explode,
    explode_outer,
    lit,
    map_keys,
    map_values,
    max_by,
    regexp_extract,
    struct,
    when,
)

from tarnworks.catalog.listing import list_data_files
from tarnworks.functions.paths import plain_path
from tarnworks.operators.joins import anti_join, lookup_join
from tarnworks.storage import Folder, escape_glob, materialize
from tarnworks.tables.history import HISTORY_SCHEMA

_HISTORY_FILE_PATTERN = r"^(.*)/history/\d+\.json$"
_DATA_FOLDER_PATTERN = r"^([^/]+/_bucket=[^/]+)/"

# Unreferenced files newer than this may belong to an in-progress write.
GRACE_PERIOD = timedelta(days=7)


def _find_history_folders(spark: SparkSession, root: str) -> list[str]:
    """Search ``root`` breadth-first for table history folders, skipping each table's data."""
    root_folder, history_paths, frontier = Folder(spark, root), [], [""]
    while frontier:
        table_prefixes = {
            prefix
            for prefix in frontier
            if root_folder.exists(f"{prefix}history/{0:012d}.json")
        }
        history_paths += [
            f"{root_folder.path}/{prefix}history" for prefix in sorted(table_prefixes)
        ]
        frontier = [
            f"{prefix}{child}/"
            for prefix in frontier
            for child in root_folder.subfolders(prefix)
            if not (
                child.startswith(("_", "."))
                or (prefix in table_prefixes and child in ("data", "history", "names"))
            )
        ]
    return history_paths


def read_commits(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per version of each table under ``root``, which may itself be a table."""
    commit_path = col("_metadata.file_path")
    table_path = regexp_extract(plain_path(commit_path), _HISTORY_FILE_PATTERN, 1)
    commits = spark.read.schema(HISTORY_SCHEMA).json(
        [escape_glob(path) for path in _find_history_folders(spark, root)]
    )
    return commits.select(
        commit_path.alias("commit_id"), table_path.alias("table_path"), "*"
    )


def stored_tables(commits: DataFrame) -> DataFrame:
    """Return each table's current version with its column count, partitioning and size."""
    summary = struct(
        "version_no",
        "operation_name",
        "committed_at",
        array_size("schema_fields").alias("column_count"),
        array_join("partition_by", ",").alias("partition_columns"),
        "file_count",
        "size_bytes",
        col("row_count").alias("num_records"),
    )
    return (
        commits.groupBy("table_path")
        .agg(max_by(summary, "version_no").alias("now"))
        .select("table_path", "now.*")
    )


def stored_history(commits: DataFrame) -> DataFrame:
    """Return every table version with its added and removed file counts and the resulting table size."""

    def count_files(action: str) -> Column:
        counts = map_values(col("change")[action])["file_count"]
        return aggregate(
            counts, lit(0).cast("bigint"), lambda total, count: total + count
        ).alias(f"files_{action}")

    aliases = {
        "file_count": "live_files",
        "size_bytes": "live_bytes",
        "row_count": "live_records",
    }
    commit_cols = ["table_path", "version_no", "committed_at", "operation_name"]
    return commits.select(
        *commit_cols, count_files("added"), count_files("removed"), *aliases
    ).withColumnsRenamed(aliases)


def _folder_actions(commits: DataFrame) -> DataFrame:
    action_map = create_map(lit("add"), "change.added", lit("remove"), "change.removed")
    actions = commits.select(
        "commit_id",
        "table_path",
        "version_no",
        explode(action_map).alias("action_type", "folders"),
    )
    return actions.withColumn("folder", explode(map_keys("folders"))).drop("folders")


def read_log(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read the commits under ``root`` and their add and remove file actions. ``num_records`` is always null."""
    commits = materialize(read_commits(spark, root), "commits")
    actions = _folder_actions(commits)
    files = lookup_join(
        materialize(list_data_files(actions), "data-files"),
        actions,
        ["table_path", "folder"],
        "inner",
    )
    num_records = lit(None).cast("bigint").alias("num_records")
    return commits, materialize(
        files.select(
            "commit_id", "file_path", "action_type", "size_bytes", num_records
        ),
        "actions",
    )


def read_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Read the inputs recorded by the commits under ``root`` as lineage declarations."""
    return read_commits(spark, root).select(
        col("operation_name").alias("job_name"),
        explode_outer(map_keys("inputs")).alias("source_path"),
        col("table_path").alias("target_path"),
        col("committed_at").alias("declared_at"),
    )


def _oldest_retained_versions(commits: DataFrame, keep_versions: int) -> DataFrame:
    """Return each table's oldest version that is within retention or is an input to another table's latest commit."""
    tables = commits.groupBy("table_path").agg(
        (F.max("version_no") - keep_versions + 1).alias("version_no"),
        max_by("inputs", "version_no").alias("inputs"),
    )
    input_versions = tables.select(explode("inputs")).select(
        "key", col("value").try_cast("bigint")
    )
    return (
        tables.drop("inputs")
        .union(input_versions)
        .groupBy("table_path")
        .agg(F.min("version_no").alias("oldest_kept"))
    )


def _retained_folders(commits: DataFrame, keep_versions: int) -> DataFrame:
    """Return folders live at the oldest retained version, plus those that later versions add or rewrite rows into."""
    rewritten = commits.selectExpr(
        "table_path", "version_no", "explode(map_keys(change_to_base.added)) AS folder"
    )
    references = _folder_actions(commits).unionByName(
        rewritten, allowMissingColumns=True
    )
    action = col("action_type")
    after_oldest = col("version_no") > col("oldest_kept")
    live_at_oldest = (
        max_by(action, when(~after_oldest & action.isNotNull(), col("version_no")))
        == "add"
    )
    return (
        lookup_join(
            references,
            _oldest_retained_versions(commits, keep_versions),
            ["table_path"],
            "inner",
        )
        .groupBy("table_path", "folder")
        .agg((live_at_oldest | F.max(after_oldest)).alias("needed"))
        .filter("needed")
    )


def find_unreferenced_files(
    spark: SparkSession,
    root: str,
    keep_versions: int = 2,
    older_than: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Return the data files under ``root`` not referenced by their table's last ``keep_versions`` versions.

    Includes orphan files that interrupted jobs never committed, which do not appear in any history. Excludes
    versions that a downstream table under ``root`` still needs to catch up, and files outside the standard layout.
    No data files are opened or deleted; deletion is the storage owner's responsibility.
    """
    if keep_versions < 1:
        raise ValueError("At least the current version must be kept")
    commits = materialize(read_commits(spark, root), "commits")
    candidate_files = (
        list_data_files(commits.withColumn("folder", lit("")))
        .withColumn("folder", regexp_extract("file_path", _DATA_FOLDER_PATTERN, 1))
        .filter(
            (col("folder") != "")
            & (col("modified_at") <= datetime.now(UTC) - older_than)
        )
    )
    retained_folders = _retained_folders(commits, keep_versions)
    unreferenced = anti_join(
        materialize(candidate_files, "data-files"),
        retained_folders,
        ["table_path", "folder"],
    )
    return unreferenced.select("table_path", "file_path", "size_bytes")
