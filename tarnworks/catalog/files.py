"""Resolve the data files in each table version, across all tables in a lake.

The inputs are ``commits``, one row per table and version, and ``file_actions``, the files that each commit
added or removed. A file is *live* at a version if its last action up to that version is an add. Versions
are ordered by number only, since commit timestamps can be equal or out of order.
"""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    lit,
    max_by,
    regexp_extract,
    row_number,
    struct,
    when,
)

from tarnworks.operators.joins import lookup_join
from tarnworks.operators.ordered import (
    assign_counter_blocks,
    with_lag,
    with_running_sums,
)
from tarnworks.tables.changes import SMALL_FILE_BYTES

TABLE_KEY = ["table_path"]
FILE_KEY = ["table_path", "file_path"]

# Target size of a compacted file, chosen to match the input size of one scan task.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def _total(column: str | Column) -> Column:
    return coalesce(F.sum(column), lit(0))


def _file_events(commits: DataFrame, file_actions: DataFrame) -> DataFrame:
    """Join add and remove actions to their table and version, dropping other actions and those without a commit."""
    action = col("action_type")
    actions = file_actions.filter(action.isin("add", "remove")).withColumn(
        "is_add", action == "add"
    )
    return lookup_join(
        actions,
        commits.select("commit_id", *TABLE_KEY, "version_no"),
        ["commit_id"],
        "inner",
    )


def live_files(commits: DataFrame, file_actions: DataFrame) -> DataFrame:
    """Return the live files at each table's current version, with the stats from their latest add action."""
    return (
        _file_events(commits, file_actions)
        .groupBy(*FILE_KEY)
        .agg(
            F.max("version_no").alias("added_version"),
            *(
                max_by(name, "version_no").alias(name)
                for name in ("size_bytes", "num_records", "is_add")
            ),
        )
        .filter("is_add")
        .drop("is_add")
    )


def current_files(commits: DataFrame, file_actions: DataFrame) -> DataFrame:
    """Return the live files, each with its table's current version."""
    current_versions = commits.groupBy(*TABLE_KEY).agg(
        F.max("version_no").alias("current_version")
    )
    return lookup_join(
        live_files(commits, file_actions), current_versions, TABLE_KEY, "inner"
    ).select(*FILE_KEY, "current_version", "added_version", "size_bytes", "num_records")


def table_sizes(commits: DataFrame, file_actions: DataFrame) -> DataFrame:
    """Return the file, byte and record counts of each table that has live files."""
    return (
        live_files(commits, file_actions)
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("file_count"),
            *(_total(name).alias(name) for name in ("size_bytes", "num_records")),
        )
    )


def compaction_plan(
    commits: DataFrame, file_actions: DataFrame, threshold_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return the count and size of each compactable table's small live files, and their count after compaction.

    Files can only be compacted within a partition, so partitions with a single small file are excluded.
    """
    small_bytes = col("small_bytes")
    return (
        live_files(commits, file_actions)
        .filter(col("size_bytes") < threshold_bytes)
        .groupBy(
            *TABLE_KEY,
            regexp_extract("file_path", r"([^/]*=.*)/", 1).alias("partition"),
        )
        .agg(count("*").alias("small_files"), F.sum("size_bytes").alias("small_bytes"))
        .filter(col("small_files") > 1)
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("partition_count"),
            F.sum("small_files").alias("small_files"),
            F.sum(small_bytes).alias("small_bytes"),
            F.sum(ceil(small_bytes / TARGET_FILE_BYTES)).alias("files_after"),
        )
    )


def version_history(commits: DataFrame, file_actions: DataFrame) -> DataFrame:
    """Return each commit's added and removed file counts, and the table's resulting file, byte and record totals.

    To avoid joining every version to its files, each action is converted to a delta against the file's
    previous stats. A running sum of the deltas gives the totals at every version.
    """
    is_add = col("is_add")
    metrics = {
        "live_files": lit(1),
        "live_bytes": col("size_bytes"),
        "live_records": col("num_records"),
    }
    stats = struct(
        *(
            coalesce(when(is_add, value), lit(0)).alias(name)
            for name, value in metrics.items()
        )
    )
    events = _file_events(commits, file_actions).withColumn("after", stats)
    deltas = (
        with_lag(
            assign_counter_blocks(events, "version_no"),
            FILE_KEY,
            "version_no",
            col("after"),
            "before",
        )
        .groupBy("commit_id")
        .agg(
            count_if(is_add).alias("files_added"),
            count_if(~is_add).alias("files_removed"),
            *(
                expr(f"sum(after.{name} - coalesce(before.{name}, 0)) AS {name}_change")
                for name in metrics
            ),
        )
    )
    versions = (
        commits.select(
            "commit_id", *TABLE_KEY, "version_no", "committed_at", "operation_name"
        )
        .join(deltas, "commit_id", "left")
        .drop("commit_id")
        .fillna(0)
    )
    delta_columns = {name: f"{name}_change" for name in metrics}
    blocks = assign_counter_blocks(versions, "version_no")
    return with_running_sums(blocks, TABLE_KEY, ["version_no"], delta_columns).drop(
        *delta_columns.values()
    )


def expired_files(
    commits: DataFrame, file_actions: DataFrame, keep_versions: int = 2
) -> DataFrame:
    """Return previously added files that are not live in any of their table's last ``keep_versions`` versions.

    The files are only listed; deleting them is the storage owner's responsibility.
    """
    # Spark also applies the rank limit before the shuffle, so tables with many commits do not cause skew.
    version_rank = row_number().over(
        Window.partitionBy(*TABLE_KEY).orderBy(desc("version_no"))
    )
    oldest_retained = (
        commits.withColumn("recency", version_rank)
        .filter(col("recency") <= keep_versions)
        .groupBy(*TABLE_KEY)
        .agg(F.min("version_no").alias("oldest_kept"))
    )
    events = _file_events(commits, file_actions)
    latest_adds = (
        events.filter("is_add")
        .groupBy(*FILE_KEY)
        .agg(
            F.max("version_no").alias("last_added_version"),
            max_by("size_bytes", "version_no").alias("size_bytes"),
        )
    )
    removals = events.filter("NOT is_add").select(*FILE_KEY, "version_no")
    expired_removals = lookup_join(
        removals, oldest_retained, TABLE_KEY, "inner"
    ).filter("version_no <= oldest_kept")
    return (
        lookup_join(expired_removals, latest_adds, FILE_KEY, "inner")
        .filter("version_no > last_added_version")
        .groupBy(*FILE_KEY, "last_added_version")
        .agg(
            F.min("version_no").alias("removed_version"),
            first("size_bytes").alias("size_bytes"),
        )
    )


def expired_partitions(expired_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group one table's ``expired_files`` by its integer partition columns, taking the latest ``removed_version``."""
    partition_values = [
        regexp_extract("file_path", rf"/{re.escape(name)}=(-?\d+)/", 1)
        .try_cast("int")
        .alias(name)
        for name in partition_by
    ]
    return expired_df.groupBy(*partition_values).agg(
        F.max("removed_version").alias("removed_version")
    )


def restore_plan(
    commits: DataFrame, file_actions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each table's version as of a UTC timestamp, and a summary of the file changes needed to restore it.

    The metrics are null for tables that did not exist at that time.
    """
    version = col("version_no")
    within_cutoff = col("committed_at") <= lit(as_of.isoformat()).cast("timestamp_ntz")
    tables = commits.groupBy(*TABLE_KEY).agg(
        F.max(version).alias("current_version"),
        F.max(when(within_cutoff, version)).alias("target_version"),
    )
    version_up_to_target = when(version <= col("target_version"), version)
    live_at_current = col("live_now")
    live_at_target = coalesce("live_then", lit(False))
    metrics = {
        "files_to_restore": count_if(live_at_target & ~live_at_current),
        "files_to_remove": count_if(live_at_current & ~live_at_target),
        "bytes_after": F.sum(when(live_at_target, col("size_then"))),
    }
    changes = (
        lookup_join(_file_events(commits, file_actions), tables, TABLE_KEY, "inner")
        .groupBy(*FILE_KEY)
        .agg(
            max_by("is_add", version).alias("live_now"),
            max_by("is_add", version_up_to_target).alias("live_then"),
            max_by("size_bytes", version_up_to_target).alias("size_then"),
        )
        .groupBy(*TABLE_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    has_target_version = col("target_version").isNotNull()
    return tables.join(changes, TABLE_KEY, "left").withColumns(
        {name: when(has_target_version, coalesce(name, lit(0))) for name in metrics}
    )
