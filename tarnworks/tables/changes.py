"""Copy-on-write deletes, updates and upserts for versioned tables.

Each operation first finds the folders containing affected rows, reading only the columns needed to identify them.
Only those folders are rewritten; the new version shares all others with the previous version.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tarnworks.functions.names import column
from tarnworks.operators.joins import Lookup, distinct_keys, semi_join
from tarnworks.storage import materialize_temporarily
from tarnworks.tables.errors import SchemaMismatch
from tarnworks.tables.layout import source_folder_column, parse_folder_tags
from tarnworks.tables.version import Folders, Version, sum_folder_stats, exclude_folders
from tarnworks.tables.versioned import VersionedTable, rebalance_by_partition

Transform = Callable[[DataFrame], DataFrame]

# Spark estimates that opening a file costs as much as reading this many bytes.
SMALL_FILE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class PendingVersion:
    """The folders and row change counts of an uncommitted version."""

    folders: Folders
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0

    def plus(self, new_folders: Folders) -> Self:
        """Return a copy with ``new_folders`` added and their rows counted as inserts."""
        return replace(
            self,
            folders=self.folders | new_folders,
            rows_inserted=self.rows_inserted + sum_folder_stats(new_folders).row_count,
        )


def count_by_folder(base: Version, rows: DataFrame) -> tuple[Folders, int]:
    """Return the folders of ``base`` referenced by the ``_folder`` column, and the total count of ``rows``."""
    row_counts = dict(rows.groupBy("_folder").count().collect())
    return {name: base.folders[name] for name in row_counts}, sum(row_counts.values())


def find_affected(
    table: VersionedTable, base: Version, filter_affected: Transform
) -> tuple[Folders, int]:
    """Return the folders containing rows selected by ``filter_affected``, and the number of selected rows."""
    return count_by_folder(
        base,
        filter_affected(
            table.scan(base).withColumn(
                "_folder", source_folder_column(base.partition_by)
            )
        ),
    )


def rewrite_affected(
    table: VersionedTable,
    base: Version,
    filter_affected: Transform,
    rewrite: Transform,
    in_place: bool = False,
) -> PendingVersion:
    """Rewrite folders with rows selected by ``filter_affected``. ``rewrite`` must update or drop only those rows.

    Set ``in_place`` to skip the shuffle when ``rewrite`` moves no rows between tasks or partitions.
    """
    return rewrite_folders(
        table, base, *find_affected(table, base, filter_affected), rewrite, in_place
    )


def rewrite_folders(
    table: VersionedTable,
    base: Version,
    affected_folders: Folders,
    affected_count: int,
    rewrite: Transform,
    in_place: bool = False,
) -> PendingVersion:
    """Rewrite folders as in ``rewrite_affected``, given precomputed affected folders and affected row count."""
    if not affected_folders:
        return PendingVersion(base.folders)
    output_df = rebalance_by_partition(
        rewrite(table.scan(base, affected_folders)),
        [] if in_place else base.partition_by,
    )
    new_folders = table.write_files(output_df, base.partition_by)
    deleted_count = (
        sum_folder_stats(affected_folders).row_count
        - sum_folder_stats(new_folders).row_count
    )
    return PendingVersion(
        exclude_folders(base.folders, affected_folders) | new_folders,
        rows_updated=affected_count - deleted_count,
        rows_deleted=deleted_count,
    )


def _to_column(value: str | Column) -> Column:
    return expr(value) if isinstance(value, str) else value


def require_known_columns(version: Version, names: Iterable[str]) -> None:
    """Raise ``SchemaMismatch`` if any of the named columns is missing from the table schema."""
    if unknown := set(names) - set(version.schema.names):
        raise SchemaMismatch(f"The table has no column {', '.join(sorted(unknown))}")


def delete_where(
    table: VersionedTable, condition: str | Column, alias: str = "target"
) -> Version:
    """Delete rows where ``condition`` is true. Rows where it evaluates to null are retained.

    A correlated subquery in the condition can reference the current row through ``alias``.
    """
    base = table.version()
    predicate = _to_column(condition)
    pending = rewrite_affected(
        table,
        base,
        lambda df: df.alias(alias).filter(predicate),
        lambda df: df.alias(alias).filter(~coalesce(predicate, lit(False))),
        in_place=True,
    )
    return table.commit(
        base, "DELETE", **vars(pending), parameters={"condition": str(condition)}
    )


def update_where(
    table: VersionedTable,
    condition: str | Column,
    assignments: Mapping[str, str | Column],
    alias: str = "target",
) -> Version:
    """Update rows where ``condition`` is true. All assignments are evaluated against the original row."""
    base = table.version()
    predicate = _to_column(condition)
    require_known_columns(base, assignments)
    new_values = {
        name: when(
            predicate, _to_column(value).cast(base.schema[name].dataType)
        ).otherwise(column(name))
        for name, value in assignments.items()
    }
    pending = rewrite_affected(
        table,
        base,
        lambda df: df.alias(alias).filter(predicate),
        lambda df: df.alias(alias).withColumns(new_values),
        in_place=set(assignments).isdisjoint(base.partition_by),
    )
    set_clause = ", ".join(f"{name} = {value}" for name, value in assignments.items())
    return table.commit(
        base,
        "UPDATE",
        **vars(pending),
        parameters={"condition": str(condition), "set": set_clause},
    )


def _remove_matching_keys(
    table: VersionedTable, base: Version, keys_df: DataFrame, null_safe: bool = False
) -> PendingVersion:
    lookup = Lookup(keys_df, keys_df.columns, table.scan(base), null_safe)
    return rewrite_affected(
        table,
        base,
        lambda df: lookup.join(df, "left_semi"),
        lambda df: lookup.join(df, "left_anti"),
    )


def delete_keys(
    table: VersionedTable, source_df: DataFrame, keys: Sequence[str]
) -> Version:
    """Delete rows whose key appears in ``source_df``. Null keys never match."""
    base = table.version()
    pending = _remove_matching_keys(table, base, distinct_keys(source_df, keys))
    return table.commit(
        base, "DELETE", **vars(pending), parameters={"keys": json.dumps(list(keys))}
    )


def upsert(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    inputs: Mapping[str, str] | None = None,
) -> Version:
    """Upsert rows in a single commit, replacing all existing rows with a matching key and inserting the rest.

    Both sides may contain duplicate keys. Null keys never match, so those rows are always inserted.
    """
    base = table.latest()
    if base is None:
        return table.overwrite(rows, inputs=inputs)
    # Stage the source rows first to compute them only once and determine whether their keys can be broadcast.
    staged_folders = table.stage(rows, base)
    source_keys_df = distinct_keys(table.scan(base, staged_folders), keys).withColumn(
        "_replaced", lit(1)
    )
    lookup = Lookup(source_keys_df, keys, table.scan(base))
    affected_folders, replaced_count = find_affected(
        table, base, lambda df: lookup.join(df, "left_semi")
    )
    flagged_df = lookup.join(table.scan(base, affected_folders)).fillna(
        0, ["_replaced"]
    )
    new_folders = table.write_files(
        rebalance_by_partition(flagged_df, base.partition_by),
        base.partition_by,
        ["_replaced"],
    )
    rewritten_base_folders = (
        exclude_folders(base.folders, affected_folders) | new_folders
    )
    retained_folders = exclude_folders(
        rewritten_base_folders,
        {name for name in new_folders if parse_folder_tags(name) == [1]},
    )
    return table.commit(
        base,
        "MERGE",
        **vars(
            PendingVersion(retained_folders, rows_deleted=replaced_count).plus(
                staged_folders
            )
        ),
        base_folders=rewritten_base_folders,
        parameters={"keys": json.dumps(list(keys))},
        inputs=base.inputs | dict(inputs or {}),
    )


def keep_latest(
    table: VersionedTable,
    rows: DataFrame,
    key: str,
    sequence_col: str,
    inputs: Mapping[str, str] | None = None,
) -> Version:
    """Merge rows, retaining only those with the highest ``sequence_col`` value per key, including ties.

    Unlike ``upsert``, the result does not depend on batch boundaries or arrival order. Rows with a
    null key are always retained. ``sequence_col`` must not contain nulls.
    """
    base = table.latest()
    source_df = rows.select(key, sequence_col)
    target_df = (
        table.scan(base).select(key, sequence_col) if base else source_df.limit(0)
    )
    candidates_df = source_df.filter(column(key).isNotNull()).unionByName(
        semi_join(target_df, source_df, [key])
    )
    is_stale = coalesce(column(sequence_col) < col("_highest"), lit(False))
    with materialize_temporarily(
        candidates_df.groupBy(key).agg(F.max(sequence_col).alias("_highest")), "highest"
    ) as max_sequence_df:
        lookup = Lookup(max_sequence_df, [key], target_df.unionByName(source_df))

        def filter_latest(df: DataFrame) -> DataFrame:
            return lookup.join(df).filter(~is_stale).drop("_highest")

        if base is None:
            return table.overwrite(filter_latest(rows), inputs=inputs)
        pending = rewrite_affected(
            table, base, lambda df: lookup.join(df).filter(is_stale), filter_latest
        )
        pending = pending.plus(table.stage(filter_latest(rows), base))
    parameters = {"keys": json.dumps([key]), "sequence": sequence_col}
    return table.commit(
        base,
        "MERGE",
        **vars(pending),
        parameters=parameters,
        inputs=base.inputs | dict(inputs or {}),
    )


def replace_groups(
    table: VersionedTable,
    group_keys_df: DataFrame,
    rows: DataFrame,
    inputs: Mapping[str, str] | None = None,
) -> Version:
    """Replace the existing rows of the given groups with recomputed rows in a single commit.

    ``group_keys_df`` holds the distinct group keys, which are matched with null-safe equality. Groups with no
    recomputed rows are deleted.
    """
    base = table.version()
    pending = _remove_matching_keys(table, base, group_keys_df, null_safe=True).plus(
        table.stage(rows, base)
    )
    parameters = {"keys": json.dumps(group_keys_df.columns)}
    return table.commit(
        base,
        "MERGE",
        **vars(pending),
        parameters=parameters,
        inputs=base.inputs | dict(inputs or {}),
    )


def compact(table: VersionedTable, threshold_bytes: int = SMALL_FILE_BYTES) -> Version:
    """Compact folders of small files left by frequent appends into larger files without changing any rows."""
    base = table.version()
    small_file_folders = {
        name: stats
        for name, stats in base.folders.items()
        if stats.size_bytes < stats.file_count * threshold_bytes
    }
    compacted_folders = table.write_files(
        table.scan(base, small_file_folders).hint("rebalance", *base.partition_by),
        base.partition_by,
    )
    folders = exclude_folders(base.folders, small_file_folders) | compacted_folders
    parameters = {"smaller_than": str(threshold_bytes)}
    return table.commit(
        base, "COMPACT", folders=folders, base_folders=folders, parameters=parameters
    )
