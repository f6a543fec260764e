"""SQL MERGE for versioned tables: join-based updates, deletes and inserts in a single commit.

The merge condition is evaluated on the distinct values of the columns it references. The results are then joined
back to the rows with an equi-join that splits hot keys, regardless of the original condition.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from tarnworks.functions.names import column, quote_identifier
from tarnworks.operators.joins import Lookup, lookup_join, split_by_bitmap
from tarnworks.operators.sizing import fits_broadcast
from tarnworks.storage import materialize_temporarily
from tarnworks.tables.changes import (
    PendingVersion,
    count_by_folder,
    require_known_columns,
    rewrite_affected,
    rewrite_folders,
)
from tarnworks.tables.errors import TableError
from tarnworks.tables.layout import source_folder_column
from tarnworks.tables.version import Version
from tarnworks.tables.versioned import VersionedTable


@dataclass(frozen=True)
class MergeClause:
    """A merge ``WHEN`` clause. ``values`` holds the values to set or insert by column name, or None to delete."""

    values: Mapping[str, Column] | None
    condition: Column | bool = True


class _MergeSide:
    """The target or source of a merge, along with its columns referenced by the merge condition."""

    def __init__(self, rows: DataFrame, alias: str, on: Column):
        self.rows, self.alias = rows, alias
        condition = str(on).replace("``", "`")
        self._named = [
            name
            for name in rows.columns
            if re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", condition)
        ]

    def column(self, name: str) -> Column:
        return col(f"{quote_identifier(self.alias)}.{quote_identifier(name)}")

    def key(self) -> Column:
        """Combine the referenced columns, if any, into a struct that serves as a null-safe join key."""
        return struct(
            lit(None).cast("boolean").alias("_none"), *map(self.column, self._named)
        ).alias("_key")

    def keyed(self, rows: DataFrame) -> DataFrame:
        return rows.alias(self.alias).select("*", self.key())

    def distinct_values(self) -> DataFrame:
        counts_df = self.rows.groupBy(*map(column, self._named)).agg(
            count("*").alias("_copies")
        )
        return counts_df.filter("_copies > 0").alias(self.alias)


def _first_matching_clause(clauses: Sequence[MergeClause]) -> Column:
    index_exprs = [
        when(lit(clause.condition), index) for index, clause in enumerate(clauses)
    ]
    return coalesce(*index_exprs, lit(-1))


def _apply_clauses(
    rows: DataFrame,
    clauses: Sequence[MergeClause],
    schema: StructType,
    old_values: Mapping[str, Column],
) -> DataFrame:
    """Apply the first matching clause to each row. Unassigned columns fall back to ``old_values``."""
    clause_index = col("_clause")
    columns = []
    for field in schema:
        value = lit(old_values.get(field.name)).cast(field.dataType)
        for index, clause in enumerate(clauses):
            if field.name in (clause.values or {}):
                value = when(
                    clause_index == index,
                    clause.values[field.name].cast(field.dataType),
                ).otherwise(value)
        columns.append(value.alias(field.name))
    delete_indices = [
        index for index, clause in enumerate(clauses) if clause.values is None
    ]
    return (
        rows.withColumn("_clause", _first_matching_clause(clauses))
        .filter(~clause_index.isin(delete_indices))
        .select(*columns)
    )


def _find_matches(
    target: _MergeSide, source: _MergeSide, on: Column, with_rows: bool
) -> DataFrame:
    """Return each matched target key, along with its single matching source row if ``with_rows`` is set."""
    match_flag = lit(True).alias("_in_source")
    if not with_rows:
        return (
            target.distinct_values()
            .join(source.distinct_values(), on, "left_semi")
            .select(target.key(), match_flag)
        )
    matches_by_key = (
        target.distinct_values()
        .join(source.distinct_values(), on)
        .groupBy(target.key())
    )
    if (
        not matches_by_key.agg(F.sum(source.column("_copies")).alias("_matches"))
        .filter("_matches > 1")
        .isEmpty()
    ):
        raise TableError("A stored row matches more than one source row")
    joined_df = target.distinct_values().join(source.rows.alias(source.alias), on)
    return joined_df.select(
        target.key(), match_flag, *map(source.column, source.rows.columns)
    )


def _apply_target_changes(
    table: VersionedTable,
    base: Version,
    target: _MergeSide,
    matches_df: DataFrame,
    clauses: Sequence[MergeClause],
) -> PendingVersion:
    lookup = Lookup(matches_df, ["_key"], target.keyed(target.rows))
    old_values = {name: target.column(name) for name in base.schema.names}

    def filter_affected(rows: DataFrame) -> DataFrame:
        return lookup.join(target.keyed(rows)).filter(
            _first_matching_clause(clauses) >= 0
        )

    def apply_changes(rows: DataFrame) -> DataFrame:
        return _apply_clauses(
            lookup.join(target.keyed(rows)), clauses, base.schema, old_values
        )

    if fits_broadcast(matches_df):
        return rewrite_affected(table, base, filter_affected, apply_changes)

    # Shuffle only the columns needed to find affected rows, and record their locations. Other rows are copied as is.
    location_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    locations_df = target.rows.withColumns(
        {"_folder": source_folder_column(base.partition_by), "_place": location_hash}
    )
    with materialize_temporarily(
        filter_affected(locations_df).select("_folder", "_place"), "merge-hits"
    ) as affected_df:

        def rewrite_candidates(rows: DataFrame) -> DataFrame:
            candidates_df, unchanged_df = split_by_bitmap(
                rows.withColumn("_place", location_hash), affected_df, "_place"
            )
            return apply_changes(candidates_df).union(unchanged_df.drop("_place"))

        return rewrite_folders(
            table, base, *count_by_folder(base, affected_df), rewrite_candidates
        )


def merge(
    table: VersionedTable,
    source_df: DataFrame,
    on: Column,
    matched: Sequence[MergeClause] = (),
    not_matched: Sequence[MergeClause] = (),
    not_matched_by_source: Sequence[MergeClause] = (),
    aliases: tuple[str, str] = ("target", "source"),
) -> Version:
    """Merge ``source_df`` into a table. Conditions and values reference the target and source by their ``aliases``.

    If there are ``matched`` clauses, a target row that matches multiple source rows is rejected as ambiguous.
    For simple replacement by key, ``changes.upsert`` is cheaper and allows duplicate keys.
    """
    base = table.version()
    for clause in [*matched, *not_matched, *not_matched_by_source]:
        require_known_columns(base, clause.values or {})
    has_match = col("_in_source").isNotNull()
    target_clauses = [
        MergeClause(clause.values, has_match & clause.condition) for clause in matched
    ]
    target_clauses += [
        MergeClause(clause.values, ~has_match & clause.condition)
        for clause in not_matched_by_source
    ]

    pending = PendingVersion(base.folders)
    with materialize_temporarily(source_df, "merge-source") as materialized_df:
        target = _MergeSide(table.scan(base), aliases[0], on)
        source = _MergeSide(materialized_df, aliases[1], on)
        if target_clauses:
            with materialize_temporarily(
                _find_matches(target, source, on, with_rows=bool(matched)),
                "merge-partners",
            ) as matches_df:
                pending = _apply_target_changes(
                    table, base, target, matches_df.alias(source.alias), target_clauses
                )
        if not_matched:
            unmatched_keys_df = (
                source.distinct_values()
                .join(target.distinct_values(), on, "left_anti")
                .select(source.key())
            )
            unmatched_df = lookup_join(
                source.keyed(source.rows), unmatched_keys_df, ["_key"], "left_semi"
            )
            inserts_df = _apply_clauses(
                unmatched_df.filter(_first_matching_clause(not_matched) >= 0),
                not_matched,
                base.schema,
                {},
            )
            pending = pending.plus(table.stage(inserts_df, base))
    return table.commit(
        base, "MERGE", **vars(pending), parameters={"condition": str(on)}
    )
