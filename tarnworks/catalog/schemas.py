"""Current table schemas and schema evolution history, derived from the commits that set a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_union,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from tarnworks.operators.ordered import assign_counter_blocks, with_lag


def _schema_commits(commits: DataFrame) -> DataFrame:
    return commits.filter(col("schema_fields").isNotNull())


def current_schemas(commits: DataFrame) -> DataFrame:
    """Return each table's latest ``schema_fields`` and ``partition_by``, with the ``schema_version``."""
    schema = struct(
        col("version_no").alias("schema_version"), "schema_fields", "partition_by"
    )
    latest = (
        _schema_commits(commits)
        .groupBy("table_path")
        .agg(max_by(schema, "version_no").alias("latest"))
    )
    return latest.select("table_path", "latest.*")


def current_columns(commits: DataFrame) -> DataFrame:
    """Return one row per column of each table's current schema, with its ordinal position."""
    is_partition = array_contains("partition_by", col("field.column_name"))
    return (
        current_schemas(commits)
        .select("*", posexplode("schema_fields").alias("position", "field"))
        .select(
            "table_path",
            (col("position") + 1).alias("ordinal"),
            "field.column_name",
            "field.data_type",
            coalesce(is_partition, lit(False)).alias("is_partition"),
            "schema_version",
        )
    )


def schema_changes(commits: DataFrame) -> DataFrame:
    """Return the columns ``added``, ``dropped`` or ``retyped`` between consecutive schema versions.

    Names and types are compared exactly, ignoring column order. For duplicate names, the first occurrence is used.
    """
    schemas = _schema_commits(commits).select(
        "table_path", "version_no", "schema_fields"
    )
    blocks = assign_counter_blocks(schemas, "version_no")
    schema_pairs = with_lag(
        blocks, ["table_path"], "version_no", col("schema_fields"), "old_fields"
    )

    def get_field(side: str, fields_col: str) -> Column:
        return get(
            fields_col,
            (array_position(f"{side}_names", col("column_name")) - 1).cast("int"),
        ).alias(side)

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "dropped")
        .when(~col("old.data_type").eqNullSafe(col("new.data_type")), "retyped")
    )
    return (
        schema_pairs.filter(col("old_fields").isNotNull())
        .withColumns(
            {
                "old_names": col("old_fields.column_name"),
                "new_names": col("schema_fields.column_name"),
            }
        )
        .withColumn("column_name", explode(array_union("old_names", "new_names")))
        .filter(col("column_name").isNotNull())
        .select(
            "table_path",
            "version_no",
            "column_name",
            get_field("old", "old_fields"),
            get_field("new", "schema_fields"),
        )
        .select(
            "table_path",
            "version_no",
            "column_name",
            change_type.alias("change_type"),
            col("old.data_type").alias("old_type"),
            col("new.data_type").alias("new_type"),
        )
        .filter(col("change_type").isNotNull())
    )
