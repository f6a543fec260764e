"""Manage schemas, tables and views in the catalog. Drops remove catalog entries but never delete data."""

import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tarnworks.functions.names import (
    quote_qualified_name,
    quote_identifier,
    quote_literal,
)
from tarnworks.session import create_small_dataframe
from tarnworks.storage import create_scratch_folder
from tarnworks.tables import sql_names
from tarnworks.tables.errors import NameTaken, SchemaMismatch, TableError
from tarnworks.tables.sql_names import comment_clause
from tarnworks.tables.versioned import VersionedTable


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema if it does not exist, with new tables stored under ``location``."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION {quote_literal(location)}"
    )


def allocate_scratch_schema(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Return a unique schema name and a new scratch folder for it, without creating the schema."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}", create_scratch_folder(spark, prefix)


def drop_schema(spark: SparkSession, schema: str, cascade: bool = False) -> None:
    """Drop a schema if it exists. Raises ``TableError`` if it has tables or views and ``cascade`` is not set."""
    quoted_schema = quote_identifier(schema)
    if not spark.catalog.databaseExists(quoted_schema):
        return
    table_names = list_tables(spark, schema)
    if table_names and not cascade:
        raise TableError(f"Schema {schema} still holds {', '.join(table_names)}")
    for table_name in table_names:
        _get_droppable_object_type(spark, f"{schema}.{table_name}")
    # Spark recursively deletes a dropped schema's location, so point the schema at an empty folder first.
    spark.sql(
        f"ALTER SCHEMA {quoted_schema} SET LOCATION {quote_literal(create_scratch_folder(spark, 'dropped-schema'))}"
    )
    for table_name in table_names:
        drop_table_or_view(spark, f"{schema}.{table_name}")
    spark.sql(f"DROP SCHEMA {quoted_schema}")


def name_exists(spark: SparkSession, name: str) -> bool:
    """Return whether a table or view with this ``schema.table`` name exists."""
    return spark.catalog.tableExists(quote_qualified_name(name))


def register_table(table: VersionedTable, name: str, exist_ok: bool = False) -> None:
    """Register an existing table in the catalog, exposing its stored schema and current version to SQL.

    Raises ``NameTaken`` if the name exists, unless ``exist_ok`` is set and it already refers to this table. In that
    case the entry is synced with any commits it missed because the writer crashed or used another catalog.
    """
    spark, version = table.spark, table.version()
    if not name_exists(spark, name):
        table.folder.create(f"names/{quote(name, safe='')}")
        sql_names.create_catalog_entry(spark, name, table.path, version)
    elif not (exist_ok and sql_names.advance(spark, name, table.path, version)):
        raise NameTaken(f"The name {name} is taken")


def get_registered_table(spark: SparkSession, name: str) -> VersionedTable:
    """Return the versioned table registered under ``name``."""
    path = sql_names.get_registered_path(spark, name)
    if path is None:
        raise TableError(f"{name} is not a registered versioned table")
    return VersionedTable(spark, path)


def _get_droppable_object_type(spark: SparkSession, name: str) -> str:
    table_type = spark.catalog.getTable(quote_qualified_name(name)).tableType
    if table_type == "MANAGED":
        raise TableError(
            f"{name} is a managed table: dropping it would delete its data"
        )
    return "TABLE" if table_type == "EXTERNAL" else "VIEW"


def drop_table_or_view(spark: SparkSession, name: str) -> None:
    """Drop a table or view if it exists. Managed tables are rejected because Spark would delete their data."""
    if name_exists(spark, name):
        spark.sql(
            f"DROP {_get_droppable_object_type(spark, name)} IF EXISTS {quote_qualified_name(name)}"
        )


def create_table_as(
    name: str,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    inputs: Mapping[str, str] | None = None,
) -> VersionedTable:
    """Save a DataFrame as a new versioned table under its schema's location. Raises ``NameTaken`` if the name exists."""
    spark = df.sparkSession
    if name_exists(spark, name):
        raise NameTaken(f"The name {name} is taken")
    schema, table_name = name.rsplit(".", 1)
    location = spark.catalog.getDatabase(quote_qualified_name(schema)).locationUri
    # A dropped table with the same name leaves its data behind, so the new table needs a unique path.
    table = VersionedTable(spark, f"{location}/{table_name}-{uuid.uuid4().hex[:12]}")
    table.overwrite(df, partition_by, inputs=inputs)
    register_table(table, name)
    return table


def create_view_as(
    spark: SparkSession,
    name: str,
    query: str,
    description: str | None = None,
    column_descriptions: Mapping[str, str] | None = None,
) -> None:
    """Create or replace a view with optional comments. It stores no rows and reflects changes to its base tables."""
    columns_clause = ""
    if column_descriptions:
        column_names = spark.sql(query).columns
        if unknown_columns := column_descriptions.keys() - column_names:
            raise SchemaMismatch(
                f"{name} has no column {', '.join(sorted(unknown_columns))} to describe"
            )
        columns_clause = f"({', '.join(f'{quote_identifier(column)} {comment_clause(column_descriptions.get(column))}' for column in column_names)})"
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_qualified_name(name)} {columns_clause} {comment_clause(description)} AS {query}"
    )


def list_tables(spark: SparkSession, schema: str) -> list[str]:
    """Return the sorted names of a schema's tables and views, excluding temporary views."""
    rows = spark.sql(f"SHOW TABLES IN {quote_identifier(schema)}").collect()
    return sorted(row.tableName for row in rows if not row.isTemporary)


def list_columns(spark: SparkSession, schema: str) -> DataFrame:
    """Return catalog metadata for every column of a schema's tables and views."""
    columns = [
        (table_name, field.name, ordinal, field.dataType.simpleString())
        for table_name in list_tables(spark, schema)
        for ordinal, field in enumerate(
            spark.table(quote_qualified_name(f"{schema}.{table_name}")).schema, start=1
        )
    ]
    return create_small_dataframe(
        spark,
        columns,
        "table_name string, column_name string, ordinal int, data_type string",
    )
