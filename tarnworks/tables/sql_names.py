"""Catalog entries that expose a table's current version to SQL users.

Each entry is a standard external Parquet table whose location is a glob of one version's folders, so any
Spark session sharing the catalog can query it without this library. A commit updates that location in a single
operation; the entry is recreated only when the schema or descriptions change.
"""

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from tarnworks.functions.names import quote_qualified_name, quote_literal
from tarnworks.tables.layout import SCAN_OPTIONS, build_folder_glob
from tarnworks.tables.version import Version

PATH_PROPERTY = "tarnworks.path"
COLUMNS_PROPERTY = "tarnworks.columns"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in properties.items()
    )


def comment_clause(description: str | None) -> str:
    """Return the COMMENT clause for a table, view or column, or an empty string if ``description`` is None."""
    return "" if description is None else f"COMMENT {quote_literal(description)}"


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    quoted_name = quote_qualified_name(name)
    return (
        dict(spark.sql(f"SHOW TBLPROPERTIES {quoted_name}").collect())
        if spark.catalog.tableExists(quoted_name)
        else {}
    )


def get_registered_path(spark: SparkSession, name: str) -> str | None:
    """Return the path registered under ``name``, or None if the name does not exist or is not a versioned table."""
    return _get_table_properties(spark, name).get(PATH_PROPERTY)


def _schema_with_comments(version: Version) -> StructType:
    column_metadata = {
        name: {"comment": comment}
        for name, comment in version.column_descriptions.items()
    }
    return StructType(
        [
            StructField(
                field.name, field.dataType, True, column_metadata.get(field.name)
            )
            for field in version.schema
        ]
    )


def _columns_digest(version: Version) -> str:
    return sha256(
        f"{_schema_with_comments(version).json()} {comment_clause(version.description)}".encode()
    ).hexdigest()


def create_catalog_entry(
    spark: SparkSession, name: str, table_path: str, version: Version
) -> None:
    """Create a catalog entry with the version's stored schema and descriptions."""
    spark.sql(
        f"CREATE TABLE {quote_qualified_name(name)} ({_schema_with_comments(version).toDDL()}) USING parquet "
        f"OPTIONS ({_format_properties(SCAN_OPTIONS | {'skipHiveMetadata': 'true'})}) "
        f"LOCATION {quote_literal(build_folder_glob(table_path, version.folders))} {comment_clause(version.description)} "
        f"TBLPROPERTIES ({_format_properties({PATH_PROPERTY: table_path, COLUMNS_PROPERTY: _columns_digest(version)})})"
    )


def advance(spark: SparkSession, name: str, table_path: str, version: Version) -> bool:
    """Sync a catalog entry to ``version``, however stale it is. Returns False if the name was dropped or reused."""
    properties = _get_table_properties(spark, name)
    if properties.get(PATH_PROPERTY) != table_path:
        return False
    if properties.get(COLUMNS_PROPERTY) == _columns_digest(version):
        spark.sql(
            f"ALTER TABLE {quote_qualified_name(name)} SET LOCATION {quote_literal(build_folder_glob(table_path, version.folders))}"
        )
    else:
        spark.sql(f"DROP TABLE {quote_qualified_name(name)}")
        create_catalog_entry(spark, name, table_path, version)
    return True
