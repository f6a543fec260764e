"""Load daily stock quote files into tables and register them for SQL access."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tarnworks.functions.names import quote_qualified_name
from tarnworks.operators.frames import union_labelled
from tarnworks.operators.profile import count_non_nulls
from tarnworks.records.quotes import (
    PARTITION_COLUMNS,
    cast_quotes,
    rename_quote_columns,
)
from tarnworks.sources.csv_files import CsvReader, read_csv_inferred
from tarnworks.sources.external import create_external_table
from tarnworks.sources.large_csv import FILE
from tarnworks.storage import materialize
from tarnworks.tables import registry
from tarnworks.tables.versioned import VersionedTable, build_lineage_inputs


def read_quote_files(
    spark: SparkSession, csv_path: str, reader: CsvReader = CsvReader()
) -> DataFrame:
    """Read quote files as strings and rename the columns to match the stock table."""
    return rename_quote_columns(reader.read(spark, csv_path), FILE)


def load_stock_table(
    spark: SparkSession,
    csv_path: str,
    name: str,
    location: str,
    reader: CsvReader = CsvReader(),
) -> VersionedTable:
    """Load quote files into a typed table partitioned by year and month, and register it.

    ``name`` has the form ``schema.table``. The table is stored under ``location``, where the schema is
    created if it does not exist.
    """
    schema, table_name = name.split(".")
    table = VersionedTable(spark, f"{location}/{table_name}")
    quotes_df = cast_quotes(read_quote_files(spark, csv_path, reader))
    table.overwrite(
        quotes_df,
        PARTITION_COLUMNS,
        replace_schema=True,
        inputs=build_lineage_inputs(spark, csv_path),
    )
    registry.create_schema(spark, schema, location)
    registry.register_table(table, name, exist_ok=True)
    return table


def register_and_copy(
    spark: SparkSession,
    csv_path: str,
    name: str,
    location: str,
    copy_name: str,
    reader: CsvReader = CsvReader(),
) -> None:
    """Reload a table from CSV files with an inferred schema, register it, and recreate a full copy."""
    schema, table_name = name.split(".")
    table = VersionedTable(spark, f"{location}/{table_name}")
    registry.drop_table_or_view(spark, name)
    df = read_csv_inferred(spark, csv_path, reader=reader)
    version = table.overwrite(
        df, replace_schema=True, inputs=build_lineage_inputs(spark, csv_path)
    )
    registry.create_schema(spark, schema, location)
    registry.register_table(table, name)
    registry.drop_table_or_view(spark, copy_name)
    registry.create_table_as(
        copy_name,
        spark.table(quote_qualified_name(name)),
        inputs={table.path: str(version.version_no)},
    )


def catalogue_with_counts(spark: SparkSession, schema: str) -> DataFrame:
    """List a schema's columns from the catalog, with table row counts and per-column non-null counts."""
    counts_by_table = {
        table: count_non_nulls(
            spark.table(quote_qualified_name(f"{schema}.{table}"))
        ).drop("data_type")
        for table in registry.list_tables(spark, schema)
    }
    return registry.list_columns(spark, schema).join(
        union_labelled("table_name", counts_by_table), ["table_name", "column_name"]
    )


def totals_by_format(
    spark: SparkSession, schema: str, paths: Mapping[str, str], table_schema: StructType
) -> DataFrame:
    """Compare yearly totals of the typed quotes across file formats, using one external table per format.

    The directories must be partitioned by ``trade_year``. The tables are dropped afterwards; their files are kept.
    """
    table_names = {
        file_format: f"{schema}.quotes_{file_format}" for file_format in paths
    }
    for file_format, name in table_names.items():
        create_external_table(
            spark, name, paths[file_format], file_format, table_schema, ["trade_year"]
        )
    dfs_by_format = {
        file_format: spark.table(quote_qualified_name(name))
        for file_format, name in table_names.items()
    }
    totals_df = (
        union_labelled("file_format", dfs_by_format)
        .groupBy("file_format", "trade_year")
        .agg(
            count("*").alias("row_count"),
            count("close_price").alias("close_count"),
            F.sum("close_price").alias("close_sum"),
            F.sum("volume").alias("total_volume"),
        )
    )
    result_df = materialize(totals_df, "format-totals")
    for name in table_names.values():
        registry.drop_table_or_view(spark, name)
    return result_df
