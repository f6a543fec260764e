"""Predefined queries over documents, uploads and exports. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarnworks.datasets import read_dataset
from tarnworks.operators.inference import infer_types
from tarnworks.records.quotes import PARTITION_COLUMNS, cast_quotes
from tarnworks.sources.csv_files import (
    csv_writer,
    read_csv_by_position,
    replace_null_markers,
)
from tarnworks.sources.documents import (
    discover_fields,
    explode_item_offers,
    build_item_table,
)
from tarnworks.sources.uploads import parse_upload_lines
from tarnworks.storage import create_scratch_folder

SALES_COLUMNS = (
    "store_name",
    "sales_rep",
    "sale_date",
    "units_sold",
    "net_amount",
    "remark",
)


def documents_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten item documents into typed columns. Malformed documents are kept and flagged as invalid."""
    return build_item_table(read_dataset(spark, data_dir, "item_documents"))


def documents_unnest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode item documents into one row per offer."""
    return explode_item_offers(read_dataset(spark, data_dir, "item_documents"))


def document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field paths and JSON types in the item documents to help define a schema."""
    return discover_fields(read_dataset(spark, data_dir, "item_documents"), "doc_text")


def upload_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded sales file."""
    sales_df = parse_upload_lines(
        read_dataset(spark, data_dir, "upload_lines"), SALES_COLUMNS
    )
    return infer_types(
        replace_null_markers(sales_df, keep=["file_name"]), by=["file_name"]
    )


def stock_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export typed quotes as headerless CSV, overwrite them with a second export and read the result back."""
    quotes_df = cast_quotes(read_dataset(spark, data_dir, "stock_prices")).drop(
        *PARTITION_COLUMNS
    )
    export_dir = create_scratch_folder(spark, "export")
    writer = csv_writer(quotes_df, header=False).mode("overwrite")
    writer.save(export_dir)
    writer.save(export_dir)
    return read_csv_by_position(spark, export_dir, quotes_df.schema)
