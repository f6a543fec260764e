"""Input datasets for the predefined queries, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

RAW_TRANSACTION_SCHEMA = (
    "user_id string, transaction_id string, transaction_time string, item_code string, "
    "item_description string, number_of_items_purchased string, cost_per_item string, country string"
)

SCHEMAS = {
    "transaction_data": RAW_TRANSACTION_SCHEMA,
    "transaction_deliveries": f"delivery_no int, {RAW_TRANSACTION_SCHEMA}",
    "stock_prices": (
        "ticker string, trade_date string, open_price string, high_price string, low_price string, "
        "close_price string, volume string, adj_close string"
    ),
    "upload_lines": "file_name string, line_no bigint, line_text string",
    "user_accounts": (
        "user_id string, display_name string, account_tier string, home_country string, "
        "credit_limit decimal(12,2), newsletter boolean, created_at timestamp_ntz, closed_at timestamp_ntz"
    ),
    "account_changes": (
        "change_seq bigint, delivery_no int, user_id string, change_type string, changed_at timestamp_ntz, "
        "display_name string, account_tier string, home_country string, credit_limit decimal(12,2), newsletter boolean"
    ),
    "item_documents": "doc_id bigint, doc_text string",
    "lineage_edges": "job_name string, source_path string, target_path string, declared_at timestamp_ntz",
    "table_commits": (
        "commit_id bigint, table_path string, version_no bigint, committed_at timestamp_ntz, "
        "operation_name string, schema_fields array<struct<column_name: string, data_type: string>>, "
        "partition_by array<string>"
    ),
    "table_file_actions": (
        "commit_id bigint, file_path string, action_type string, size_bytes bigint, num_records bigint"
    ),
    "quality_rules": (
        "rule_id bigint, suite_name string, dataset_name string, check_type string, field_name string, "
        "min_value double, max_value double, value_set array<string>"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
