"""Preconfigured entry points for the transaction jobs.

Each takes a session and a data directory, builds its tables in a new scratch directory, and returns the stored result.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tarnworks.datasets import read_dataset
from tarnworks.functions.periods import period_start
from tarnworks.operators.frames import union_all, union_labelled
from tarnworks.plans.account_history import AccountHistory
from tarnworks.plans.deliveries import (
    iter_deliveries,
    load_passing_deliveries,
    merge_deliveries,
    preview_new_keys,
)
from tarnworks.plans.sql_models import SqlModel, build_sql_models
from tarnworks.records.transactions import (
    EXCLUDED_USERS,
    KEY,
    clean_silver,
    customers_gold,
    line_total,
    silver_model,
    total_spend,
)
from tarnworks.session import map_concurrently
from tarnworks.storage import create_scratch_folder
from tarnworks.tables.changes import compact, delete_keys
from tarnworks.tables.registry import allocate_scratch_schema
from tarnworks.tables.versioned import VersionedTable, create_scratch_table

log = logging.getLogger(__name__)

LAYER_NAMES = {}

# One row for the latest version of each transaction, plus basket statistics by country.
BASKET_MODELS = (
    SqlModel(
        "baskets",
        """WITH sent AS (
               SELECT transaction_id, delivery_no, min(country) AS country, count(*) AS line_count,
                      sum(number_of_items_purchased * cost_per_item) AS spend
               FROM arriving_lines WHERE transaction_id IS NOT NULL GROUP BY transaction_id, delivery_no)
           SELECT transaction_id, max_by(country, delivery_no) AS country,
                  max_by(line_count, delivery_no) AS line_count, max_by(spend, delivery_no) AS spend
           FROM sent GROUP BY transaction_id""",
        stored_as="merge",
        key=KEY,
        not_null=[KEY],
        unique=[KEY],
    ),
    SqlModel(
        "country_baskets",
        """SELECT country, count(*) AS basket_count, avg(line_count) AS mean_lines, avg(spend) AS mean_spend
           FROM {baskets} GROUP BY country""",
        stored_as="view",
    ),
)


def _read_initial_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "transaction_data")


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "transaction_deliveries")


def create_silver_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Create a silver table with the initial extract as version 0."""
    silver = create_scratch_table(spark, "silver")
    silver.overwrite(clean_silver(_read_initial_extract(spark, data_dir)))
    return silver


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-customer totals directly from the raw data, without persisting any layer."""
    return customers_gold(
        clean_silver(read_dataset(spark, data_dir, "transaction_data"))
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after merging each delivery into silver and recomputing only the affected customers."""
    silver = create_silver_table(spark, data_dir)
    gold = create_scratch_table(spark, "gold")
    merge_deliveries(silver, _read_deliveries(spark, data_dir), gold)
    return gold.read()


def new_keys_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and transactions that an insert-only load would add from each delivery."""
    return preview_new_keys(
        read_dataset(spark, data_dir, "transaction_data"),
        _read_deliveries(spark, data_dir),
    )


def deliveries_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each cleaned delivery to a table, compact its small files, and return its rows."""
    table = create_scratch_table(spark, "deliveries")
    cleaned_df = clean_silver(_read_deliveries(spark, data_dir))
    table.overwrite(cleaned_df.drop("delivery_no").limit(0))
    for _, delivery_df in iter_deliveries(cleaned_df):
        table.append(delivery_df)
    compact(table)
    return table.read()


def deliveries_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only deliveries with no null transaction IDs into bronze, and return the outcome of every delivery."""
    bronze = create_scratch_table(spark, "bronze")
    results = create_scratch_table(spark, "outcomes")
    bronze.overwrite(_read_initial_extract(spark, data_dir))
    return load_passing_deliveries(bronze, _read_deliveries(spark, data_dir), results)


def transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after upserting all deliveries, keeping the latest version of each transaction."""
    silver = create_silver_table(spark, data_dir)
    merge_deliveries(silver, _read_deliveries(spark, data_dir))
    return silver.read()


def accounts_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed one delivery at a time and return all account validity periods."""
    history = AccountHistory(spark, create_scratch_folder(spark, "account-history"))
    history.start(read_dataset(spark, data_dir, "user_accounts"))
    for _, changes_df in iter_deliveries(
        read_dataset(spark, data_dir, "account_changes")
    ):
        history.load(changes_df)
    return history.table.read()


def closed_accounts_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete closed accounts' rows from silver, and report monthly before/after row counts and remaining spend."""
    silver = create_silver_table(spark, data_dir)
    closed_accounts_df = read_dataset(spark, data_dir, "user_accounts").filter(
        col("closed_at").isNotNull()
    )
    delete_version_no = delete_keys(silver, closed_accounts_df, ["user_id"]).version_no
    is_after_delete = col("version_no") == delete_version_no
    return (
        silver.read_versions([delete_version_no - 1, delete_version_no])
        .groupBy(period_start(col("transaction_time"), "month").alias("month_start"))
        .agg(
            count_if(~is_after_delete).alias("rows_before"),
            count_if(is_after_delete).alias("rows_after"),
            F.sum(when(is_after_delete, line_total())).alias("spend_after"),
        )
    )
