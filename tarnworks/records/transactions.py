"""Bronze, silver and gold DataFrame transformations for transaction line items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from tarnworks.functions.names import snake_case
from tarnworks.functions.parsing import parse_columns
from tarnworks.functions.periods import period_start

KEY = "transaction_id"
QUANTITY = "number_of_items_purchased"
COST = "cost_per_item"
MONTH = "transaction_month"

# The point-of-sale sentinel ID for anonymous customers, and its replacement in silver.
ANONYMOUS_ID = "-1"
UNKNOWN_USER = "Unknown"

# Users excluded from the filtered silver model.
EXCLUDED_USERS = ("364791",)

# Data types of the non-string silver columns.
SILVER_TYPES = {"transaction_time": "timestamp_ntz", QUANTITY: "int", COST: "double"}


def with_standard_names(df: DataFrame) -> DataFrame:
    """Normalize column names to snake_case, so that both ``UserId`` and ``user_id`` style headers are accepted."""
    return df.toDF(*map(snake_case, df.columns))


def clean_silver(bronze: DataFrame) -> DataFrame:
    """Relabel anonymous users and cast time, quantity and cost. Unparseable values become null; no rows are dropped."""
    user_id = when(col("user_id") == ANONYMOUS_ID, UNKNOWN_USER).otherwise(
        col("user_id")
    )
    return with_standard_names(bronze).withColumns(
        {"user_id": user_id, **parse_columns(SILVER_TYPES)}
    )


def with_month(silver: DataFrame) -> DataFrame:
    """Add the first day of the transaction month, used as the partition column for large silver tables."""
    return silver.withColumn(MONTH, period_start(col("transaction_time"), "month"))


def with_float_cost(silver: DataFrame) -> DataFrame:
    """Downcast the cost to a 32-bit float to match the SQL models."""
    return silver.withColumn(COST, col(COST).cast("float"))


def exclude_users(
    bronze: DataFrame, user_ids: Sequence[str] = EXCLUDED_USERS
) -> DataFrame:
    """Filter out the given users. As with SQL ``NOT IN``, a non-empty list also drops rows with a null ``user_id``."""
    return bronze.filter(~col("user_id").isin(*user_ids)) if user_ids else bronze


def silver_model(
    bronze: DataFrame, excluded_users: Sequence[str] = EXCLUDED_USERS
) -> DataFrame:
    """Build silver as the SQL models define it, with excluded users removed and the cost cast to float."""
    return with_float_cost(clean_silver(exclude_users(bronze, excluded_users)))


def line_total() -> Column:
    """Return quantity times cost for a silver line item as a double, or null if either is null."""
    return col(QUANTITY) * col(COST).cast("double")


def line_count() -> Column:
    """Return the ``line_count`` metric: the number of line items, including duplicates."""
    return count("*").alias("line_count")


def total_spend() -> Column:
    """Return the ``total_spend`` metric: the sum of non-null line totals."""
    return F.sum(line_total()).alias("total_spend")


def user_count() -> Column:
    """Return the ``user_count`` metric: the exact number of distinct users."""
    return count_distinct("user_id").alias("user_count")


def customers_gold(silver: DataFrame) -> DataFrame:
    """Aggregate spend and purchases per customer. Despite its name, ``avg_spend_per_transaction`` is per line item.

    Spark aggregates by user and item first, which spreads the heavily skewed anonymous user across all tasks.
    """
    return silver.groupBy("user_id").agg(
        total_spend(),
        avg(line_total()).alias("avg_spend_per_transaction"),
        F.sum(QUANTITY).alias("total_items_purchased"),
        count_distinct("item_code").alias("distinct_items_purchased"),
    )
