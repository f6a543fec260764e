"""Outlier detection using value bounds learned from trusted reference data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tarnworks.operators.joins import lookup_join
from tarnworks.operators.ordered import order_statistics, count_values_in_blocks


def learn_bounds(
    df: DataFrame, key: str, value_col: str, num_quantiles: int = 20
) -> DataFrame:
    """Compute exact lower and upper quantile bounds for each key with at least ``num_quantiles`` non-null values.

    With n values and k = ceil(n / ``num_quantiles``), the bounds are the k-th smallest and k-th largest values.
    """
    count = col("value_count")
    k = expr(f"(value_count + {num_quantiles - 1}) div {num_quantiles}")
    blocks_df = count_values_in_blocks(df.dropna(subset=[key]), [key], value_col)
    bounds_df = order_statistics(
        blocks_df, [key], value_col, {"lower_bound": k, "upper_bound": count - k + 1}
    )
    return bounds_df.filter(count >= num_quantiles).withColumnRenamed(
        "value_count", "train_count"
    )


def check_bounds(
    df: DataFrame, bounds_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Return the learned bounds with per-key counts of checked and out-of-bounds rows."""
    is_outlier = ~col(value_col).between(col("lower_bound"), col("upper_bound"))
    counts_df = (
        lookup_join(df.select(key, value_col), bounds_df, [key], "inner")
        .groupBy(key)
        .agg(
            F.count(value_col).alias("checked_lines"),
            count_if(is_outlier).alias("outside_lines"),
        )
    )
    return bounds_df.join(counts_df, key, "left").fillna(
        0, ["checked_lines", "outside_lines"]
    )
