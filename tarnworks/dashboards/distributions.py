"""Exact per-group distributions for histograms and box plots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, rint, when

from tarnworks.operators.frames import with_pushdown_barrier
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.ordered import order_statistics, count_values_in_blocks
from tarnworks.storage import materialize

QUARTILES = {"lower_quartile": 1, "median": 2, "upper_quartile": 3}

# Tukey's rule: whiskers extend at most this multiple of the interquartile range (IQR) beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def histogram(
    df: DataFrame, keys: Sequence[str], value: Column, bin_width: float
) -> DataFrame:
    """Compute ``value_count`` per group and bin ``[bin_start, bin_start + bin_width)``. Empty bins are omitted."""
    scaled_df = with_pushdown_barrier(
        df.select(*keys, (value / bin_width).alias("widths")), "widths"
    ).dropna(subset=["widths"])
    # Spark's floor returns a 64-bit integer, which would clamp very large values into one bin.
    rounded = rint("widths")
    bin_start = (
        when(rounded > col("widths"), rounded - 1).otherwise(rounded) * bin_width
    )
    return scaled_df.groupBy(*keys, bin_start.alias("bin_start")).agg(
        count("*").alias("value_count")
    )


def box_plot(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute nearest-rank quartiles, whiskers and the outlier count for each group.

    ``estimates.estimate_quantiles`` is cheaper when approximate quartiles are sufficient.
    """
    value_counts_df = count_values_in_blocks(
        with_pushdown_barrier(df.select(*keys, value.alias("value")), "value"),
        keys,
        "value",
    )
    ranks = {
        name: expr(f"(value_count * {quartile} + 3) div 4")
        for name, quartile in QUARTILES.items()
    }
    quartiles_df = materialize(
        order_statistics(value_counts_df, keys, "value", ranks), "boxes"
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    inlier_value = when(
        col("value").between(q1 - max_whisker_length, q3 + max_whisker_length),
        col("value"),
    )
    return (
        lookup_join(value_counts_df, quartiles_df, keys, "inner", null_safe=True)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(inlier_value).alias("lower_whisker"),
            F.max(inlier_value).alias("upper_whisker"),
            F.sum(when(inlier_value.isNull(), col("copies")).otherwise(0)).alias(
                "outlier_count"
            ),
        )
    )
