"""Order-dependent calculations that avoid processing an unbounded group in a single task.

A standard window sorts each group in one task. This module splits each group into *blocks*, contiguous ranges
of its sort order. Windows run within each block, and one summary row per block propagates results across blocks.

Prepare the input with ``assign_counter_blocks`` or ``assign_range_blocks``.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    floor,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    when,
)

from tarnworks.storage import materialize

BLOCK = "_block"
NUMBERS_PER_BLOCK = 16_384


def assign_counter_blocks(
    df: DataFrame, counter_col: str, size: int = NUMBERS_PER_BLOCK
) -> DataFrame:
    """Assign blocks from an integer column, such as a version number, that is unique within each group."""
    return materialize(df.withColumn(BLOCK, floor(F.col(counter_col) / size)), "blocks")


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign evenly sized blocks for any sort order using range partitioning.

    Range boundaries are nondeterministic, so the result is materialized: every later pass must see the same blocks.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(BLOCK, spark_partition_id()),
        "blocks",
    )


def _join_block_values(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = {name: f"_summary{name}" for name in [*keys, BLOCK]}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(summary_df.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def with_running_sums(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add per-group running ``sums``, including the current row, and optional group ``totals``.

    Both map an output column name to the non-null input column to sum.
    """
    group_window = Window.partitionBy(*keys)
    total_exprs = {
        name: F.sum(col).over(group_window) for name, col in (totals or {}).items()
    }
    preceding_blocks = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = {
        name: coalesce(F.sum(col).over(preceding_blocks), lit(0))
        for name, col in sums.items()
    }
    value_cols = sorted({*sums.values(), *(totals or {}).values()})
    block_sums_df = blocks_df.groupBy(*keys, BLOCK).agg(
        *(F.sum(col).alias(col) for col in value_cols)
    )
    block_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_exprs = {
        name: F.col(name) + F.sum(col).over(block_window) for name, col in sums.items()
    }
    summary_df = block_sums_df.withColumns(offset_exprs | total_exprs).drop(*value_cols)
    return (
        _join_block_values(blocks_df, summary_df, keys)
        .withColumns(running_exprs)
        .drop(BLOCK)
    )


def count_values_in_blocks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count occurrences of each non-null value per group as ``copies``, and assign the counts to blocks.

    This avoids task skew from both very frequent values and high-cardinality groups.
    """
    counts_df = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    return assign_range_blocks(counts_df, keys, [value_col])


def order_statistics(
    blocks_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Return each group's ``value_count`` and its exact values at the named ranks.

    Expects the output of ``count_values_in_blocks``. Ranks start at 1 for the smallest value and may
    reference ``value_count``.
    """
    ranked_df = with_running_sums(
        blocks_df,
        keys,
        [value_col],
        {"_up_to": "copies"},
        totals={"value_count": "copies"},
    )
    aggs = [
        F.min(when(F.col("_up_to") >= rank, F.col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked_df.groupBy(*keys, "value_count").agg(*aggs)


def with_lag(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value`` within each group, or null for the first row. ``value`` must be non-null."""
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(order_by)
    boundary_df = (
        blocks_df.groupBy(*keys, BLOCK)
        .agg(max_by(value, order_by).alias("_last"))
        .select(
            *keys,
            BLOCK,
            lag("_last")
            .over(Window.partitionBy(*keys).orderBy(BLOCK))
            .alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    lagged_df = _join_block_values(
        blocks_df.withColumn(output_col, lag(value).over(block_window)),
        boundary_df,
        keys,
    )
    return lagged_df.withColumn(output_col, coalesce(output_col, "_carried")).drop(
        "_carried", BLOCK
    )


def with_ntile(
    df: DataFrame, order_by: Sequence[str], num_buckets: int, output_col: str
) -> DataFrame:
    """Add a zero-based ``ntile`` over the global sort order. Buckets are near-equal in size, larger ones first."""
    blocks_df = assign_range_blocks(df, [], order_by)
    block_sizes = dict(blocks_df.groupBy(BLOCK).count().collect())
    offsets = list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
            initial=0,
        )
    )
    block_row_number = row_number().over(Window.partitionBy(BLOCK).orderBy(*order_by))
    rank = lit(offsets)[F.col(BLOCK)].cast("bigint") + block_row_number
    bucket_size, remainder = divmod(sum(block_sizes.values()), num_buckets)
    upper_bounds = [bucket_size * i + min(i, remainder) for i in range(1, num_buckets)]
    bucket = sum(
        ((F.col("_rank") > bound).cast("int") for bound in upper_bounds), lit(0)
    )
    return (
        blocks_df.withColumn("_rank", rank)
        .withColumn(output_col, bucket)
        .drop("_rank", BLOCK)
    )
