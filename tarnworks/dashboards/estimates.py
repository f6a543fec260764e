"""Approximate aggregations that use bounded-size sketches to stay cheap at any data volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tarnworks.functions.periods import period_start
from tarnworks.functions.sketches import distinct_sketch, sketch_estimate

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def daily_summaries(df: DataFrame, time_col: str, entity_col: str) -> DataFrame:
    """Return one row per day with its exact ``row_count`` and a HyperLogLog ``sketch`` of its distinct entities."""
    return (
        df.filter(col(time_col).isNotNull())
        .groupBy(period_start(col(time_col), "day").alias("day"))
        .agg(
            count("*").alias("row_count"),
            distinct_sketch(col(entity_col)).alias("sketch"),
        )
    )


def roll_up_summaries(
    daily_df: DataFrame, grains: Sequence[str] = ("day", "month", "year")
) -> DataFrame:
    """Compute ``row_count`` and ``entity_estimate`` per grain and period using only the daily summaries."""
    period_structs = [
        struct(
            lit(grain).alias("grain"),
            period_start(col("day"), grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        daily_df.select("*", inline(array(*period_structs)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            sketch_estimate(hll_union_agg("sketch")).alias("entity_estimate"),
        )
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of each group's non-null values. Every estimate is an observed value."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        df.select(*keys, value.alias("value"))
        .groupBy(*keys)
        .agg(count("value").alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("position", "quantile_value"))
        .select(
            *keys,
            lit(list(percentiles))[col("position")].alias("percentile"),
            "value_count",
            "quantile_value",
        )
    )
