"""Per-column statistics, each computed in a single pass over the data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, inline, lit, stddev_samp, struct
from pyspark.sql.types import AtomicType, NumericType, StructField

from tarnworks.functions.names import column
from tarnworks.functions.sketches import distinct_sketch, sketch_estimate


def _aggregate_per_column(
    df: DataFrame, build_stats: Callable[[StructField], list[Column]]
) -> DataFrame:
    structs = [
        struct(lit(field.name).alias("column_name"), *build_stats(field))
        for field in df.schema
    ]
    return df.agg(array(*structs).alias("columns")).select(inline("columns"))


def describe(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max per column, keeping numeric results numeric.

    For strings, dates and other non-numeric atomic types, the min and max are in ``min_text`` and ``max_text``.
    """
    numeric_aggs = {
        "mean_value": avg,
        "stddev_value": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    text_aggs = {"min_text": F.min, "max_text": F.max}
    null_numeric_stats = [lit(None).cast("double").alias(name) for name in numeric_aggs]
    null_text_stats = [lit(None).cast("string").alias(name) for name in text_aggs]

    def build_stats(field: StructField) -> list[Column]:
        col = column(field.name)
        numeric_stats = null_numeric_stats
        text_stats = null_text_stats
        if isinstance(field.dataType, NumericType):
            double_col = col.cast("double")
            numeric_stats = [
                agg_func(double_col).alias(name)
                for name, agg_func in numeric_aggs.items()
            ]
        elif isinstance(field.dataType, AtomicType):
            text_stats = [
                agg_func(col).cast("string").alias(name)
                for name, agg_func in text_aggs.items()
            ]
        return [count(col).alias("value_count"), *numeric_stats, *text_stats]

    return _aggregate_per_column(df, build_stats)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column."""
    row_count = count("*")

    def build_stats(field: StructField) -> list[Column]:
        col = column(field.name)
        return [
            row_count.alias("row_count"),
            (row_count - count(col)).alias("null_count"),
            sketch_estimate(distinct_sketch(col)).alias("distinct_estimate"),
        ]

    return _aggregate_per_column(df, build_stats)


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return the data type, row count and non-null count for each column."""
    row_count = count("*").alias("row_count")

    def build_stats(field: StructField) -> list[Column]:
        data_type = lit(field.dataType.simpleString()).alias("data_type")
        return [data_type, row_count, count(column(field.name)).alias("filled_count")]

    return _aggregate_per_column(df, build_stats)
