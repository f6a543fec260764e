"""Source-to-target reconciliation of loaded data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tarnworks.functions.names import column
from tarnworks.functions.parsing import parse_columns
from tarnworks.operators.frames import union_labelled
from tarnworks.records.transactions import (
    KEY,
    QUANTITY,
    clean_silver,
    line_count,
    total_spend,
    with_float_cost,
)

# Totals must match to within a cent, plus a relative tolerance because floating-point sums depend on order.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 1e-9


def money_total(silver_df: DataFrame) -> DataFrame:
    """Return total spend as a single row, with costs cast to the float precision that every layer supports."""
    return with_float_cost(silver_df).agg(total_spend())


def raw_money_total(raw_df: DataFrame) -> DataFrame:
    """Parse raw string-typed line items and return their ``money_total``."""
    return money_total(clean_silver(raw_df))


def compare_totals(source_df: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the source total with each named target total. Every DataFrame must hold a single value.

    The comparison is null-safe: two null totals match, while a null on only one side fails.
    """
    expected = col("source_total")
    actual = col("target_total")
    within_tolerance = F.abs(
        expected - actual
    ) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
    return (
        union_labelled(
            "target_name",
            {name: total_df.toDF("target_total") for name, total_df in targets.items()},
        )
        .select("target_name", source_df.scalar().alias("source_total"), "target_total")
        .withColumn(
            "success",
            expected.eqNullSafe(actual) | coalesce(within_tolerance, lit(False)),
        )
    )


def reconcile_deliveries(deliveries_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return delivered transactions that are ``missing`` or ``different`` in the target silver data.

    Both sides are aggregated to line and item counts before the join, so large transactions do not cause skew.
    """

    def build_aggregates(prefix: str) -> list[Column]:
        return [
            count("*").alias(f"{prefix}_lines"),
            F.sum(QUANTITY).alias(f"{prefix}_items"),
        ]

    source_counts_df = (
        deliveries_df.filter(col(KEY).isNotNull())
        .groupBy("delivery_no", KEY)
        .agg(*build_aggregates("source"))
    )
    status = (
        when(col("target_lines").isNull(), "missing")
        .otherwise("different")
        .alias("status")
    )
    return (
        source_counts_df.join(
            target_df.groupBy(KEY).agg(*build_aggregates("target")), KEY, "left"
        )
        .filter("NOT (source_lines <=> target_lines AND source_items <=> target_items)")
        .select(
            "delivery_no",
            KEY,
            status,
            "source_lines",
            "source_items",
            "target_lines",
            "target_items",
        )
    )


def find_cast_failures(raw_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Return the raw values that silently become null when cast to their column's type, with a row count for each."""
    failed_values = [
        when(parsed.isNull(), column(name)).alias(name)
        for name, parsed in parse_columns(column_types).items()
    ]
    return (
        raw_df.unpivot([], failed_values, "column_name", "raw_value")
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(line_count())
    )
