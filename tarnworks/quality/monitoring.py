"""Monitoring for feed anomalies that row-level validation misses: null rate drift and date gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lead,
    lit,
    sqrt,
    try_divide,
)

from tarnworks.functions.names import column

# Three standard errors gives a false positive rate of about 1 in 370 tests.
DRIFT_Z_THRESHOLD = 3.0


def _null_counts(
    df: DataFrame, column_names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    null_count_exprs = [
        count_if(column(name).isNull()).alias(name) for name in column_names
    ]
    counts_df = df.groupBy(*group_cols).agg(
        count("*").alias("_rows"), *null_count_exprs
    )
    return counts_df.unpivot(
        [*group_cols, "_rows"],
        [column(name) for name in column_names],
        "column_name",
        "_nulls",
    )


def detect_null_drift(
    baseline_df: DataFrame,
    batches_df: DataFrame,
    batch_col: str,
    z_threshold: float = DRIFT_Z_THRESHOLD,
) -> DataFrame:
    """Compare the null rate of each batch and column with the baseline, and flag significant changes as ``drifted``.

    ``z_score`` is the two-proportion z-test statistic. It is null if the column is always null or never null,
    or if the baseline is empty.
    """
    baseline_counts_df = _null_counts(baseline_df, baseline_df.columns).toDF(
        "_usual_rows", "column_name", "_usual_nulls"
    )
    batch_rows, batch_nulls, baseline_rows, baseline_nulls = map(
        col, ("_rows", "_nulls", "_usual_rows", "_usual_nulls")
    )
    batch_rate = batch_nulls / batch_rows
    baseline_rate = try_divide(baseline_nulls, baseline_rows)
    pooled_rate = (batch_nulls + baseline_nulls) / (batch_rows + baseline_rows)
    standard_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / batch_rows + try_divide(lit(1), baseline_rows))
    )
    z_score = try_divide(batch_rate - baseline_rate, standard_error)
    return (
        _null_counts(batches_df, baseline_df.columns, [batch_col])
        .join(baseline_counts_df, "column_name")
        .select(
            batch_col,
            "column_name",
            batch_rate.alias("null_share"),
            baseline_rate.alias("usual_share"),
            z_score.alias("z_score"),
            coalesce(F.abs(z_score) > z_threshold, lit(False)).alias("drifted"),
        )
    )


def find_date_gaps(
    df: DataFrame, keys: Sequence[str], date_col: Column, longer_than: int
) -> DataFrame:
    """Return gaps of more than ``longer_than`` missing days between consecutive observed dates for each key.

    Dates are deduplicated first, so each window partition sorts at most one row per calendar day.
    """
    dates_df = df.select(*keys, date_col.alias("last_seen")).distinct()
    return (
        dates_df.withColumn(
            "next_seen",
            lead("last_seen").over(Window.partitionBy(*keys).orderBy("last_seen")),
        )
        .withColumn("missing_days", datediff("next_seen", "last_seen") - 1)
        .filter(col("missing_days") > longer_than)
    )
