"""Row-level comparison of two DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tarnworks.functions.names import column


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose occurrence count changed, with ``change_type`` and ``copies``.

    The comparison is null-safe. Both sides go through one aggregation, so duplicates are combined before the shuffle.
    """
    columns = [column(name) for name in after.columns]
    deltas = before.withColumn("_change", lit(-1)).unionByName(
        after.withColumn("_change", lit(1))
    )
    change = col("_change")
    return (
        deltas.groupBy(*columns)
        .agg(F.sum(change).alias("_change"))
        .filter(change != 0)
        .select(
            when(change > 0, "added").otherwise("removed").alias("change_type"),
            *columns,
            F.abs(change).alias("copies"),
        )
    )
