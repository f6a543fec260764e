"""Helpers for combining and transforming DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_labelled(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Like ``union_all``, with a leading ``label_col`` column that identifies each row's source DataFrame."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def with_pushdown_barrier(df: DataFrame, col_name: str) -> DataFrame:
    """Block predicate pushdown so later filters do not recompute an expensive derived column. Rows are unchanged.

    Spark pushes a filter below a projection by inlining the column's expression into every comparison.
    It cannot push one below a generator. Filters on other columns still reach the scan.
    """
    return df.withColumn(col_name, explode(array(col_name)))
