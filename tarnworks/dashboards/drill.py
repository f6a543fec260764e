"""Interactive dashboard queries: filter options, drill-downs and cross-filtering."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    substring,
    translate,
)

from tarnworks.functions.names import ascii_lower

# Row limits for filter options, typeahead search and cell details.
FILTER_ROW_LIMIT = 1_000
SEARCH_ROW_LIMIT = 10_000
DETAIL_ROW_LIMIT = 1_000


def get_filter_options(
    df: DataFrame, col_name: str, prefix: str = "", limit: int | None = None
) -> DataFrame:
    """Return a column's first distinct values in ascending order as ``(ordinal, filter_value)``.

    If ``prefix`` is given, only values that start with it are returned, ignoring ASCII case.
    """
    values_df = df.select(col(col_name).alias("filter_value")).dropna()
    if prefix:
        value_prefix = substring("filter_value", 1, len(prefix))
        values_df = values_df.filter(
            translate(value_prefix, string.ascii_uppercase, string.ascii_lowercase)
            == ascii_lower(prefix)
        )
    if limit is None:
        limit = SEARCH_ROW_LIMIT if prefix else FILTER_ROW_LIMIT
    # Each task emits at most `limit` values, and only the global top `limit` reach the unpartitioned window.
    options_df = values_df.distinct().orderBy("filter_value").limit(limit)
    return options_df.select(
        row_number().over(Window.orderBy("filter_value")).alias("ordinal"),
        "filter_value",
    )


def filter_to_cell(df: DataFrame, cell_filters: Mapping[str, object]) -> DataFrame:
    """Filter to the rows matching a chart cell's dimension values. ``None`` matches nulls."""
    for dimension, value in cell_filters.items():
        df = df.filter(col(dimension).eqNullSafe(value))
    return df


def get_cell_details(
    df: DataFrame,
    cell_filters: Mapping[str, object],
    order_col: str,
    limit: int = DETAIL_ROW_LIMIT,
) -> DataFrame:
    """Return a cell's latest rows by ``order_col``. All other columns break ties to make the result deterministic."""
    tiebreakers = [
        asc_nulls_last(col_name) for col_name in df.columns if col_name != order_col
    ]
    return (
        filter_to_cell(df, cell_filters)
        .orderBy(desc(order_col), *tiebreakers)
        .limit(limit)
    )


def aggregate_cell_by_dimensions(
    df: DataFrame,
    cell_filters: Mapping[str, object],
    dimensions: Sequence[str],
    metrics: Sequence[Column],
) -> DataFrame:
    """Aggregate a cell's metrics separately by each of ``dimensions`` in one scan."""
    dimension_structs = [
        struct(
            lit(dimension).alias("dimension_name"),
            col(dimension).cast("string").alias("dimension_value"),
        )
        for dimension in dimensions
    ]
    exploded_df = filter_to_cell(df, cell_filters).select(
        "*", inline(array(*dimension_structs))
    )
    return exploded_df.groupBy("dimension_name", "dimension_value").agg(*metrics)
