"""Chart queries: metrics by dimension and time. A metric is any named aggregate expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    first,
    grouping,
    inline,
    lag,
    lead,
    lit,
    month,
    sequence,
    struct,
    unix_date,
    when,
    year,
)
from pyspark.sql.types import ArrayType

from tarnworks.functions.names import column
from tarnworks.functions.periods import GRAINS, period_start

# Maximum number of rows returned to a chart.
CHART_ROW_LIMIT = 50_000

# Supported time shift units, expressed in days or calendar months.
DAYS_PER_UNIT = {"day": 1, "week": 7}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def in_time_range(time_col: str, start: str, end: str) -> Column:
    """Return a predicate matching timestamps in ``[start, end)``. Both bounds are ISO strings."""
    return (col(time_col) >= lit(start).cast("timestamp_ntz")) & (
        col(time_col) < lit(end).cast("timestamp_ntz")
    )


@dataclass(frozen=True)
class TimeAxis:
    """A chart's time column, time grain and optional time range (see ``in_time_range``)."""

    column: str
    grain: str
    time_range: tuple[str, str] | None = None


def aggregate_chart(
    df: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[Column],
    time_axis: TimeAxis | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Aggregate metrics by dimensions and, if a time axis is given, by ``<grain>_start``.

    Groups are sorted by the first metric in descending order. All are returned unless a ``limit`` is given.
    """
    if time_axis:
        if time_axis.time_range:
            df = df.filter(in_time_range(time_axis.column, *time_axis.time_range))
        dimensions = [f"{time_axis.grain}_start", *dimensions]
        df = df.withColumn(
            dimensions[0], period_start(col(time_axis.column), time_axis.grain)
        )
    aggregated_df = df.groupBy(*dimensions).agg(*metrics)
    sorted_df = aggregated_df.orderBy(
        column(aggregated_df.columns[len(dimensions)]).desc(),
        *map(asc_nulls_last, dimensions),
    )
    return sorted_df if limit is None else sorted_df.limit(limit)


def aggregate_by_grains(
    df: DataFrame, time_col: str, grains: Sequence[str], entity_col: str, amount: Column
) -> DataFrame:
    """Compute ``row_count``, exact distinct ``entity_count`` and total ``amount`` per grain and period in one scan.

    Rows are pre-aggregated by entity and finest period, so the number of periods bounds each window partition.
    Each entity is then counted only at its first occurrence in a coarser period, which makes the counts additive.
    """
    finest_grain = min([*grains, "day"], key=GRAINS.index)
    start = col("start")
    previous_start = col("previous")

    def count_first_occurrences(grain: str) -> Column:
        is_first = ~period_start(start, grain).eqNullSafe(
            period_start(previous_start, grain)
        )
        return count_if(col(entity_col).isNotNull() & is_first).alias(f"new_in_{grain}")

    def build_period_struct(grain: str) -> Column:
        grain_start = (
            period_start(start, grain).cast("timestamp_ntz").alias("period_start")
        )
        return struct(
            lit(grain).alias("grain"),
            grain_start,
            col(f"new_in_{grain}").alias("newcomers"),
        )

    row_count = F.sum("row_count").alias("row_count")
    total_amount = F.sum("amount").alias("amount")
    return (
        df.filter(col(time_col).isNotNull())
        .groupBy(entity_col, period_start(col(time_col), finest_grain).alias("start"))
        .agg(count("*").alias("row_count"), F.sum(amount).alias("amount"))
        .withColumn(
            "previous", lag(start).over(Window.partitionBy(entity_col).orderBy(start))
        )
        .groupBy(start)
        .agg(row_count, total_amount, *map(count_first_occurrences, grains))
        .select("row_count", "amount", inline(array(*map(build_period_struct, grains))))
        .groupBy("grain", "period_start")
        .agg(row_count, F.sum("newcomers").alias("entity_count"), total_amount)
    )


def filter_top_series(
    df: DataFrame, series_col: str, metric: Column, top_n: int, rank_col: str
) -> DataFrame:
    """Filter to the ``top_n`` non-null series with the highest metric and add each series' 1-based rank.

    The top series keys are collected first so the filter can be pushed down to the scan. Downstream chart
    queries therefore never process the other series.
    """
    totals_df = (
        df.filter(col(series_col).isNotNull())
        .groupBy(series_col)
        .agg(metric.alias("_total"))
        .dropna()
    )
    top_keys = [
        key for key, _ in totals_df.orderBy(desc("_total"), series_col).take(top_n)
    ]
    rank = array_position(
        lit(top_keys).cast(ArrayType(df.schema[series_col].dataType)), col(series_col)
    )
    return df.filter(col(series_col).isin(top_keys)).withColumn(
        rank_col, rank.cast("int")
    )


def pivot_with_totals(
    df: DataFrame, dimension: str, measures: Mapping[str, Column], entity_col: str
) -> DataFrame:
    """Sum ``measures`` and compute ``entity_count`` per dimension value, with a grand total flagged ``is_total``.

    The distinct count is also exact in the grand total. Rows are pre-aggregated by dimension and entity before the rollup.
    """
    return (
        df.groupBy(dimension, entity_col)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .rollup(dimension)
        .agg(
            (grouping(dimension) == 1).alias("is_total"),
            *(F.sum(name).alias(name) for name in measures),
            count_distinct(entity_col).alias("entity_count"),
        )
        .select("is_total", dimension, *measures, "entity_count")
    )


def add_time_shifts(
    series_df: DataFrame,
    period_col: str,
    keys: Sequence[str],
    metric_col: str,
    shifts: Mapping[str, int],
    unit: str = "month",
) -> DataFrame:
    """Add columns with the metric's value in prior periods, or null where that exact period is missing.

    ``period_col`` is a date column, and ``shifts`` maps each new column to its lag, measured in ``unit``.
    The number of calendar periods bounds the size of each window partition.
    """
    if unit not in DAYS_PER_UNIT | MONTHS_PER_UNIT:
        raise ValueError(
            f"Cannot shift by {unit!r}; choose from {', '.join(DAYS_PER_UNIT | MONTHS_PER_UNIT)}"
        )
    step = DAYS_PER_UNIT.get(unit) or MONTHS_PER_UNIT[unit]
    period_index = (
        unix_date(period_col)
        if unit in DAYS_PER_UNIT
        else year(period_col) * 12 + month(period_col)
    )
    window = Window.partitionBy(*keys).orderBy("_number")
    lagged_cols = {
        name: first(metric_col).over(window.rangeBetween(-n * step, -n * step))
        for name, n in shifts.items()
    }
    return (
        series_df.withColumn("_number", period_index)
        .withColumns(lagged_cols)
        .drop("_number")
    )


def compare_with_prior_periods(
    df: DataFrame,
    time_col: str,
    grain: str,
    keys: Sequence[str],
    metrics: Sequence[Column],
    shift_days: Sequence[int],
) -> DataFrame:
    """Return current (``now``) and prior (``earlier``) metric structs per shift, group and non-empty period."""
    grouped = df.filter(col(time_col).isNotNull()).groupBy(
        *keys, period_start(col(time_col), grain).alias("period_start")
    )
    shifts = {str(days): days for days in shift_days}
    shifted_df = add_time_shifts(
        grouped.agg(struct(*metrics).alias("now")),
        "period_start",
        keys,
        "now",
        shifts,
        "day",
    )
    comparison_df = shifted_df.unpivot(
        [*keys, "period_start", "now"], list(shifts), "shift_days", "earlier"
    )
    return comparison_df.withColumn("shift_days", col("shift_days").cast("int"))


def add_rolling_mean(
    series_df: DataFrame,
    date_col: str,
    keys: Sequence[str],
    metric_col: str,
    num_days: int,
) -> DataFrame:
    """Add ``window_days`` and ``rolling_mean`` over the trailing ``num_days`` calendar days of a daily series.

    Missing days are not filled. The number of calendar days bounds the size of each window partition.
    """
    window = Window.partitionBy(*keys).orderBy("_day_no").rangeBetween(1 - num_days, 0)
    rolling_cols = {
        "window_days": count("*").over(window).cast("int"),
        "rolling_mean": avg(metric_col).over(window),
    }
    return (
        series_df.withColumn("_day_no", unix_date(date_col))
        .withColumns(rolling_cols)
        .drop("_day_no")
    )


def fill_missing_days(
    series_df: DataFrame,
    date_col: str,
    keys: Sequence[str],
    metric_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Zero-fill missing days in ``[start_date, end_date]``. The daily series must lie within this range.

    Each row is exploded to cover the gap after it. The first row of each series also covers the gap before it.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    fill_start = when(lag(date_col).over(window).isNull(), start_date).otherwise(
        col(date_col)
    )
    fill_end = coalesce(date_sub(lead(date_col).over(window), 1), lit(end_date))
    observed_value = when(col("_day") == col(date_col), col(metric_col))
    return (
        series_df.withColumn("_days", sequence(fill_start, fill_end))
        .withColumn("_day", explode("_days"))
        .select(
            *keys,
            col("_day").alias(date_col),
            coalesce(observed_value, lit(0)).alias(metric_col),
        )
    )


def running_total(
    series_df: DataFrame, date_col: str, keys: Sequence[str], metric_col: str
) -> DataFrame:
    """Add the ``running_total`` of a daily series. The number of calendar days bounds each window partition."""
    return series_df.withColumn(
        "running_total",
        F.sum(metric_col).over(Window.partitionBy(*keys).orderBy(date_col)),
    )
