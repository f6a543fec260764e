"""Daily forecasts with a linear trend and weekly seasonality, fitted for all series in one aggregation."""

from collections.abc import Sequence
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

DAYS_PER_WEEK = 7


def forecast_daily(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amount: Column,
    start_date: date,
    end_date: date,
    horizon: int,
) -> DataFrame:
    """Fit each series' daily totals over ``[start_date, end_date)`` and forecast ``horizon`` days from ``end_date``.

    The model is least squares with one intercept per weekday and a shared slope; days without rows count as 0.
    All series are fitted on the same dates, so the closed-form solution is a fixed weighted sum of daily totals.
    The slope weights each day by its offset from the mean day index of its weekday, and each weekday's
    regression line passes through that weekday's mean day index and mean total.
    """
    history_days = (end_date - start_date).days
    if history_days <= DAYS_PER_WEEK:
        raise ValueError("A trend needs more than a week of history")
    days_by_weekday = [
        range(offset, history_days, DAYS_PER_WEEK) for offset in range(DAYS_PER_WEEK)
    ]
    mean_day_indices = [fmean(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day_index - mean_index) ** 2
        for days, mean_index in zip(days_by_weekday, mean_day_indices, strict=True)
        for day_index in days
    )

    day_index = col("day")
    daily_total = col("amount")
    weekday = day_index % DAYS_PER_WEEK
    day_deviation = day_index - lit(mean_day_indices)[weekday]
    weekday_means = [
        F.sum(when(weekday == offset, daily_total).otherwise(0.0)) / len(days)
        for offset, days in enumerate(days_by_weekday)
    ]
    return (
        df.withColumn("day", datediff(col(time_col).cast("date"), lit(start_date)))
        .filter(day_index.between(0, history_days - 1))
        .groupBy(*keys, "day")
        .agg(coalesce(F.sum(amount), lit(0.0)).alias("amount"))
        .groupBy(*keys)
        .agg(
            (F.sum(day_deviation * daily_total) / sum_of_squares).alias("daily_trend"),
            array(*weekday_means).alias("means"),
        )
        .withColumn(
            "day", explode(sequence(lit(history_days), lit(history_days + horizon - 1)))
        )
        .select(
            *keys,
            date_add(lit(start_date), day_index).alias("forecast_day"),
            (col("means")[weekday] + col("daily_trend") * day_deviation).alias(
                "forecast"
            ),
            "daily_trend",
        )
    )
