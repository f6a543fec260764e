"""Price charts over typed stock quotes. Quotes without a valid trade date are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, struct, when, year

from tarnworks.dashboards.charts import add_rolling_mean
from tarnworks.functions.parsing import parse_date
from tarnworks.operators.frames import with_pushdown_barrier


def _filter_dated_quotes(quotes_df: DataFrame) -> DataFrame:
    parsed_df = with_pushdown_barrier(
        quotes_df.withColumn("trade_day", parse_date(col("trade_date"))), "trade_day"
    )
    return parsed_df.filter(col("trade_day").isNotNull())


def monthly_bars(quotes_df: DataFrame) -> DataFrame:
    """Compute open, high, low, close and volume (OHLCV) per ticker and month.

    Open and close come from the first and last day with a non-null value, respectively. Ties within a day
    resolve to the lowest open and the highest close.
    """
    trade_day = col("trade_day")
    open_struct, close_struct = (
        when(col(name).isNotNull(), struct(trade_day, name))
        for name in ("open_price", "close_price")
    )
    return (
        _filter_dated_quotes(quotes_df)
        .groupBy(
            "ticker",
            year(trade_day).alias("trade_year"),
            month(trade_day).alias("trade_month"),
        )
        .agg(
            F.min(open_struct)["open_price"].alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max(close_struct)["close_price"].alias("close_price"),
            F.sum("volume").alias("total_volume"),
            count("*").alias("row_count"),
        )
    )


def rolling_close(quotes_df: DataFrame, days: int = 30) -> DataFrame:
    """Compute each ticker's mean close per day and its rolling mean over the last ``days`` calendar days."""
    daily_df = (
        _filter_dated_quotes(quotes_df)
        .groupBy("ticker", "trade_day")
        .agg(avg("close_price").alias("day_close"))
    )
    return add_rolling_mean(
        daily_df.filter(col("day_close").isNotNull()),
        "trade_day",
        ["ticker"],
        "day_close",
        days,
    )
