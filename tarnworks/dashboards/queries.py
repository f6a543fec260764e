"""Predefined dashboard queries over silver line items and stock quotes. Each takes a session and a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tarnworks.dashboards import charts, distributions, drill, estimates, quotes
from tarnworks.dashboards.forecast import forecast_daily
from tarnworks.dashboards.segments import segment_customers
from tarnworks.datasets import read_dataset
from tarnworks.functions.periods import period_start
from tarnworks.operators.frames import with_pushdown_barrier, union_all, union_labelled
from tarnworks.records.quotes import cast_quotes
from tarnworks.records.transactions import (
    KEY,
    QUANTITY,
    clean_silver,
    customers_gold,
    line_count,
    line_total,
    total_spend,
    user_count,
)
from tarnworks.sources.documents import get_latest_item_departments
from tarnworks.tables.versioned import create_scratch_table

TIME_COLUMN = "transaction_time"
YEAR_2023 = ("2023-01-01", "2024-01-01")
SELECTED_COUNTRY = "Valdoria"


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_silver(read_dataset(spark, data_dir, "transaction_data"))


def _read_silver_for_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver with a predicate pushdown barrier on the time column, which is parsed on the fly."""
    return with_pushdown_barrier(_read_silver(spark, data_dir), TIME_COLUMN)


def _read_silver_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_silver_for_time_filter(spark, data_dir).filter(
        charts.in_time_range(TIME_COLUMN, *YEAR_2023)
    )


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_quotes(read_dataset(spark, data_dir, "stock_prices"))


def chart_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily line count, user count and spend by country for 2023, up to the chart row limit."""
    metrics = [line_count(), user_count(), total_spend()]
    axis = charts.TimeAxis(TIME_COLUMN, "day", YEAR_2023)
    return charts.aggregate_chart(
        _read_silver_for_time_filter(spark, data_dir),
        ["country"],
        metrics,
        axis,
        charts.CHART_ROW_LIMIT,
    )


def chart_time_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, transaction count and spend at each time grain from hour to year."""
    grains = ["hour", "day", "week", "month", "quarter", "year"]
    periods_df = charts.aggregate_by_grains(
        _read_silver_for_time_filter(spark, data_dir),
        TIME_COLUMN,
        grains,
        KEY,
        line_total(),
    )
    return periods_df.toDF(
        "grain", "period_start", "line_count", "transaction_count", "total_spend"
    )


def chart_top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly units sold for the ten best-selling items."""
    week = period_start(col(TIME_COLUMN), "week").alias("week_start")
    lines_df = _read_silver_for_time_filter(spark, data_dir).filter(
        col(TIME_COLUMN).isNotNull()
    )
    return (
        charts.filter_top_series(
            lines_df, "item_code", F.sum(QUANTITY), 10, "item_rank"
        )
        .groupBy("item_code", week, "item_rank")
        .agg(F.sum(QUANTITY).alias("total_items"), count(QUANTITY).alias("line_count"))
        .filter(col("line_count") > 0)
    )


def chart_pivot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot spend by country and year, with row and column totals."""
    year, spend = col("year"), col("spend")
    pivot_columns = {
        "spend_2022": when(year == 2022, spend),
        "spend_2023": when(year == 2023, spend),
        "spend_other": when(year.isNull() | ~year.isin(2022, 2023), spend),
        "spend_all": spend,
    }
    lines_df = _read_silver(spark, data_dir).withColumns(
        {"year": F.year(TIME_COLUMN), "spend": line_total()}
    )
    return charts.pivot_with_totals(
        lines_df, "country", pivot_columns, "user_id"
    ).withColumnRenamed("entity_count", "user_count")


def chart_time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly spend with its spend one month and one year earlier."""
    month = period_start(col(TIME_COLUMN), "month").alias("month_start")
    monthly_df = (
        _read_silver_for_time_filter(spark, data_dir)
        .filter(col(TIME_COLUMN).isNotNull())
        .groupBy("country", month)
        .agg(total_spend())
    )
    shifts = {"spend_month_ago": 1, "spend_year_ago": 12}
    return charts.add_time_shifts(
        monthly_df, "month_start", ["country"], "total_spend", shifts
    )


def chart_day_week_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's daily metrics with 1 and 7 days earlier, and weekly metrics with 1 and 52 weeks earlier."""
    lines_df = _read_silver_for_time_filter(spark, data_dir)
    metrics = [line_count(), total_spend()]
    daily_df = lines_df.groupBy(
        "country", period_start(col(TIME_COLUMN), "day").alias("day")
    ).agg(*metrics)
    sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "total_spend")]
    shifts = {"day": (1, 7), "week": (7, 364)}
    comparisons_by_grain = {
        grain: charts.compare_with_prior_periods(
            daily_df, "day", grain, ["country"], sum_exprs, shift_days
        )
        for grain, shift_days in shifts.items()
    }
    metric_exprs = [
        "now.*",
        "earlier.line_count AS earlier_lines",
        "earlier.total_spend AS earlier_spend",
    ]
    return union_labelled("grain", comparisons_by_grain).selectExpr(
        "grain", "shift_days", "country", "period_start", *metric_exprs
    )


def chart_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily and year-to-date spend for 2023, including days without sales."""
    day = period_start(col(TIME_COLUMN), "day").alias("day_start")
    daily_df = (
        _read_silver_2023(spark, data_dir).groupBy("country", day).agg(total_spend())
    )
    filled_df = charts.fill_missing_days(
        daily_df,
        "day_start",
        ["country"],
        "total_spend",
        date(2023, 1, 1),
        date(2023, 12, 31),
    )
    return charts.running_total(filled_df, "day_start", ["country"], "total_spend")


def chart_spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of line totals per country, with a bin width of 10."""
    return distributions.histogram(
        _read_silver(spark, data_dir), ["country"], line_total(), bin_width=10
    )


def chart_spend_box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box plot statistics for each country's line totals."""
    return distributions.box_plot(
        _read_silver(spark, data_dir), ["country"], line_total()
    )


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filter options for countries, users, and item descriptions matching the prefix ``bl``."""
    silver_df = _read_silver(spark, data_dir)
    search_prefixes = {"country": "", "user_id": "", "item_description": "bl"}
    options_by_column = {
        name: drill.get_filter_options(silver_df, name, prefix)
        for name, prefix in search_prefixes.items()
    }
    return union_labelled("column_name", options_by_column)


def drill_to_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 2023 line items for two chart cells: the selected country and the null country."""
    lines_df = _read_silver_2023(spark, data_dir)
    return union_all(
        drill.get_cell_details(lines_df, {"country": country}, TIME_COLUMN)
        for country in (SELECTED_COUNTRY, None)
    )


def drill_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the selected country's 2023 sales and refunds by item and by user."""
    spend = col("spend")
    metrics = [
        line_count(),
        F.sum(QUANTITY).alias("total_items"),
        F.sum(when(spend > 0, spend)).alias("gross_spend"),
        F.sum(when(spend < 0, spend)).alias("refunds"),
    ]
    lines_df = _read_silver_2023(spark, data_dir).withColumn("spend", line_total())
    return drill.aggregate_cell_by_dimensions(
        lines_df, {"country": SELECTED_COUNTRY}, ["item_code", "user_id"], metrics
    )


def stock_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly OHLCV bars for each ticker."""
    return quotes.monthly_bars(_read_quotes(spark, data_dir))


def stock_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's daily close with its 30-day rolling mean."""
    return quotes.rolling_close(_read_quotes(spark, data_dir), days=30)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches, then estimate daily, monthly and yearly active users from the sketches alone."""
    sketch_table = create_scratch_table(spark, "daily-buyers")
    sketch_table.overwrite(
        estimates.daily_summaries(
            _read_silver_for_time_filter(spark, data_dir), TIME_COLUMN, "user_id"
        )
    )
    return estimates.roll_up_summaries(sketch_table.read()).toDF(
        "grain", "period_start", "line_count", "user_estimate"
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box plot statistics per country: the quartiles and the 99th percentile of line totals."""
    return estimates.estimate_quantiles(
        _read_silver(spark, data_dir), ["country"], line_total(), [25, 50, 75, 99]
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each known customer and assign them to one of five segments."""
    return segment_customers(customers_gold(_read_silver(spark, data_dir)))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's daily revenue for the first four weeks of 2024 from the previous two years."""
    lines_df = _read_silver_for_time_filter(spark, data_dir)
    forecast_df = forecast_daily(
        lines_df,
        ["country"],
        TIME_COLUMN,
        line_total(),
        date(2022, 1, 1),
        date(2024, 1, 1),
        horizon=28,
    )
    return forecast_df.withColumnRenamed("forecast", "forecast_spend")
