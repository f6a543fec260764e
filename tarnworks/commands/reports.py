"""Jobs that run dashboard queries against a stored table."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from tarnworks.commands.common import (
    RESULT_PATH_OPTION,
    TABLE_PATH_OPTION,
    JobRegistry,
    write_or_show,
    option,
    required_option,
)
from tarnworks.dashboards import charts
from tarnworks.dashboards.forecast import forecast_daily
from tarnworks.dashboards.segments import segment_customers
from tarnworks.functions.periods import GRAINS
from tarnworks.tables.versioned import VersionedTable

jobs = JobRegistry()

GROUP_BY_OPTION = option(
    "--by", "the columns to group by", nargs="+", default=[], metavar="COLUMN"
)


@jobs.add(
    "chart",
    TABLE_PATH_OPTION,
    required_option(
        "--metric", "an aggregate in SQL, such as 'count(*) AS lines'", action="append"
    ),
    GROUP_BY_OPTION,
    option("--where", "a filter in SQL", default="true"),
    option("--time", "the column on the time axis"),
    option("--grain", "the periods on the time axis", choices=GRAINS, default="day"),
    option(
        "--time-range",
        "from one ISO time up to another",
        nargs=2,
        metavar=("START", "END"),
    ),
    option(
        "--limit",
        "keep only this many groups, those with the largest first metric",
        type=int,
    ),
    RESULT_PATH_OPTION,
)
def chart(spark: SparkSession, args: Namespace) -> None:
    """Aggregate metrics by dimensions and time."""
    df = VersionedTable(spark, args.table_path).read().filter(args.where)
    time_axis = (
        charts.TimeAxis(args.time, args.grain, args.time_range) if args.time else None
    )
    write_or_show(
        charts.aggregate_chart(
            df, args.by, [expr(metric) for metric in args.metric], time_axis, args.limit
        ),
        args,
    )


@jobs.add(
    "forecast",
    TABLE_PATH_OPTION,
    required_option("--amount", "what to add up per day, in SQL"),
    required_option("--time", "the time column"),
    required_option(
        "--history",
        "the days to learn from",
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "END"),
    ),
    option("--days", "how many days to predict from END on", type=int, default=28),
    GROUP_BY_OPTION,
    RESULT_PATH_OPTION,
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast daily totals using a linear trend and weekly seasonality."""
    df = VersionedTable(spark, args.table_path).read()
    write_or_show(
        forecast_daily(
            df, args.by, args.time, expr(args.amount), *args.history, args.days
        ),
        args,
    )


@jobs.add(
    "segments",
    TABLE_PATH_OPTION,
    option("--segments", "how many to find", type=int, default=5),
    RESULT_PATH_OPTION,
)
def segments(spark: SparkSession, args: Namespace) -> None:
    """Segment the customers in a gold table by purchasing behaviour."""
    write_or_show(
        segment_customers(VersionedTable(spark, args.table_path).read(), args.segments),
        args,
    )
