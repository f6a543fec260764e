"""Column renaming, type casting and year/month partition columns for daily stock quotes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, regexp_replace, year

from tarnworks.functions.names import sanitize_names, snake_case
from tarnworks.functions.parsing import parse_date, parse_digits_at, parse_columns
from tarnworks.functions.paths import plain_path

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
QUOTE_TYPES = dict.fromkeys(PRICE_COLUMNS, "double") | {"volume": "int"}
PARTITION_COLUMNS = ("trade_year", "trade_month")

# Maps the short headers in downloaded quote files to table column names.
HEADER_ALIASES = {
    "date": "trade_date",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
}


def rename_quote_columns(df: DataFrame, file_url_col: str) -> DataFrame:
    """Rename quote file columns to match the table schema. If ``ticker`` is absent, derive it from the file name."""
    column_names = map(snake_case, sanitize_names(df.columns))
    quotes_df = df.toDF(*(HEADER_ALIASES.get(name, name) for name in column_names))
    if "ticker" not in quotes_df.columns:
        quotes_df = quotes_df.select(
            regexp_replace(plain_path(file_url_col), r"^.*/|\.csv$", "").alias(
                "ticker"
            ),
            "*",
        )
    return quotes_df.drop(file_url_col)


def cast_quotes(raw_df: DataFrame) -> DataFrame:
    """Cast prices and volume, and add the trade year and month. ``trade_date`` stays a string; no rows are dropped."""
    parsed_date = col("_day")
    return (
        raw_df.withColumns(
            {**parse_columns(QUOTE_TYPES), "_day": parse_date(col("trade_date"))}
        )
        .withColumns(
            {"trade_year": year(parsed_date), "trade_month": month(parsed_date)}
        )
        .drop("_day")
    )


def with_substring_year_month(raw_df: DataFrame) -> DataFrame:
    """Add year and month columns from fixed positions in the date string, without validating the date."""
    raw_date = col("trade_date")
    return raw_df.withColumns(
        {
            "trade_year": parse_digits_at(raw_date, 1, 4),
            "trade_month": parse_digits_at(raw_date, 6, 2),
        }
    )
