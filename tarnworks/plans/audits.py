"""Audit jobs that validate raw CSV files or reconcile loaded tables against them."""

from pyspark.sql import DataFrame, SparkSession

from tarnworks.plans.medallion import derive_table, load_bronze
from tarnworks.plans.stock import read_quote_files
from tarnworks.quality.checks import values_against_set
from tarnworks.quality.reconcile import compare_totals, money_total, raw_money_total
from tarnworks.quality.suites import require_columns
from tarnworks.records.quotes import with_substring_year_month
from tarnworks.records.transactions import clean_silver, silver_model
from tarnworks.sources.csv_files import CsvReader
from tarnworks.sources.extract import Extract
from tarnworks.tables.versioned import VersionedTable

# An audit writes every row three times and scans each copy once or twice, so favor compression ratio over read speed.
LAYER_CODEC = "zstd"


def check_quote_months(
    spark: SparkSession, csv_path: str, reader: CsvReader = CsvReader()
) -> DataFrame:
    """Report the months in the quote files and whether all are 1 to 12. Raise if ``close_price`` is missing."""
    quotes_df = read_quote_files(spark, csv_path, reader)
    require_columns(quotes_df, "close_price")
    return values_against_set(
        with_substring_year_month(quotes_df), "trade_month", list(range(1, 13))
    )


def load_and_check_totals(extract: Extract, root: str) -> DataFrame:
    """Load bronze and both silver variants under ``root``, and reconcile their monetary totals with the extract."""
    spark = extract.rows.sparkSession
    bronze = VersionedTable(spark, f"{root}/bronze", LAYER_CODEC)
    load_bronze(extract, bronze)
    totals = {"bronze": raw_money_total(bronze.read())}
    for name, transform in {
        "silver": clean_silver,
        "silver_filtered": silver_model,
    }.items():
        table = VersionedTable(spark, f"{root}/{name}", LAYER_CODEC)
        derive_table(bronze, table, transform)
        totals[name] = money_total(table.read())
    return compare_totals(raw_money_total(extract.rows), totals)
