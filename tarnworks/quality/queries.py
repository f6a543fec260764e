"""Predefined data quality queries for transaction and stock data. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarnworks.datasets import read_dataset
from tarnworks.functions.parsing import parse_date
from tarnworks.operators.frames import union_labelled
from tarnworks.operators.profile import profile_columns
from tarnworks.quality.bounds import check_bounds, learn_bounds
from tarnworks.quality.checkpoints import CheckStore, run_rules
from tarnworks.quality.monitoring import find_date_gaps, detect_null_drift
from tarnworks.quality.reconcile import find_cast_failures, reconcile_deliveries
from tarnworks.quality.suites import Check, validate, with_failed_checks
from tarnworks.quality.table_checks import Relationship, SqlCheck, TotalsMatch
from tarnworks.records.quotes import cast_quotes
from tarnworks.records.transactions import (
    COST,
    KEY,
    SILVER_TYPES,
    clean_silver,
    exclude_users,
)
from tarnworks.session import map_concurrently
from tarnworks.tables.changes import delete_where
from tarnworks.tables.registry import (
    create_schema,
    create_table_as,
    get_registered_table,
    allocate_scratch_schema,
)
from tarnworks.tables.versioned import create_scratch_table

STOCK_SUITE = (
    Check("column_exists", "Close_Price"),
    Check("min_between", "Close_Price", min_value=0),
)

# Markets close for at most a weekend with a holiday on either side.
MAX_MARKET_CLOSURE_DAYS = 4

INCONSISTENT_QUOTES_SQL = """
SELECT * FROM typed_quotes
WHERE high_price < low_price OR close_price < low_price OR close_price > high_price
"""


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "transaction_data")


def _read_silver(
    spark: SparkSession, data_dir: str, dataset: str = "transaction_data"
) -> DataFrame:
    return clean_silver(read_dataset(spark, data_dir, dataset))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for every bronze and silver column.

    Also registers the failing rows as the temp views ``bronze_failures`` and ``silver_failures``.
    """
    bronze_df = _read_bronze(spark, data_dir)
    checks = [Check("not_null", name) for name in bronze_df.columns]
    results = {}
    for layer, df in {"bronze": bronze_df, "silver": clean_silver(bronze_df)}.items():
        results[layer] = validate(df, checks)
        with_failed_checks(df, checks).createOrReplaceTempView(f"{layer}_failures")
    return union_labelled("layer", results).select(
        "layer", "column_name", "row_count", "failing_rows", "success"
    )


def check_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rows with a null user, time, quantity or cost, tagged with the failed check for remediation."""
    checks = [Check("not_null", name) for name in ("user_id", *SILVER_TYPES)]
    return with_failed_checks(_read_silver(spark, data_dir), checks)


def stock_checkpoint_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stock checkpoint before and after deleting negative closing prices, and return the stored results."""
    schema, schema_dir = allocate_scratch_schema(spark, "stock")
    table_name = f"{schema}.quotes"
    create_schema(spark, schema, schema_dir)
    table = create_table_as(
        table_name, cast_quotes(read_dataset(spark, data_dir, "stock_prices"))
    )
    store = CheckStore(spark, f"{schema_dir}/checks")
    store.save_suite("closing_prices", STOCK_SUITE)
    store.save_checkpoint("stock", [("closing_prices", table_name)])
    store.run_checkpoint("stock")
    delete_where(table, "close_price < 0")
    store.run_checkpoint("stock")
    return store.results.read().select(
        "run_no", "check_type", "success", "observed_value", "run_success"
    )


def layers_checkpoint_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a bronze-to-silver checkpoint before and after backfilling excluded users, and return the stored results."""
    schema, schema_dir = allocate_scratch_schema(spark, "layers")
    bronze_table = f"{schema}.bronze"
    silver_table = f"{schema}.silver"
    bronze_df = _read_bronze(spark, data_dir)
    create_schema(spark, schema, schema_dir)
    dfs_by_table = {
        bronze_table: bronze_df,
        silver_table: clean_silver(exclude_users(bronze_df)),
    }
    map_concurrently(
        spark, lambda name: create_table_as(name, dfs_by_table[name]), dfs_by_table
    )
    suite = [
        Check("not_null", KEY),
        Relationship(KEY, parent=silver_table, parent_column=KEY, table=bronze_table),
        TotalsMatch(source=bronze_table),
        SqlCheck(f"SELECT * FROM {silver_table} WHERE {COST} < 0"),
    ]
    store = CheckStore(spark, f"{schema_dir}/checks")
    store.save_suite("layers", suite)
    store.save_checkpoint("layers", [("layers", silver_table)])
    store.run_checkpoint("layers")
    get_registered_table(spark, silver_table).overwrite(
        clean_silver(spark.table(bronze_table))
    )
    store.run_checkpoint("layers")
    return store.results.read().selectExpr(
        "run_no",
        "check_type AS check_name",
        "success",
        "failing_rows",
        "source_total",
        "target_total",
        "run_success",
    )


def saved_suites_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved rules against the typed quotes and silver transactions, and return the results."""
    datasets = {
        "stock_prices": cast_quotes(read_dataset(spark, data_dir, "stock_prices")),
        "transaction_data": _read_silver(spark, data_dir),
    }
    return run_rules(
        read_dataset(spark, data_dir, "quality_rules"),
        datasets,
        create_scratch_table(spark, "results"),
    )


def silver_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw timestamps, quantities and costs that fail to cast to their silver types."""
    return find_cast_failures(_read_bronze(spark, data_dir), SILVER_TYPES)


def deliveries_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered transactions that are missing from the initial extract or do not match it."""
    return reconcile_deliveries(
        _read_silver(spark, data_dir, "transaction_deliveries"),
        _read_silver(spark, data_dir),
    )


def deliveries_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect null rate drift per delivery and silver column, using the initial extract as the baseline."""
    return detect_null_drift(
        _read_silver(spark, data_dir),
        _read_silver(spark, data_dir, "transaction_deliveries"),
        "delivery_no",
    )


def stock_quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date gaps in each ticker's quotes that are too long to be a market closure."""
    quotes_df = read_dataset(spark, data_dir, "stock_prices")
    return find_date_gaps(
        quotes_df, ["ticker"], parse_date(quotes_df.trade_date), MAX_MARKET_CLOSURE_DAYS
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every silver column."""
    return profile_columns(_read_silver(spark, data_dir))


def learned_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save price bounds for each item, then count the delivered rows that fall outside them."""
    bounds_table = create_scratch_table(spark, "price-bounds")
    bounds_table.overwrite(
        learn_bounds(_read_silver(spark, data_dir), "item_code", COST)
    )
    return check_bounds(
        _read_silver(spark, data_dir, "transaction_deliveries"),
        bounds_table.read(),
        "item_code",
        COST,
    )
