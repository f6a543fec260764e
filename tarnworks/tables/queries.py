"""Predefined queries that run the table operations on stock quotes and silver transaction lines.

Each takes a SparkSession and a data directory, and runs in a new scratch directory and SQL schema.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tarnworks.datasets import read_dataset
from tarnworks.operators.frames import union_labelled
from tarnworks.operators.profile import describe, count_non_nulls
from tarnworks.records.accounts import get_latest_changes
from tarnworks.records.quotes import (
    PARTITION_COLUMNS,
    cast_quotes,
    with_substring_year_month,
)
from tarnworks.records.transactions import clean_silver
from tarnworks.session import map_concurrently, create_small_dataframe
from tarnworks.storage import materialize
from tarnworks.tables import registry
from tarnworks.tables.changes import delete_where, update_where
from tarnworks.tables.errors import NameTaken, SchemaMismatch
from tarnworks.tables.statements import DEFAULT_ROW_LIMIT, run_sql
from tarnworks.tables.versioned import VersionedTable, create_scratch_table, utc_now

log = logging.getLogger(__name__)

# Dates are stored as strings in the stock table, so this comparison is lexicographic.
OLD_QUOTES_CONDITION = "trade_date < '2010-02-01'"

SPEND_BY_COUNTRY = """
SELECT country, count(*) AS line_count, sum(number_of_items_purchased * cost_per_item) AS total_spend
FROM {table}
GROUP BY country
"""

# Join account names after the LIMIT so that the many anonymous baskets do not skew the join.
LARGEST_BASKETS = """
WITH largest AS (
    SELECT transaction_id, user_id, count(*) AS line_count,
           sum(number_of_items_purchased) AS total_items,
           sum(number_of_items_purchased * cost_per_item) AS total_spend
    FROM silver_lines
    GROUP BY transaction_id, user_id
    ORDER BY total_items DESC NULLS LAST, transaction_id NULLS LAST, user_id NULLS LAST
    LIMIT :row_limit
)
SELECT transaction_id, user_id, display_name, line_count, total_items, total_spend
FROM largest LEFT JOIN accounts USING (user_id)
ORDER BY total_items DESC NULLS LAST, transaction_id NULLS LAST, user_id NULLS LAST
"""

# Ad hoc analysis: compute spend per account, clean up the result, and summarise it in a view.
ACCOUNT_REVIEW = (
    """CREATE TABLE {schema}.account_spend AS
       SELECT user_id, account_tier, closed_at, CAST(NULL AS double) AS spend FROM {schema}.accounts""",
    """MERGE INTO {schema}.account_spend AS known
       USING (SELECT user_id, sum(number_of_items_purchased * cost_per_item) AS spend
              FROM {schema}.lines WHERE user_id IS NOT NULL GROUP BY user_id) AS bought
       ON known.user_id = bought.user_id
       WHEN MATCHED THEN UPDATE SET spend = bought.spend
       WHEN NOT MATCHED THEN INSERT (user_id, account_tier, spend) VALUES (bought.user_id, 'guest', bought.spend)""",
    "DELETE FROM {schema}.account_spend WHERE closed_at IS NOT NULL",
    "UPDATE {schema}.account_spend SET account_tier = 'basic' WHERE account_tier IS NULL",
    """INSERT INTO {schema}.account_spend (account_tier, spend)
       SELECT 'unattributed', sum(number_of_items_purchased * cost_per_item)
       FROM {schema}.lines WHERE user_id IS NULL""",
    """CREATE VIEW {schema}.overview AS
       SELECT 'account tier' AS subject, account_tier AS label, count(*) AS row_count, sum(spend) AS amount
       FROM {schema}.account_spend GROUP BY account_tier
       UNION ALL
       SELECT 'trade year', CAST(trade_year AS string), count(*), avg(close_price)
       FROM {schema}.quotes GROUP BY trade_year""",
)

# Apply each user's latest change, and delete closed accounts that have no matching change.
APPLY_ACCOUNT_CHANGES = """
MERGE INTO {schema}.accounts AS account USING {schema}.changes AS change ON account.user_id = change.user_id
WHEN MATCHED AND change_type = 'delete' THEN DELETE
WHEN MATCHED THEN UPDATE SET
    display_name = change.display_name, account_tier = change.account_tier, home_country = change.home_country,
    credit_limit = change.credit_limit, newsletter = change.newsletter,
    closed_at = if(change_type = 'close', changed_at, NULL)
WHEN NOT MATCHED AND change_type != 'delete' THEN
    INSERT (user_id, display_name, account_tier, home_country, credit_limit, newsletter, created_at, closed_at)
    VALUES (user_id, display_name, account_tier, home_country, credit_limit, newsletter, changed_at,
            if(change_type = 'close', changed_at, NULL))
WHEN NOT MATCHED BY SOURCE AND closed_at IS NOT NULL THEN DELETE
"""

# Append the deliveries, backfill missing countries from the accounts, and delete lines that still have no country.
COUNTRY_REPAIR = (
    "INSERT INTO {schema}.lines SELECT * EXCEPT (delivery_no) FROM {schema}.deliveries",
    "UPDATE {schema}.lines SET country = NULL WHERE country = ''",
    """MERGE INTO {schema}.lines USING {schema}.accounts ON lines.user_id = accounts.user_id
       WHEN MATCHED AND country IS NULL THEN UPDATE SET country = home_country""",
    "DELETE FROM {schema}.lines WHERE country IS NULL",
)


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_quotes(read_dataset(spark, data_dir, "stock_prices"))


def _read_silver(
    spark: SparkSession, data_dir: str, dataset: str = "transaction_data"
) -> DataFrame:
    return clean_silver(read_dataset(spark, data_dir, dataset))


def _create_stock_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = create_scratch_table(spark, "stock")
    table.overwrite(_read_quotes(spark, data_dir), PARTITION_COLUMNS)
    return table


def stock_table_after_delete(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Create a partitioned stock table with all quotes in version 0 and the old quotes deleted in version 1."""
    table = _create_stock_table(spark, data_dir)
    delete_where(table, OLD_QUOTES_CONDITION)
    return table


def _create_scratch_schema(spark: SparkSession) -> str:
    schema, location = registry.allocate_scratch_schema(spark, "analysis")
    registry.create_schema(spark, schema, location)
    return schema


def _create_schema_with_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> str:
    schema = _create_scratch_schema(spark)
    map_concurrently(
        spark,
        lambda name: registry.create_table_as(f"{schema}.{name}", tables[name]),
        tables,
    )
    return schema


def stock_delete_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete old quotes from the partitioned stock table and return the remaining rows."""
    return stock_table_after_delete(spark, data_dir).read()


def stock_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitioned stock table after a single update swaps high and low prices where high < low."""
    table = _create_stock_table(spark, data_dir)
    update_where(
        table,
        "high_price < low_price",
        {"high_price": "low_price", "low_price": "high_price"},
    )
    return table.read()


def stock_time_travel_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for every stock column before and after the delete."""
    table = stock_table_after_delete(spark, data_dir)
    summary_df = union_labelled(
        "version_no",
        {version_no: describe(table.read(version_no)) for version_no in (0, 1)},
    )
    return summary_df.withColumn("version_no", col("version_no").cast("bigint"))


def stock_restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total volume per partition for each version: load, delete and restore."""
    table = stock_table_after_delete(spark, data_dir)
    summary = table.restore(0)
    log.info("%s", summary)
    return (
        table.read_versions(range(summary.version_no + 1))
        .groupBy("version_no", *PARTITION_COLUMNS)
        .agg(count("*").alias("row_count"), F.sum("volume").alias("total_volume"))
    )


def stock_restore_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table history after rolling back a delete, then restoring to a timestamp before the rollback."""
    table = stock_table_after_delete(spark, data_dir)
    pre_restore_time = utc_now()
    table.restore(0)
    latest_version_no = table.restore_to_time(pre_restore_time).version_no
    version_stats_df = (
        table.read_versions(range(latest_version_no + 1))
        .groupBy("version_no")
        .agg(count("*").alias("row_count"), F.min("trade_date").alias("min_trade_date"))
    )
    restored_version = (
        col("parameters")["version"].cast("bigint").alias("restored_version")
    )
    history_df = table.history().select(
        "version_no", "committed_at", "operation_name", restored_version
    )
    return history_df.join(version_stats_df, "version_no", "left").fillna(
        0, ["row_count"]
    )


def stock_sliced_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an unpartitioned raw table with partitioned data and return row and file counts per partition."""
    table = create_scratch_table(spark, "stock")
    table.overwrite(read_dataset(spark, data_dir, "stock_prices"))
    table.overwrite(
        with_substring_year_month(table.read()), PARTITION_COLUMNS, replace_schema=True
    )
    return (
        table.files()
        .groupBy(*PARTITION_COLUMNS, "version_no")
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("file_count"))
    )


def schema_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns after a rejected schema change, after an accepted one, and via time travel."""
    table = create_scratch_table(spark, "stock")
    table.overwrite(read_dataset(spark, data_dir, "stock_prices"))
    typed_df = cast_quotes(table.read())
    try:
        table.overwrite(typed_df)
    except SchemaMismatch as exc:
        log.info("Overwrite refused: %s", exc)
    versions_by_stage = {"refused": table.version()}
    table.overwrite(typed_df, replace_schema=True)
    versions_by_stage |= {"replaced": table.version(), "time_travel": table.version(0)}
    profiles = {
        stage: count_non_nulls(table.scan(version)).select(
            "column_name",
            lit(version.version_no).cast("bigint").alias("version_no"),
            "data_type",
            "filled_count",
        )
        for stage, version in versions_by_stage.items()
    }
    return union_labelled("moment", profiles)


def stock_preview_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ten rows of the registered stock table with CREATE TABLE AS SELECT and return the new table."""
    schema = _create_scratch_schema(spark)
    registry.create_table_as(f"{schema}.quotes", _read_quotes(spark, data_dir))
    run_sql(
        spark,
        f"CREATE TABLE {schema}.preview AS SELECT * FROM {schema}.quotes LIMIT 10",
    )
    return spark.table(f"{schema}.preview")


def drop_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by name and by path as a table is registered, dropped with its schema, and re-registered."""
    schema, location = registry.allocate_scratch_schema(spark, "stock")
    name = f"{schema}.quotes"
    table = VersionedTable(spark, f"{location}/quotes")
    table.overwrite(_read_quotes(spark, data_dir), ["trade_year"])

    def register() -> None:
        registry.create_schema(spark, schema, location)
        registry.register_table(table, name)

    def drop_table() -> None:
        registry.drop_table_or_view(spark, name)

    def drop_schema() -> None:
        registry.drop_schema(spark, schema)

    def run_step(step: Callable[[], None]) -> tuple[bool, int | None, int]:
        try:
            step()
            accepted = True
        except NameTaken:
            accepted = False
        count_by_name = (
            spark.table(name).count() if registry.name_exists(spark, name) else None
        )
        return accepted, count_by_name, table.read().count()

    steps = [register, register, drop_table, drop_table, drop_schema, register]
    results = [
        (step_no, *run_step(step)) for step_no, step in enumerate(steps, start=1)
    ]
    return create_small_dataframe(
        spark,
        results,
        "step_no int, accepted boolean, rows_by_name bigint, rows_by_path bigint",
    )


def view_follows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a view of spend by country before and after appending the deliveries to its base table."""
    schema = _create_scratch_schema(spark)
    table = registry.create_table_as(f"{schema}.lines", _read_silver(spark, data_dir))
    view_name = f"{schema}.spend_by_country"
    registry.create_view_as(
        spark, view_name, SPEND_BY_COUNTRY.format(table=f"{schema}.lines")
    )
    before_df = materialize(spark.table(view_name), "view-reading")
    table.append(
        _read_silver(spark, data_dir, "transaction_deliveries").drop("delivery_no")
    )
    return union_labelled(
        "moment", {"before": before_df, "after": spark.table(view_name)}
    )


def sql_editor_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = LARGEST_BASKETS,
    limit: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Query ``silver_lines`` and ``accounts`` with a row limit. Defaults to the largest baskets and their buyers."""
    clean_silver(
        read_dataset(spark, data_dir, "transaction_data")
    ).createOrReplaceTempView("silver_lines")
    read_dataset(spark, data_dir, "user_accounts").createOrReplaceTempView("accounts")
    return run_sql(spark, statement, limit, args={"row_limit": limit})


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SQL statements that create a table, modify its rows and create a view, then return the view's rows."""
    tables = {
        "lines": _read_silver(spark, data_dir),
        "quotes": _read_quotes(spark, data_dir),
        "accounts": read_dataset(spark, data_dir, "user_accounts"),
    }
    schema = _create_schema_with_tables(spark, tables)
    for statement in ACCOUNT_REVIEW:
        run_sql(spark, statement.format(schema=schema))
    return run_sql(spark, f"SELECT * FROM {schema}.overview", limit=None)


def sql_merge_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each user's latest change with a single SQL MERGE and return the accounts table."""
    changes_df = get_latest_changes(read_dataset(spark, data_dir, "account_changes"))
    schema = _create_schema_with_tables(
        spark,
        {
            "accounts": read_dataset(spark, data_dir, "user_accounts"),
            "changes": changes_df,
        },
    )
    run_sql(spark, APPLY_ACCOUNT_CHANGES.format(schema=schema))
    return spark.table(f"{schema}.accounts")


def sql_changes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the silver lines, roll back the last statement, and return each version's row metrics from the history."""
    tables = {
        "lines": _read_silver(spark, data_dir),
        "deliveries": _read_silver(spark, data_dir, "transaction_deliveries"),
        "accounts": read_dataset(spark, data_dir, "user_accounts"),
    }
    schema = _create_schema_with_tables(spark, tables)
    for statement in COUNTRY_REPAIR:
        run_sql(spark, statement.format(schema=schema))
    lines_table = registry.get_registered_table(spark, f"{schema}.lines")
    lines_table.restore(lines_table.version().version_no - 1)
    metric_columns = ["row_count", "rows_inserted", "rows_updated", "rows_deleted"]
    return lines_table.history().select("version_no", "operation_name", *metric_columns)
