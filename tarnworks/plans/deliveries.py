"""Preview, validate and load incremental extracts, identified by ``delivery_no``.

Each table records its last processed delivery, so an interrupted job can safely be rerun on all deliveries.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tarnworks.plans.medallion import refresh_gold, rows_for_silver
from tarnworks.quality.suites import Check, validate
from tarnworks.records.transactions import KEY
from tarnworks.session import create_small_dataframe
from tarnworks.tables.backlog import upsert_batches
from tarnworks.tables.versioned import VersionedTable

# Key in a table's ``inputs`` that stores its last processed delivery number.
SOURCE = "deliveries"

HAS_TRANSACTION_ID = Check("not_null", KEY)
OUTCOME_SCHEMA = "delivery_no int, line_count bigint, failing_rows bigint, loaded boolean, table_rows bigint"

# Sentinel delivery number for stored rows in a preview; sorts before every real delivery.
_STORED_DELIVERY_NO = -(2**31) - 1


def iter_deliveries(deliveries_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each delivery's number and rows in arrival order. Only the numbers are collected to the driver."""
    for (delivery_no,) in sorted(
        deliveries_df.select("delivery_no").distinct().collect()
    ):
        yield delivery_no, deliveries_df.filter(col("delivery_no") == delivery_no).drop(
            "delivery_no"
        )


def _filter_new_deliveries(
    table: VersionedTable, deliveries_df: DataFrame
) -> DataFrame:
    watermark = table.input_position(SOURCE)
    return (
        deliveries_df
        if watermark is None
        else deliveries_df.filter(col("delivery_no") > int(watermark))
    )


def merge_deliveries(
    silver: VersionedTable, deliveries_df: DataFrame, gold: VersionedTable | None = None
) -> None:
    """Upsert new raw deliveries into silver, one version each. A re-sent transaction replaces all its stored rows.

    If a gold table is given, it is refreshed first and again after each delivery.
    """
    if gold:
        refresh_gold(silver, gold)
    pending_df = rows_for_silver(_filter_new_deliveries(silver, deliveries_df), silver)
    for _ in upsert_batches(silver, pending_df, [KEY], "delivery_no", SOURCE):
        if gold:
            refresh_gold(silver, gold)


def load_passing_deliveries(
    table: VersionedTable,
    deliveries_df: DataFrame,
    results: VersionedTable,
    check: Check = HAS_TRANSACTION_ID,
) -> DataFrame:
    """Append each new delivery in full if it passes ``check``. Log every outcome to ``results`` and return its rows."""
    for delivery_no, delivery_df in iter_deliveries(
        _filter_new_deliveries(results, deliveries_df)
    ):
        position = {SOURCE: str(delivery_no)}
        report = validate(delivery_df, [check]).first()
        if report.success and table.input_position(SOURCE) != position[SOURCE]:
            table.append(delivery_df, position)
        outcome = (
            delivery_no,
            report.row_count,
            report.failing_rows,
            report.success,
            table.version().row_count,
        )
        results.append(
            create_small_dataframe(table.spark, [outcome], OUTCOME_SCHEMA), position
        )
    return (
        results.read()
        if results.latest()
        else create_small_dataframe(table.spark, [], OUTCOME_SCHEMA)
    )


def _compute_key_stats(
    stored_df: DataFrame, deliveries_df: DataFrame, key: str
) -> DataFrame:
    """Return one row per delivery with a null-key flag and the row and distinct key counts for each load scenario."""
    delivery_no = col("delivery_no")
    first_seen = col("first_seen")
    key_col = col(key)

    def count_matching(condition: Column) -> Column:
        return struct(
            F.sum(when(condition, col("count")).otherwise(0)).alias("kept_lines"),
            count(when(condition, key_col)).alias("kept_transactions"),
        )

    return (
        stored_df.select(lit(_STORED_DELIVERY_NO).alias("delivery_no"), key)
        .unionByName(deliveries_df.select("delivery_no", key))
        .groupBy(key, "delivery_no")
        .count()
        .withColumn("first_seen", F.min(delivery_no).over(Window.partitionBy(key)))
        .groupBy("delivery_no")
        .agg(
            F.max(key_col.isNull()).alias("has_null"),
            count_matching(lit(True)).alias("everything"),
            count_matching(lit(False)).alias("nothing"),
            count_matching(
                key_col.isNotNull() & (first_seen > _STORED_DELIVERY_NO)
            ).alias("not_stored"),
            count_matching(key_col.isNotNull() & (first_seen == delivery_no)).alias(
                "never_seen"
            ),
        )
    )


def preview_new_keys(
    stored_df: DataFrame, deliveries_df: DataFrame, key: str = KEY
) -> DataFrame:
    """Dry-run an insert-only load with SQL ``NOT IN`` semantics, counting the rows and keys each delivery would add.

    The targets are an ``empty`` table, the stored rows (``first``), and the stored rows plus all ``earlier``
    deliveries. All are evaluated in one pass: a key is absent from a target if it first appears in a later delivery.
    """
    delivery_no = col("delivery_no")
    has_null = col("has_null")
    total_counts = col("everything")
    preceding_window = Window.orderBy(delivery_no).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def get_insert_counts(in_target: Column, counts_col: str) -> Column:
        target_has_null = F.max(when(in_target, has_null)).over(preceding_window)
        target_is_empty = target_has_null.isNull()
        return (
            when(target_is_empty, total_counts)
            .when(target_has_null, col("nothing"))
            .otherwise(col(counts_col))
        )

    targets = {
        "empty": total_counts,
        "first": get_insert_counts(delivery_no == _STORED_DELIVERY_NO, "not_stored"),
        "earlier": get_insert_counts(lit(True), "never_seen"),
    }
    return (
        _compute_key_stats(stored_df, deliveries_df, key)
        .withColumns({"incoming_lines": total_counts["kept_lines"], **targets})
        .filter(delivery_no > _STORED_DELIVERY_NO)
        .unpivot(
            ["delivery_no", "incoming_lines"], list(targets), "target_name", "kept"
        )
        .select(delivery_no.cast("int"), "target_name", "incoming_lines", "kept.*")
    )
