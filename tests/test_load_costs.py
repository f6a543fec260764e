"""Tests that loads avoid unnecessary sorts and shuffles."""

import pytest
from pyspark.sql.functions import col, expr, lit
from tarnworks.tables import backlog
from tarnworks.tables.merge import MergeClause, merge
from tests.comparing import assert_rows
from tests.task_figures import capture_task_metrics

ROW_COUNT = 20_000
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def generate_lines(spark):
    return spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        "string(nullif(id % 5, 0)) AS user_id",
        "string(id) AS transaction_id",
        "string(id DIV 10) AS item_code",
        "2 AS number_of_items_purchased",
        "1.5D AS cost_per_item",
    )


def test_upsert_batches_shuffles_only_candidate_target_rows(spark, table, no_broadcast):
    lines_df = generate_lines(spark)
    table.overwrite(lines_df)
    updates_df = lines_df.filter("int(transaction_id) % 1000 = 0").withColumns(
        {"item_code": lit("new"), "batch": lit(1)}
    )
    with capture_task_metrics(spark) as metrics:
        [version] = backlog.upsert_batches(
            table, updates_df, ["transaction_id"], "batch"
        )
    assert (version.rows_deleted, version.rows_inserted) == (20, 20)
    assert_rows(
        table.read().groupBy(col("item_code") == "new").count(),
        [(True, 20), (False, ROW_COUNT - 20)],
    )
    assert 0 < metrics.shuffled_rows < ROW_COUNT / 20


def test_merge_shuffles_payload_columns_only_for_changed_rows(
    spark, table, no_broadcast
):
    target_df = spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        "id % 100 AS account",
        "nullif(id % 999, 0) AS amount",
        "sha2(string(id), 512) AS note",
    )
    table.overwrite(target_df)
    fill_nulls_clause = MergeClause(
        {"amount": -col("source.id")}, col("amount").isNull()
    )
    with capture_task_metrics(spark) as metrics:
        version = merge(
            table,
            spark.range(100),
            expr("target.account = source.id"),
            matched=[fill_nulls_clause],
        )
    assert (version.rows_updated, version.rows_deleted) == (21, 0)
    assert_rows(
        table.read(),
        target_df.withColumn("amount", expr("coalesce(amount, -account)")).collect(),
    )
    assert 0 < metrics.shuffled_bytes < 64 * ROW_COUNT
