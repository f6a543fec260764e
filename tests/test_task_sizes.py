"""Tests that the data held by each load task stays bounded as the table grows."""

from contextlib import contextmanager
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tarnworks.operators import sizing
from tarnworks.tables import layout
from tests.task_figures import capture_task_metrics

ROW_COUNT = 30_000
GOLD_ROWS = [
    (str(user_id), 3.0 * ROW_COUNT / 5, 3.0, 2 * ROW_COUNT // 5, ROW_COUNT // 5)
    for user_id in range(5)
]


@pytest.fixture(autouse=True)
def small_bounds(monkeypatch, configure, no_broadcast):
    """Lower the size limits so that a few thousand rows behave like a large table."""
    monkeypatch.setattr(layout, "ROW_GROUP_BYTES", 32 << 10)
    monkeypatch.setattr(sizing, "TASK_BYTES", 32 << 10)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "2k")


@pytest.fixture
def lines(spark):
    """Return raw line items in a single partition, each with a unique transaction ID and item code."""
    return spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "string(id % 5) AS user_id",
        "string(id) AS transaction_id",
        "'2023-01-02 03:04:05' AS transaction_time",
        "string(id) AS item_code",
        "'2' AS number_of_items_purchased",
        "'1.50' AS cost_per_item",
    )


@contextmanager
def assert_small_tasks(spark):
    """Assert that each task in the block groups fewer than half the rows and the session config is unchanged."""
    original_conf = spark.conf.getAll
    with capture_task_metrics(spark) as metrics:
        yield
    assert metrics.most_rows_in_a_task(spark) < ROW_COUNT / 2
    assert spark.conf.getAll == original_conf


def largest_row_group(table):
    footers = [
        pq.read_metadata(unquote(urlparse(uri).path))
        for uri in table.read().inputFiles()
    ]
    return max(
        footer.row_group(index).num_rows
        for footer in footers
        for index in range(footer.num_row_groups)
    )


def test_bounded_tasks_scales_partition_count_and_preserves_lower_limits(
    spark, table, lines, configure
):
    size = (
        table.overwrite(lines.selectExpr("sha2(item_code, 256) AS note"))
        .folders.popitem()[1]
        .size_bytes
    )
    configure("spark.sql.files.maxPartitionBytes", "1k")
    with sizing.bounded_tasks(table.read()):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        assert spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        ) == str(size // (32 << 10))
