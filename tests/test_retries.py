"""Tests that retrying partially completed tasks (e.g. after executor loss) neither drops nor duplicates rows."""

from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from tarnworks.operators.joins import HotKeys, salted_join
from tarnworks.operators.ordered import order_statistics, count_values_in_blocks
from tarnworks.tables import changes
from tests.comparing import assert_rows


def fail_first_attempt(df):
    """Return the rows unchanged, but fail each task's first attempt after it yields all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A failure made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def make_range_df(spark, start, end):
    return spark.range(start, end, numPartitions=4).withColumn("part", col("id") % 3)


def test_writes_and_upserts_store_each_row_exactly_once(spark, table):
    table.overwrite(fail_first_attempt(make_range_df(spark, 0, 100)))
    table.append(fail_first_attempt(make_range_df(spark, 100, 150)))
    changes.upsert(table, fail_first_attempt(make_range_df(spark, 90, 200)), ["id"])
    assert_rows(table.read(), make_range_df(spark, 0, 200).collect())


def test_salted_join_matches_each_row_exactly_once(spark, frame, no_broadcast):
    lookup_df = frame("part bigint", (0,))
    hot_keys = HotKeys(1, {0: 3})
    joined_df = salted_join(
        fail_first_attempt(make_range_df(spark, 0, 90)),
        lookup_df,
        ["part"],
        "inner",
        hot_keys,
    )
    assert_rows(joined_df, [(row_id, 0) for row_id in range(0, 90, 3)])


def test_order_statistics_count_each_row_exactly_once(spark):
    blocks = count_values_in_blocks(
        fail_first_attempt(make_range_df(spark, 0, 90)), ["part"], "id"
    )
    tenth_values_df = order_statistics(blocks, ["part"], "id", {"tenth": lit(10)})
    assert_rows(tenth_values_df, [(0, 30, 27), (1, 30, 28), (2, 30, 29)])
