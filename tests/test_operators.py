"""Tests for block-partitioned windows, row diffs, type inference and column profiling."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lag, lit, ntile

from tarnworks.operators.compare import diff_rows
from tarnworks.operators.frames import with_pushdown_barrier
from tarnworks.operators.inference import with_inferred_types
from tarnworks.operators.ordered import (
    BLOCK,
    assign_counter_blocks,
    assign_range_blocks,
    with_ntile,
    with_lag,
    with_running_sums,
)
from tarnworks.operators.profile import describe, profile_columns
from tests.comparing import assert_rows, get_physical_plan

BLOCKING_STRATEGIES = {
    "counter": lambda df: assign_counter_blocks(df, "step", size=7),
    "range": lambda df: assign_range_blocks(df, ["name"], ["step"]),
    "one block": lambda df: assign_counter_blocks(df, "step"),
}


@pytest.fixture
def series(frame, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    steps = rng.sample(range(-50, 250), 120)
    rows = [
        (rng.choice(["hot", "hot", "b", None]), step, rng.randint(-9, 9))
        for step in steps
    ]
    return frame("name string, step bigint, amount bigint", *rows, ("single", 3, 1))


@pytest.mark.parametrize("blocking", BLOCKING_STRATEGIES)
def test_blocked_running_sums_match_native_window(series, blocking):
    window = Window.partitionBy("name")
    expected_df = series.select(
        "*", F.sum("amount").over(window.orderBy("step")), F.sum("amount").over(window)
    )
    actual_df = with_running_sums(
        BLOCKING_STRATEGIES[blocking](series),
        ["name"],
        ["step"],
        {"sum": "amount"},
        {"all": "amount"},
    )
    assert_rows(actual_df, expected_df.collect())


@pytest.mark.parametrize("blocking", BLOCKING_STRATEGIES)
def test_blocked_lag_matches_native_lag(series, blocking):
    expected_df = series.select(
        "*", lag("amount").over(Window.partitionBy("name").orderBy("step"))
    )
    assert_rows(
        with_lag(
            BLOCKING_STRATEGIES[blocking](series),
            ["name"],
            "step",
            col("amount"),
            "last",
        ),
        expected_df.collect(),
    )


def test_range_blocks_split_hot_key(series):
    assert (
        BLOCKING_STRATEGIES["range"](series)
        .filter("name = 'hot'")
        .select(BLOCK)
        .distinct()
        .count()
        > 2
    )


@pytest.mark.parametrize("count", [0, 3, 121])
def test_with_ntile_matches_native_ntile(series, count):
    df = series.limit(count)
    order_by = ["amount", "step", "name"]
    expected_df = df.select("*", ntile(5).over(Window.orderBy(*order_by)) - 1)
    assert_rows(with_ntile(df, order_by, 5, "group"), expected_df.collect())


def test_diff_rows_counts_duplicates_and_is_null_safe(frame):
    before_df = frame(
        "a int, b string", (1, None), (1, None), (1, None), (2, "x"), (None, None)
    )
    after_df = frame("a int, b string", (1, None), (2, "X"), (None, None))
    expected = [("removed", 1, None, 2), ("removed", 2, "x", 1), ("added", 2, "X", 1)]
    assert_rows(diff_rows(before_df, after_df), expected)


def test_single_nonconforming_value_widens_inferred_type(frame):
    column_names = "whole huge mixed nothing pinned".split()
    df = frame(
        ", ".join(f"{name} string" for name in column_names),
        (" 1 ", "1", "1", None, "007"),
        (None, "9223372036854775808", "1,5", None, "8"),
    )
    typed_df = with_inferred_types(df, {"pinned": "string"})
    assert typed_df.dtypes == list(
        zip(
            column_names,
            ["bigint", "double", "string", "string", "string"],
            strict=True,
        )
    )
    assert_rows(
        typed_df, [(1, 1.0, "1", None, "007"), (None, 2.0**63, "1,5", None, "8")]
    )


def test_describe_returns_type_specific_statistics(frame):
    df = frame(
        "n int, day date, list array<int>", (1, date(2020, 1, 2), [1]), (3, None, None)
    )
    expected = [
        ("n", 2, 2.0, 2**0.5, 1.0, 3.0, None, None),
        ("day", 1, None, None, None, None, "2020-01-02", "2020-01-02"),
        ("list", 1, None, None, None, None, None, None),
    ]
    assert_rows(describe(df), expected)


def test_profile_estimates_high_cardinality_and_counts_empty_string(spark):
    df = spark.range(300_000).select(
        "id", lit("").alias("blank"), lit(None).cast("int").alias("nothing")
    )
    estimates = {
        row.column_name: row.distinct_estimate for row in profile_columns(df).collect()
    }
    assert estimates == {
        "id": pytest.approx(300_000, rel=0.05),
        "blank": 1,
        "nothing": 0,
    }


def test_pushdown_barrier_prevents_inlining_expression_into_filters(spark):
    df = with_pushdown_barrier(
        spark.range(20).select(crc32(col("id").cast("string")).alias("sum")), "sum"
    )
    assert get_physical_plan(df.filter("sum > 5 AND sum < 9")).count("crc32") == 1
