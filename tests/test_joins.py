"""Tests that skew-safe joins match plain joins while distributing hot keys across tasks."""

import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from tarnworks.operators.joins import (
    find_hot_keys,
    lookup_join,
    not_in,
    split_by_bitmap,
    anti_join_large_target,
)
from tarnworks.session import create_small_dataframe
from tests.comparing import assert_rows, get_physical_plan

keys = st.lists(st.sampled_from([1, 2, 3, None]), max_size=5)


def make_skewed_df(spark, num_rows, hot_key=0):
    """Build a DataFrame where one third of the rows share the hot key and the rest have unique keys."""
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("hot_key", "null_safe"), [(0, False), (None, False), (None, True)]
)
def test_salted_join_matches_plain_join(
    spark, frame, no_broadcast, how, hot_key, null_safe
):
    skewed_df = make_skewed_df(spark, 90, hot_key).coalesce(4)
    lookup_df = frame(
        "key bigint, label string",
        (0, "hot"),
        (0, "again"),
        (1, "one"),
        (None, "none"),
        (-1, "unused"),
    )
    condition = (
        skewed_df.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed_df.key == lookup_df.key
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how, null_safe)
    assert_rows(
        joined_df,
        skewed_df.join(lookup_df, condition, how).drop(lookup_df.key).collect(),
    )
    assert "_salt" in get_physical_plan(joined_df)


def test_hot_key_is_distributed_across_partitions(spark, configure, no_broadcast):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "48")
    joined_df = lookup_join(
        make_skewed_df(spark, 30_000), spark.range(30_000).toDF("key"), ["key"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3_000


def test_small_lookup_is_broadcast(spark, frame):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(make_skewed_df(spark, 90), frame("key bigint", (0,)), ["key"])
    )


@pytest.mark.parametrize(
    ("lookup_rows", "strategy"), [(500, "ShuffledHashJoin"), (5000, "SortMergeJoin")]
)
def test_uses_shuffled_hash_join_only_if_lookup_partitions_fit_in_memory(
    spark, configure, lookup_rows, strategy
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    joined_df = lookup_join(
        make_skewed_df(spark, 90), spark.range(lookup_rows).toDF("key"), ["key"]
    )
    assert strategy in get_physical_plan(joined_df)
    assert_rows(joined_df, make_skewed_df(spark, 90).collect())


def test_uniform_or_empty_input_has_no_hot_keys(spark):
    assert not find_hot_keys(spark.range(1000), ["id"]).splits
    assert not find_hot_keys(spark.range(0), ["id"]).splits


def test_hot_key_matches_when_join_key_types_differ(spark, frame, no_broadcast):
    assert (
        lookup_join(
            make_skewed_df(spark, 90), frame("key int", (0,)), ["key"], "inner"
        ).count()
        == 30
    )


@settings(max_examples=6, deadline=None, database=None)
@given(incoming=keys, stored=keys)
@example(incoming=[1, 2, None], stored=[])
@example(incoming=[1, 2, 2, None], stored=[1, 1])
@example(incoming=[1, 2, None], stored=[1, None])
def test_not_in_matches_sql_semantics(spark, incoming, stored):
    source_df, target_df = (
        create_small_dataframe(spark, zip(values), "key int")
        for values in (incoming, stored)
    )
    expected_df = spark.sql(
        "SELECT * FROM {rows} WHERE key NOT IN (SELECT key FROM {target})",
        rows=source_df,
        target=target_df,
    )
    assert_rows(not_in(source_df, target_df, "key"), expected_df.collect())


def test_not_in_prefilters_large_target_with_semi_join(spark, frame, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    unmatched_df = not_in(
        frame("key bigint", (5,), (-5,), (None,)), make_skewed_df(spark, 3000), "key"
    )
    assert "LeftSemi, BuildRight" in get_physical_plan(unmatched_df)
    assert_rows(unmatched_df, [(-5,)])


def test_anti_join_deduplicates_keys_before_broadcast(spark, capsys):
    unmatched_df = anti_join_large_target(
        spark.range(3000).selectExpr("id % 3 - 1 AS key"),
        spark.range(100).toDF("key"),
        "key",
    )
    assert [row.key for row in unmatched_df.collect()] == [-1] * 1000
    unmatched_df.explain("formatted")
    broadcast_row_counts = re.findall(
        r"BroadcastQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, broadcast_row_counts)) == 3


def test_not_in_broadcasts_only_bitmap_when_both_sides_are_large(spark, no_broadcast):
    unmatched_df = not_in(make_skewed_df(spark, 90), make_skewed_df(spark, 60), "key")
    assert [
        line.count("_word") > 0
        for line in get_physical_plan(unmatched_df).splitlines()
        if "BroadcastHashJoin" in line
    ] == [True]
    assert_rows(
        unmatched_df,
        make_skewed_df(spark, 90)
        .join(make_skewed_df(spark, 60), "key", "left_anti")
        .select(unmatched_df.columns)
        .collect(),
    )


def test_bitmap_filter_has_no_false_negatives(spark, frame, monkeypatch):
    monkeypatch.setattr("tarnworks.operators.joins.BITMAP_WORDS", 4)
    candidates_df, unmatched_df = split_by_bitmap(
        spark.range(1000), frame("id int", *zip(range(20))), "id"
    )
    assert_rows(candidates_df.union(unmatched_df), zip(range(1000)))
    assert candidates_df.filter("id < 20").count() == 20 < candidates_df.count() < 200
