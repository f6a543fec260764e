"""Tests for data quality checks, suites, checkpoints, totals reconciliation and learned bounds."""

import logging
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from tarnworks.plans.audits import check_quote_months
from tarnworks.quality import expected_sql, queries
from tarnworks.quality.bounds import learn_bounds
from tarnworks.quality.checkpoints import CheckStore
from tarnworks.quality.monitoring import find_date_gaps, detect_null_drift
from tarnworks.quality.reconcile import compare_totals
from tarnworks.quality.suites import Check, failing_rows, validate
from tarnworks.quality.table_checks import Relationship, SqlCheck, TotalsMatch
from tarnworks.storage import materialize
from tarnworks.tables.registry import create_table_as
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    fetch_sql_rows,
)
from tests.extracts import LINES, write_csv

SCHEMA = "id int, name string, price double, nothing double"
ROWS = [
    (1, "a", 2.0, None),
    (2, "a", -1.0, None),
    (3, None, None, None),
    (4, None, 5.0, None),
]

CHECK_CASES = [
    (Check("column_exists", "NAME"), (True, None, None)),
    (Check("column_exists", "missing"), (False, None, None)),
    (Check("not_null", "id"), (True, 0, None)),
    (Check("not_null", "name"), (False, 2, None)),
    (Check("unique", "price"), (True, 0, None)),
    (Check("unique", "name"), (False, 2, None)),
    (Check("min_between", "price", -1, -1), (True, None, -1.0)),
    (Check("min_between", "price", min_value=0), (False, None, -1.0)),
    (Check("min_between", "id", max_value=0.5), (False, None, 1.0)),
    (Check("min_between", "nothing"), (False, None, None)),
    (Check("min_between", "name"), (False, None, None)),
    (Check("in_set", "name", value_set=["a", None]), (True, 0, None)),
    (Check("in_set", "id", value_set=[1, "2", "03"]), (False, 2, None)),
    (Check("in_set", "price", value_set=["2.0"]), (False, None, None)),
    (Check("sorted", "id"), (False, None, None)),
]


def test_suite_reports_every_check_using_shared_scan(frame):
    results_df = validate(
        materialize(frame(SCHEMA, *ROWS), "rows"), [check for check, _ in CHECK_CASES]
    )
    assert get_physical_plan(results_df).count("FileScan") == 1 + sum(
        check.check_type == "unique" for check, _ in CHECK_CASES
    )
    assert_rows(
        results_df.select(
            "check_no", "success", "failing_rows", "observed_value", "row_count"
        ),
        [
            (check_no, *expected, len(ROWS))
            for check_no, (_, expected) in enumerate(CHECK_CASES)
        ],
    )


def test_failing_rows_returns_row_level_violations(frame):
    df = frame(SCHEMA, *ROWS)
    assert_rows(failing_rows(df, Check("not_null", "Name")), ROWS[2:])
    assert_rows(failing_rows(df, Check("unique", "name")), ROWS[:2])
    assert_rows(failing_rows(df, Check("in_set", "name")), ROWS[:2])
    with pytest.raises(ValueError, match="single rows"):
        failing_rows(df, Check("min_between", "price"))


def test_null_checks_register_failing_rows_as_views(spark, awkward_dir):
    failure_counts = (
        queries.check_not_null(spark, awkward_dir)
        .groupBy("layer")
        .sum("failing_rows")
        .collect()
    )
    assert dict(failure_counts) == {
        layer: spark.table(f"{layer}_failures").count()
        for layer in ("bronze", "silver")
    }


def test_checkpoint_runs_latest_suite_and_retains_result_history(
    spark, frame, tmp_path
):
    frame(SCHEMA, *ROWS).createOrReplaceTempView("priced")
    store = CheckStore(spark, str(tmp_path))
    store.save_checkpoint("nightly/prices", [("prices", "priced")])
    for min_price in (0, -5):
        store.save_suite(
            "prices",
            [Check("column_exists", "id"), Check("min_between", "price", min_price)],
        )
        CheckStore(spark, str(tmp_path)).run_checkpoint("nightly/prices")
    results_df = store.results.read().select(
        "run_no", "check_no", "success", "run_success"
    )
    assert_rows(
        results_df,
        [
            (1, 0, True, False),
            (1, 1, False, False),
            (2, 0, True, True),
            (2, 1, True, True),
        ],
    )
    with pytest.raises(LookupError, match="weekly"):
        store.run_checkpoint("weekly")


@pytest.mark.parametrize(
    ("source", "target", "success"),
    [
        (1.0, 1.009, True),
        (1.0, 1.02, False),
        (1e12, 1e12 + 900, True),
        (None, None, True),
        (1.0, None, False),
    ],
)
def test_totals_reconcile_within_tolerance(frame, source, target, success):
    result_df = compare_totals(
        frame("total double", (source,)), {"copy": frame("total double", (target,))}
    )
    assert_rows(result_df, [("copy", source, target, success)])


def test_validates_months_in_quote_files(spark, tmp_path):
    rows = [("2010-01-05", "1"), ("2010-01-06", "1"), ("2010-1-7", "1"), (None, "1")]
    valid_dir = write_csv(tmp_path / "good" / "a.csv", rows, ["Date", "Close"])
    invalid_dir = write_csv(
        tmp_path / "bad" / "a.csv", [*rows, ("2010-13-01", "1")], ["Date", "Close"]
    )
    assert_rows(check_quote_months(spark, valid_dir), [(1, 2, True, True)])
    assert_rows(
        check_quote_months(spark, invalid_dir),
        [(1, 2, True, False), (13, 1, False, False)],
    )
    with pytest.raises(ValueError, match="close_price"):
        check_quote_months(
            spark, write_csv(tmp_path / "none" / "a.csv", rows, ["Date", "Open"])
        )


def test_bounds_are_exact_for_key_spanning_many_blocks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = (
        when(col("id") <= 5001, "hot")
        .when(col("id") <= 5021, "just enough")
        .otherwise("too few")
    )
    df = spark.range(1, 5041).select(key.alias("item"), (col("id") / 1e6).alias("cost"))
    expected = [("hot", 5001, 251e-6, 4751e-6), ("just enough", 20, 5002e-6, 5021e-6)]
    assert_rows(learn_bounds(df, "item", "cost"), expected)


def test_approx_column_profile_matches_exact_profile_within_tolerance(spark, data_dir):
    estimated = sorted(queries.approx_column_profile(spark, data_dir).collect())
    exact = sorted(fetch_sql_rows(expected_sql.EXACT_COLUMN_PROFILE, data_dir))
    assert estimated == [
        (*counts, pytest.approx(distinct_count, rel=0.05, abs=2))
        for *counts, distinct_count in exact
    ]


def test_null_drift_requires_significant_change_in_null_rate(frame):
    baseline_df = frame("price int", *zip([None] * 10 + [1] * 90))
    prices_by_batch = {
        "broken": [None] * 50 + [1] * 50,
        "too small to tell": [None, 1],
        "usual": [None] * 12 + [1] * 88,
    }
    batches_df = frame(
        "batch string, price int",
        *(
            (batch, price)
            for batch in prices_by_batch
            for price in prices_by_batch[batch]
        ),
    )
    drift_df = detect_null_drift(baseline_df, batches_df, "batch").select(
        "batch", "null_share", "drifted"
    )
    assert_rows(
        drift_df,
        [
            ("broken", 0.5, True),
            ("too small to tell", 0.5, False),
            ("usual", 0.12, False),
        ],
    )


def test_date_gaps_are_detected_per_series(frame):
    rows = [("a", date(2020, 1, day)) for day in (1, 1, 4, 8)] + [
        ("a", None),
        ("b", date(2020, 1, 6)),
    ]
    gaps_df = find_date_gaps(
        frame("name string, day date", *rows), ["name"], col("day"), longer_than=2
    )
    assert_rows(gaps_df, [("a", date(2020, 1, 4), date(2020, 1, 8), 3)])


def test_saved_suite_supports_cross_table_checks_and_isolates_errors(
    spark, schema, frame, tmp_path
):
    orders = f"{schema}.orders"
    shops = f"{schema}.shops"
    create_table_as(
        orders, frame("shop int, amount int", (1, 5), (2, -1), (2, 3), (None, 0))
    )
    create_table_as(shops, frame("id int, amount int", (1, 7)))
    suite = [
        Relationship("shop", shops, "id"),
        SqlCheck("SELECT nowhere"),
        Check("column_exists", "shop"),
        TotalsMatch(shops, amount="amount"),
        SqlCheck(f"SELECT * FROM {orders} WHERE amount < 0 -- refunds"),
        SqlCheck(f"DROP TABLE {shops}"),
    ]
    store = CheckStore(spark, str(tmp_path / "checks"))
    store.save_suite("orders", suite)
    store.save_checkpoint("daily", [("orders", orders)])
    assert store.load_suite("orders") == suite
    results_df = (
        store.run_checkpoint("daily")
        .orderBy("check_no")
        .select("success", "failing_rows", "target_total")
    )
    error_result = (False, None, None)
    expected = [
        (False, 2, None),
        error_result,
        (True, None, None),
        (True, None, 7.0),
        (False, 1, None),
        error_result,
    ]
    assert results_df.collect() == expected


def test_chunked_rule_evaluation_matches_reference_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("tarnworks.quality.checkpoints.RULES_PER_SCAN", 3)
    assert_matches_sql(
        queries.saved_suites_run(spark, awkward_dir),
        expected_sql.RULE_RESULTS,
        awkward_dir,
    )
