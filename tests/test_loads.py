"""Tests for the bronze, silver and gold loads, the models and the stock load."""

from dataclasses import replace
from datetime import datetime

import pytest

from tarnworks.datasets import RAW_TRANSACTION_SCHEMA, SCHEMAS
from tarnworks.plans import stock
from tarnworks.plans.account_history import AccountHistory
from tarnworks.plans.deliveries import load_passing_deliveries, preview_new_keys
from tarnworks.records.transactions import KEY
from tarnworks.tables import registry
from tarnworks.tables.versioned import create_scratch_table
from tests.comparing import assert_rows
from tests.extracts import (
    LINES,
    SimulatedCrash,
    CrashBeforeCommitTable,
    make_raw_line,
    write_csv,
)


@pytest.fixture
def raw(frame):
    return lambda *rows: frame(RAW_TRANSACTION_SCHEMA, *rows)


def test_late_arriving_change_corrects_account_history_idempotently(
    spark, frame, tmp_path
):
    def make_changes_df(*changes):
        rows = [
            (
                seq,
                1,
                "u",
                change_type,
                datetime(2024, 4, seq),
                name,
                None,
                None,
                None,
                None,
            )
            for seq, change_type, name in changes
        ]
        return frame(SCHEMAS["account_changes"], *rows)

    history, crashing_history = (
        AccountHistory(spark, str(tmp_path / "history")) for _ in range(2)
    )
    history.start(
        frame(
            SCHEMAS["user_accounts"],
            ("u", "first", None, None, None, None, datetime(2024, 4, 1), None),
        )
    )
    history.load(make_changes_df((5, "update", "first"), (9, "close", None)))
    late_changes_df = make_changes_df((3, "update", "between"))
    crashing_history.table = CrashBeforeCommitTable(spark, history.table.path)
    with pytest.raises(SimulatedCrash):
        crashing_history.load(late_changes_df)
    summary_exprs = ["period_no", "display_name", "day(valid_from)", "day(valid_to)"]
    assert_rows(history.table.read().selectExpr(summary_exprs), [(1, "first", 1, 9)])
    for _ in range(2):
        history.load(late_changes_df)
        expected_periods = [
            (1, "first", 1, 3),
            (2, "between", 3, 5),
            (3, "first", 5, 9),
        ]
        assert_rows(history.table.read().selectExpr(summary_exprs), expected_periods)


def test_invalid_delivery_is_skipped_without_blocking_later_deliveries(
    spark, table, raw, frame
):
    table.overwrite(raw(make_raw_line("1", "T1")))
    delivery_rows = [
        (1, *make_raw_line("2", "T2")),
        (1, *make_raw_line("2", None)),
        (2, *make_raw_line("3", "")),
    ]
    deliveries_df = frame(f"delivery_no int, {RAW_TRANSACTION_SCHEMA}", *delivery_rows)
    outcomes_df = load_passing_deliveries(
        table, deliveries_df, create_scratch_table(spark, "outcomes")
    )
    assert_rows(outcomes_df, [(1, 2, 1, False, 1), (2, 1, 0, True, 2)])
    assert table.version().version_no == 1


def test_delivery_load_is_idempotent_after_crash_before_outcome_commit(
    spark, table, frame
):
    deliveries_df = frame(
        f"delivery_no int, {RAW_TRANSACTION_SCHEMA}",
        (1, *make_raw_line("1", "T1")),
        (2, *make_raw_line("2", "T2")),
    )
    outcomes_table = create_scratch_table(spark, "outcomes")
    with pytest.raises(SimulatedCrash):
        load_passing_deliveries(
            table, deliveries_df, CrashBeforeCommitTable(spark, outcomes_table.path)
        )
    for _ in range(2):
        assert_rows(
            load_passing_deliveries(table, deliveries_df, outcomes_table),
            [(1, 1, 0, True, 1), (2, 1, 0, True, 2)],
        )


def test_preview_new_keys_with_empty_target(frame):
    deliveries_df = frame(
        f"delivery_no int, {KEY} string",
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (2, "b"),
        (2, None),
        (3, "c"),
    )
    preview_df = (
        preview_new_keys(frame(f"{KEY} string"), deliveries_df)
        .filter("target_name = 'earlier'")
        .drop("target_name")
    )
    assert_rows(preview_df, [(1, 1, 1, 1), (2, 4, 2, 1), (3, 1, 0, 0)])


@pytest.fixture
def quote_files(tmp_path):
    header = ["Date", "Open", "High", "Low", "Close", "Volume", "Adj Close"]
    rows = [
        ("2010-01-04", "2", "3", "1", "2.5", "100", "2.4"),
        ("2010-13-01", "N/A", "3", "1", "2", "4200000000", ""),
    ]
    return write_csv(tmp_path / "in" / "ACME.csv", rows, header)


def test_downloaded_quotes_load_into_partitioned_table(
    spark, schema, quote_files, tmp_path
):
    for _ in range(2):
        table = stock.load_stock_table(
            spark, quote_files, f"{schema}.quotes", str(tmp_path)
        )
    assert table.version().partition_by == ["trade_year", "trade_month"]
    expected = [
        ("ACME", "2010-01-04", 2.0, 3.0, 1.0, 2.5, 100, 2.4, 2010, 1),
        ("ACME", "2010-13-01", None, 3.0, 1.0, 2.0, None, None, None, None),
    ]
    assert_rows(spark.table(f"{schema}.quotes"), expected)


def test_table_copy_is_rebuilt_with_inferred_types(
    spark, schema, quote_files, tmp_path
):
    for _ in range(2):
        stock.register_and_copy(
            spark, quote_files, f"{schema}.quotes", str(tmp_path), f"{schema}.copy"
        )
    columns_df = stock.catalogue_with_counts(spark, schema).filter("ordinal IN (2, 7)")
    expected_columns = [("Open", 2, "bigint", 2, 1), ("Adj_Close", 7, "double", 2, 1)]
    assert_rows(
        columns_df,
        [
            (name, *column_info)
            for name in ("quotes", "copy")
            for column_info in expected_columns
        ],
    )
    source_table, copied_table = (
        registry.get_registered_table(spark, f"{schema}.{name}")
        for name in ("quotes", "copy")
    )
    assert copied_table.version().inputs == {source_table.path: "1"}
