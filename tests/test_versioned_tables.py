"""Tests for versioned table writes, time travel, restores and row-level changes."""

from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col
from tarnworks.operators.joins import HotKeys
from tarnworks.tables import backlog, changes, expected_sql, layout, queries
from tarnworks.tables.errors import (
    ConcurrentWrite,
    MissingData,
    NoSuchVersion,
    SchemaMismatch,
)
from tarnworks.tables.versioned import (
    RestoreSummary,
    VersionedTable,
    create_scratch_table,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    data_files,
    file_names,
    get_physical_plan,
)
from tests.extracts import SimulatedCrash, CrashBeforeCommitTable

SCHEMA = "name string, amount int, year int"
ROWS = [
    ("a", 1, 2020),
    ("a", 1, 2020),
    ("b", None, 2020),
    ("c", 3, 2021),
    (None, 4, None),
]


@pytest.fixture
def loaded(table, frame):
    table.overwrite(frame(SCHEMA, *ROWS), ["year"])
    return table


def test_each_write_creates_version_that_stays_readable(loaded, frame):
    loaded.append(frame("year int, amount int, name string", (2022, 5, "d")))
    loaded.overwrite(frame(SCHEMA))
    assert_rows(loaded.read(0), ROWS)
    assert_rows(loaded.read(1), [*ROWS, ("d", 5, 2022)])
    assert_rows(loaded.read(), [])
    assert [row.operation_name for row in loaded.history().collect()] == [
        "OVERWRITE",
        "APPEND",
        "WRITE",
    ]


def test_read_uses_partition_pruning_and_predicate_pushdown(loaded, frame):
    loaded.append(frame(SCHEMA, ("d", 5, 2021)))
    plan = get_physical_plan(
        loaded.read().filter("year = 2021 AND amount > 4").select("amount")
    )
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "GreaterThan(amount,4)" in plan
    assert "ReadSchema: struct<amount:int>" in plan


def test_missing_table_or_version_raises(table, frame):
    with pytest.raises(NoSuchVersion):
        table.read()
    table.overwrite(frame(SCHEMA))
    for operation, target in [
        (table.read, -1),
        (table.restore, 1),
        (table.restore_to_time, datetime(2000, 1, 1)),
    ]:
        with pytest.raises(NoSuchVersion):
            operation(target)
    assert table.version().version_no == 0


def test_schema_change_requires_replace_schema(loaded, frame):
    widened_df = frame("name string, amount bigint, year int", ("x", 1, 2020))
    for write in (loaded.overwrite, loaded.append):
        with pytest.raises(SchemaMismatch):
            write(widened_df)
    with pytest.raises(SchemaMismatch):
        loaded.overwrite(frame(SCHEMA), ["name"])
    assert loaded.overwrite(widened_df, replace_schema=True).version_no == 1
    assert (loaded.read(0).dtypes[1], loaded.read().dtypes[1]) == (
        ("amount", "int"),
        ("amount", "bigint"),
    )


def test_uncommitted_write_is_not_visible(spark, loaded, frame):
    crashing_table = CrashBeforeCommitTable(spark, loaded.path)
    updates_df = frame(SCHEMA, ("a", 9, 2020))
    for write in (
        crashing_table.overwrite,
        crashing_table.append,
        lambda df: changes.upsert(crashing_table, df, ["name"]),
    ):
        with pytest.raises(SimulatedCrash):
            write(updates_df)
    assert loaded.version().version_no == 0
    assert_rows(loaded.read(), ROWS)


def test_second_concurrent_commit_is_rejected(loaded):
    base = loaded.version()
    loaded.commit(base, "DELETE", folders={})
    with pytest.raises(ConcurrentWrite):
        loaded.commit(base, "APPEND")
    assert loaded.version().operation_name == "DELETE"


def test_commit_timestamps_increase_when_clock_moves_backward(loaded, monkeypatch):
    monkeypatch.setattr(
        "tarnworks.tables.versioned.utc_now", lambda: datetime(1999, 1, 1)
    )
    loaded.restore(0)
    assert loaded.version(1).committed_at > loaded.version(0).committed_at


def test_delete_keeps_rows_with_null_predicate_and_rewrites_only_affected_files(loaded):
    first_delete = changes.delete_where(loaded, "amount < 2")
    assert_rows(loaded.read(), ROWS[2:])
    assert first_delete.parameters == {"condition": "amount < 2"}
    assert {
        name.split("/")[2] for name in file_names(loaded, 0) ^ file_names(loaded, 1)
    } == {"year=2020"}
    second_delete = changes.delete_where(loaded, "amount < 2")
    assert (second_delete.version_no, second_delete.folders) == (
        2,
        first_delete.folders,
    )


def test_restore_does_not_modify_data_files(loaded, tmp_path):
    delete_version = changes.delete_where(loaded, "year = 2020 OR year IS NULL")
    files_before = data_files(tmp_path)
    assert loaded.restore(0) == RestoreSummary(
        2, 0, files_restored=2, files_removed=0, files_after=3
    )
    assert_rows(loaded.read(), ROWS)
    non_utc_commit_time = delete_version.committed_at.replace(tzinfo=UTC).astimezone(
        timezone(timedelta(hours=-5))
    )
    assert loaded.restore_to_time(non_utc_commit_time).restored_version == 1
    assert_rows(loaded.read(), [("c", 3, 2021)])
    assert data_files(tmp_path) == files_before


def test_update_uses_old_values_and_can_move_rows_between_partitions(loaded):
    changes.update_where(
        loaded, col("amount") > 2, {"amount": "year", "year": "amount"}
    )
    assert_rows(loaded.read(), [*ROWS[:3], ("c", 2021, 3), (None, None, 4)])
    assert_rows(loaded.files().select("year", "row_count"), [(2020, 3), (3, 1), (4, 1)])
    with pytest.raises(SchemaMismatch):
        changes.update_where(loaded, "true", {"nowhere": "1"})


@pytest.mark.parametrize("batches_per_rewrite", [2, backlog.BATCHES_PER_REWRITE])
def test_upsert_batches_creates_same_versions_as_sequential_upserts(
    spark, loaded, frame, monkeypatch, batches_per_rewrite
):
    monkeypatch.setattr(backlog, "BATCHES_PER_REWRITE", batches_per_rewrite)
    batches = {
        -5: [("a", 5, 2020), ("new", 5, None), (None, 5, 2022)],
        10: [("b", 6, 2021), ("b", 6, 2021), ("new", 6, 2020)],
        11: [("a", 7, 2022), (None, 7, 2022)],
    }
    df = frame(
        f"batch int, {SCHEMA}",
        *[(batch_id, *row) for batch_id, batch in batches.items() for row in batch],
    )
    sequential_table = create_scratch_table(spark, "one-by-one")
    sequential_table.overwrite(loaded.read())
    for version, batch in zip(
        backlog.upsert_batches(loaded, df, ["name"], "batch"),
        batches.values(),
        strict=True,
    ):
        assert (
            changes.upsert(sequential_table, frame(SCHEMA, *batch), ["name"]).version_no
            == version.version_no
        )
        assert_rows(loaded.read(), sequential_table.read().collect())
    assert len(file_names(loaded, 0) & file_names(loaded)) == 2
    assert_rows(loaded.read(0), ROWS)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_keep_latest_is_independent_of_arrival_order(table, frame, order):
    batches = [
        [("a", 1, 1), ("b", 1, 1), (None, 1, 1)],
        [("a", 2, 2), ("a", 3, 1)],
        [("a", 2, 2), (None, 4, 2)],
    ]
    for index in order:
        changes.keep_latest(table, frame(SCHEMA, *batches[index]), "name", "year")
    assert_rows(
        table.read(),
        [("a", 2, 2), ("a", 2, 2), ("b", 1, 1), (None, 1, 1), (None, 4, 2)],
    )


def test_replace_groups_treats_null_key_as_group(loaded, frame):
    changes.replace_groups(
        loaded, frame("name string", ("a",), (None,)), frame(SCHEMA, (None, 5, 2020))
    )
    assert_rows(loaded.read(), [*ROWS[2:4], (None, 5, 2020)])


def test_version_metadata_size_does_not_scale_with_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "BUCKETS", 4)
    metadata_sizes = []
    for file_count in (8, 80):
        table = VersionedTable(spark, str(tmp_path / str(file_count)))
        table.overwrite(spark.range(800, numPartitions=file_count))
        assert len(changes.delete_where(table, "id = 7").folders) <= 3 + 4
        assert len(file_names(table, 0) & file_names(table, 1)) == file_count * 3 // 4
        metadata_sizes.append(
            (tmp_path / str(file_count) / "history" / f"{1:012d}.json").stat().st_size
        )
    assert metadata_sizes[1] < 2 * metadata_sizes[0]


def test_many_appends_keep_history_compact_and_all_versions_readable(
    spark, table, frame, tmp_path
):
    for version_no in range(33):
        table.append(frame("n int", (version_no,)))
    folder_ref_count = sum(
        path.read_text().count("_bucket")
        for path in (tmp_path / "table").glob("history/*.json")
    )
    assert folder_ref_count < 33 * 5
    reopened = VersionedTable(spark, table.path)
    assert [reopened.version(version_no).row_count for version_no in range(33)] == list(
        range(1, 34)
    )
    assert_rows(reopened.read(23), zip(range(24)))


def test_version_with_missing_file_cannot_be_read_or_restored(loaded, frame, tmp_path):
    missing_file = next(iter(data_files(tmp_path)))
    loaded.overwrite(frame(SCHEMA))
    missing_file.unlink()
    for operation in (loaded.read, loaded.restore):
        with pytest.raises(MissingData):
            operation(0)
    assert loaded.version().version_no == 1


def test_history_reports_row_counts_without_reading_data_files(loaded, frame, tmp_path):
    changes.update_where(loaded, "name = 'a'", {"amount": "amount"})
    changes.upsert(loaded, frame(SCHEMA, ("a", 7, 2021)), ["name"])
    changes.delete_where(loaded, "year = 2021")
    loaded.restore(0)
    loaded.overwrite(frame(SCHEMA, ("z", 1, 1)))
    for path in data_files(tmp_path):
        path.unlink()
    counts = (
        loaded.history()
        .select("row_count", "rows_inserted", "rows_updated", "rows_deleted")
        .collect()
    )
    assert counts[::-1] == [
        (5, 5, 0, 0),
        (5, 0, 2, 0),
        (4, 1, 0, 2),
        (2, 0, 0, 2),
        (5, None, None, None),
        (1, 1, 0, 5),
    ]


def test_upsert_scans_for_hot_keys_once(loaded, frame, no_broadcast, monkeypatch):
    scans = []
    monkeypatch.setattr(
        "tarnworks.operators.joins.find_hot_keys",
        lambda *_: scans.append(1) or HotKeys(1, {0: 3}),
    )
    changes.upsert(loaded, frame(SCHEMA, ("a", 7, 2021)), ["name"])
    assert_rows(loaded.read(), [("a", 7, 2021), *ROWS[2:]])
    assert len(scans) == 1


def test_history_after_restore_to_timestamp(spark, data_dir):
    history_df = queries.stock_restore_timestamp(spark, data_dir)
    assert_matches_sql(
        history_df.drop("committed_at"), expected_sql.HISTORY_AFTER_RESTORES, data_dir
    )
    commit_times = [row.committed_at for row in sorted(history_df.collect())]
    assert commit_times == sorted(set(commit_times))


def test_partitions_are_derived_from_date_substrings(spark, data_dir):
    partitions_df = queries.stock_sliced_overwrite(spark, data_dir)
    assert_matches_sql(
        partitions_df.filter("file_count >= 1").drop("file_count"),
        expected_sql.SLICED_PARTITIONS,
        data_dir,
    )
