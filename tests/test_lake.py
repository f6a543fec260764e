"""Integration tests for catalog queries on tables written to disk."""

from datetime import timedelta

import pytest

from tarnworks.catalog import files, lake, schemas
from tarnworks.tables.changes import delete_where, upsert
from tarnworks.tables.versioned import VersionedTable
from tests.comparing import assert_rows, data_files, file_names
from tests.extracts import SimulatedCrash, CrashBeforeCommitTable


def test_history_matches_committed_table_versions(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "team a+b" / "sales"))
    df = frame("amount int, shop string", (1, "x y"), (2, "x y"), (3, "z"), (4, None))
    table.overwrite(df, ["shop"])
    delete_where(table, "amount = 1")
    table.restore(0)
    with pytest.raises(SimulatedCrash):
        CrashBeforeCommitTable(spark, table.path).append(df)
    table.overwrite(frame("amount bigint", (5,)), replace_schema=True)
    (tmp_path / "stray.parquet").write_text("not Parquet, and made up for the test")
    (tmp_path / "stray.json").write_text("{}")

    commits_df, actions_df = lake.read_log(spark, str(tmp_path))
    history_df = lake.stored_history(commits_df)
    assert_rows(
        history_df.select(
            "table_path",
            "version_no",
            "files_added",
            "files_removed",
            "live_files",
            "live_records",
        ),
        [
            (table.path, *stats)
            for stats in [
                (0, 3, 0, 3, 4),
                (1, 1, 1, 3, 3),
                (2, 1, 1, 3, 4),
                (3, 1, 3, 1, 1),
            ]
        ],
    )
    expected_expired = file_names(table, 1) - file_names(table, 2)
    assert_rows(
        files.expired_files(commits_df, actions_df, keep_versions=2).select(
            "file_path"
        ),
        zip(expected_expired),
    )
    assert_rows(
        files.current_files(commits_df, actions_df).select("file_path"),
        zip(file_names(table)),
    )
    changes_df = schemas.schema_changes(commits_df).select(
        "version_no", "column_name", "change_type"
    )
    assert_rows(changes_df, [(3, "amount", "retyped"), (3, "shop", "dropped")])


def test_files_are_retained_until_downstream_tables_refresh(spark, frame, tmp_path):
    source, derived = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("source", "derived")
    )
    source.overwrite(frame("amount int", (1,)))
    derived.append(
        source.read(), inputs={source.path: "0", "stream:elsewhere": "7", "/files": ""}
    )
    source.overwrite(frame("amount int", (2,)))
    assert_rows(lake.find_unreferenced_files(spark, str(tmp_path), 1, timedelta(0)), [])
    derived.append(source.read(), inputs={source.path: "1"})
    unreferenced_df = lake.find_unreferenced_files(
        spark, str(tmp_path), 1, timedelta(0)
    )
    assert_rows(unreferenced_df.select("file_path"), zip(file_names(source, 0)))


def test_files_outside_known_tables_are_not_reported_as_unreferenced(
    spark, table, frame, tmp_path
):
    assert_rows(lake.find_unreferenced_files(spark, str(tmp_path), 1, timedelta(0)), [])
    table.overwrite(frame("amount int", (1,)))
    table.read().write.parquet(f"{table.path}/data/foreign/data/files")
    assert_rows(lake.find_unreferenced_files(spark, str(tmp_path), 1, timedelta(0)), [])


def test_catalog_is_built_from_commit_metadata_only(spark, frame, tmp_path):
    for name in ("a", "a/inner", "team/b"):
        VersionedTable(spark, str(tmp_path / name)).overwrite(
            frame("amount int", (1,), (2,)).coalesce(1)
        )
    file_sizes = [path.stat().st_size for path in data_files(tmp_path)]
    for path in data_files(tmp_path):
        path.unlink()
    tables_df = lake.stored_tables(lake.read_commits(spark, str(tmp_path)))
    assert_rows(
        tables_df.select("file_count", "size_bytes", "num_records"),
        [(1, size, 2) for size in file_sizes],
    )
