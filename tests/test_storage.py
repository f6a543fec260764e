"""Tests for scratch space and metadata files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tarnworks.storage import (
    CHECKPOINT_SETTING,
    Folder,
    JsonLog,
    ScratchSpace,
    materialize,
    materialize_temporarily,
    create_scratch_folder,
)
from tests.comparing import assert_rows


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "work")
    second_path = create_scratch_folder(spark, "work")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert first_path.startswith(Folder(spark, checkpoint_dir).path + "/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "work"
        )


def test_materialized_rows_are_read_from_files(frame):
    materialized_df = materialize(frame("n int", (1,), (None,), (1,)), "numbers")
    assert materialized_df.inputFiles()
    assert_rows(materialized_df, [(1,), (1,), (None,)])


def test_materialize_temporarily_deletes_files_on_exit(frame):
    with materialize_temporarily(frame("n int", (1,)), "numbers") as materialized_df:
        assert_rows(materialized_df, [(1,)])
        folder = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parents[
            1
        ]
        assert folder.exists()
    assert folder.parent.exists() and not folder.exists()


def test_json_log_does_not_overwrite_existing_entry(spark, tmp_path):
    log = JsonLog(spark, str(tmp_path / "log [1]"))
    assert len(log) == 0
    log.write(0, {"text": "é"})
    with pytest.raises(FileExistsError):
        log.write(0, {"text": "other"})
    assert (len(log), log.read(0)) == (1, {"text": "é"})


def test_json_log_computes_length_without_listing_files(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Folder, "_matches")
    log = JsonLog(spark, str(tmp_path))
    for entry_no in range(20):
        assert len(log) == entry_no
        log.write(entry_no, {})


def test_scratch_space_replace_deletes_previous_state(spark, frame):
    scratch = ScratchSpace(spark)
    initial_df = scratch.replace(frame("n int", (1,)), "state")
    folder = Path(initial_df.inputFiles()[0].removeprefix("file://")).parent
    assert_rows(scratch.replace(initial_df.selectExpr("n + 1 AS n"), "state"), [(2,)])
    assert not folder.exists()
