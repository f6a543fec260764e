"""Hadoop file system utilities for directories, small metadata files and shared scratch space."""

import json
import re
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000


class Folder:
    """A directory on the Hadoop file system identified by its URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(location).toString()
        self._temporaries: list[str] = []

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self, name: str = "") -> None:
        """Create this directory or the named subdirectory, including any missing parents."""
        self._fs.mkdirs(self._child(name))

    def exists(self, name: str = "") -> bool:
        """Return whether this directory, or the named entry in it, exists."""
        return self._fs.exists(self._child(name))

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths of the entries that match a glob pattern."""
        return sorted(
            entry.getPath().toString()[len(self.path) + 1 :]
            for entry in self._matches(pattern)
        )

    def subfolders(self, name: str = "") -> list[str]:
        """List the names of the immediate subdirectories of this directory or the named subdirectory."""
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(name))
            if entry.isDirectory()
        ]

    def usage(self, name: str) -> tuple[int, int]:
        """Return a subdirectory's recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._child(name))
        return summary.getFileCount(), summary.getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Existing files are never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def publish_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file atomically using ``publish_bytes``."""
        self.publish_bytes(name, text.encode())

    def upload(self, name: str, local_path: str) -> None:
        """Copy a local file into this directory. Existing files are never overwritten."""
        self._fs.copyFromLocalFile(
            False, False, self._hadoop_path(local_path), self._child(name)
        )

    def create_temporary(self, label: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{label}-{uuid.uuid4().hex}"
        self.create(name)
        self._fs.deleteOnExit(self._child(name))
        self._temporaries.append(name)
        return f"{self.path}/{name}"

    def release_temporaries(self, keep: int = 0) -> None:
        """Delete the temporary directories created by this instance, except for the ``keep`` most recent."""
        while len(self._temporaries) > keep:
            temp_path = self._child(self._temporaries.pop(0))
            self._fs.delete(temp_path, True)
            self._fs.cancelDeleteOnExit(temp_path)


class JsonLog:
    """An append-only log stored as a directory of JSON files numbered from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def __len__(self) -> int:
        """Return the number of entries, using binary search to avoid a directory listing."""
        upper_bound = 1
        while upper_bound - 1 in self:
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda index: index not in self,
        )

    def __contains__(self, index: int) -> bool:
        return self._folder.exists(f"{index:012d}.json")

    def read(self, index: int) -> dict:
        """Return the entry at ``index``."""
        return json.loads(self._folder.read_text(f"{index:012d}.json"))

    def write(self, index: int, entry: dict) -> None:
        """Write an entry at ``index``, raising ``FileExistsError`` if another writer has already written it."""
        self._folder.publish_text(f"{index:012d}.json", json.dumps(entry))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop matches the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory for this application under the cluster's shared checkpoint directory."""
    return Folder(spark, _get_checkpoint_dir(spark)).create_temporary(label)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnworks-"))
    return sc.getCheckpointDir()


class ScratchSpace:
    """Shared storage for intermediate results that a job can delete before the application exits.

    When used as a context manager, it deletes all stored results on exit.
    """

    def __init__(self, spark: SparkSession):
        self._root = Folder(spark, _get_checkpoint_dir(spark))

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame as Parquet and return a scan of the result.

        This truncates the lineage, tolerates executor loss and gives the optimizer accurate size statistics.
        """
        path = f"{self._root.create_temporary(label)}/rows"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))

    def replace(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize the next state of an iterative job and delete all previously stored results."""
        materialized_df = self.store(rows, label)
        self._root.release_temporaries(keep=1)
        return materialized_df

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._root.release_temporaries()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame with ``ScratchSpace.store``, keeping the result until the application exits."""
    return ScratchSpace(rows.sparkSession).store(rows, label)


def materialize_bucketed(
    rows: DataFrame, label: str, key: str, num_buckets: int
) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key``, so that grouping or joining on that key does not shuffle it."""
    spark = rows.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        name, "parquet", path=f"{create_scratch_folder(spark, label)}/rows"
    )
    try:
        return spark.table(name)
    finally:
        # Bucketing requires a catalog table. It is external, so the files and this scan stay valid after the drop.
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def materialize_temporarily(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete it on context exit, so that per-batch jobs do not exhaust disk space."""
    with ScratchSpace(rows.sparkSession) as scratch:
        yield scratch.store(rows, label)
