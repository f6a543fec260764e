"""Parquet tables with a version history.

Every write is a plain Spark job that writes to new folders under ``<table>/data``. The data becomes visible once
a small JSON commit record listing those folders is written to ``<table>/history``. Data files are never modified
or deleted, so a failed job leaves the previous version intact and all older versions remain readable.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import StructField, StructType

from tarnworks.functions.names import column
from tarnworks.operators.frames import union_all
from tarnworks.storage import Folder, escape_glob, create_scratch_folder
from tarnworks.tables import layout, sql_names
from tarnworks.tables.errors import (
    ConcurrentWrite,
    MissingData,
    NoSuchVersion,
    SchemaMismatch,
)
from tarnworks.tables.history import HISTORY_SCHEMA, History
from tarnworks.tables.version import Folders, Version, sum_folder_stats, exclude_folders

# Fields that describe a single commit and are therefore not inherited from the previous version.
_PER_COMMIT_DEFAULTS = {
    "parameters": {},
    "base_folders": None,
    "rows_inserted": 0,
    "rows_updated": 0,
    "rows_deleted": 0,
}


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, as stored in the history."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class RestoreSummary:
    """Version numbers and file counts for a restore operation."""

    version_no: int
    restored_version: int
    files_restored: int
    files_removed: int
    files_after: int


class VersionedTable:
    """A versioned Parquet table at a given path, created on first write.

    New files are compressed with the Parquet ``codec`` (default: the session's). Readers need not specify it.
    """

    def __init__(self, spark: SparkSession, path: str, codec: str | None = None):
        self.spark = spark
        self.codec = codec
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self._history = History(spark, f"{self.path}/history")

    def latest(self) -> Version | None:
        """Return the latest version, or None before the first write."""
        version_count = len(self._history.records)
        return self._history.read(version_count - 1) if version_count else None

    def version(self, version_no: int | None = None) -> Version:
        """Return the version with the given number (default: latest)."""
        if version_no is not None and version_no in self._history.records:
            return self._history.read(version_no)
        latest = self.latest()
        if latest is None:
            raise NoSuchVersion(f"There is no table at {self.path}")
        if version_no is not None:
            raise NoSuchVersion(
                f"{self.path} has versions 0 to {latest.version_no}, not {version_no}"
            )
        return latest

    def version_at(self, timestamp: datetime) -> Version:
        """Return the last version committed at or before ``timestamp``. Naive timestamps are treated as UTC."""
        if timestamp.tzinfo:
            timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
        commits_df = self.history().filter(
            col("committed_at") <= lit(timestamp.isoformat()).cast("timestamp_ntz")
        )
        version_no = commits_df.agg(F.max("version_no")).first()[0]
        if version_no is None:
            raise NoSuchVersion(f"{self.path} had no version at {timestamp}")
        return self.version(version_no)

    def input_position(self, source: str) -> str | None:
        """Return the latest version's read position for ``source``, or None if none is recorded."""
        latest = self.latest()
        return latest.inputs.get(source) if latest else None

    def history(self) -> DataFrame:
        """Return one row per version, newest first, with its size and changed row counts. Reads no data files."""
        history_df = self.spark.read.schema(HISTORY_SCHEMA).json(
            escape_glob(self._history.records.path)
        )
        return history_df.drop("change", "change_to_base").orderBy(desc("version_no"))

    def read(self, version_no: int | None = None) -> DataFrame:
        """Read a version (default: latest) using that version's schema."""
        return self.scan(self.version(version_no))

    def read_versions(self, version_nos: Iterable[int]) -> DataFrame:
        """Union several versions that have the same columns, adding a ``version_no`` column."""
        return union_all(
            self.read(version_no).select(
                lit(version_no).cast("bigint").alias("version_no"), "*"
            )
            for version_no in version_nos
        )

    def scan(self, version: Version, folders: Folders | None = None) -> DataFrame:
        """Read the given folders (default: all of the version's). Raise ``MissingData`` if a file is missing."""
        folders = version.folders if folders is None else folders
        reader = self.spark.read.schema(version.schema).options(**layout.SCAN_OPTIONS)
        df = reader.parquet(layout.build_folder_glob(self.path, folders))
        self._require_files(version, folders, found=len(df._jdf.inputFiles()))
        return df

    def _require_files(self, version: Version, folders: Folders, found: int) -> None:
        if found != (expected := sum_folder_stats(folders).file_count):
            raise MissingData(
                f"Version {version.version_no} of {self.path} needs {expected} files, not {found}"
            )

    def files(self, version_no: int | None = None) -> DataFrame:
        """Return the partition values, path, size and row count of each non-empty data file in a version."""
        version = self.version(version_no)
        return (
            self.scan(version)
            .groupBy(
                *map(column, version.partition_by),
                col("_metadata.file_path").alias("file_path"),
                col("_metadata.file_size").alias("size_bytes"),
            )
            .agg(count("*").alias("row_count"))
            .withColumn("version_no", lit(version.version_no).cast("bigint"))
        )

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        replace_schema: bool = False,
        inputs: Mapping[str, str] | None = None,
        parameters: Mapping[str, str] | None = None,
    ) -> Version:
        """Replace all rows in a new version. Partition columns come last in the table schema.

        Changing the columns, types or partitioning raises ``SchemaMismatch`` unless ``replace_schema`` is set.
        """
        base = self.latest()
        enforce_schema = base is not None and not replace_schema
        if partition_by is None:
            partition_by = base.partition_by if enforce_schema else []
        if enforce_schema:
            df = conform_to_schema(df, base)
            if list(partition_by) != base.partition_by:
                raise SchemaMismatch(
                    f"{self.path} is partitioned by {base.partition_by}, not {partition_by}"
                )
        column_names = [name for name in df.columns if name not in partition_by] + list(
            partition_by
        )
        folders = self.write_files(
            rebalance_by_partition(df, partition_by), partition_by
        )
        return self.commit(
            base,
            "OVERWRITE" if base else "WRITE",
            folders=folders,
            rows_inserted=sum_folder_stats(folders).row_count,
            rows_deleted=base.row_count if base else 0,
            parameters={
                "replace_schema": str(replace_schema).lower(),
                **(parameters or {}),
            },
            schema=StructType(
                [StructField(name, df.schema[name].dataType) for name in column_names]
            ).toNullable(),
            partition_by=list(partition_by),
            inputs=dict(inputs or {}),
        )

    def append(
        self,
        df: DataFrame,
        inputs: Mapping[str, str] | None = None,
        parameters: Mapping[str, str] | None = None,
    ) -> Version:
        """Append rows in a new version without rewriting existing files. Create the table if it does not exist."""
        base = self.latest()
        if base is None:
            return self.overwrite(df, inputs=inputs, parameters=parameters)
        staged_folders = self.stage(df, base)
        return self.commit(
            base,
            "APPEND",
            folders=base.folders | staged_folders,
            rows_inserted=sum_folder_stats(staged_folders).row_count,
            inputs=base.inputs | dict(inputs or {}),
            parameters=dict(parameters or {}),
        )

    def describe(self, description: str | None, columns: Mapping[str, str]) -> Version:
        """Set the table and column descriptions, which later versions inherit. Skip the commit if unchanged."""
        base = self.version()
        if unknown_columns := columns.keys() - base.schema.names:
            raise SchemaMismatch(
                f"{self.path} has no column {', '.join(sorted(unknown_columns))} to describe"
            )
        if (base.description, base.column_descriptions) == (description, columns):
            return base
        return self.commit(
            base, "DESCRIBE", description=description, column_descriptions=dict(columns)
        )

    def restore(self, version_no: int) -> RestoreSummary:
        """Restore an earlier version by committing it as a new version. No data is copied."""
        return self._restore(self.version(version_no), {})

    def restore_to_time(self, timestamp: datetime) -> RestoreSummary:
        """Restore the version that was current at ``timestamp``."""
        return self._restore(
            self.version_at(timestamp), {"timestamp": timestamp.isoformat()}
        )

    def _restore(self, target: Version, parameters: dict[str, str]) -> RestoreSummary:
        base = self.version()
        restored = exclude_folders(target.folders, base.folders)
        removed = exclude_folders(base.folders, target.folders)
        existing_folders = filter(
            self.folder.exists, (f"data/{name}" for name in restored)
        )
        self._require_files(
            target,
            restored,
            found=sum(self.folder.usage(name)[0] for name in existing_folders),
        )
        version = self.commit(
            base,
            "RESTORE",
            folders=target.folders,
            parameters={"version": str(target.version_no), **parameters},
            schema=target.schema,
            partition_by=target.partition_by,
            inputs=target.inputs,
            **dict.fromkeys(("rows_inserted", "rows_updated", "rows_deleted")),
        )
        file_counts = (
            sum_folder_stats(folders).file_count
            for folders in (restored, removed, target.folders)
        )
        return RestoreSummary(version.version_no, target.version_no, *file_counts)

    def write_files(
        self, df: DataFrame, partition_by: Sequence[str], tags: Sequence[str] = ()
    ) -> Folders:
        """Write rows to new data folders via ``layout.write_buckets``. They are not visible until committed."""
        return layout.write_buckets(self.folder, df, partition_by, tags, self.codec)

    def stage(self, df: DataFrame, base: Version) -> Folders:
        """Write uncommitted files like ``write_files``, enforcing the schema and partitioning of ``base``."""
        return self.write_files(
            rebalance_by_partition(conform_to_schema(df, base), base.partition_by),
            base.partition_by,
        )

    def commit(self, base: Version | None, operation_name: str, **changes) -> Version:
        """Commit the version after ``base``, overriding the ``Version`` fields given in ``changes``.

        Commit timestamps strictly increase, even if the clock does not. Registered SQL names are updated immediately.
        """
        if base is None:
            for name in layout.EMPTY_FOLDERS:
                self.folder.create(f"data/{name}")
            version = Version(0, utc_now(), operation_name, **changes)
        else:
            version = replace(
                base,
                version_no=base.version_no + 1,
                committed_at=max(
                    utc_now(), base.committed_at + timedelta(microseconds=1)
                ),
                operation_name=operation_name,
                **(_PER_COMMIT_DEFAULTS | changes),
            )
        try:
            self._history.write(version, base)
        except FileExistsError as exc:
            raise ConcurrentWrite(
                f"Version {version.version_no} of {self.path} already exists"
            ) from exc
        for entry in self.folder.names("names/*"):
            sql_names.advance(
                self.spark, unquote(entry.removeprefix("names/")), self.path, version
            )
        return version


def create_scratch_table(spark: SparkSession, label: str) -> VersionedTable:
    """Return a new table with no versions in this application's scratch space."""
    return VersionedTable(spark, create_scratch_folder(spark, label))


def build_lineage_inputs(spark: SparkSession, path: str) -> dict[str, str]:
    """Build an ``inputs`` mapping that records ``path`` as a source for lineage only, with no read position."""
    return {Folder(spark, path).path: ""}


def conform_to_schema(df: DataFrame, version: Version) -> DataFrame:
    """Reorder columns to match the version's schema. Raise ``SchemaMismatch`` if names or types differ."""

    def normalize_schema(schema: StructType) -> list[str]:
        return sorted(field.simpleString() for field in schema)

    if normalize_schema(df.schema) != normalize_schema(version.schema):
        raise SchemaMismatch(
            f"Expected {version.schema.simpleString()}, got {df.schema.simpleString()}"
        )
    column_names = version.schema.names
    return df if df.columns == column_names else df.select(*map(column, column_names))


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance on the partition columns before a write, so that not every task writes to every folder.

    Unlike ``repartition``, rebalancing splits a skewed partition that is too large for one task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df
