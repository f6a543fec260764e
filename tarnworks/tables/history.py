"""A table's commit log, stored as one small JSON record per version.

Each record holds the version's totals and its added and removed folders, so Spark can query metadata for a whole
lake from the log alone. Instead of a full folder list, a record also stores a diff against an anchor version, whose
number is the record's version number with the lowest set bit cleared. Any version can therefore be reconstructed
from a logarithmic number of records, and a history of ``n`` appends takes ``n log n`` entries.
"""

import json
from dataclasses import fields
from datetime import datetime
from functools import lru_cache

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tarnworks.storage import JsonLog
from tarnworks.tables.version import (
    Folders,
    FolderStats,
    Version,
    sum_folder_stats,
    exclude_folders,
)

_FOLDERS_TYPE = (
    "map<string, struct<file_count: bigint, row_count: bigint, size_bytes: bigint>>"
)
_FOLDER_DIFF_TYPE = f"struct<added: {_FOLDERS_TYPE}, removed: {_FOLDERS_TYPE}>"

HISTORY_SCHEMA = (
    "version_no bigint, committed_at timestamp_ntz, operation_name string, "
    "row_count bigint, rows_inserted bigint, rows_updated bigint, rows_deleted bigint, "
    "file_count bigint, size_bytes bigint, parameters map<string, string>, inputs map<string, string>, "
    "schema_fields array<struct<column_name: string, data_type: string>>, partition_by array<string>, "
    f"change {_FOLDER_DIFF_TYPE}, change_to_base {_FOLDER_DIFF_TYPE}"
)


def _diff_folders(before: Folders, after: Folders) -> dict:
    diff = {
        "added": exclude_folders(after, before),
        "removed": exclude_folders(before, after),
    }
    return {
        action: {name: stats._asdict() for name, stats in folders.items()}
        for action, folders in diff.items()
    }


def _apply_folder_diff(before: Folders, diff: dict) -> Folders:
    return exclude_folders(before, diff["removed"]) | {
        name: FolderStats(**stats) for name, stats in diff["added"].items()
    }


class History:
    """Reads and writes commit records in a table's ``history`` folder without listing the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.records = JsonLog(spark, path)
        self.read = lru_cache(maxsize=64)(self._read)

    def _folders_at_anchor(self, version_no: int) -> Folders:
        return self.read(version_no & (version_no - 1)).folders if version_no else {}

    def _read(self, version_no: int) -> Version:
        record = self.records.read(version_no)
        folders = _apply_folder_diff(
            self._folders_at_anchor(version_no), record["change_since_anchor"]
        )
        record |= {
            "committed_at": datetime.fromisoformat(record["committed_at"]),
            "schema": StructType.fromJson(json.loads(record["schema"])),
            "folders": folders,
            "base_folders": record["change_to_base"]
            and _apply_folder_diff(folders, record["change_to_base"]),
        }
        return Version(**{field.name: record[field.name] for field in fields(Version)})

    def write(self, version: Version, previous: Version | None) -> None:
        """Append a version to the log. Raise ``FileExistsError`` if another writer committed that number first."""
        record = vars(version) | sum_folder_stats(version.folders)._asdict()
        folders = record.pop("folders")
        base_folders = record.pop("base_folders")
        columns = [
            {"column_name": field.name, "data_type": field.dataType.simpleString()}
            for field in version.schema
        ]
        record |= {
            "committed_at": version.committed_at.isoformat(timespec="microseconds"),
            "schema": version.schema.json(),
            "schema_fields": columns,
            "change": _diff_folders(previous.folders if previous else {}, folders),
            "change_since_anchor": _diff_folders(
                self._folders_at_anchor(version.version_no), folders
            ),
            "change_to_base": (
                None if base_folders is None else _diff_folders(folders, base_folders)
            ),
        }
        self.records.write(version.version_no, record)
