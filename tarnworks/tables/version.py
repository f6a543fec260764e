"""Table version metadata: the committed operation and the Parquet folders that contain the data."""

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.types import StructType


class FolderStats(NamedTuple):
    """File count, row count and size of one or more data folders."""

    file_count: int
    row_count: int
    size_bytes: int


# Folder statistics, keyed by path relative to the table's ``data`` folder.
Folders = dict[str, FolderStats]


def sum_folder_stats(folders: Folders) -> FolderStats:
    """Return the total file count, row count and size in bytes of the given folders."""
    return FolderStats(
        *map(sum, zip(FolderStats(0, 0, 0), *folders.values(), strict=True))
    )


def exclude_folders(folders: Folders, excluded_paths: Collection[str]) -> Folders:
    """Return the folders that are not in ``excluded_paths``."""
    return {
        path: stats for path, stats in folders.items() if path not in excluded_paths
    }


@dataclass(frozen=True)
class Version:
    """A single commit in a table's history.

    ``inputs`` maps each of the table's sources to its checkpoint (a version, batch number or fingerprint).
    Committing checkpoints together with the data lets jobs restart and replay from persisted state alone.
    The inserted, updated and deleted counts exclude rows that were only copied; a restore has no such counts.

    If a write reorganised existing rows, ``base_folders`` records the new location of the previous version's rows.
    When read from there, the previous version shares the folders of all its unchanged rows with this version.
    """

    version_no: int
    committed_at: datetime
    operation_name: str
    schema: StructType
    partition_by: list[str]
    folders: Folders
    parameters: dict[str, str] = field(default_factory=dict)
    inputs: dict[str, str] = field(default_factory=dict)
    rows_inserted: int | None = 0
    rows_updated: int | None = 0
    rows_deleted: int | None = 0
    base_folders: Folders | None = None
    description: str | None = None
    column_descriptions: dict[str, str] = field(default_factory=dict)

    @property
    def row_count(self) -> int:
        """The number of rows in the table at this version."""
        return sum_folder_stats(self.folders).row_count
