"""Versioned CSV exports that can be rerun against the same path without deleting data."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tarnworks.sources.csv_files import csv_writer
from tarnworks.storage import Folder, JsonLog


class CsvExports:
    """A directory with one subdirectory per export. The latest entry in ``_log`` points to the current export."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = Folder(spark, path).path
        self._log = JsonLog(spark, f"{self.path}/_log")

    def write(self, df: DataFrame, header: bool = True) -> str:
        """Write a new export and return its path. It becomes current only after the write completes."""
        version = len(self._log)
        dir_name = f"export-{version:06d}-{uuid.uuid4().hex[:8]}"
        csv_writer(df, header).save(f"{self.path}/{dir_name}")
        self._log.write(
            version,
            {"folder": dir_name, "header": header, "columns": df.schema.toDDL()},
        )
        return f"{self.path}/{dir_name}"

    def current(self) -> str:
        """Return the path of the latest completed export."""
        if not (count := len(self._log)):
            raise FileNotFoundError(f"Nothing was exported to {self.path}")
        return f"{self.path}/{self._log.read(count - 1)['folder']}"
