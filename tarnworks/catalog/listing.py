"""Distributed file listing, so that no single process has to hold every file path in the lake."""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def list_data_files(folders: DataFrame) -> DataFrame:
    """List the Parquet files under each ``<table_path>/data/<folder>``; an empty ``folder`` lists all of ``data``.

    Adds ``file_path`` (relative to ``data``), ``size_bytes`` and ``modified_at``. Tasks access storage through
    PyArrow, which reads credentials from the executor environment.
    """

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            uri = re.sub(
                "^s3[an]:", "s3:", quote(f"{row['table_path']}/data", safe=":/@")
            )
            fs, data_dir = FileSystem.from_uri(uri)
            selector = FileSelector(
                f"{data_dir}/{row['folder']}".rstrip("/"),
                allow_not_found=True,
                recursive=True,
            )
            file_rows = [
                {
                    **row,
                    "file_path": entry.path[len(data_dir) + 1 :],
                    "size_bytes": entry.size,
                    "nanos": entry.mtime_ns,
                }
                for entry in fs.get_file_info(selector)
                if entry.is_file and entry.extension == "parquet"
            ]
            if file_rows:
                yield pa.RecordBatch.from_pylist(file_rows)

    schema = "table_path string, folder string, file_path string, size_bytes bigint, nanos bigint"
    num_partitions = folders.sparkSession.sparkContext.defaultParallelism
    repartitioned = (
        folders.select("table_path", "folder")
        .repartition(num_partitions, "table_path", "folder")
        .distinct()
    )
    files = repartitioned.mapInArrow(list_files, schema)
    return files.withColumn(
        "modified_at", expr("timestamp_micros(nanos div 1000)")
    ).drop("nanos")
