"""Physical table layout: ``data/<write>/<bucket>/<partition folders>/<files>``.

Each write distributes its files across a bounded number of bucket folders. Versions reference, share and rewrite
whole buckets, so tables need no per-file bookkeeping regardless of their file count.
"""

import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from tarnworks.functions.names import column
from tarnworks.session import unsorted_writes
from tarnworks.storage import Folder, escape_glob
from tarnworks.tables.version import Folders, FolderStats

# Maximum number of buckets for an unpartitioned write. Partitioned writes hash partition values to slots, so a
# bucket rarely holds more than one partition, and spread the tasks of a large partition across a few buckets.
BUCKETS = 128
PARTITION_SLOTS = 4096
BUCKETS_PER_SLOT = 4

# Empty placeholder folders. They allow scanning a version with no rows and give every scan multiple root
# paths, which makes Spark reject a direct INSERT that would modify a committed version's files.
EMPTY_FOLDERS = ("empty-a", "empty-b")

# Each bucket is a root path of the scan, so the partition folders of all buckets are read as one table.
SCAN_OPTIONS = {"ignoreInvalidPartitionPaths": "true"}

# Writers buffer a whole row group in memory, and readers cannot split one. Larger row groups also exceed the
# dictionary size limit, after which repeated strings fall back to plain encoding.
ROW_GROUP_BYTES = 8 << 20

_BUCKET = "_bucket"
# approx_top_k is exact up to this many distinct values, which exceeds the folder count of any write.
_MAX_FOLDERS = 1_000_000


def _bucket_number(partition_by: Sequence[str]) -> Column:
    if not partition_by:
        return spark_partition_id() % BUCKETS
    slot = pmod(xxhash64(*map(column, partition_by)), lit(PARTITION_SLOTS))
    return slot * BUCKETS_PER_SLOT + spark_partition_id() % BUCKETS_PER_SLOT


def write_buckets(
    table: Folder,
    rows: DataFrame,
    partition_by: Sequence[str],
    tags: Sequence[str] = (),
    codec: str | None = None,
) -> Folders:
    """Write rows to new folders, counting them during the write. The folders are not visible until committed.

    ``tags`` are integer columns (0 to 89) that are not stored. Rows with different tags go to separate folders.
    """
    write_id = uuid.uuid4().hex[:16]
    observation = Observation()
    # A numeric ID is far cheaper per row than a string. It uses two digits per tag, followed by five for the bucket.
    encoded_tags = [
        (col(tag) + 10).cast("bigint") * 100**position * 10**5
        for position, tag in enumerate(reversed(tags))
    ]
    bucketed_df = rows.withColumn(
        _BUCKET, sum(encoded_tags, _bucket_number(partition_by))
    ).drop(*tags)
    counts = expr(f"approx_top_k({_BUCKET}, {_MAX_FOLDERS}, {_MAX_FOLDERS}) AS counts")
    writer = bucketed_df.observe(observation, counts).write.partitionBy(
        _BUCKET, *partition_by
    )
    with nullcontext() if partition_by else unsorted_writes(rows.sparkSession):
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            f"{table.path}/data/{write_id}", compression=codec
        )
    folders = {}
    for bucket, row_count in observation.get["counts"]:
        name = f"{write_id}/{_BUCKET}={bucket}"
        file_count, size_bytes = table.usage(f"data/{name}")
        folders[name] = FolderStats(file_count, row_count, size_bytes)
    return folders


def parse_folder_tags(folder: str) -> list[int]:
    """Decode the tag values from a bucket folder's name."""
    return [
        int(digits) - 10 for digits in re.findall("..", folder.partition("=")[2][:-5])
    ]


def source_folder_column(partition_by: Sequence[str]) -> Column:
    """Return an expression that extracts a scanned row's bucket folder from its file path."""
    return substring_index(
        substring_index("_metadata.file_path", "/", -len(partition_by) - 3), "/", 2
    )


def build_folder_glob(table_path: str, folders: Iterable[str]) -> str:
    """Build a single glob matching the given data folders and the empty placeholder folders."""
    by_prefix = groupby(
        sorted(name.split("=") for name in folders), lambda parts: parts[0]
    )
    patterns = [
        f"{prefix}={{{','.join(bucket for _, bucket in group)}}}"
        for prefix, group in by_prefix
    ]
    return f"{escape_glob(table_path)}/data/{{{','.join([*EMPTY_FOLDERS, *patterns])}}}"
