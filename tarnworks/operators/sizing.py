"""Estimate DataFrame sizes from Spark's plan statistics and tune task sizes. Nothing here triggers a job."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarnworks.session import override_setting

# Keep task input small: compressed rows expand 10-20x in a hash table.
TASK_BYTES = 16 << 20
MAX_TASKS = 20_000

_TASK_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_UNKNOWN_BYTES = 1 << 62


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes: the total file size for a scan, or a huge value if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows)


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether an average shuffle partition is within the broadcast threshold, and so fits in task memory."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows) * shuffle_partitions(
        rows
    )


def _scanned_bytes(rows: DataFrame) -> int:
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def bounded_tasks(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that limits task input size when grouping ``rows`` by a high-cardinality key.

    Such tasks hold all their input in memory, so scans and shuffles are split into partitions of about
    ``TASK_BYTES``. Existing settings that produce smaller tasks are preserved.
    """
    return bounded_tasks_for_size(rows.sparkSession, _scanned_bytes(rows))


@contextmanager
def bounded_tasks_for_size(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit task input size like ``bounded_tasks``, for input whose size in bytes is known without listing files."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    task_bytes = max(TASK_BYTES, size // MAX_TASKS)
    settings = {
        key: min(task_bytes, parse_bytes(spark.conf.get(key)))
        for key in _TASK_SIZE_CONFS
    }
    partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings[_INITIAL_PARTITIONS_CONF] = max(partitions, size // task_bytes)
    with ExitStack() as overrides:
        for key, value in settings.items():
            overrides.enter_context(override_setting(spark, key, str(value)))
        yield
