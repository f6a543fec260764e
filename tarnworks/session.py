"""SparkSession creation and session-related utilities."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4

# Exceeds the 45 partition directories that a single merge task can write to.
MAX_OPEN_FILES = 64

# These settings do not affect results, so the library also works in sessions without them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Loads run the same few plans for every delivery and batch, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # This also acts as the minimum split size, and 1 MB of Parquet can contain many rows.
    "spark.sql.files.openCostInBytes": "1m",
    # Tasks usually write to only a few table partitions, so concurrent writers avoid a sort by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_overrides_lock = Lock()
_override_ref_counts: Counter = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def get_session(
    app_name: str = "tarnworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. Master, memory and object store access are configured by ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    # Suppress the warning and stack trace that Spark logs for glob locations, which registered tables use.
    configurator = getattr(
        spark._jvm, "org.apache.logging.log4j.core.config.Configurator"
    )
    configurator.setLevel(
        "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink", "ERROR"
    )
    return spark


@contextmanager
def override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Concurrent overrides share the first value until the last one exits."""
    session_key = (spark, key)
    with _overrides_lock:
        if not _override_ref_counts[session_key]:
            _original_settings[session_key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        _override_ref_counts[session_key] += 1
    try:
        yield
    finally:
        with _overrides_lock:
            _override_ref_counts[session_key] -= 1
            if not _override_ref_counts[session_key]:
                del _override_ref_counts[session_key]
                if (original_value := _original_settings.pop(session_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that lets tasks writing to few partitions keep one file open per partition.

    Otherwise Spark sorts each task's rows by partition first, even if they all belong to the same partition.
    """
    return override_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python tuples, such as job status records.

    Arrow embeds the rows in the query plan, so reading them does not start Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
