"""Helpers for running vectorised Python in Spark tasks on size-limited batches."""

import io
import json
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnworks.functions.names import quote_identifier
from tarnworks.storage import Folder, create_scratch_folder

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]

# Vectorised code uses tens of bytes of memory per byte of text, so process input in slices of about this size.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64

# Each batch sent to Python has several copies in memory, mostly off-heap.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: WeakSet = WeakSet()


def _configure_session(spark: SparkSession) -> None:
    """Configure a session for Python tasks on long texts, preserving any user-defined batch size."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was loaded from an archive already sent via ``--py-files``."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "library"))
    folder.publish_bytes("tarnworks-modules.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/tarnworks-modules.zip")
    _contexts_with_library.add(spark.sparkContext)


def distribute_array(spark: SparkSession, values: np.ndarray) -> str:
    """Distribute an array to executors as a file and return its name. The file persists until the application ends.

    If scratch space is on a mounted file system, the file is read in place. Otherwise each executor downloads a copy.
    """
    name = f"array-{uuid.uuid4().hex}.npy"
    folder = Folder(spark, create_scratch_folder(spark, "array"))
    with tempfile.NamedTemporaryFile() as temp_file:
        np.save(temp_file, values)
        temp_file.flush()
        folder.upload(name, str(Path(temp_file.name).resolve()))
    if folder.path.startswith("file:"):
        return f"{folder.path.removeprefix('file:')}/{name}"
    spark.sparkContext.addFile(f"{folder.path}/{name}")
    return name


def load_distributed_array(name: str) -> np.ndarray:
    """Load a distributed array in a task as a read-only memory map, so all workers on an executor share one copy."""
    return np.asarray(
        np.load(
            name if Path(name).is_absolute() else SparkFiles.get(name), mmap_mode="r"
        )
    )


def release_memory() -> None:
    """Release unused memory from both allocators so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Create an array literal that is fast to build at any length and keeps its type when empty."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(mapping: Mapping[str, float]) -> Column:
    """Create a ``map<string, double>`` literal that is fast to build at any size and keeps its type when empty."""
    return map_from_arrays(
        array_literal(mapping.keys(), "string"),
        array_literal(mapping.values(), "double"),
    )


def hash_to_unit_interval(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 16) / 2.0**48


def slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split strings, lists or structs with a ``text`` field into slices that exceed ``limit`` by at most one row."""
    if pa.types.is_struct(values.type):
        values = values.field("text")
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    ends = np.cumsum(sizes.fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )


def batch_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into batches whose strings and arrays total about ``SLICE_BYTES`` elements."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, str | np.ndarray)
        )
        if size >= SLICE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Expand a struct into columns, evaluating it once and replacing existing columns of the same name."""
    replaced_cols = [
        df[quote_identifier(name)] for name in df.columns if name.lower() in names
    ]
    return df.select("*", inline(array(struct))).drop(*replaced_cols)


def annotate(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    source: Column | None = None,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``source`` (``text`` by default). Other columns stay in the JVM."""
    _configure_session(df.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def compute_batch(values: pa.Array) -> pa.Array:
        parts = (
            pa.RecordBatch.from_pydict(func(values[part]), arrow_schema)
            for part in slices(values)
        )
        result = pa.concat_arrays([part.to_struct_array() for part in parts])
        release_memory()
        return result

    result_col = arrow_udf(compute_batch, struct)(
        sanitize_text() if source is None else source
    )
    return with_struct_fields(df, result_col, struct.names)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the columns it yields as a DataFrame."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(compute_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices with about ``slice_bytes`` of ``text`` each, e.g. to compute partial counts."""

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[part])
            for batch in batches
            for part in slices(batch["text"], slice_bytes)
        )

    return map_batches(df, compute_slices, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream rows through ``func`` as tuples, for logic that cannot be vectorised. Requires a ``text`` column."""
    names = StructType.fromDDL(schema).names

    def compute_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = (
            batch[part].to_pydict()
            for batch in batches
            for part in slices(batch["text"])
        )
        for output_rows in batch_by_size(
            func(row for part in parts for row in zip(*part.values(), strict=True))
        ):
            yield dict(zip(names, zip(*output_rows, strict=True), strict=True))

    return map_batches(df, compute_rows, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``key``, which must be a non-null integer column.

    The caller must limit group size. Unlike ``applyInArrow``, this avoids a round trip for each small group.
    """

    def compute_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
                complete_groups = pa.concat_batches(
                    [*pending, batch[:last_group_start]]
                )
                pending = []
                yield from func(complete_groups)
            pending.append(batch[last_group_start:])
        if pending:
            yield from func(pa.concat_batches(pending))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), compute_groups, schema
    )
