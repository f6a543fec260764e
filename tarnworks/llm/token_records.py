"""Token ids as length-delimited binary records, with a separate offset index for shuffled reads.

An output directory contains:

- ``records/``: one file per shard of consecutive ids. A record is framed as its payload's length (8 bytes), the
  masked CRC-32 of that length (4), the payload, and the masked CRC-32 of the payload (4). The payload is the
  ``doc_id`` (8), its non-null flag (1), the bytes per token id (1), and the token ids. All numbers are little-endian.
- ``index/``: a Parquet table with the file, offset and size of every record.
- ``shards/``: a Parquet table with each file's totals. It is written last, and marks the directory as complete.

Each task attempt writes to a unique file name, and the index references only the attempt that Spark commits.
A lost executor can therefore leave an orphaned file behind, but cannot corrupt the result.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tarnworks.llm.arrays import RaggedArray, lengths_to_offsets
from tarnworks.llm.id_blocks import IdBlocks
from tarnworks.llm.tasks import (
    BATCH_BYTES,
    SLICE_BYTES,
    Columns,
    batch_by_size,
    map_batches,
    slices,
    sanitize_text,
)
from tarnworks.llm.token_ids import TokenEncoder
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.sizing import shuffle_partitions
from tarnworks.storage import Folder, escape_glob

# Masking (rotate, then add this constant) keeps checksums reliable for data that contains embedded checksums.
CRC_MASK_DELTA = 0xA282EAD8

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT = struct.Struct("<q?B")
_INDEX_SCHEMA = "doc_id bigint, shard int, file string, offset bigint, size bigint, start_in_shard bigint, n_tokens bigint"
_SHARDS_SCHEMA = (
    "shard int, file string, n_records bigint, n_tokens bigint, start bigint"
)
# Looking up words scans the whole word cache, so this is sized to encode a typical batch in one call.
_ENCODE_BYTES = BATCH_BYTES * 3 // 2


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


def _append_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return data + _CHECKSUM.pack(
        ((crc >> 15 | crc << 17) + CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _read_and_verify(stream: pa.NativeFile, size: int) -> bytes:
    data = stream.read(size + _CHECKSUM.size)
    if data != _append_checksum(data[:size]):
        raise CorruptRecordError(
            "A token record is cut off or does not match its checksum."
        )
    return data[:size]


def serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document as a record. ``ids`` must be little-endian and unsigned."""
    payload = (
        _DOCUMENT.pack(doc_id or 0, doc_id is not None, ids.itemsize) + ids.tobytes()
    )
    return _append_checksum(_LENGTH.pack(len(payload))) + _append_checksum(payload)


def read_record(stream: pa.NativeFile) -> tuple[int | None, np.ndarray]:
    """Read the record at the stream's current position and return its ``doc_id`` and token ids."""
    payload = _read_and_verify(
        stream, *_LENGTH.unpack(_read_and_verify(stream, _LENGTH.size))
    )
    doc_id, has_id, width = _DOCUMENT.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_DOCUMENT.size
    )


def _resolve_filesystem(root: str) -> tuple[FileSystem, str]:
    """Resolve ``records/`` under a Hadoop URI for PyArrow, which needs the ``s3`` scheme and percent-encoding."""
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(f"{root}/records", safe=":/@"))
    )


def write_token_records(
    docs: DataFrame,
    path: str,
    encoder: TokenEncoder,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Encode each ``text``, append ``end_id``, and write the records in ascending ``doc_id`` to a new directory.

    ``shards`` defaults to the number of shuffle partitions. A null or empty text produces only the end id.
    Rows with a null id sort first, rows with duplicate ids are all written, ordered by text, and other
    columns are ignored. Empty input produces a complete directory with no records.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(folder.path)
    folder.create("records")
    root = folder.path
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    dtype = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["text"], _ENCODE_BYTES)
        )
        if (first := next(chunks, None)) is None:
            return
        fs, records_dir = _resolve_filesystem(root)
        file_name = f"{first['shard'][0].as_py():06d}-{uuid.uuid4().hex}.records"
        written_bytes = 0
        written_ids = 0
        with fs.open_output_stream(f"{records_dir}/{file_name}") as stream:
            for chunk in chain([first], chunks):
                ids = broadcast_encoder.value.encode(chunk["text"])
                ids = ids.holding(ids.values.astype(dtype)).append_to_each(end_id)
                frames = [
                    serialize_record(doc_id, ids[i])
                    for i, doc_id in enumerate(chunk["doc_id"].to_pylist())
                ]
                stream.write(b"".join(frames))
                offsets, starts = (
                    written_bytes + lengths_to_offsets(list(map(len, frames))),
                    written_ids + ids.offsets,
                )
                written_bytes, written_ids = offsets[-1], starts[-1]
                yield {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    "file": [file_name] * len(ids),
                    "offset": offsets[:-1],
                    "size": np.diff(offsets),
                    "start_in_shard": starts[:-1],
                    "n_tokens": ids.lengths,
                }

    blocks = IdBlocks(docs, shards)
    sharded_docs = docs.select(
        blocks.block_of(col("doc_id")).alias("shard"), "doc_id", sanitize_text()
    )
    sorted_docs = sharded_docs.repartitionById(
        len(blocks), "shard"
    ).sortWithinPartitions("doc_id", "text")
    map_batches(sorted_docs, write_shard, _INDEX_SCHEMA).write.parquet(f"{root}/index")

    totals = _table(spark, root, "index", _INDEX_SCHEMA).groupBy("shard", "file")
    totals = totals.agg(
        count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    totals.withColumn("start", start).write.parquet(f"{root}/shards")


def _table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(f"{root}/{name}"))


def read_token_records(
    spark: SparkSession, path: str, packed: bool = False
) -> DataFrame:
    """Read every file sequentially, one task per shard, verifying all checksums.

    Returns ``doc_id``, ``start`` (the record's global token offset), ``n_tokens`` and ``ids``, which is an
    array or, with ``packed``, the bytes of little-endian unsigned 32-bit integers.
    """
    root = Folder(spark, path).path
    shards = _table(spark, root, "shards", _SHARDS_SCHEMA)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, records_dir = _resolve_filesystem(root)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_stream(
                f"{records_dir}/{shard['file']}", buffer_size=SLICE_BYTES
            ) as stream:
                start = shard["start"]
                for _ in range(shard["n_records"]):
                    doc_id, ids = read_record(stream)
                    yield doc_id, start, ids
                    start += len(ids)

    by_shard = shards.repartitionById(max(shards.count(), 1), "shard")
    return map_batches(
        by_shard,
        lambda batches: _to_column_batches(iter_records(batches), packed),
        _result_schema(packed),
    )


def read_shuffled(
    spark: SparkSession, path: str, seed: int, packed: bool = False
) -> DataFrame:
    """Return the rows of ``read_token_records`` in a pseudorandom order determined by ``seed``.

    Only the index is sorted. Each record is then fetched by offset, so token ids never go through a Spark shuffle.
    """
    root = Folder(spark, path).path
    shard_starts = _table(spark, root, "shards", _SHARDS_SCHEMA).select(
        "shard", "start"
    )
    index = lookup_join(
        _table(spark, root, "index", _INDEX_SCHEMA), shard_starts, ["shard"]
    )
    locations = index.select(
        "file", "offset", "size", (col("start") + col("start_in_shard")).alias("start")
    )

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, records_dir = _resolve_filesystem(root)
        for location in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{records_dir}/{location['file']}") as file:
                doc_id, ids = read_record(
                    pa.BufferReader(file.read_at(location["size"], location["offset"]))
                )
            yield doc_id, location["start"], ids

    sort_keys = [xxhash64(lit(seed), "start"), "start"]
    shuffled = locations.repartitionByRange(
        shuffle_partitions(locations), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_batches(
        shuffled,
        lambda batches: _to_column_batches(iter_records(batches), packed),
        _result_schema(packed),
    )


def _result_schema(packed: bool) -> str:
    return f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"


def _to_column_batches(records: Iterable[tuple], packed: bool) -> Iterator[Columns]:
    for batch in batch_by_size(records):
        doc_ids, starts, sequences = zip(*batch, strict=True)
        ids = RaggedArray.of(
            np.concatenate(sequences, dtype="<u4"), list(map(len, sequences))
        )
        values = ids.to_binary() if packed else ids.to_lists()
        yield {
            "doc_id": doc_ids,
            "start": starts,
            "n_tokens": ids.lengths,
            "ids": values,
        }
