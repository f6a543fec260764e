"""Lossless compression for text and numeric arrays shuffled between tasks.

The shuffle codec only removes repeated sequences, so it barely compresses prose, hashes or small integers.
"""

from itertools import pairwise
from struct import Struct

import numpy as np
import pyarrow as pa

from tarnworks.llm.arrays import RaggedArray

_CODEC = pa.Codec("zstd")
_HEADER_STRUCT = Struct("<II")
_ENTRY_DTYPE = np.dtype([("gap", "<u4"), ("value", "<u4")])


def pack_bytes(data: bytes, noise: int = 0) -> bytes:
    """Compress ``data``, storing the first ``noise`` bytes raw because they would hurt entropy coding of the rest."""
    return (
        _HEADER_STRUCT.pack(noise, len(data) - noise)
        + data[:noise]
        + _CODEC.compress(data[noise:], asbytes=True)
    )


def unpack_bytes(packed: bytes) -> bytes:
    """Decompress the output of ``pack_bytes``."""
    prefix_size, decompressed_size = _HEADER_STRUCT.unpack_from(packed)
    start = _HEADER_STRUCT.size + prefix_size
    return packed[_HEADER_STRUCT.size : start] + _CODEC.decompress(
        packed[start:], decompressed_size, asbytes=True
    )


def pack_rows(rows: RaggedArray, noise: int = 0) -> pa.Array:
    """Compress each row to one binary value, using byte stream splitting so that unused bytes compress away.

    The ``noise`` least significant bytes of each number are assumed to be random and are stored raw.
    """
    byte_matrix = (
        np.ascontiguousarray(rows.values)
        .view(np.uint8)
        .reshape(-1, rows.values.itemsize)
    )
    chunks = (byte_matrix[start:end] for start, end in pairwise(rows.offsets.tolist()))
    return pa.array(
        [pack_bytes(chunk.tobytes("F"), noise * len(chunk)) for chunk in chunks],
        pa.binary(),
    )


def unpack_rows(
    packed: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> RaggedArray:
    """Decode the output of ``pack_rows`` into rows of ``dtype``."""
    itemsize = np.dtype(dtype).itemsize
    rows = [
        np.frombuffer(unpack_bytes(row), np.uint8).reshape(itemsize, -1)
        for row in packed.to_pylist()
    ]
    byte_streams = np.concatenate([np.empty((itemsize, 0), np.uint8), *rows], axis=1)
    return RaggedArray.of(
        np.stack(byte_streams, axis=1).ravel().view(dtype),
        [row.shape[1] for row in rows],
    )


def pack_entries(keys: RaggedArray, values: np.ndarray | int = 0) -> pa.Array:
    """Compress rows of sorted 32-bit keys and their 32-bit values, delta-encoding the keys."""
    entries = np.empty(len(keys.values), _ENTRY_DTYPE)
    entries["gap"], entries["value"] = keys.values - keys.previous(0), values
    mean_gap = int(entries["gap"].sum()) // max(len(entries), 1)
    return pack_rows(keys.holding(entries), noise=mean_gap.bit_length() // 8)


def unpack_entries(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[RaggedArray, np.ndarray]:
    """Decode the output of ``pack_entries`` into keys and values."""
    rows = unpack_rows(packed, _ENTRY_DTYPE)
    # Overflow is safe: the cumulative sum and the subtraction of earlier rows' totals both wrap modulo 2**32.
    sums = np.cumsum(np.append(np.uint32(0), rows.values["gap"]), dtype=np.uint32)
    return (
        rows.holding(sums[1:] - np.repeat(sums[rows.offsets[:-1]], rows.lengths)),
        rows.values["value"].copy(),
    )
