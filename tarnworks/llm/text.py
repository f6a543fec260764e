"""Extract code points, words and word hashes from batches of texts.

Throughout this package, words are delimited by ASCII whitespace (space and control characters 9 to 13).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnworks.llm.arrays import RaggedArray, splitmix64

SPACE = ord(" ")
PUNCTUATION = ".,;:!?\"'()[]«»¿¡“”‘’…"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    joined = str(RaggedArray.from_binary(texts).values, "utf-8")
    return RaggedArray.of(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def translate(
    points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table built by calling ``func`` once per distinct character."""
    present = np.zeros(points.max(initial=0) + 1, bool)
    present[points] = True
    lookup = np.zeros(len(present), dtype)
    lookup[present] = [func(chr(point)) for point in np.flatnonzero(present)]
    return lookup[points]


def dictionary_encode_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Return each text's words as dictionary indices, along with the dictionary of distinct words."""
    split = pc.ascii_split_whitespace(texts)
    encoded = split.flatten().dictionary_encode()
    words = RaggedArray.of(encoded.indices.to_numpy(), split.value_lengths().to_numpy())
    empty_index = pc.index(encoded.dictionary, "").as_py()
    return (
        words if empty_index < 0 else words.keep(words.values != empty_index)
    ), encoded.dictionary


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Compute a 64-bit hash of every word in each text, after lowercasing ASCII letters."""
    data = RaggedArray.from_binary(pc.ascii_lower(texts)).append_to_each(SPACE)
    in_word = (data.values != SPACE) & ((data.values < 9) | (data.values > 13))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    return RaggedArray(
        _hash_spans(data.values, starts, lengths), np.searchsorted(starts, data.offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    chunks = RaggedArray.ranges(1, (lengths[long_spans] - 1) // 8)
    spans = long_spans[chunks.owners()]
    offsets = chunks.values * 8
    chunk_values = (
        uint64_view[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    hashes[long_spans] += chunks.sums(splitmix64(chunk_values ^ splitmix64(offsets)))
    return splitmix64(hashes + lengths.astype(np.uint64))
