"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores approximate counts in a few bits each.

A count is quantised to a level on a logarithmic scale, and its key is inserted once for every level up to that one.
A lookup probes the levels in order until the first miss, so it can only overestimate, and each additional level of
error is less likely. All bits of an entry are in one 64-bit word, and a key's levels occupy adjacent words.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarnworks.llm.arrays import RaggedArray, split_into_runs, splitmix64
from tarnworks.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    distribute_array,
    load_distributed_array,
)

# With five bits set per entry, the false positive rate is about 1% per probe.
BITS_PER_ENTRY = 12
MAX_LEVEL = 127

_SEGMENT_WORDS = 512
_LEVEL_SEED_STEP = np.uint64(0xD1342543DE82EF95)
_BIT_MASKS = np.bitwise_or.reduce(
    np.uint64(1) << (splitmix64(np.arange(5 << 16)) >> np.uint64(58)).reshape(5, -1)
)


class LogFrequencyFilter:
    """A Bloom filter with capacity ``entries``. Keys must be 64-bit hashes with uniformly distributed upper bits."""

    def __init__(self, entries: int):
        self._homes = max(
            math.ceil(entries * BITS_PER_ENTRY / 64), _SEGMENT_WORDS - MAX_LEVEL
        )
        self.segments = np.zeros(
            (math.ceil((self._homes + MAX_LEVEL) / _SEGMENT_WORDS), _SEGMENT_WORDS),
            np.uint64,
        )

    def _first_probes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Word indices preserve key order, so a task that processes a key range writes to only a few segments.
        return ((keys >> np.uint64(32)) * np.uint64(self._homes) >> np.uint64(32)).view(
            np.int64
        ), splitmix64(keys)

    def add(self, keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Insert each key at every level from 1 to its given level, and return the indices of the updated segments."""
        word_indices, seeds = self._first_probes(keys)
        updated_segments = np.union1d(
            word_indices // _SEGMENT_WORDS,
            (word_indices + levels - 1) // _SEGMENT_WORDS,
        )
        while len(word_indices):
            np.bitwise_or.at(self.segments.ravel(), word_indices, _get_bit_masks(seeds))
            remaining = np.flatnonzero(levels > 1)
            word_indices = word_indices[remaining] + 1
            seeds = seeds[remaining] * _LEVEL_SEED_STEP
            levels = levels[remaining] - 1
        return updated_segments

    def levels(self, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        """Look up each key's level, or 0 if absent. Probing stops at ``max_levels``, which also limits overestimates."""
        levels = np.zeros(len(keys), np.uint8)
        words = self.segments.ravel()
        active_indices = np.flatnonzero(max_levels)
        level = 0
        word_indices, seeds = self._first_probes(keys[active_indices])
        while len(active_indices):
            bit_masks = _get_bit_masks(seeds)
            is_present = (words[level:].take(word_indices) & bit_masks) == bit_masks
            level += 1
            hits = np.flatnonzero(is_present & (max_levels[active_indices] >= level))
            active_indices = active_indices[hits]
            word_indices = word_indices[hits]
            seeds = seeds[hits] * _LEVEL_SEED_STEP
            levels[active_indices] = level
        return levels


class BroadcastFilter(LogFrequencyFilter):
    """A read-only filter for use in tasks. The bit array is held once per executor, not once per Python worker."""

    def __init__(self, spark: SparkSession, source: LogFrequencyFilter):
        self._homes = source._homes
        self._file = distribute_array(spark, source.segments)

    @cached_property
    def segments(self) -> np.ndarray:
        """The bit array, loaded lazily on the first lookup."""
        return load_distributed_array(self._file)


def _get_bit_masks(seeds: np.ndarray) -> np.ndarray:
    return _BIT_MASKS.take((seeds >> np.uint64(48)).view(np.int64))


def build_filter(levels_df: DataFrame, entries: int) -> LogFrequencyFilter:
    """Build a filter from ``key`` and ``level`` columns. The levels must sum to at most ``entries``.

    Partial filters are built and merged by segment on the executors. Only the final filter is collected to the driver.
    """

    def encode_segments(segment_ids: np.ndarray, segments: np.ndarray) -> Columns:
        return {
            "segment": segment_ids,
            "words": list(map(np.ndarray.tobytes, segments)),
        }

    def build_partial_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_filter = LogFrequencyFilter(entries)
        updated_segments = set()
        for batch in batches:
            updated_segments.update(
                partial_filter.add(
                    batch["key"].to_numpy().view(np.uint64), batch["level"].to_numpy()
                ).tolist()
            )
        segment_ids = np.array(sorted(updated_segments), np.int64)
        for chunk in np.array_split(segment_ids, len(segment_ids) // 1024 + 1):
            yield encode_segments(chunk, partial_filter.segments[chunk])

    def merge_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        runs = split_into_runs(batch["segment"].to_numpy())
        yield encode_segments(
            runs.values[runs.firsts],
            np.bitwise_or.reduceat(_decode_segments(batch), runs.firsts),
        )

    schema = "segment int, words binary"
    merged_filter = LogFrequencyFilter(entries)
    for batch in (
        map_groups(
            map_batches(levels_df, build_partial_filter, schema),
            "segment",
            merge_segments,
            schema,
        )
        .toArrow()
        .to_batches()
    ):
        merged_filter.segments[batch["segment"].to_numpy()] = _decode_segments(batch)
    return merged_filter


def _decode_segments(batch: pa.RecordBatch) -> np.ndarray:
    return RaggedArray.from_binary(batch["words"], np.uint64).values.reshape(
        -1, _SEGMENT_WORDS
    )
