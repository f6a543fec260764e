"""Aggregate counts across all shards of a host, and return to each shard the totals for its own keys.

Keys are hash-partitioned into as many buckets as the host has shards, so each task aggregates about one shard's worth
of keys. They are shuffled as packed arrays, one row per shard and bucket. Totals are returned in the same order,
without the keys.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tarnworks.llm.arrays import split_into_runs
from tarnworks.llm.packing import pack_entries, pack_rows, unpack_entries, unpack_rows
from tarnworks.llm.tasks import Columns, map_groups

COUNTS_SCHEMA = "host bigint, shard bigint, bucket bigint, entries binary"

_HALF_HASH_BITS = np.uint64(32)


class ShardCounts:
    """One shard's counts by 64-bit hash. Hashes with the same bucket and lower 32 bits are treated as one key."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, buckets: int):
        keys = (hashes >> _HALF_HASH_BITS) % np.uint64(
            buckets
        ) << _HALF_HASH_BITS | hashes.astype(np.uint32)
        self._keys, self._places = np.unique(keys, return_inverse=True)
        self._counts = np.bincount(self._places, counts).astype(np.uint32)

    def to_table(self, host: int, shard: int) -> pa.Table:
        """Build this shard's input rows for ``aggregate_shard_counts``, one per non-empty bucket."""
        buckets = split_into_runs((self._keys >> _HALF_HASH_BITS).view(np.int64))
        buckets = buckets.take(np.flatnonzero(buckets.lengths))
        return pa.table(
            {
                "host": np.full(len(buckets), host, np.int64),
                "shard": np.full(len(buckets), shard, np.int64),
                "bucket": buckets.values[buckets.firsts],
                "entries": pack_entries(
                    buckets.holding(self._keys.astype(np.uint32)), self._counts
                ),
            }
        )

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Return the host-level total for each hash, given this shard's rows from ``aggregate_shard_counts``."""
        return unpack_rows(responses.sort_by("bucket")["totals"], np.int64).values[
            self._places
        ]


def aggregate_shard_counts(counts: DataFrame) -> DataFrame:
    """For each ``ShardCounts`` row, return its ``shard``, ``bucket`` and the host-level ``totals`` of its keys."""

    def sum_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
        keys, shard_counts = unpack_entries(batch["entries"])
        group_ids = split_into_runs(batch["cell"].to_numpy()).owners()
        key_codes, _ = pd.factorize(
            np.repeat(group_ids, keys.lengths) << 32 | keys.values
        )
        totals = np.bincount(key_codes, shard_counts).astype(np.int64)[key_codes]
        yield {
            "shard": batch["shard"],
            "bucket": batch["bucket"],
            "totals": pack_rows(keys.holding(totals)),
        }

    keyed_counts = counts.withColumn("cell", xxhash64("host", "bucket")).drop("host")
    return map_groups(
        keyed_counts, "cell", sum_counts, "shard bigint, bucket bigint, totals binary"
    )
