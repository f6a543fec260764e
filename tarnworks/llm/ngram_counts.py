"""Corpus-wide token and n-gram counts.

A text's tokens are its ASCII-lowercased words followed by an end token, each represented by a 64-bit hash. Tasks
pre-aggregate a few megabytes of text at a time before the shuffle, so frequent words do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first

from tarnworks.llm.arrays import RaggedArray, split_into_runs, splitmix64
from tarnworks.llm.packing import pack_entries, pack_rows, unpack_entries, unpack_rows
from tarnworks.llm.tasks import Columns, map_batches, map_slices, slices, sanitize_text
from tarnworks.llm.text import word_hashes
from tarnworks.storage import MAX_BUCKETS, materialize_bucketed

END_TOKEN = np.uint64(0x2545F4914F6CDD1D)
REQUEST_SCHEMA = "shard bigint, bucket int, entries binary"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 4 << 20
_NGRAMS_PER_BUCKET = 1 << 20
_NGRAMS_PER_ROW = 1 << 11
_BUCKETS_PER_PARTITION = 4
_HALF_WORD_BITS = np.uint64(32)


def tokenize_texts(texts: pa.Array) -> RaggedArray:
    """Return each text's word hashes followed by the end token."""
    return word_hashes(texts).append_to_each(END_TOKEN)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its exact ``count``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens, counts = np.unique(
            tokenize_texts(batch["text"]).values, return_counts=True
        )
        return {"token": tokens.view(np.int64), "count": counts}

    partial_counts = map_slices(
        docs.select(sanitize_text()),
        count_batch,
        "token bigint, count bigint",
        2 * _SLICE_BYTES,
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class NgramKeys:
    """Key scheme for n-grams of up to ``order`` tokens: a hash's leading bits form a bucket id and 32-bit fingerprint.

    The bucket count scales with the corpus, so each bucket fits in a task and the key collision rate stays at about
    1 in 10,000, which is 1% of the Bloom filter's own error rate.
    """

    order: int
    bucket_bits: int

    @classmethod
    def for_corpus(cls, order: int, n_tokens: int, partitions: int) -> Self:
        """Size the key scheme for a corpus of ``n_tokens``, with several buckets per shuffle partition."""
        return cls(
            order,
            max(order * n_tokens // _NGRAMS_PER_BUCKET, 2 * partitions).bit_length(),
        )

    @property
    def partitions(self) -> int:
        """The partition count shared by the level table and its lookup requests."""
        return min(
            max((1 << self.bucket_bits) // _BUCKETS_PER_PARTITION, 1), MAX_BUCKETS
        )

    def ending_at(self, tokens: RaggedArray) -> Iterator[np.ndarray]:
        """Yield keys of the n-grams ending at each token, for n from 1 to ``order``, left-padding with end tokens."""
        unused_bits = np.uint64(32 - self.bucket_bits)
        hashes = tokens.values
        for length in range(1, self.order + 1):
            if length > 1:
                hashes = splitmix64(
                    tokens.holding(hashes).previous(END_TOKEN) * _HASH_MULTIPLIER
                    + tokens.values
                    + np.uint64(length)
                )
            yield hashes >> unused_bits << unused_bits

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
        """Split sorted keys into distinct bucket ids and the 32-bit fingerprints in each bucket."""
        keys = keys >> np.uint64(32 - self.bucket_bits)
        buckets = split_into_runs((keys >> _HALF_WORD_BITS).astype(np.int32))
        return buckets.values[buckets.firsts], buckets.holding(keys.astype(np.uint32))

    def join(self, buckets: np.ndarray, fingerprints: RaggedArray) -> np.ndarray:
        """Rebuild full keys from the output of ``split``."""
        keys = (
            np.repeat(buckets.astype(np.uint64), fingerprints.lengths)
            << _HALF_WORD_BITS
            | fingerprints.values
        )
        return keys << np.uint64(32 - self.bucket_bits)


def count_ngrams(docs: DataFrame, keys: NgramKeys, thresholds: np.ndarray) -> DataFrame:
    """Build the level table of quantized n-gram counts.

    An n-gram's level is the number of ascending ``thresholds`` its count meets; level 0 is omitted. Each row packs a
    few thousand ``entries`` of one ``bucket`` at about two bytes each. Partial counts are shuffled in the same format.
    The table is stored with the aggregation's partitioning, so lookups do not shuffle it again.
    """

    def count_batch(batch: pa.RecordBatch) -> Columns:
        ngrams = np.concatenate(list(keys.ending_at(tokenize_texts(batch["text"]))))
        ngrams.sort()
        run_offsets = split_into_runs(ngrams).offsets
        buckets, fingerprints = keys.split(ngrams[run_offsets[:-1]])
        return {
            "bucket": buckets,
            "entries": pack_entries(fingerprints, np.diff(run_offsets)),
        }

    def aggregate_bucket(group_key: tuple, group: pa.Table) -> pa.Table:
        fingerprints, counts = unpack_entries(group["entries"])
        entries = np.sort(
            fingerprints.values.astype(np.uint64) << _HALF_WORD_BITS | counts
        )
        runs = split_into_runs(entries >> _HALF_WORD_BITS)
        levels = np.searchsorted(
            thresholds, runs.sums(entries.astype(np.uint32)), side="right"
        )
        frequent = runs.values[runs.firsts][levels > 0].astype(np.uint32)
        rows = RaggedArray(
            frequent,
            np.append(np.arange(0, len(frequent), _NGRAMS_PER_ROW), len(frequent)),
        )
        buckets = np.full(len(rows), group_key[0].as_py(), np.int32)
        return pa.table(
            {"bucket": buckets, "entries": pack_entries(rows, levels[levels > 0])}
        )

    schema = "bucket int, entries binary"
    partial_counts = map_slices(
        docs.select(sanitize_text()), count_batch, schema, _SLICE_BYTES
    )
    level_table = (
        partial_counts.repartition(keys.partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, schema)
    )
    return materialize_bucketed(level_table, "ngram-levels", "bucket", keys.partitions)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice] for batch in batches for row_slice in slices(batch["entries"])
    )


def count_ngrams_by_level(level_table: DataFrame) -> dict[int, int]:
    """Return the number of n-grams at each level."""

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches):
            counts = np.bincount(unpack_entries(batch["entries"])[1])
            yield {"level": np.arange(len(counts)), "size": counts}

    return dict(
        map_batches(level_table, count_levels, "level bigint, size bigint")
        .groupBy("level")
        .sum("size")
        .collect()
    )


def frequent_ngrams(
    level_table: DataFrame, keys: NgramKeys, min_level: int
) -> DataFrame:
    """Return the ``key`` and ``level`` of each n-gram at or above ``min_level``."""

    def unpack_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches):
            fingerprints, levels = unpack_entries(batch["entries"])
            is_frequent = levels >= min_level
            frequent_keys = keys.join(batch["bucket"].to_numpy(), fingerprints)[
                is_frequent
            ]
            yield {
                "key": frequent_keys.view(np.int64),
                "level": levels[is_frequent].astype(np.int8),
            }

    return map_batches(level_table, unpack_frequent, "key bigint, level tinyint")


def build_level_requests(
    shard: int, keys: NgramKeys, lookup_keys: np.ndarray
) -> pa.Table:
    """Build the ``REQUEST_SCHEMA`` rows that look up the levels of a text shard's sorted keys."""
    buckets, fingerprints = keys.split(lookup_keys)
    shards = np.full(len(buckets), shard, np.int64)
    return pa.table(
        {"shard": shards, "bucket": buckets, "entries": pack_entries(fingerprints)}
    )


def look_up_levels(
    level_table: DataFrame, keys: NgramKeys, requests: DataFrame
) -> DataFrame:
    """Return each request's ``shard``, ``bucket`` and the ``levels`` of its keys, with 0 for unseen keys.

    A bucket's table rows sort before its requests, so a task holds one bucket in memory and streams the requests.
    """

    def look_up_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bucket = None
        bucket_entries = np.empty(0, np.uint64)
        for batch in _slice_batches(batches):
            is_request = batch["shard"].is_valid().to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                split_into_runs(
                    batch["bucket"].to_numpy() * np.int64(2) + is_request
                ).offsets
            ):
                rows = batch[start:end]
                if rows["bucket"][0].as_py() != bucket:
                    bucket = rows["bucket"][0].as_py()
                    bucket_entries = np.zeros(1, np.uint64)
                fingerprints, levels = unpack_entries(rows["entries"])
                entries = (
                    fingerprints.values.astype(np.uint64) << _HALF_WORD_BITS | levels
                )
                if is_request[start]:
                    nearest = bucket_entries[
                        np.searchsorted(bucket_entries, entries | np.uint64(0xFF)) - 1
                    ]
                    matched_levels = fingerprints.holding(
                        nearest.astype(np.uint8)
                        * (nearest >> _HALF_WORD_BITS == fingerprints.values)
                    )
                    yield {
                        "shard": rows["shard"],
                        "bucket": rows["bucket"],
                        "levels": pack_rows(matched_levels),
                    }
                else:
                    bucket_entries = np.sort(np.append(bucket_entries, entries))

    combined = requests.repartition(keys.partitions, "bucket").unionByName(
        level_table, allowMissingColumns=True
    )
    # Unlike a repartition, a window shuffles only if the table and the requests are not co-partitioned.
    row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy(asc_nulls_first("shard"))
    )
    return map_batches(
        combined.withColumn("place", row_number),
        look_up_partition,
        "shard bigint, bucket int, levels binary",
    )


def unpack_level_responses(responses: pa.Table) -> np.ndarray:
    """Return the levels requested by one shard, in key order."""
    return unpack_rows(responses.sort_by("bucket")["levels"], np.uint8).values
