"""Equi-joins that keep partitions balanced when join keys are skewed."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    explode,
    getbit,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from tarnworks.functions.names import column
from tarnworks.operators.sizing import (
    fits_broadcast,
    fits_hash_join,
    shuffle_partitions,
)

_SALT = "_salt"

# Rows are counted per hash bucket, and a hot bucket is divided into splits of a quarter of the average partition size.
# The bucket's other keys are replicated along with the hot key, which adds at most an eighth (4/32) to the lookup.
BUCKETS_PER_PARTITION = 32
SPLITS_PER_PARTITION = 4

# Maximum number of 64-bit words (one per row) in a key bitmap.
BITMAP_WORDS = 1 << 21


@dataclass(frozen=True)
class HotKeys:
    """The number of salted splits for each hash bucket of keys that would overload a shuffle partition."""

    buckets: int = 1
    splits: Mapping[int, int] = field(default_factory=dict)


def _bucket(keys: Iterable[Column], num_buckets: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that have more rows than an average shuffle partition.

    This scans the key columns and counts a fixed number of hash buckets, regardless of key cardinality.
    """
    num_partitions = shuffle_partitions(rows)
    num_buckets = num_partitions * BUCKETS_PER_PARTITION
    counts = Counter(
        dict(rows.groupBy(_bucket(map(column, keys), num_buckets)).count().collect())
    )
    avg_rows = counts.total() / num_partitions
    skews = {
        bucket: count / avg_rows
        for bucket, count in counts.most_common()
        if count > avg_rows
    }
    return HotKeys(
        num_buckets,
        {
            bucket: math.ceil(skew * SPLITS_PER_PARTITION)
            for bucket, skew in skews.items()
        },
    )


def _equi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_other_{position}" for position, key in enumerate(keys)}
    key_pairs = [
        (column(key), column(other_key)) for key, other_key in key_aliases.items()
    ]
    condition = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotKeys,
    null_safe: bool = False,
) -> DataFrame:
    """Join with each hot key of ``rows`` salted across several tasks, and its lookup rows replicated to each.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; with ``right``, a lookup row may be returned as
    unmatched more than once, even if it also has matches. The salt is derived from the input partition id, so it
    spreads even identical rows and is deterministic across task retries.
    """
    if not hot.splits:
        return _equi_join(rows, lookup, keys, how, null_safe)
    splits_by_bucket = map_from_arrays(
        lit(list(hot.splits)), lit(list(hot.splits.values()))
    )
    # Equal values of different types hash differently, so cast both sides' keys to the types in ``rows`` first.
    bucket = _bucket(
        [column(key).try_cast(rows.schema[key].dataType) for key in keys], hot.buckets
    )
    num_splits = when(bucket.isin(*hot.splits), splits_by_bucket[bucket]).otherwise(1)
    salted = rows.withColumn(_SALT, spark_partition_id() % num_splits)
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), num_splits - 1)))
    return _equi_join(salted, replicated, [*keys, _SALT], how, null_safe).drop(_SALT)


class Lookup:
    """A lookup table with few rows per key, prepared for joins to possibly skewed ``rows`` or any subset of them.

    The table is broadcast if it is small enough. Otherwise hot keys are detected once and both sides go through a
    salted shuffle join, using sort-merge only if a partition of the table would not fit in a task's memory.
    With ``null_safe``, a null key matches a null key.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        rows: DataFrame,
        null_safe: bool = False,
    ):
        self._keys, self._null_safe = keys, null_safe
        if fits_broadcast(table):
            self._table = broadcast(table)
            self._hot = HotKeys()
        else:
            self._table = table.hint("shuffle_hash") if fits_hash_join(table) else table
            self._hot = find_hot_keys(rows, keys)

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to the lookup table."""
        return salted_join(
            rows, self._table, self._keys, how, self._hot, self._null_safe
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join possibly skewed rows to ``lookup`` through a single-use ``Lookup``."""
    return Lookup(lookup, keys, rows, null_safe).join(rows, how)


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the key columns."""
    return rows.select(*map(column, keys)).distinct()


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key occurs in ``other``. Either side may be skewed."""
    return lookup_join(rows, distinct_keys(other, keys), keys, "left_semi", null_safe)


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key does not occur in ``other``. Either side may be skewed."""
    return lookup_join(rows, distinct_keys(other, keys), keys, "left_anti", null_safe)


def not_in(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the rows for which SQL's ``key NOT IN (SELECT key FROM target)`` is true.

    An empty target keeps every row, a target with a null key keeps none, and otherwise null keys are
    dropped. Spark's own ``NOT IN`` always broadcasts the target, however large; this does not.
    """
    target_keys = target.select(column(key))
    # Neither count needs a full scan of the target: Parquet statistics identify the files without nulls.
    target_rows, target_nulls = (
        subset.agg(F.count("*")).scalar()
        for subset in (target_keys.limit(1), target_keys.filter(column(key).isNull()))
    )
    return anti_join_large_target(rows, target_keys, key).filter(
        (target_rows == 0) | ((target_nulls == 0) & column(key).isNotNull())
    )


def anti_join_large_target(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Anti join an extract against a much larger table, filtering the target's keys before any shuffle."""
    target_keys = target.select(column(key))
    incoming_keys = rows.select(column(key))
    if fits_broadcast(incoming_keys):
        # Duplicate keys add almost nothing to the size of compressed files, but would inflate the broadcast.
        broadcast_keys = broadcast(incoming_keys.distinct())
        # The matched keys are a subset of the extract's keys, so they can be broadcast as well.
        matched_keys = target_keys.join(broadcast_keys, key, "left_semi").distinct()
        return _equi_join(
            rows, broadcast(matched_keys), [key], "left_anti", null_safe=False
        )
    return anti_join(rows, split_by_bitmap(target_keys, incoming_keys, key)[0], [key])


def split_by_bitmap(
    rows: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``other`` and definite non-matches, without shuffling either side.

    Only a bitmap of the other side's hashed keys is broadcast, and its size is bounded regardless of key cardinality.
    As with a Bloom filter, there are no false negatives, but false positives dominate at hundreds of millions of keys.
    """
    slot = pmod(
        xxhash64(column(key).try_cast(rows.schema[key].dataType)),
        lit(64 * BITMAP_WORDS),
    )
    word = shiftright(slot, 6).alias("_word")
    bit = (slot % 64).cast("int")
    bits = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias("_bits")
    joined = rows.select("*", word).join(
        broadcast(other.groupBy(word).agg(bits)), "_word", "left"
    )
    may_match = getbit("_bits", bit).eqNullSafe(1)
    return joined.filter(may_match).drop("_word", "_bits"), joined.filter(
        ~may_match
    ).drop("_word", "_bits")


def split_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Like ``split_by_bitmap``, for a composite key whose columns have the same types on both sides."""
    key_hash = xxhash64(*map(column, keys)).alias("_digest")
    candidates, unmatched = split_by_bitmap(
        rows.select("*", key_hash), other.select(key_hash), "_digest"
    )
    return candidates.drop("_digest"), unmatched.drop("_digest")
