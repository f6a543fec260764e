"""Score texts with an n-gram language model whose counts are broadcast in a log-frequency Bloom filter.

An exact unigram model with add-one smoothing provides a baseline that is unaffected by the filter's false positives.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from tarnworks.llm.arrays import RaggedArray
from tarnworks.llm.bloom import (
    BITS_PER_ENTRY,
    MAX_LEVEL,
    LogFrequencyFilter,
    BroadcastFilter,
    build_filter,
)
from tarnworks.llm.ngram_counts import (
    REQUEST_SCHEMA,
    NgramKeys,
    count_ngrams,
    count_tokens,
    frequent_ngrams,
    count_ngrams_by_level,
    look_up_levels,
    unpack_level_responses,
    build_level_requests,
    tokenize_texts,
)
from tarnworks.llm.packing import pack_bytes, unpack_bytes
from tarnworks.llm.tasks import (
    Columns,
    annotate,
    map_batches,
    release_memory,
    slices,
    sanitize_text,
)
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.sizing import shuffle_partitions
from tarnworks.session import override_setting
from tarnworks.storage import MAX_BUCKETS, materialize, materialize_bucketed

_SCORES_SCHEMA = "n_tokens bigint, log_counts double, rare array<bigint>, score double"

# Rare n-gram lookups are batched over text shards of about this size. Each row adds a fixed overhead to its text size.
_SHARD_BYTES = 4 << 20
_ROW_BYTES = 64
_SHARDS_PER_PARTITION = 4

# Workers process a shard in chunks of this size.
_PART_BYTES = 1 << 18
_PART_KEYS = 1 << 16


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters and broadcast size limits.

    Counts of at least ``min_count`` are quantised on a log scale with the given ``base``. Each longer context is
    interpolated with the shorter ones using a weight of up to ``context_weight``, reaching half of that weight at
    ``context_prior`` occurrences. By default every n-gram is kept. Most occur only once, and a higher ``min_count``
    treats these as unseen.

    The size limits do not discard any counts. The filter holds as many of the most frequent n-grams as fit in
    ``max_filter_bytes``, and exact counts for at most ``broadcast_tokens`` tokens are broadcast with it. The remaining
    counts stay in tables and are joined.
    """

    order: int = 3
    min_count: int = 1
    base: float = 2.0
    max_filter_bytes: int = 128 << 20
    context_weight: float = 0.2
    context_prior: float = 20.0
    broadcast_tokens: int = 1 << 19

    def __post_init__(self):
        if (
            self.order < 1
            or self.min_count < 1
            or self.base <= 1
            or not 0 <= self.context_weight < 1
        ):
            raise ValueError(
                "Use an order and a least count of 1 or more, a base above 1, and a weight below 1."
            )


@dataclass(frozen=True)
class SmoothedNgrams:
    """Interpolated n-gram probabilities from a filter whose level ``n`` begins at the count ``steps[n - 1]``.

    The filter holds the n-grams at ``least_level`` and above.
    """

    settings: ModelSettings
    keys: NgramKeys
    bloom: LogFrequencyFilter
    steps: np.ndarray
    least_level: int
    unigram_mass: int

    def _probe(self, keys: np.ndarray, max_level: int) -> np.ndarray:
        """Look up the filter levels of sorted keys. Ascending order makes access sequential instead of random."""
        chunks = np.array_split(keys, len(keys) // _PART_KEYS + 1)
        return np.concatenate(
            [
                self.bloom.levels(chunk, np.full(len(chunk), max_level, np.uint8))
                for chunk in chunks
            ]
        )

    def outside_filter(self, tokens: RaggedArray) -> np.ndarray:
        """Return the sorted, distinct keys of the texts' n-grams that are missing from the filter."""
        keys = np.concatenate(list(self.keys.ending_at(tokens)))
        keys.sort()
        keys = keys[_run_start_mask(keys)]
        return keys[self._probe(keys, self.least_level) < self.least_level]

    def known_levels(
        self, tokens: RaggedArray, overflow_levels: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's level, indexed by n-gram length and token position.

        ``overflow_levels`` holds the stored levels of the keys returned by ``outside_filter``.
        """
        keys = np.concatenate(list(self.keys.ending_at(tokens)))
        sort_indices = keys.argsort()
        keys.sort()
        is_run_start = _run_start_mask(keys)
        levels = self._probe(keys[is_run_start], len(self.steps))
        levels[levels < self.least_level] = overflow_levels
        del keys
        known_levels = np.empty(len(sort_indices), np.uint8)
        known_levels[sort_indices] = levels[
            np.cumsum(is_run_start, dtype=np.uint32) - 1
        ]
        return known_levels.reshape(self.keys.order, -1)

    def _levels(
        self, tokens: RaggedArray, known_levels: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """For each length from 1, yield the levels of the n-grams ending at each token and of their contexts."""
        keys = self.keys.ending_at(tokens)
        if known_levels is None:
            key_codes, unique_keys = pd.factorize(next(keys))
            levels = self.bloom.levels(
                unique_keys, np.full(len(unique_keys), len(self.steps), np.uint8)
            )[key_codes]
        else:
            levels = known_levels[0]
        yield levels, None
        # Every text ends with the end-of-text token, so its count equals that of the start-of-text context.
        start_level = levels[-1]
        for context_length in range(1, self.keys.order):
            context_levels = tokens.holding(levels).previous(start_level)
            # An n-gram cannot be more frequent than its (n-1)-gram prefix or suffix.
            max_levels = np.minimum(context_levels, levels)
            levels = (
                self.bloom.levels(next(keys), max_levels)
                if known_levels is None
                else np.minimum(known_levels[context_length], max_levels)
            )
            yield levels, context_levels

    def log_probabilities(
        self, tokens: RaggedArray, known_levels: np.ndarray | None
    ) -> np.ndarray:
        """Return each token's conditional log10 probability, using ``known_levels`` if given, otherwise the filter."""
        level_counts = np.concatenate(
            [[0], np.sqrt(self.steps[:-1] * (self.steps[1:] - 1)), self.steps[-1:]]
        )
        level_weights = (
            self.settings.context_weight
            * level_counts
            / np.maximum(level_counts + self.settings.context_prior, 1)
        )
        (unigram_levels, _), *higher_orders = self._levels(tokens, known_levels)
        probabilities = ((level_counts + 1) / self.unigram_mass)[unigram_levels]
        for levels, context_levels in higher_orders:
            probabilities *= (1 - level_weights)[context_levels]
            probabilities += (
                level_counts[levels]
                * (level_weights / np.maximum(level_counts, 1))[context_levels]
            )
        return np.log10(np.minimum(probabilities, 1))


def _run_start_mask(keys: np.ndarray) -> np.ndarray:
    return np.append(True, keys[1:] != keys[:-1])


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the n-gram filter, exact token counts and their total.

    ``overflow`` is the table of n-gram levels, or ``None`` if all n-grams fit in the filter.
    """

    ngrams: SmoothedNgrams
    overflow: DataFrame | None
    token_counts: DataFrame
    train_tokens: int


def _shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which jobs delete their shuffle files on completion, without waiting for GC."""
    return override_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _materialize_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result and clean up its shuffle files."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def train_ngram_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> NgramModel:
    """Train a model by counting all tokens and n-grams in the ``text`` column.

    Null text is treated as empty, and rows are not deduplicated.
    """
    token_counts = _materialize_step(count_tokens(docs), "token-counts")
    n_tokens, vocab_size = token_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    keys = NgramKeys.for_corpus(settings.order, n_tokens, shuffle_partitions(docs))
    thresholds = np.unique(
        np.ceil(settings.min_count * settings.base ** np.arange(MAX_LEVEL, dtype=float))
    )

    with _shuffle_cleanup(docs.sparkSession):
        levels = count_ngrams(docs, keys, thresholds)
    ngrams_per_level = count_ngrams_by_level(levels)
    entries_per_level = [
        level * ngrams_per_level.get(level, 0) for level in range(MAX_LEVEL + 1)
    ]
    # If not all n-grams fit, still use the full size budget, since spare bits lower the false positive rate.
    capacity = min(
        sum(entries_per_level), 8 * settings.max_filter_bytes // BITS_PER_ENTRY
    )
    min_level = next(
        level
        for level in range(1, MAX_LEVEL + 1)
        if sum(entries_per_level[level:]) <= capacity
    )
    bloom = build_filter(frequent_ngrams(levels, keys, min_level), capacity)
    ngrams = SmoothedNgrams(
        settings,
        keys,
        bloom,
        thresholds,
        min_level,
        unigram_mass=n_tokens + vocab_size + 1,
    )
    return NgramModel(ngrams, levels if min_level > 1 else None, token_counts, n_tokens)


def _frequent_tokens(token_counts: DataFrame, limit: int) -> pd.Series:
    """Return the counts of the most frequent tokens, indexed by token.

    The minimum count is the smallest power of two that selects at most ``limit`` tokens.
    """
    histogram = dict(
        token_counts.groupBy(length(F.bin("count"))).agg(count("*")).collect()
    )
    cutoff_bits = next(
        bits
        for bits in range(63)
        if sum(size for bit_length, size in histogram.items() if bit_length > bits)
        <= limit
    )
    frequent_counts = token_counts.where(col("count") >= 1 << cutoff_bits).toArrow()
    return pd.Series(
        frequent_counts["count"].to_numpy(), frequent_counts["token"].to_numpy()
    )


def _schema_with_doc_id(texts: DataFrame, schema: str) -> str:
    return f"{texts.select('doc_id').schema.toNullable().toDDL()}, {schema}"


def _packed_shards(texts: DataFrame) -> DataFrame:
    """Compress texts and materialize them bucketed by ``shard``.

    Each task splits its own rows into shards, so no text is shuffled.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_shard = TaskContext.get().partitionId() << 32
        end_offsets = [0]
        for rows in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            values = rows["text"].cast(pa.large_binary()).to_pylist()
            end_offsets = end_offsets[-1] + np.cumsum(
                [len(value) + _ROW_BYTES for value in values]
            )
            packed = list(map(pack_bytes, values))
            yield {
                "doc_id": rows["doc_id"],
                "shard": first_shard + end_offsets // _SHARD_BYTES,
                "packed": packed,
            }

    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("bigint") + _ROW_BYTES)).first()[0]
        or 0
    )
    n_partitions = min(
        total_bytes // (_SHARDS_PER_PARTITION * _SHARD_BYTES) + 1, MAX_BUCKETS
    )
    shards = map_batches(
        texts, pack_batches, _schema_with_doc_id(texts, "shard bigint, packed binary")
    )
    return materialize_bucketed(shards, "text-shards", "shard", n_partitions)


def _shard_tokens(rows: pa.Table) -> RaggedArray:
    release_memory()
    packed = rows["packed"].combine_chunks()
    text_batches = (
        list(map(unpack_bytes, packed[row_slice].to_pylist()))
        for row_slice in slices(packed, _PART_BYTES)
    )
    chunks = [
        tokenize_texts(pa.array(batch, pa.large_string())) for batch in text_batches
    ]
    return RaggedArray.of(
        np.concatenate([chunk.values for chunk in chunks]),
        np.concatenate([chunk.lengths for chunk in chunks]),
    )


def _score_with_table(
    texts: DataFrame,
    ngrams: Broadcast,
    overflow_table: DataFrame,
    score_fn: Callable[[RaggedArray, np.ndarray], Columns],
) -> DataFrame:
    """Score texts, using the overflow table for the levels of n-grams that did not fit in the filter.

    Each shard requests a key only once, and levels are returned in request order without the keys. Both passes over
    the texts read the same materialized shards, so only requests and responses are shuffled.
    """

    def build_requests(rows: pa.Table) -> pa.Table:
        missing_keys = ngrams.value.outside_filter(_shard_tokens(rows))
        return build_level_requests(
            rows["shard"][0].as_py(), ngrams.value.keys, missing_keys
        )

    def score_shard(rows: pa.Table, shard_responses: pa.Table) -> pa.Table:
        tokens = _shard_tokens(rows)
        known_levels = ngrams.value.known_levels(
            tokens, unpack_level_responses(shard_responses)
        )
        return pa.table({"doc_id": rows["doc_id"], **score_fn(tokens, known_levels)})

    shards = _packed_shards(texts).groupBy("shard")
    responses = look_up_levels(
        overflow_table,
        ngrams.value.keys,
        shards.applyInArrow(build_requests, REQUEST_SCHEMA),
    )
    return shards.cogroup(responses.groupBy("shard")).applyInArrow(
        score_shard, _schema_with_doc_id(texts, _SCORES_SCHEMA)
    )


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each full ``text``, returning one row per input row. Only ``doc_id`` and ``text`` are read.

    The result has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability
    under the add-one unigram model), ``score`` (log10 probability under the n-gram model) and the n-gram model's
    ``perplexity``.

    A null or empty text contains only the end-of-text token. Rows with null or duplicate ids are scored normally.
    A model trained on an empty corpus assigns probability 1 to every text.
    """
    ngrams = replace(
        model.ngrams, bloom=BroadcastFilter(docs.sparkSession, model.ngrams.bloom)
    )
    frequent_counts = _frequent_tokens(
        model.token_counts, ngrams.settings.broadcast_tokens
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    broadcast_ngrams = broadcast(ngrams)
    broadcast_baseline = broadcast(
        (frequent_counts.index, np.log10(np.append(frequent_counts + 1, 1)))
    )

    def score_tokens(
        tokens: RaggedArray, known_levels: np.ndarray | None = None
    ) -> Columns:
        frequent_tokens, log_counts = broadcast_baseline.value
        token_indices = frequent_tokens.get_indexer(tokens.values.view(np.int64))
        return {
            "n_tokens": tokens.lengths,
            "log_counts": tokens.sums(log_counts[token_indices]),
            "rare": tokens.holding(tokens.values.view(np.int64))
            .keep(token_indices < 0)
            .to_lists(),
            "score": tokens.sums(
                broadcast_ngrams.value.log_probabilities(tokens, known_levels)
            ),
        }

    texts = docs.select("doc_id", sanitize_text())
    if model.overflow is None:
        scored = annotate(
            texts, lambda batch: score_tokens(tokenize_texts(batch)), _SCORES_SCHEMA
        ).drop("text")
    else:
        scored = _score_with_table(
            texts, broadcast_ngrams, model.overflow, score_tokens
        )
    scored = _materialize_step(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )

    rare_counts = model.token_counts
    if len(frequent_counts):
        rare_counts = rare_counts.where(col("count") < int(frequent_counts.min()))
    rare_stats = lookup_join(
        scored.select("row", explode("rare").alias("token")),
        rare_counts,
        ["token"],
        "inner",
    )
    rare_stats = rare_stats.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0))
    return (
        scored.withColumn("n_frequent", col("n_tokens") - F.size("rare"))
        .drop("rare")
        .join(rare_stats, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * math.log10(ngrams.unigram_mass)).alias(
                "base_score"
            ),
            "score",
            F.pow(lit(10), -col("score") / col("n_tokens")).alias("perplexity"),
        )
    )
