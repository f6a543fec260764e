"""Train a classifier on labelled texts and predict domain probabilities for each document."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    row_number,
    sqrt,
)

from tarnworks.llm.arrays import RaggedArray
from tarnworks.llm.tasks import (
    Columns,
    annotate,
    map_literal,
    hash_to_unit_interval,
    sanitize_text,
)
from tarnworks.llm.text import dictionary_encode_words, normalise_words
from tarnworks.storage import ScratchSpace

MAX_DOMAINS = 32
ROWS_PER_DOMAIN = 1000
WORDS_PER_DOMAIN = 64

_EPOCHS, _LEARNING_RATE = 150, 0.2


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on the presence of discriminative words. The last row of ``weights`` is the bias."""

    domains: Sequence[str]
    words: Sequence[str]
    weights: np.ndarray


def _word_presence_features(
    texts: pa.Array, vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary bag-of-words matrix with a trailing bias column, and each text's word count."""
    words, dictionary = dictionary_encode_words(texts)
    vocab_indices = pc.index_in(
        normalise_words(dictionary), pa.array(vocabulary, pa.string())
    ).fill_null(len(vocabulary))
    features = np.zeros((len(texts), len(vocabulary) + 1), bool)
    features[words.owners(), vocab_indices.to_numpy()[words.values]] = features[
        :, -1
    ] = True
    return features, words.lengths


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_domain_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    rows_per_domain: int = ROWS_PER_DOMAIN,
    words_per_domain: int = WORDS_PER_DOMAIN,
) -> DomainClassifier:
    """Train a classifier on the documents labelled in ``labels_df``, which has ``doc_id`` and ``domain``.

    Training uses up to ``rows_per_domain`` documents per domain, sampled by id hash, and each domain's top
    ``words_per_domain`` words by a chi-square test. Rows with nulls are ignored, and duplicate ids are resolved by
    taking the minimum text. If there are no labelled texts, the returned classifier has no domains.
    """
    labels_df = (
        labels_df.select("doc_id", col("domain").cast("string")).dropna().distinct()
    )
    label_counts = dict(
        labels_df.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
    )
    if len(label_counts) > MAX_DOMAINS:
        raise ValueError(f"The labels name more than {MAX_DOMAINS} domains.")
    # Rank only rows whose hash could plausibly be among the lowest, to avoid shuffling a whole domain to one task.
    is_candidate = (
        col("draw") * map_literal(label_counts)[col("domain")]
        <= 2 * rows_per_domain + 100
    )
    rank = row_number().over(Window.partitionBy("domain").orderBy("draw", "doc_id"))
    ranked_df = (
        labels_df.withColumn("draw", hash_to_unit_interval("doc_id"))
        .filter(is_candidate)
        .withColumn("place", rank)
    )
    with ScratchSpace(docs_df.sparkSession) as scratch:
        sampled_labels_df = scratch.store(
            ranked_df.filter(col("place") <= rows_per_domain).select(
                "doc_id", "domain"
            ),
            "labels",
        )
        texts_df = (
            docs_df.dropna(subset="text")
            .select("doc_id", sanitize_text())
            .join(broadcast(sampled_labels_df), "doc_id")
        )
        sample_df = scratch.store(
            texts_df.groupBy("doc_id", "domain").agg(F.min("text").alias("text")),
            "domain-sample",
        )
        sample_sizes = dict(sorted(sample_df.groupBy("domain").count().collect()))
        if not sample_sizes:
            return DomainClassifier([], [], np.zeros((1, 0)))
        domains = list(sample_sizes)
        vocabulary = _select_discriminative_words(
            sample_df, sample_sizes, words_per_domain
        )

        def pack_features(texts: pa.Array) -> Columns:
            return {
                "bits": list(
                    map(
                        bytes,
                        np.packbits(
                            _word_presence_features(texts, vocabulary)[0], axis=1
                        ),
                    )
                )
            }

        rows = sorted(
            annotate(sample_df, pack_features, "bits binary")
            .select("domain", "bits")
            .collect()
        )
    features = np.unpackbits(
        np.array([bytearray(row.bits) for row in rows]),
        axis=1,
        count=len(vocabulary) + 1,
    )
    targets = np.array(
        [[row.domain == domain for domain in domains] for row in rows], np.float32
    )
    weights = _fit_softmax(features.astype(np.float32), targets)
    # Correct the class priors, since large domains are underrepresented in the sample.
    weights[-1] += np.log(
        [max(label_counts[domain] / rows_per_domain, 1) for domain in domains]
    )
    return DomainClassifier(domains, vocabulary, weights)


def _select_discriminative_words(
    sample_df: DataFrame, sample_sizes: dict[str, int], words_per_domain: int
) -> list[str]:
    def extract_words(texts: pa.Array) -> Columns:
        words, dictionary = dictionary_encode_words(texts)
        return {
            "forms": pa.LargeListArray.from_arrays(
                words.offsets, normalise_words(dictionary).take(words.values)
            )
        }

    domain_fraction = map_literal(sample_sizes)[col("domain")] / sum(
        sample_sizes.values()
    )
    expected = F.sum("count").over(Window.partitionBy("word")) * domain_fraction
    rank_window = Window.partitionBy("domain").orderBy(desc("excess"), "word")
    top_words_df = (
        annotate(sample_df, extract_words, "forms array<string>")
        .select("domain", explode(array_distinct("forms")).alias("word"))
        .groupBy("domain", "word")
        .count()
        .withColumn("excess", (col("count") - expected) / sqrt(expected))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= words_per_domain)
    )
    return sorted({row.word for row in top_words_df.select("word").collect()})


def _fit_softmax(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise cross-entropy with a standard normal prior on the weights, using Adam (Kingma and Ba, 2015)."""
    weights, first_moment, second_moment = np.zeros(
        (3, features.shape[1], targets.shape[1]), np.float32
    )
    for epoch in range(1, _EPOCHS + 1):
        gradient = (
            features.T @ (_softmax(features @ weights) - targets) + weights
        ) / len(targets)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        weights -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**epoch)
            / (np.sqrt(second_moment / (1 - 0.999**epoch)) + 1e-8)
        )
    return weights.astype(np.float64)


def add_domain_posteriors(
    docs_df: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Add ``n_tokens`` (the full text's word count) and ``posteriors`` (in ``classifier.domains`` order).

    Null or empty text gets zero tokens and the same posteriors as text with no vocabulary words. All rows are
    kept, including duplicates, and existing columns with the same names are overwritten.
    """

    def predict(texts: pa.Array) -> Columns:
        features, n_tokens = _word_presence_features(texts, classifier.words)
        posteriors = _softmax(features @ classifier.weights)
        rows = RaggedArray.of(
            posteriors.ravel(), np.full(len(texts), len(classifier.domains))
        )
        return {"n_tokens": n_tokens, "posteriors": rows.to_lists()}

    return annotate(docs_df, predict, "n_tokens bigint, posteriors array<double>")
