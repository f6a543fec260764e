"""Tests for the Bloom filter language model against an exact-count reference."""

import math
import pickle
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tarnworks.llm.bloom import LogFrequencyFilter
from tarnworks.llm.lm_scoring import ModelSettings, score_texts, train_ngram_model
from tests.comparing import assert_rows
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS, generate_prose, split_words
from tests.task_figures import capture_task_metrics

END_TOKEN = b""


def extract_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [END_TOKEN, END_TOKEN, *split_words(text, lower=True), END_TOKEN]
    return [
        [tuple(tokens[end - length : end]) for length in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def reference_score(text, counts, smoothed_total, settings):
    log_prob = 0
    context_counts = [counts[(END_TOKEN,)]] * 2
    for ngrams in extract_ngrams(text):
        probability = (counts[ngrams[0]] + 1) / smoothed_total
        for ngram, context_count in zip(ngrams[1:], context_counts, strict=True):
            interpolation_weight = (
                settings.context_weight
                * context_count
                / (context_count + settings.context_prior)
            )
            probability += interpolation_weight * (
                counts[ngram] / max(context_count, 1) - probability
            )
        log_prob = log_prob + math.log10(probability)
        context_counts = [counts[ngram] for ngram in ngrams[:2]]
    return log_prob


def test_bloom_filter_rarely_overestimates_and_never_underestimates():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 200_000, np.uint64)
    levels = np.append(rng.geometric(0.5, 100_000), [0] * 100_000)
    bloom = LogFrequencyFilter(levels.sum())
    bloom.add(keys[:100_000], levels[:100_000])
    estimates = bloom.levels(keys, np.full(len(keys), 100))
    assert (estimates >= levels).all() and (estimates > levels).mean() < 0.02
    assert bloom.levels(keys, np.full(len(keys), 2)).max() == 2


@pytest.mark.parametrize("max_filter_bytes", [0, 20_000, 1 << 27])
def test_scores_approximate_reference_for_any_filter_size(
    texts, sample_docs, no_broadcast, max_filter_bytes
):
    values = [*(row.text for row in sample_docs.values()), *EDGE_CASE_TEXTS]
    settings = ModelSettings(min_count=1, base=1.2, max_filter_bytes=max_filter_bytes)
    counts = Counter(
        ngram
        for text in values[:150]
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    scores = score_texts(
        texts(*values), train_ngram_model(texts(*values[:150]), settings)
    ).filter("n_tokens > 100")
    errors = [
        abs(
            row.score
            / reference_score(values[row.doc_id], counts, smoothed_total, settings)
            - 1
        )
        for row in scores.collect()
    ]
    # The filter has a 1% false positive rate, and a false positive can make a token hundreds of times more likely.
    assert np.mean(errors) < 0.01 and max(errors) < 0.04


@pytest.mark.parametrize(
    "settings",
    [ModelSettings(), ModelSettings(max_filter_bytes=0)],
    ids=["filter", "joined"],
)
def test_default_model_keeps_singleton_ngrams(texts, settings):
    words = [f"w{i}" for i in range(400)]
    train_text = " ".join(words)
    passage = " ".join(words[100:300])
    counts = Counter(ngram for ngrams in extract_ngrams(train_text) for ngram in ngrams)
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    [scored] = score_texts(
        texts(passage), train_ngram_model(texts(train_text), settings)
    ).collect()
    assert scored.n_known == scored.n_tokens
    assert scored.score == pytest.approx(
        reference_score(passage, counts, smoothed_total, settings), rel=0.01
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 3, 10**6])
def test_baseline_is_exact_for_any_broadcast_limit(
    frame, texts, no_broadcast, broadcast_tokens
):
    train_texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(text, lower=True), END_TOKEN]
    )
    smoothed_total = counts.total() + len(counts) + 1

    def compute_baseline(text):
        freqs = [counts[token] for token in [*split_words(text, lower=True), END_TOKEN]]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((count + 1) / smoothed_total) for count in freqs),
        )

    rows = [
        *enumerate(train_texts),
        (None, "ONE unseen école"),
        (3, "padded"),
        (3, "padded"),
    ]
    docs = frame("doc_id bigint, text string", *rows).withColumn("score", lit("clash"))
    model = train_ngram_model(
        texts(*train_texts), ModelSettings(broadcast_tokens=broadcast_tokens)
    )
    assert model.train_tokens == counts.total()
    scores = score_texts(docs, model).select(
        "doc_id", "n_tokens", "n_known", "base_score"
    )
    assert_rows(scores, [(doc_id, *compute_baseline(text)) for doc_id, text in rows])


def test_word_order_affects_score_when_rare_ngrams_do_not_fit_in_filter(texts):
    phrase = generate_prose(1, 40)
    train_docs = texts(
        *[phrase] * 50, *(generate_prose(seed // 2, 2000) for seed in range(4, 20))
    )
    model = train_ngram_model(train_docs, ModelSettings(max_filter_bytes=8192))
    assert (
        model.ngrams.least_level > 1
        and model.ngrams.bloom.segments.nbytes <= 8192 + 4096
    )
    eval_docs = texts(
        phrase,
        " ".join(random.Random(1).sample(phrase.split(), 40)),
        generate_prose(2, 2000),
    )
    in_order, out_of_order, seen_twice = sorted(score_texts(eval_docs, model).collect())
    assert in_order.base_score == pytest.approx(out_of_order.base_score)
    assert 5 * in_order.perplexity < out_of_order.perplexity
    default_filter_row = max(
        score_texts(eval_docs, train_ngram_model(train_docs)).collect()
    )
    assert seen_twice.score == pytest.approx(default_filter_row.score, rel=0.005)


def test_ngrams_outside_the_filter_are_looked_up_in_packed_rows(
    spark, frame, no_broadcast
):
    words = [f"w{i}" for i in range(2000)]
    values = [
        " ".join(random.Random(seed).choices(words, k=5000)) for seed in range(20)
    ]
    docs = frame(
        "doc_id bigint, text string",
        *enumerate(values),
        (None, values[0]),
        (1, values[1]),
    )
    model = train_ngram_model(docs, ModelSettings(max_filter_bytes=0))
    with capture_task_metrics(spark) as metrics:
        scores = score_texts(docs, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter([*range(20), None, 1])
    assert len({row.score for row in scores}) == len(values)
    n_tokens = sum(row.n_tokens for row in scores)
    assert (
        metrics.shuffled_rows < n_tokens / 100
        and metrics.shuffled_bytes < 20 * n_tokens
    )


def test_lookups_do_not_shuffle_stored_ngrams_or_texts(spark, texts, configure):
    rng = random.Random(1)
    words = [rng.randbytes(100).hex() for _ in range(500)]
    train_texts = [" ".join(rng.choices(words, k=2000)) for _ in range(20)]
    model = train_ngram_model(texts(*train_texts), ModelSettings(max_filter_bytes=0))
    with capture_task_metrics(spark) as metrics:
        scores = score_texts(texts(train_texts[0]), model).collect()
    assert 0 < metrics.shuffled_bytes < 20 * scores[0].n_tokens
    configure("spark.sql.sources.bucketing.enabled", "false")
    assert score_texts(texts(train_texts[0]), model).collect() == scores


def test_bloom_filter_is_not_copied_to_each_worker(spark, texts, monkeypatch):
    docs = texts(" ".join(f"w{i}" for i in range(20_000)))
    model = train_ngram_model(docs, ModelSettings(broadcast_tokens=0))
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    [scored] = score_texts(docs, model).collect()
    assert scored.score > scored.base_score
    assert sum(broadcast_sizes) < model.ngrams.bloom.segments.nbytes / 10


def test_handles_empty_input(texts):
    model = train_ngram_model(texts())
    assert_rows(score_texts(texts("two words"), model), [(0, 3, 0, 0.0, 0.0, 1.0)])
    assert_rows(score_texts(texts(), model), [])
