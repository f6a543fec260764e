"""Quality filtering by distribution divergence from per-language profiles.

Each document's character class and common word histograms are compared with every language profile using
Jensen-Shannon distance. Profiles are learned from the full corpus, so no word lists are required.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    median,
    row_number,
    struct,
)

from tarnworks.llm.arrays import RaggedArray, splitmix64
from tarnworks.llm.tasks import Columns, annotate, map_slices, sanitize_text
from tarnworks.llm.text import (
    code_points,
    dictionary_encode_words,
    normalise_words,
    translate,
)

CHAR_CLASSES = (
    "space",
    "symbol",
    "exclamation",
    "punctuation",
    "letter",
    "capital",
    "digit",
    "other",
)
_CLASS_BY_CHARACTERS = {
    " \t\n\v\f\r": "space",
    "#*$%&|<>": "symbol",
    "!?": "exclamation",
}
_CLASS_BY_CATEGORY = {
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}

# Cap the number of profiles because they are sent to every task.
MAX_LANGUAGES = 1000
_SLICE_BYTES = 2 << 20

_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, nearest_lang string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Histograms of short texts are noisy: the squared distance due to sampling is inversely proportional to the word
    count. Texts under ``min_words`` are therefore rejected outright. For the rest, each squared threshold is
    increased by its noise parameter divided by the word count. The two distances share one budget, so either can
    reach its threshold only if the other is 0.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.18
    class_noise: float = 3.0
    max_word_distance: float = 0.28
    word_noise: float = 8.0
    common_words: int = 16
    min_profile_chars: int = 200
    min_profile_documents: int = 3


@dataclass(frozen=True)
class LanguageProfile:
    """Expected relative frequencies of a language's character classes and most common words."""

    lang: str | None
    classes: Sequence[float]
    words: Mapping[str, float] = field(default_factory=dict)


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) between each row of ``counts`` and a shared or per-row expected histogram."""
    p, q = (
        hist / np.maximum(hist.sum(axis=-1, keepdims=True), 1e-300)
        for hist in (counts, expected)
    )
    divergence = _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    default = _CLASS_BY_CATEGORY.get(category) or _CLASS_BY_CATEGORY.get(
        category[0], "other"
    )
    return CHAR_CLASSES.index(
        next(
            (
                name
                for chars, name in _CLASS_BY_CHARACTERS.items()
                if character in chars
            ),
            default,
        )
    )


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    points = code_points(texts)
    return points.holding(
        translate(points.values, _classify_character, np.uint8)
    ).histograms(len(CHAR_CLASSES))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    split = pc.split_pattern(texts, "\n")
    encoded = split.flatten().dictionary_encode()
    lines = RaggedArray.of(encoded.indices.to_numpy(), split.value_lengths().to_numpy())
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    return lines.sums(
        pd.Index(lines.owners() << 32 | lines.values).duplicated()
        & has_word[lines.values]
    )


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """How many words of each text lie in a window of three words that occurs in it more than once."""
    row_ids = words.owners()
    word_ids = words.values.astype(np.int64)
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    trigrams = splitmix64(row_ids[:-2] << 32 | word_ids[:-2]).view(np.int64) ^ (
        word_ids[1:-1] << 32 | word_ids[2:]
    )
    repeated = starts[pd.Index(splitmix64(trigrams[starts])).duplicated(keep=False)]
    covered = np.zeros(len(word_ids), bool)
    covered[repeated] = covered[repeated + 1] = covered[repeated + 2] = True
    return words.sums(covered)


class _TextMetrics:
    """Metrics used by the quality rules, computed for a batch of texts."""

    def __init__(self, texts: pa.Array, rules: QualityRules):
        self._rules = rules
        self.words, vocabulary = dictionary_encode_words(texts)
        self.forms = normalise_words(vocabulary)
        self.classes = _count_char_classes(texts)
        self.n_words, self.n_repeat_words = self.words.lengths, _count_repeated_words(
            self.words
        )
        is_repetitive = (
            100 * self.n_repeat_words > rules.max_repeated_percent * self.n_words
        )
        self.base_failed = (self.n_words < rules.min_words) | is_repetitive

    def misfit(
        self, class_dist: np.ndarray, word_dist: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Sum the squared distances, each divided by its noise-adjusted squared threshold. Scores up to 1 pass."""
        rules = self._rules
        n_words = np.maximum(self.n_words, 1)
        class_limit = rules.max_class_distance**2 + rules.class_noise / n_words
        return class_dist**2 / class_limit + word_dist**2 / (
            rules.max_word_distance**2 + rules.word_noise / n_words
        )

    def word_distances(self, word_freqs: Mapping[str, float]) -> np.ndarray:
        """Return each text's distance from ``word_freqs``, using one bin per common word and one for all others."""
        bins = (
            pc.index_in(self.forms, pa.array(word_freqs.keys(), pa.string()))
            .fill_null(len(word_freqs))
            .to_numpy()
        )
        counts = self.words.holding(bins[self.words.values]).histograms(
            len(word_freqs) + 1
        )
        return jensen_shannon_distance(
            counts,
            np.array([*word_freqs.values(), max(1 - sum(word_freqs.values()), 0)]),
        )


def learn_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageProfile]:
    """Learn a profile for each ``lang`` value (including null) with enough documents, without sampling.

    The corpus does not need to be clean. Character class frequencies are medians across documents, so they are robust
    to a minority of junk or duplicates. Words are then counted only in documents that pass the other rules.
    """
    profiles = _learn_class_profiles(docs, rules)
    medians = {profile.lang: profile.classes for profile in profiles}
    default_freqs = [0.0] * len(CHAR_CLASSES)

    def count_words(batch: pa.RecordBatch) -> Columns:
        metrics = _TextMetrics(batch["text"], rules)
        langs = batch["lang"].dictionary_encode(null_encoding="encode")
        expected = np.array(
            [medians.get(lang, default_freqs) for lang in batch["lang"].to_pylist()]
        )
        is_valid = ~metrics.base_failed & (
            metrics.misfit(jensen_shannon_distance(metrics.classes, expected)) <= 1
        )
        words = metrics.words.take(np.flatnonzero(is_valid))
        forms = metrics.forms.dictionary_encode()
        lang_ids = np.repeat(
            langs.indices.to_numpy()[is_valid].astype(np.int64), words.lengths
        )
        keys, counts = np.unique(
            lang_ids << 32 | forms.indices.to_numpy()[words.values], return_counts=True
        )
        return {
            "lang": langs.dictionary.take(keys >> 32),
            "word": forms.dictionary.take(keys % 2**32),
            "n": counts,
        }

    texts_df = docs.select(col("lang").cast("string"), sanitize_text())
    # The rollup row with a null word holds the language total and always ranks first.
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "word")
    top_words_df = (
        map_slices(
            texts_df, count_words, "lang string, word string, n bigint", _SLICE_BYTES
        )
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .groupingSets([["lang", "word"], ["lang"]], "lang", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") <= rules.common_words + 1)
        .where(
            col("lang").isNull()
            | col("lang").isin([lang for lang in medians if lang is not None])
        )
    )
    totals, word_freqs = {}, {}
    for lang, word, count, _ in sorted(
        top_words_df.collect(), key=lambda row: row.rank
    ):
        if word is None:
            totals[lang], word_freqs[lang] = count, {}
        else:
            word_freqs[lang][word] = count / totals[lang]
    return [
        replace(profile, words=word_freqs[profile.lang])
        for profile in profiles
        if profile.lang in word_freqs
    ]


def _learn_class_profiles(
    docs: DataFrame, rules: QualityRules
) -> list[LanguageProfile]:
    def compute_class_freqs(texts: pa.Array) -> Columns:
        counts = _count_char_classes(texts)
        per_mille = np.rint(
            1000 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        ).astype(np.int32)
        return {
            "n_chars": counts.sum(axis=1),
            **dict(zip(CHAR_CLASSES, per_mille.T, strict=True)),
        }

    schema = ", ".join(f"{name} int" for name in ("n_chars", *CHAR_CLASSES))
    # An exact median stores one count per distinct value. Rounding to per mille limits that to about 1,000.
    medians = (
        annotate(
            docs.select(col("lang").cast("string"), "text"), compute_class_freqs, schema
        )
        .where(col("n_chars") >= rules.min_profile_chars)
        .groupBy("lang")
        .agg(
            F.count("*").alias("documents"),
            array(*(median(name) / 1000 for name in CHAR_CLASSES)).alias("classes"),
        )
        .where(col("documents") >= rules.min_profile_documents)
        .orderBy(asc_nulls_last("lang"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(medians) > MAX_LANGUAGES:
        raise ValueError(f"The column lang names more than {MAX_LANGUAGES} languages.")
    return [LanguageProfile(row.lang, row.classes) for row in medians]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add full-text counts, distances from the nearest profile, and a ``kept`` flag to each document.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (duplicates of
    an earlier line) and ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` flags texts that are too
    short or too repetitive, including null and empty ones. Any other text is kept if it is within the thresholds of
    the nearest profile (the first on a tie), so an incorrect or missing ``lang`` has no effect. If there are no
    profiles or the text has no words, the distances are null and only the base rules apply.
    All rows are returned, including duplicates. New columns replace existing columns of the same name.
    """

    def evaluate_batch(texts: pa.Array) -> Columns:
        metrics = _TextMetrics(texts, rules)
        counts = dict(zip(CHAR_CLASSES, metrics.classes.T, strict=True))
        return {
            "n_words": metrics.n_words,
            "word_chars": metrics.classes.sum(axis=1) - counts["space"],
            "n_symbols": counts["symbol"],
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": metrics.n_repeat_words,
            "base_failed": metrics.base_failed,
            **_compute_quality_columns(metrics, profiles),
        }

    return annotate(docs, evaluate_batch, _SCHEMA)


def _compute_quality_columns(
    metrics: _TextMetrics, profiles: Sequence[LanguageProfile]
) -> Columns:
    row_ids = np.arange(len(metrics.n_words))
    is_blank = metrics.n_words == 0
    if not profiles:
        null_columns = dict.fromkeys(
            ("nearest_lang", "class_distance", "word_distance"), [None] * len(row_ids)
        )
        return {"kept": ~metrics.base_failed, **null_columns}
    class_dist = np.array(
        [
            jensen_shannon_distance(metrics.classes, np.array(profile.classes))
            for profile in profiles
        ]
    )
    word_dist = np.array(
        [metrics.word_distances(profile.words) for profile in profiles]
    )
    scores = metrics.misfit(class_dist, word_dist)
    nearest = scores.argmin(axis=0)
    langs = pa.array([profile.lang for profile in profiles], pa.string())
    return {
        "kept": ~metrics.base_failed & (scores[nearest, row_ids] <= 1),
        "nearest_lang": langs.take(pa.array(nearest, mask=is_blank)),
        "class_distance": pa.array(class_dist[nearest, row_ids], mask=is_blank),
        "word_distance": pa.array(word_dist[nearest, row_ids], mask=is_blank),
    }


def keep_good(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    return (
        evaluate_quality(docs.select(struct("*").alias("row"), "text"), profiles, rules)
        .where("kept")
        .select("row.*")
    )
