"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases that occur in a language's sample. Each phrase costs the bits needed to encode
a pointer into that sample, which makes samples of different lengths comparable. The language with the lowest total
cost is predicted.
"""

import unicodedata
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
)

from tarnworks.llm.arrays import RaggedArray
from tarnworks.llm.suffix_automata import BYTES_PER_CHARACTER, CrossParser
from tarnworks.llm.tasks import (
    Columns,
    annotate,
    map_literal,
    hash_to_unit_interval,
    sanitize_text,
)
from tarnworks.llm.text import SPACE, code_points, translate

UNDETERMINED = "und"
SAMPLE_CHARS = 40_000
MIN_SCORE = 0.5
MAX_MODEL_BYTES = 1 << 30

_PASSAGE_CHARS = 200
# Oversample by this factor, since duplicate and short passages contribute fewer characters than estimated.
_OVERSAMPLING = 16


def _fold_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def _normalize_texts(texts: pa.Array) -> RaggedArray:
    """Lowercase letters and marks, collapse everything else to single spaces, and pad both ends with a space."""
    codepoints = code_points(texts)
    folded = translate(codepoints.values, _fold_character, np.uint32)
    padded = RaggedArray.of(
        np.insert(folded, np.repeat(codepoints.offsets, 2)[1:-1], SPACE),
        codepoints.lengths + 2,
    )
    return padded.keep((padded.values != SPACE) | (padded.previous(0) != SPACE))


class LanguageModel:
    """Suffix automata built from one sample text per language. Samples without letters are ignored."""

    def __init__(self, samples: Mapping[str, str]):
        self.languages = sorted(
            language
            for language, text in samples.items()
            if any(map(str.isalpha, text))
        )
        texts = [
            str(_normalize_texts(pa.array([samples[language]])).values, "utf-32-le")
            for language in self.languages
        ]
        self._parser = CrossParser(texts) if texts else None
        self._bits_per_phrase = np.log2([len(text) for text in texts])

    def predict(self, texts: pa.Array) -> Columns:
        """Predict each text's language, returning the columns that ``identify_language`` adds."""
        if self._parser is None:
            n_texts = len(texts)
            return {
                "lang_pred": [UNDETERMINED] * n_texts,
                "score": np.zeros(n_texts),
                "bits_per_char": [None] * n_texts,
            }
        normalized = _normalize_texts(texts)
        has_letters = normalized.reduce(
            np.logical_or, translate(normalized.values, str.isalpha, bool)
        )
        phrase_counts = self._parser.count_phrases(normalized)
        bits = phrase_counts * self._bits_per_phrase
        rows = np.arange(len(texts))
        best_lang = bits.argmin(axis=1)
        # A language that needs one more phrase is assumed to be one tenth as likely.
        confidence = 1 / (
            0.1
            ** (
                (bits - bits[rows, best_lang, None])
                / self._bits_per_phrase[best_lang, None]
            )
        ).sum(axis=1)
        continuation_ratio = (
            normalized.lengths - phrase_counts[rows, best_lang]
        ) / np.maximum(normalized.lengths - 1, 1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                np.where(has_letters, best_lang, len(self.languages))
            ),
            "score": confidence * continuation_ratio * has_letters,
            "bits_per_char": pa.array(
                bits[rows, best_lang] / normalized.lengths, mask=~has_letters
            ),
        }


def train_language_model(
    labelled_docs: DataFrame, sample_chars: int = SAMPLE_CHARS
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows where either is missing.

    Each language's sample holds at most ``sample_chars`` characters of deduplicated passages from anywhere in its
    texts. Passages are sampled by hash, so duplicates and row order do not affect the result. The sample size
    bounds the model size; a ``ValueError`` is raised if the model's tables could exceed ``MAX_MODEL_BYTES``.
    """
    texts = labelled_docs.select(col("lang").cast("string"), sanitize_text()).filter(
        "lang IS NOT NULL AND text != ''"
    )
    max_languages = MAX_MODEL_BYTES // (sample_chars * BYTES_PER_CHARACTER)
    bytes_by_lang = dict(
        texts.groupBy("lang")
        .agg(F.sum(octet_length("text")))
        .limit(max_languages + 1)
        .collect()
    )
    if len(bytes_by_lang) > max_languages:
        raise ValueError(
            f"Samples of {sample_chars} characters allow {max_languages} languages; use smaller ones."
        )

    sampling_rate = (
        _OVERSAMPLING * sample_chars / map_literal(bytes_by_lang)[col("lang")]
    )
    passages = regexp_extract_all(
        "text", lit(rf"(?s).{{1,{_PASSAGE_CHARS}}}+\S{{0,30}}+"), 0
    )
    cumulative_chars = F.sum(length("passage")).over(
        Window.partitionBy("lang").orderBy("draw", "passage")
    )
    sampled = (
        texts.select("lang", explode(passages).alias("passage"))
        .withColumn("draw", hash_to_unit_interval("passage"))
        .filter(col("draw") <= sampling_rate)
        .distinct()
        .withColumn("start", cumulative_chars - length("passage"))
        .filter(col("start") < sample_chars)
    )
    sorted_passages = sort_array(collect_list(struct("start", "passage")))["passage"]
    return LanguageModel(
        dict(
            sampled.groupBy("lang")
            .agg(array_join(sorted_passages, " ").substr(1, sample_chars))
            .collect()
        )
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's predicted language ``lang_pred``, a ``score`` from 0 to 1, and its ``bits_per_char``.

    The score is the confidence in the best language relative to the others, multiplied by the fraction of
    characters that continue a phrase, so it is low for both ambiguous texts and unknown languages. Null texts and
    texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the
    language that sorts first. All rows are kept, including duplicates, and the new columns replace any existing
    columns with the same names.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, bits_per_char double"
    return annotate(docs, lambda texts: broadcast_model.value.predict(texts), schema)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text is in a known language with a score of at least ``min_score``. Columns are unchanged."""
    predictions = identify_language(
        docs.select(struct("*").alias("row"), "text"), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")
