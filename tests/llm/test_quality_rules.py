"""Tests for the quality rules against pure-Python reference counts, and on clean and deliberately corrupted texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tarnworks.llm.datasets import read_corpus
from tarnworks.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    keep_good,
    learn_profiles,
)
from tarnworks.llm.queries import quality_verdicts
from tests.comparing import assert_rows
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS, generate_prose, split_words

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_reference(texts, sample_docs):
    values = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "a a a a",
        "a b c",
        "a b c",
        "x\n \n \nx\nx \n<#>",
    ]
    values += [row.text for row in sample_docs.values()]
    quality_df = evaluate_quality(
        texts(*values).withColumn("kept", lit("clash")), profiles=[]
    )
    assert_rows(
        quality_df.select("doc_id", *COUNT_COLUMNS),
        [(n, *reference_counts(text)) for n, text in enumerate(values)],
    )
    assert quality_df.filter(
        "kept = base_failed OR word_distance IS NOT NULL"
    ).isEmpty()


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 7], [1, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_drops_corrupted_texts_and_keeps_clean_texts_regardless_of_language_label(
    frame,
):
    clean_rows = [(generate_prose(seed, 60 + 9 * seed), "one") for seed in range(30)]
    clean_rows += [
        (generate_prose(seed, 200, "ж ш щ ю я ф б г д л", "и в"), None)
        for seed in range(5)
    ]
    clean_rows += [(generate_prose(50, 200), "mislabelled")]
    words = generate_prose(77, 300).split()
    corrupted = [
        "$$$ ".join(words),
        " ".join(words).upper(),
        " ".join(word for word in words if len(word) > 3),
        None,
    ]
    # A third of the rows are duplicates of one corrupted text, which must not skew the learned profile.
    rows = [*clean_rows, *((text, "one") for text in corrupted + corrupted[:1] * 20)]
    docs = frame("text string, lang string", *rows).withColumn("row", lit(1))
    profiles = learn_profiles(docs)
    assert [profile.lang for profile in profiles] == ["one", None]
    assert set(list(profiles[0].words)[:3]) == {"a", "ni", "ko"}
    assert_rows(keep_good(docs, profiles), [(*row, 1) for row in clean_rows])


def test_empty_input_has_no_profiles(frame):
    docs = frame("text string, lang string")
    assert learn_profiles(docs) == []
    assert keep_good(docs, []).count() == 0


def test_quality_verdicts_match_sample_labels(spark, sample_dir):
    labelled = quality_verdicts(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    verdicts = labelled.filter("n_words >= 50").select("quality", "kept").distinct()
    assert_rows(verdicts, [(1, True), (0, False)])
