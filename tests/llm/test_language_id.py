"""Tests for cross-parsing against a brute-force reference, and for language identification accuracy."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tarnworks.llm.language_id import (
    LanguageModel,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tarnworks.llm.queries import predicted_languages
from tarnworks.llm.suffix_automata import WINDOW, CrossParser
from tarnworks.llm.text import code_points
from tests.comparing import assert_rows
from tests.llm.made_up import generate_prose

OTHER_LANGUAGE = ("sch ung ver keit ach ber tz pf ein lich", "und der")


def reference_phrases(text, sample):
    n_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and end % WINDOW and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1), min_size=1, max_size=3),
    st.lists(st.text("abéz"), min_size=1),
)
def test_phrase_counts_match_greedy_longest_match_reference(samples, texts):
    texts = [*texts, texts[0] * 150]
    phrase_counts = CrossParser(samples).count_phrases(code_points(pa.array(texts)))
    assert phrase_counts.tolist() == [
        [reference_phrases(text, sample) for sample in samples] for text in texts
    ]


def test_distinguishes_characters_in_large_alphabet():
    # Synthetic test data: random Chinese characters, not real text.
    rng = random.Random(1)
    alphabet = [chr(0x4E00 + offset) for offset in range(400)]
    samples = [
        "".join(rng.choices(alphabet[:size], k=3000)) for size in (300, 5, 63, 64, 90)
    ]
    texts = ["".join(rng.choices(alphabet[:size], k=700)) for size in (400, 70)]
    texts += [
        sample[100:700] + alphabet[-1] + sample[-40:] + sample[:40]
        for sample in samples
    ]
    phrase_counts = CrossParser(samples).count_phrases(code_points(pa.array(texts)))
    assert phrase_counts.tolist() == [
        [reference_phrases(text, sample) for sample in samples] for text in texts
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_docs):
    predictions = predicted_languages(spark, sample_dir).collect()
    correct = [
        row.lang_pred == sample_docs[row.doc_id].lang
        for row in predictions
        if row.held_out
    ]
    assert (
        len(predictions) == len(sample_docs)
        and len(correct) > 30
        and sum(correct) / len(correct) >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_edge_case_texts_and_labels(frame, texts):
    labelled = [(generate_prose(1, 900), "one")] * 5 + [
        (generate_prose(2, 300, *OTHER_LANGUAGE), "two")
    ]
    labelled += [("42", "digits"), (None, "x"), ("a", None)]
    model = train_language_model(frame("text string, lang string", *labelled))
    assert model.languages == ["one", "two"]
    mixed_language_text = generate_prose(3, 2000) + generate_prose(
        4, 200_000, *OTHER_LANGUAGE
    )
    values = [
        None,
        "",
        "12 + 3 ́",
        generate_prose(5, 8).upper(),
        mixed_language_text,
        "日本語のテキストです",
    ]
    docs = texts(*values).withColumn("score", lit("clash"))
    rows = sorted(
        identify_language(docs, model).select("doc_id", "lang_pred", "score").collect()
    )
    assert [row.lang_pred for row in rows[:5]] == ["und", "und", "und", "one", "two"]
    assert [row.score for row in (*rows[:3], rows[5])] == [0, 0, 0, 0]
    assert_rows(
        filter_by_language_score(docs, model).select("doc_id", "score"),
        [(3, "clash"), (4, "clash")],
    )


def test_tie_resolves_to_first_language_with_half_score(texts):
    model = LanguageModel({"b": "the same", "a": "the same"})
    assert_rows(
        identify_language(texts("same", "same"), model).select("lang_pred", "score"),
        [("a", 0.5)] * 2,
    )


def test_language_is_undetermined_without_training_labels(frame, texts):
    model = train_language_model(frame("text string, lang string"))
    assert_rows(
        identify_language(texts("words"), model), [(0, "words", "und", 0.0, None)]
    )
    assert identify_language(texts(), model).count() == 0
