"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tarnworks.llm import exact_links
from tarnworks.llm.arrays import RaggedArray
from tarnworks.llm.chosen_path import ChosenPathSettings
from tarnworks.llm.components import EDGE_SCHEMA, connected_components
from tarnworks.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tarnworks.llm.prefix_filter import meeting_groups, compute_prefixes
from tarnworks.llm.queries import near_duplicate_groups
from tests.comparing import assert_rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    split_words,
)


def brute_force_groups(texts_by_id):
    def extract_shingles(words):
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingles = {
        doc_id: extract_shingles(split_words(text, lower=True))
        for doc_id, text in texts_by_id.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and 4 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]) - overlap)
            and b not in groups[a]
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def test_sample_groups_match_brute_force(spark, sample_dir, sample_docs):
    expected = brute_force_groups(
        {doc_id: row.text for doc_id, row in sample_docs.items()}
    )
    assert not all(kept for *_, kept in expected)
    assert_rows(near_duplicate_groups(spark, sample_dir), expected)


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(texts):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    values = [
        *EDGE_CASE_TEXTS,
        "",
        "ONE",
        "école straße",
        "ÉCOLE Straße",
        LONG_TEXT,
        replace_random_words(LONG_TEXT, 1, 50),
    ]
    values += [make_text("chain", 10 * step, 10 * step + 104) for step in range(12)]
    for pair in range(40):
        values += [make_text(f"at{pair}-", 0, 104), make_text(f"at{pair}-", 0, 79)]
        values += [make_text(f"no{pair}-", 0, 104), make_text(f"no{pair}-", 0, 78)]
    docs = texts(*values).withColumn("component_id", lit("clash"))
    assert_rows(find_near_duplicates(docs), brute_force_groups(dict(enumerate(values))))


def test_splits_skewed_groups_without_losing_matches(texts, no_broadcast, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    base = generate_prose(1, 120)
    passage = generate_prose(2, 50)
    values = (
        [generate_prose(3, 80)] * 100
        + [base]
        + [replace_random_words(base, seed, 1 + seed % 5) for seed in range(150)]
    )
    values += [replace_random_words(values[-1], 999, 1)] + [
        f"{passage} {generate_prose(100 + seed // 2, 70)} {seed}" for seed in range(120)
    ]
    random.Random(1).shuffle(values)
    actual = find_near_duplicates(
        texts(*values), ChosenPathSettings(leaf_size=24), block_shingles=3000
    )
    assert_rows(actual, brute_force_groups(dict(enumerate(values))))


@given(
    st.sets(st.integers(0, 30), min_size=6),
    st.sets(st.integers(0, 30), max_size=5),
    st.permutations(range(20)),
)
def test_prefixes_of_similar_sets_overlap_for_any_shingle_order(
    first, difference, common_shingles
):
    second = first ^ difference
    shingle_sets = RaggedArray.of(
        np.array([*sorted(first), *sorted(second)], np.uint64),
        [len(first), len(second)],
    )
    prefixes, max_match_sizes = compute_prefixes(
        shingle_sets,
        np.array(common_shingles, np.uint64),
        Fraction(len(first & second), len(first | second)),
    )
    filtered_prefixes = prefixes.keep(
        max_match_sizes >= shingle_sets.lengths[::-1][prefixes.owners()]
    )
    assert set(filtered_prefixes[0]) & set(filtered_prefixes[1])


def test_outliers_in_skewed_group_are_compared_only_with_viable_candidates(
    texts, monkeypatch
):
    def replace_with_unique_words(text, prefix, positions):
        return " ".join(
            f"{prefix}-{pos}" if pos in positions else word
            for pos, word in enumerate(text.split())
        )

    def spy_meeting_groups(entries, scratch):
        groups = meeting_groups(entries, scratch)
        compared_ids.update(row.doc_id for row in groups.collect())
        return groups

    base = " ".join(f"w{i}" for i in range(124))
    rng = random.Random(3)
    compared_ids = set()
    values = [
        replace_with_unique_words(
            base, n, rng.sample(range(5, 120, 5), 4 if n < 100 else 1)
        )
        for n in range(200)
    ]
    values += [base, replace_with_unique_words(values[0], "twin", [0])]
    monkeypatch.setattr(exact_links, "meeting_groups", spy_meeting_groups)
    actual = find_near_duplicates(texts(*values), block_shingles=3000)
    assert_rows(actual, brute_force_groups(dict(enumerate(values))))
    assert compared_ids == {0, 201}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    text = generate_prose(1, 100)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = frame("doc_id int, text string", *rows).withColumn("kept", lit("clash"))
    assert_rows(drop_near_duplicates(docs), [(*row, "clash") for row in rows[2:]])


def test_empty_input_has_no_groups(texts):
    assert_rows(find_near_duplicates(texts()), [])


def test_connected_components_of_long_shuffled_path(frame, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(2).sample(range(1, 301), 300)
    edges = frame(EDGE_SCHEMA, *pairwise(path), (500, 400), (400, 500), (600, 600))
    assert_rows(
        connected_components(edges),
        [*((doc_id, 1) for doc_id in range(2, 301)), (500, 400)],
    )


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathSettings(recall=0.9).trees
        < ChosenPathSettings().trees
        < ChosenPathSettings(recall=0.99999).trees
    )
    with pytest.raises(ValueError, match="threshold"):
        ChosenPathSettings(threshold=0.2)
