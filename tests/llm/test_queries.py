"""Tests for the built-in text queries against independent reference implementations."""

import math
import zlib
from collections import Counter

import duckdb
import pytest

from tarnworks.llm import expected_sql, queries
from tests.comparing import assert_rows
from tests.llm.made_up import split_words


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, expected_sql.QUALITY_COUNTS),
        (queries.near_duplicate_groups, expected_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["quality counts", "near duplicates"],
)
def test_query_matches_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert_rows(
            query(spark, sample_dir).select(expected.columns), expected.fetchall()
        )


def test_language_model_training_excludes_held_out_documents(
    spark, sample_dir, sample_docs
):
    tokens_by_id = {
        doc_id: [*split_words(row.text, lower=True), b""]
        for doc_id, row in sample_docs.items()
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(tokens),
                sum(map(counts.__contains__, tokens)),
                total,
                base_score,
            )
        )
    assert_rows(
        queries.language_model_scores(spark, sample_dir).drop("score", "perplexity"),
        expected,
    )
