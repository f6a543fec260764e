"""Fixtures for the text operators."""

import pytest

from tarnworks.llm.datasets import read_corpus


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    """Return the sample document rows, keyed by ``doc_id``."""
    return {row.doc_id: row for row in read_corpus(spark, sample_dir).collect()}


@pytest.fixture
def texts(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda *values: frame("doc_id bigint, text string", *enumerate(values))
