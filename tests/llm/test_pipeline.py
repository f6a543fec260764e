"""End-to-end tests for the corpus pipeline, from raw documents to token IDs."""

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tarnworks.llm.datasets import SCHEMAS, read_corpus, get_tokenizer_path
from tarnworks.llm.queries import PIECE_MODEL
from tarnworks.storage import materialize
from tests.llm.made_up import replace_random_words


@pytest.fixture(scope="module")
def clean_ids(spark, sample_dir, sample_docs):
    clean_labels = (
        read_corpus(spark, sample_dir, "labels").filter("quality = 1").collect()
    )
    return {
        row.doc_id
        for row in clean_labels
        if len(sample_docs[row.doc_id].text.split()) >= 100
    }


def test_each_stage_filters_expected_rows_and_preserves_schema(
    spark, sample_dir, sample_docs, clean_ids, frame
):
    original = sample_docs[min(clean_ids)]
    long_text = "\n".join(
        {
            sample_docs[doc_id].text
            for doc_id in clean_ids
            if sample_docs[doc_id].lang == "en"
        }
    )
    # Synthetic test documents, most of which should be filtered out.
    synthetic_texts = {
        1001: None,
        1002: "",
        1003: "これは日本語の文章です。 " * 80,
        1004: "$$$ ".join(original.text.split()),
        1005: replace_random_words(original.text, 1, 1),
        1006: long_text,
    }
    extra_docs = frame(
        SCHEMAS["documents"],
        original,
        *((*row, None, None, None) for row in synthetic_texts.items()),
    )
    docs = (
        read_corpus(spark, sample_dir)
        .union(extra_docs)
        .withColumns({name: lit("clash") for name in ("kept", "score")})
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir), name)
        assert docs.dtypes == input_dtypes
        ids_by_stage[name] = [row.doc_id for row in docs.collect()]
    assert synthetic_texts.keys() & ids_by_stage["language_id"] == {1004, 1005, 1006}
    assert synthetic_texts.keys() & ids_by_stage["quality_rules"] == {1005, 1006}
    assert synthetic_texts.keys() & ids_by_stage["near_duplicates"] == {1006}
    assert clean_ids <= set(ids_by_stage["quality_rules"])
    assert len(set(ids_by_stage["near_duplicates"])) == len(
        ids_by_stage["near_duplicates"]
    )
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_duplicates"])


def test_outputs_token_ids_of_retained_documents(spark, sample_dir, sample_docs):
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert len(rows) > 50
    assert all(
        row.round_trip
        and row.piece_ids == reference.encode(sample_docs[row.doc_id].text)
        for row in rows
    )


def test_empty_input_produces_empty_output(spark, frame, tmp_path):
    for name in ("documents", "labels"):
        frame(SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
