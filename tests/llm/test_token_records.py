"""Tests for token records: round trips, the offset index, corruption detection and task retries."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tarnworks.llm import token_ids
from tarnworks.llm.datasets import get_tokenizer_path
from tarnworks.llm.queries import WORD_TOKENIZER, token_record_digests
from tarnworks.llm.tasks import map_batches
from tarnworks.llm.token_ids import TokenEncoder
from tarnworks.llm.token_records import (
    CorruptRecordError,
    serialize_record,
    read_record,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.comparing import assert_rows
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS, generate_prose


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(get_tokenizer_path(WORD_TOKENIZER), by_word=True)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))


def reference_records(tokenizer, rows, end_id=1):
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, sequences, strict=False)
    ]


TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\x1c ́'sSΣİ.,!``1é", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "word"]
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS).map("".join) | st.text(), min_size=1, max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_word_cache_eviction_preserves_token_ids(library, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 20)
    encoder = TokenEncoder(get_tokenizer_path(WORD_TOKENIZER), by_word=True)
    for text in (generate_prose(seed, 80) for seed in range(4)):
        assert (
            encoder.encode(pa.array([text])).values.tolist() == library.encode(text).ids
        )


def test_sample_docs_round_trip_in_order(spark, sample_dir, sample_docs, library):
    expected = reference_records(
        library, sorted((doc_id, row.text) for doc_id, row in sample_docs.items())
    )
    digests = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in expected
    ]
    assert_rows(token_record_digests(spark, sample_dir), digests)


def test_edge_case_rows_round_trip_ordered_and_shuffled(
    spark, frame, encoder, library, tmp_path
):
    rows = [
        (None, "no id"),
        (-(2**63), "a"),
        (-1, "a"),
        (-1, "b"),
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
    ]
    docs_df = frame("doc_id bigint, text string", *rows[::-1])
    path = str(tmp_path / "a b [1] 100%")
    write_token_records(docs_df.withColumn("shard", lit(0)), path, encoder, 1)
    assert_rows(read_token_records(spark, path), reference_records(library, rows))
    assert_rows(read_shuffled(spark, path, seed=1), reference_records(library, rows))
    first, same_seed, other_seed = (
        read_shuffled(spark, path, seed).select("start").collect() for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed and first != sorted(first)
    with pytest.raises(FileExistsError):
        write_token_records(frame("doc_id bigint, text string"), path, encoder, 1)


def test_empty_input_writes_no_records(spark, texts, encoder, tmp_path):
    write_token_records(texts(), str(tmp_path / "out"), encoder, 1)
    assert_rows(read_token_records(spark, str(tmp_path / "out")), [])


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(
    spark, texts, tmp_path
):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    path = str(tmp_path / "out")
    with pytest.raises(ValueError, match="white space"):
        TokenEncoder(tokenizer_path, by_word=True)
    write_token_records(
        texts(*EDGE_CASE_TEXTS), path, TokenEncoder(tokenizer_path), end_id=70_000
    )
    assert_rows(
        read_token_records(spark, path),
        reference_records(
            Tokenizer.from_file(tokenizer_path), [*enumerate(EDGE_CASE_TEXTS)], 70_000
        ),
    )


def test_detects_corruption_or_truncation_at_any_offset():
    record = serialize_record(7, np.array([1, 2, 3], "<u2"))
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_record(pa.BufferReader(corrupted))


def test_task_retries_add_no_duplicates_and_truncated_files_raise(
    spark, texts, encoder, library, tmp_path, monkeypatch
):
    def map_failing_once(df, compute, schema):
        def compute_then_fail(batches):
            yield from compute(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("A failure made up for the test")

        return map_batches(df, compute_then_fail, schema)

    documents = [generate_prose(seed, 20) for seed in range(12)]
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch:
        patch.setattr("tarnworks.llm.token_records.map_batches", map_failing_once)
        write_token_records(texts(*documents), str(output_dir), encoder, 1, shards=2)
    assert len(files := list(output_dir.glob("records/*.records"))) == 4
    assert_rows(
        read_token_records(spark, str(output_dir)),
        reference_records(library, [*enumerate(documents)]),
    )
    for file in files:
        file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_token_records(spark, str(output_dir)).collect()
