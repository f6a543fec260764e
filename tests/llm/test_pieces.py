"""Tests for the transducer-based tokenizer against the SentencePiece library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tarnworks.llm.datasets import get_tokenizer_path
from tarnworks.llm.pieces import Piece, PieceModel, decode_pieces, encode_pieces
from tarnworks.llm.queries import PIECE_MODEL, sentence_pieces
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS

TOKENIZER_EDGE_CASES = [
    *filter(None, EDGE_CASE_TEXTS),
    *(" " * count + "x" + " " * count for count in range(40)),
    "▁a ▁",
    "<s> <0x41>",
]


def load_model_proto() -> ModelProto:
    return ModelProto.FromString(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def model():
    return PieceModel(load_model_proto())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


def assert_matches_reference(reference, model, texts):
    ids = model.encode(pa.array(texts))
    expected = reference.encode(texts)
    assert ids.to_lists().to_pylist() == expected
    assert model.decode(ids).to_pylist() == [reference.decode(row) for row in expected]


def test_sample_encoding_matches_sentencepiece_without_shuffle(
    spark, sample_dir, sample_docs, library
):
    encoded = sentence_pieces(spark, sample_dir)
    expected = {doc_id: library.encode(row.text) for doc_id, row in sample_docs.items()}
    assert_rows(
        encoded, [(doc_id, ids, len(ids), True) for doc_id, ids in expected.items()]
    )
    assert "Exchange" not in get_physical_plan(encoded)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text("aeinrst .-=*\né日", max_size=60) | st.text(max_size=20),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(library, model, texts):
    assert_matches_reference(library, model, texts)


def test_equal_rank_merges_apply_left_to_right(library, model):
    assert_matches_reference(library, model, TOKENIZER_EDGE_CASES)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_selects_lowest_cost_segmentation(byte_fallback):
    proto, rng = load_model_proto(), random.Random(1)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        byte_fallback,
    )
    if not byte_fallback:
        del proto.pieces[3:259]
    for piece in proto.pieces:
        piece.score = -rng.randrange(4, 40) / 4
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    assert_matches_reference(
        reference, PieceModel(proto), [*TOKENIZER_EDGE_CASES, "𝔘𝔘 a𝔘", LONG_TEXT[:5000]]
    )


def test_normalizer_maps_characters_and_collapses_whitespace():
    proto = load_model_proto()
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    proto.normalizer_spec.precompiled_charsmap = ModelProto.FromString(
        rules
    ).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    assert_matches_reference(
        reference,
        PieceModel(proto),
        [text or "" for text in [*EDGE_CASE_TEXTS, "Ａ ㍿ ｶﾞ 각 \x01"]],
    )


def test_rejects_model_with_user_defined_pieces():
    proto = load_model_proto()
    proto.pieces[300].type = Piece.USER_DEFINED
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(proto)


def test_edge_case_rows_round_trip(texts, model):
    values = [*EDGE_CASE_TEXTS, LONG_TEXT]
    encoded = encode_pieces(texts(*values).withColumn("N_Pieces", lit("clash")), model)
    assert encoded.columns == ["doc_id", "text", "piece_ids", "n_pieces", "round_trip"]
    decoded = decode_pieces(encoded, model).select("doc_id", "text", "round_trip")
    assert_rows(
        decoded, [(doc_id, text or "", True) for doc_id, text in enumerate(values)]
    )
    assert encode_pieces(texts("a▁b"), model).first().round_trip is False
    assert decode_pieces(encode_pieces(texts(), model), model).count() == 0


def test_decodes_special_null_and_out_of_range_ids(frame, model, library):
    valid_ids = [[1, 272, 2], [3 + 0xE2, 3 + 0x82, 272], [0, 272], []]
    encoded = frame(
        "n int, piece_ids array<bigint>",
        *enumerate([*valid_ids, None, [None, -1, 2**40]])
    )
    expected = [*map(library.decode, valid_ids), "", library.decode([0, 0, 0])]
    assert_rows(decode_pieces(encoded, model).select("n", "text"), enumerate(expected))
