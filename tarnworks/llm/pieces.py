"""SentencePiece encoding and decoding as the shortest path through a weighted finite-state transducer.

A model file is compiled once into a normaliser, lexicon and byte fallback, then broadcast; its size scales with the
vocabulary, not the corpus. Tasks compose it with their texts, so no shuffle is needed.
"""

import re
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tarnworks.llm.arrays import RaggedArray
from tarnworks.llm.tasks import Columns, annotate
from tarnworks.llm.text import SPACE, code_points
from tarnworks.llm.transducer import Lexicon, MergeFilter, Trie

Piece = ModelProto.SentencePiece

# SentencePiece constants: the whitespace marker, and the unknown piece's penalty relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


class Normaliser:
    """Unweighted first-stage transducer that applies longest-match character rewrites and whitespace rules."""

    def __init__(self, model: ModelProto):
        spec = model.normalizer_spec
        self._adds_prefix = spec.add_dummy_prefix
        self._squeezes = spec.remove_extra_whitespaces
        self._space = np.uint32(ord(SPACE_MARK) if spec.escape_whitespaces else SPACE)
        self._rules = None
        if spec.precompiled_charsmap:
            rules = dict(
                SentencePieceNormalizer(
                    model_proto=model.SerializeToString()
                ).Decompile()
            )
            self._rules = Trie(
                {source: rule_id for rule_id, source in enumerate(rules)}
            )
            self._rewrites = code_points(pa.array(rules.values()))

    def apply(self, texts: RaggedArray) -> RaggedArray:
        """Return each text's normalised code points, the input to the lexicon."""
        if self._rules:
            texts = self._rewrite(texts)
        if self._squeezes:
            texts = texts.keep(
                (texts.values != SPACE) | (texts.previous(SPACE) != SPACE)
            )
        if self._adds_prefix:
            texts = RaggedArray.of(
                np.insert(texts.values, texts.firsts, SPACE),
                texts.lengths + (texts.lengths > 0),
            )
        texts = texts.holding(
            np.where(texts.values == SPACE, self._space, texts.values)
        )
        if self._squeezes:
            positions = np.arange(1, len(texts.values) + 1)
            last_non_space = texts.reduce(
                np.maximum, positions * (texts.values != self._space)
            )
            texts = texts.keep(positions <= last_non_space[texts.owners()])
        return texts

    def _rewrite(self, texts: RaggedArray) -> RaggedArray:
        rule_ids = np.full(len(texts.values), -1)
        input_lengths = np.ones(len(texts.values), np.int64)
        for length, starts, matched_ids in self._rules.matches(texts):
            rule_ids[starts], input_lengths[starts] = matched_ids, length
        for start in np.flatnonzero(input_lengths > 1):
            input_lengths[start + 1 : start + input_lengths[start]] = 0
        is_rewritten = (rule_ids >= 0) & (input_lengths > 0)
        output_lengths = np.where(
            is_rewritten, self._rewrites.lengths[rule_ids], input_lengths
        )
        output = np.repeat(texts.values, output_lengths)
        output[np.repeat(is_rewritten, output_lengths)] = self._rewrites.take(
            rule_ids[is_rewritten]
        ).values
        return RaggedArray.of(output, texts.sums(output_lengths))


class PieceModel:
    """A compiled unigram or BPE model. Models with user-defined or unused pieces, or spaces as suffix, are refused.

    A unigram arc weighs its piece's negative score. BPE arcs all weigh 1, and the merge filter leaves one path.
    """

    def __init__(self, model: ModelProto):
        spec = model.trainer_spec
        piece_types = np.array([piece.type for piece in model.pieces])
        if (
            spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the starts of words are supported."
            )
        if np.isin(piece_types, [Piece.USER_DEFINED, Piece.UNUSED]).any():
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        self._normaliser = Normaliser(model)
        self._lexicon = _compile_lexicon(model)
        self._size = len(piece_types)
        self._unknown_id = int(np.argmax(piece_types == Piece.UNKNOWN))
        self._is_control = piece_types == Piece.CONTROL
        ids = {piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)}
        self._byte_ids = (
            np.array([ids[f"<0x{byte:02X}>"] for byte in range(256)])
            if spec.byte_fallback
            else None
        )
        self._surfaces = pa.array(
            [
                _piece_to_bytes(model, piece, is_first)
                for is_first in (False, True)
                for piece in model.pieces
            ]
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load and compile a ``.model`` file. The file is only needed on the driver."""
        return cls(ModelProto.FromString(Path(path).read_bytes()))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as piece ids."""
        segment_ids, segments = self._lexicon.cut(
            self._normaliser.apply(code_points(texts))
        )
        path = self._lexicon.shortest_paths(segments)
        is_unknown = path >= self._size
        output_lengths = (path >= 0).astype(np.int64)
        fallback_ids = self._unknown_id
        if self._byte_ids is not None:
            unknown_chars = segments.values[is_unknown]
            output_lengths[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], unknown_chars, side="right"
            )
            fallback_ids = self._byte_ids[
                np.frombuffer(str(unknown_chars, "utf-32-le").encode(), np.uint8)
            ]
        ids = np.repeat(path, output_lengths)
        ids[ids >= self._size] = fallback_ids
        encoded = segment_ids.replace_each(
            RaggedArray.of(ids, segments.sums(output_lengths))
        )
        if self._byte_ids is None:
            return encoded.keep(
                (encoded.values != self._unknown_id)
                | (encoded.previous(-1) != self._unknown_id)
            )
        return encoded

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of piece ids to text by inverting the transducer."""
        ids = ids.holding(
            np.where(
                (ids.values >= 0) & (ids.values < self._size),
                ids.values,
                self._unknown_id,
            )
        )
        ids = ids.keep(~self._is_control[ids.values])
        ids.values[ids.firsts] += self._size
        surfaces = RaggedArray.from_binary(self._surfaces.take(ids.values))
        texts = RaggedArray(surfaces.values, surfaces.offsets[ids.offsets]).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])


def _compile_lexicon(model: ModelProto) -> Lexicon:
    labels = {
        piece.piece: piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == Piece.NORMAL
    }
    # Characters that occur only inside longer pieces can be merged, but use the fallback if left unmerged.
    oov_chars = sorted(
        {character for text in labels for character in text} - labels.keys()
    )
    unknown_cost = UNKNOWN_PENALTY - min(
        model.pieces[piece_id].score for piece_id in labels.values()
    )
    costs = np.array(
        [-piece.score for piece in model.pieces] + [unknown_cost] * (len(oov_chars) + 1)
    )
    labels |= {
        character: label for label, character in enumerate(oov_chars, len(model.pieces))
    }
    if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
        return Lexicon(labels, costs)
    merge_filter = MergeFilter(labels, costs)
    return Lexicon(labels, np.where(merge_filter.reachable, 1.0, np.inf), merge_filter)


def _piece_to_bytes(model: ModelProto, piece: Piece, is_first: bool) -> bytes:
    if piece.type == Piece.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    if piece.type == Piece.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    strip_prefix = is_first and (
        model.normalizer_spec.add_dummy_prefix
        or model.normalizer_spec.remove_extra_whitespaces
    )
    return (
        piece.piece.removeprefix(SPACE_MARK if strip_prefix else "")
        .replace(SPACE_MARK, " ")
        .encode()
    )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add each text's ``piece_ids``, ``n_pieces``, and ``round_trip`` (whether the ids decode to the original text).

    Null or empty texts have no pieces. The round trip fails if normalisation changes the text or it contains the
    whitespace marker U+2581. All rows are kept, including duplicates, and columns of the same name are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = broadcast_model.value.encode(texts)
        round_trip = pc.equal(broadcast_model.value.decode(ids), texts)
        return {
            "piece_ids": ids.to_lists(),
            "n_pieces": ids.lengths,
            "round_trip": round_trip,
        }

    return annotate(
        docs, encode_batch, "piece_ids array<int>, n_pieces bigint, round_trip boolean"
    )


def decode_pieces(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``piece_ids`` into a ``text`` column, overwriting any existing one.

    Null or empty arrays decode to an empty string. Control pieces are skipped, null or out-of-range ids map to the
    unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

    def decode_batch(batch: pa.Array) -> Columns:
        ids = RaggedArray.of(
            batch.flatten().fill_null(-1).to_numpy(),
            batch.value_lengths().fill_null(0).to_numpy(),
        )
        return {"text": broadcast_model.value.decode(ids)}

    return annotate(
        rows, decode_batch, "text string", col("piece_ids").try_cast("array<int>")
    )
