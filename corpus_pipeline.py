"""Five-stage pipeline from raw documents to a tokenised training mix. Each stage reads the previous stage's output."""

from pyspark.sql import DataFrame, SparkSession

from tarnworks.llm.datasets import read_corpus, get_tokenizer_path
from tarnworks.llm.language_id import filter_by_language_score, train_language_model
from tarnworks.llm.mixing import mix_documents
from tarnworks.llm.near_duplicates import drop_near_duplicates
from tarnworks.llm.pieces import PieceModel, encode_pieces
from tarnworks.llm.quality_rules import keep_good, learn_profiles
from tarnworks.llm.queries import PIECE_MODEL, TRAINING_MIX, labelled_domains
from tarnworks.storage import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as any of the languages present in the ``lang`` column."""
    return filter_by_language_score(docs, train_language_model(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are too repetitive, or match no language profile."""
    return keep_good(docs, learn_profiles(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def resample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target token share of each domain and source."""
    return mix_documents(
        docs, labelled_domains(docs, read_corpus(spark, sf_dir, "labels")), TRAINING_MIX
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and flag whether they decode back to the original."""
    return encode_pieces(docs, PieceModel.load(get_tokenizer_path(PIECE_MODEL))).drop(
        "text"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("mixing", resample_to_targets),
    ("sentence_pieces", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory.

    Every stage except the last returns unmodified input rows, including any extra columns. The first stage drops
    null and empty texts, and empty input produces empty output. See each operator for tie-breaking and duplicates.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
