"""Queries that run the text operators on a directory of corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from tarnworks.llm.datasets import read_corpus, get_tokenizer_path
from tarnworks.llm.domains import DomainClassifier, train_domain_classifier
from tarnworks.llm.html_extraction import extract_main_text
from tarnworks.llm.language_id import identify_language, train_language_model
from tarnworks.llm.lm_scoring import score_texts, train_ngram_model
from tarnworks.llm.mixing import MixTargets, plan_mix
from tarnworks.llm.near_duplicates import find_near_duplicates
from tarnworks.llm.pieces import PieceModel, encode_pieces
from tarnworks.llm.quality_rules import evaluate_quality, learn_profiles
from tarnworks.llm.token_ids import TokenEncoder
from tarnworks.llm.token_records import read_token_records, write_token_records
from tarnworks.storage import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# Downsample English and minimise content that annotators labelled as low quality or toxic.
TRAINING_MIX = MixTargets(
    {"en": 0.46, "de": 0.18, "es": 0.18, "fr": 0.18, "low_quality": 0.0, "toxic": 0.0}
)


def _is_held_out(n_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode back to the original text."""
    encoded_df = encode_pieces(
        read_corpus(spark, data_dir), PieceModel.load(get_tokenizer_path(PIECE_MODEL))
    )
    return encoded_df.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using language profiles learned from the corpus."""
    docs = read_corpus(spark, data_dir)
    return evaluate_quality(docs.select("doc_id", "text"), learn_profiles(docs)).drop(
        "text"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 3/4 of the corpus and flagging the rest as ``held_out``."""
    docs = read_corpus(spark, data_dir)
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(~_is_held_out(4)))
    )
    return predictions_df.select(
        "doc_id", _is_held_out(4), "lang_pred", "score", "bits_per_char"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one of its group to keep."""
    return find_near_duplicates(read_corpus(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read back each record's offset, token count and ID checksum."""
    path = f"{create_scratch_folder(spark, 'token-records')}/tokens"
    encoder = TokenEncoder(get_tokenizer_path(WORD_TOKENIZER), by_word=True)
    write_token_records(read_corpus(spark, data_dir), path, encoder, END_ID)
    records_df = read_token_records(spark, path, packed=True)
    return records_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a domain classifier on labelled documents, using ``toxic``, ``low_quality`` or else the language."""
    issue = when(col("toxic") == 1, "toxic").when(col("quality") == 0, "low_quality")
    issues_df = labels.filter(issue.isNotNull() | (col("quality") == 1)).select(
        "doc_id", issue.alias("flaw")
    )
    labelled_df = docs.select("doc_id", "lang").join(issues_df, "doc_id")
    return train_domain_classifier(
        docs, labelled_df.withColumn("domain", coalesce("flaw", "lang"))
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain memberships and the sampling rate needed to meet ``TRAINING_MIX``."""
    docs = read_corpus(spark, data_dir)
    return plan_mix(
        docs,
        labelled_domains(docs, read_corpus(spark, data_dir, "labels")),
        TRAINING_MIX,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, training on 6/7 of the corpus and flagging the rest as ``held_out``."""
    docs = read_corpus(spark, data_dir)
    model = train_ngram_model(docs.filter(~_is_held_out(7)))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
