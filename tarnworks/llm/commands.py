"""CLI jobs for the text operators. Each reads a Parquet directory and writes to a new output directory."""

import json
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tarnworks.commands.common import (
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    JobRegistry,
    option,
    required_option,
)
from tarnworks.llm import language_id, quality_rules
from tarnworks.llm.chat import format_chats
from tarnworks.llm.chosen_path import ChosenPathSettings
from tarnworks.llm.domains import train_domain_classifier
from tarnworks.llm.fingerprints import fingerprint
from tarnworks.llm.html_extraction import extract_main_text
from tarnworks.llm.lm_scoring import ModelSettings, score_texts, train_ngram_model
from tarnworks.llm.mixing import MixTargets, mix_documents
from tarnworks.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tarnworks.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tarnworks.llm.token_ids import TokenEncoder
from tarnworks.llm.token_records import write_token_records

jobs = JobRegistry()

FILTER_OPTION = option(
    "--filter",
    "write the documents that pass, instead of a verdict on each",
    action="store_true",
)


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.input_path)


@jobs.add("extract-html", INPUT_PATH_OPTION, OUTPUT_PATH_OPTION)
def extract_html(spark: SparkSession, args: Namespace) -> None:
    """Extract the main text from pages with page_id, url and html columns."""
    extract_main_text(_read_input(spark, args)).write.parquet(args.output_path)


@jobs.add(
    "languages",
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    FILTER_OPTION,
    option("--labelled-path", "texts with a lang; by default the input"),
)
def languages(spark: SparkSession, args: Namespace) -> None:
    """Identify each document's language."""
    model = language_id.train_language_model(
        spark.read.parquet(args.labelled_path or args.input_path)
    )
    transform = (
        language_id.filter_by_language_score
        if args.filter
        else language_id.identify_language
    )
    transform(_read_input(spark, args), model).write.parquet(args.output_path)


@jobs.add("quality", INPUT_PATH_OPTION, OUTPUT_PATH_OPTION, FILTER_OPTION)
def quality(spark: SparkSession, args: Namespace) -> None:
    """Evaluate document quality against language profiles learned from the corpus."""
    docs_df = _read_input(spark, args)
    transform = (
        quality_rules.keep_good if args.filter else quality_rules.evaluate_quality
    )
    transform(docs_df, quality_rules.learn_profiles(docs_df)).write.parquet(
        args.output_path
    )


@jobs.add("fingerprints", INPUT_PATH_OPTION, OUTPUT_PATH_OPTION)
def compute_fingerprints(spark: SparkSession, args: Namespace) -> None:
    """Write each document's Merkle tree and root hash."""
    fingerprint(_read_input(spark, args)).select(
        "doc_id", "fingerprint", "tree"
    ).write.parquet(args.output_path)


@jobs.add(
    "near-duplicates",
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    FILTER_OPTION,
    option(
        "--similarity",
        "the least Jaccard similarity of a link",
        type=float,
        default=ChosenPathSettings.threshold,
    ),
)
def near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Group exact and near-duplicate documents."""
    transform = drop_near_duplicates if args.filter else find_near_duplicates
    transform(
        _read_input(spark, args), ChosenPathSettings(args.similarity)
    ).write.parquet(args.output_path)


@jobs.add(
    "lm-scores",
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    required_option("--training-path", "the texts to learn from"),
    option("--order", "the longest n-grams", type=int, default=ModelSettings.order),
)
def compute_lm_scores(spark: SparkSession, args: Namespace) -> None:
    """Score each document with an n-gram language model."""
    model = train_ngram_model(
        spark.read.parquet(args.training_path), ModelSettings(args.order)
    )
    score_texts(_read_input(spark, args), model).write.parquet(args.output_path)


@jobs.add(
    "mix",
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    required_option("--labels-path", "a doc_id and domain for some of the documents"),
    required_option(
        "--targets",
        'JSON such as {"domains": {"news": 2, "code": 1}, "size": 0.5}',
        type=json.loads,
    ),
    option("--seed", "fixes which documents are drawn", type=int, default=0),
)
def resample_corpus(spark: SparkSession, args: Namespace) -> None:
    """Downsample and upsample documents to match the target token proportions by domain and source."""
    docs_df = _read_input(spark, args)
    classifier = train_domain_classifier(docs_df, spark.read.parquet(args.labels_path))
    mix_documents(
        docs_df, classifier, MixTargets(**args.targets), args.seed
    ).write.parquet(args.output_path)


@jobs.add("chats", INPUT_PATH_OPTION, OUTPUT_PATH_OPTION)
def format_conversations(spark: SparkSession, args: Namespace) -> None:
    """Format rows of conv_id, turn, role and text as training texts with loss masks."""
    format_chats(_read_input(spark, args)).write.parquet(args.output_path)


@jobs.add(
    "pieces",
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    required_option("--model", "a SentencePiece model file"),
    option("--decode", "turn piece_ids back into text", action="store_true"),
)
def pieces(spark: SparkSession, args: Namespace) -> None:
    """Encode text as SentencePiece ids, or decode ids back to text, dropping the input column."""
    transform, input_col = (
        (decode_pieces, "piece_ids") if args.decode else (encode_pieces, "text")
    )
    transform(_read_input(spark, args), PieceModel.load(args.model)).drop(
        input_col
    ).write.parquet(args.output_path)


@jobs.add(
    "token-records",
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    required_option("--tokenizer", "a tokenizer's JSON file"),
    required_option("--end-id", "the id that ends each document", type=int),
    option(
        "--by-word",
        "the tokenizer drops white space, so each word is encoded once",
        action="store_true",
    ),
)
def token_records(spark: SparkSession, args: Namespace) -> None:
    """Write token ids as checksummed binary records, with an index for shuffled reads."""
    write_token_records(
        _read_input(spark, args),
        args.output_path,
        TokenEncoder(args.tokenizer, args.by_word),
        args.end_id,
    )
