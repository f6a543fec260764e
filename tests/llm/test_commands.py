"""End-to-end tests that run the text jobs through the CLI."""

import pytest

from tarnworks.cli import main
from tarnworks.llm.commands import jobs
from tarnworks.llm.datasets import read_corpus, get_tokenizer_path
from tarnworks.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from tarnworks.llm.token_records import read_token_records
from tests.comparing import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on an input path and returns its new output path."""

    def run_job(job, input_path, *options):
        output_path = str(tmp_path / f"{job}-{len(list(tmp_path.iterdir()))}")
        assert (
            main(
                [
                    job,
                    "--input-path",
                    input_path,
                    "--output-path",
                    output_path,
                    *options,
                ],
                jobs,
            )
            == 0
        )
        return output_path

    return run_job


def test_extracted_pages_round_trip_through_tokenizer(spark, run, sample_dir):
    extracted_path = run("extract-html", f"{sample_dir}/pages.parquet")
    model_args = ["--model", get_tokenizer_path(PIECE_MODEL)]
    decoded_path = run(
        "pieces", run("pieces", extracted_path, *model_args), *model_args, "--decode"
    )
    extracted_df, decoded_df = (
        spark.read.parquet(path).select("page_id", "text")
        for path in (extracted_path, decoded_path)
    )
    assert_rows(decoded_df, extracted_df.collect())


def test_filtered_documents_are_mixed_and_written_as_token_records(
    spark, run, sample_dir, sample_docs, tmp_path
):
    filtered_path = run(
        "quality",
        run("languages", f"{sample_dir}/documents.parquet", "--filter"),
        "--filter",
    )
    assert (
        0.6 * len(sample_docs)
        < spark.read.parquet(filtered_path).count()
        < len(sample_docs)
    )
    read_corpus(spark, sample_dir).selectExpr("doc_id", "lang AS domain").write.parquet(
        labels_path := str(tmp_path / "l")
    )
    targets = '{"domains": {"de": 1, "fr": 1}, "source_exponent": null, "size": 0.3, "evenness": 0}'
    mixed_path = run(
        "mix", filtered_path, "--labels-path", labels_path, "--targets", targets
    )
    assert_rows(
        spark.read.parquet(mixed_path).select("lang").distinct(), [("de",), ("fr",)]
    )
    records_path = run(
        "token-records",
        mixed_path,
        "--tokenizer",
        get_tokenizer_path(WORD_TOKENIZER),
        "--end-id",
        "1",
        "--by-word",
    )
    assert_rows(
        read_token_records(spark, records_path).select("doc_id"),
        spark.read.parquet(mixed_path)[["doc_id"]].collect(),
    )


def test_jobs_write_one_row_per_document_or_conversation(
    spark, run, sample_dir, sample_docs
):
    docs_path = f"{sample_dir}/documents.parquet"
    chats_path = f"{sample_dir}/conversations.parquet"
    for output_path in (
        run("fingerprints", docs_path),
        run("lm-scores", docs_path, "--training-path", docs_path, "--order", "2"),
    ):
        assert_rows(spark.read.parquet(output_path).select("doc_id"), zip(sample_docs))
    expected = spark.read.parquet(chats_path).select("conv_id").distinct().collect()
    assert_rows(
        spark.read.parquet(run("chats", chats_path)).select("conv_id"), expected
    )
