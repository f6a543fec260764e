"""Streaming tests: exactly-once processing across file arrivals, restarts and batch replays."""

import os
from datetime import date

import pytest

from tarnworks.datasets import RAW_TRANSACTION_SCHEMA, SCHEMAS
from tarnworks.records.transactions import clean_silver
from tarnworks.sources.csv_files import CsvReader, SplitMode
from tarnworks.streaming import jobs
from tarnworks.streaming.arrivals import process_available_batches, read_landing_stream
from tarnworks.tables.versioned import create_scratch_table
from tests.comparing import assert_rows
from tests.extracts import EXPECTED_GOLD_ROWS, HEADER, LINES, make_raw_line, write_csv


class LandingZone:
    """A landing directory and the checkpoint of the streaming job that reads it."""

    def __init__(self, spark, folder, schema=RAW_TRANSACTION_SCHEMA, **options):
        self.folder = folder
        self.checkpoint = str(folder / "checkpoint")
        (folder / "landing").mkdir()
        self.stream = read_landing_stream(
            spark, str(folder / "landing"), schema, **options
        )
        self.files = []
        self.header = [column_def.split()[0] for column_def in schema.split(",")]

    def arrive(self, *rows):
        self.files.append(self.folder / "landing" / f"{len(self.files)}.csv")
        write_csv(self.files[-1], rows, self.header)

    def forget_batch(self, batch_id):
        """Delete the batch's checkpoint commit to simulate a crash right after the table commit."""
        for name in (str(batch_id), f".{batch_id}.crc"):
            (self.folder / "checkpoint" / "commits" / name).unlink()


def test_each_file_is_appended_to_silver_exactly_once(spark, table, frame, tmp_path):
    landing = LandingZone(spark, tmp_path, files_per_batch=1)
    landing.arrive(*LINES[:2])
    jobs.append_to_silver(landing.stream, table, landing.checkpoint)
    landing.forget_batch(0)
    landing.arrive(*LINES[:4])
    landing.arrive(*LINES[4:])
    os.utime(landing.files[-1], (10**9, 10**9))
    for _ in range(2):
        jobs.append_to_silver(landing.stream, table, landing.checkpoint)
    assert table.version().version_no == 2
    assert table.read().columns == HEADER
    assert_rows(
        table.read(),
        clean_silver(frame(RAW_TRANSACTION_SCHEMA, *LINES[:2], *LINES)).collect(),
    )


@pytest.mark.parametrize("split", [SplitMode.FILES, SplitMode.RECORDS])
def test_ingestion_preserves_text_regardless_of_line_endings(
    spark, table, tmp_path, split
):
    landing = LandingZone(
        spark, tmp_path, "n int, note string", reader=CsvReader(split)
    )
    (tmp_path / "landing" / "dos [1].csv").write_bytes(
        b'n,note\r\n1,"x\r\ny"\r\n2,z\r\n'
    )
    landing.arrive((3, "x\r\ny"))
    process_available_batches(landing.stream, landing.checkpoint, table, table.append)
    assert_rows(table.read(), [(1, "x\r\ny"), (2, "z"), (3, "x\r\ny")])


def test_gold_catches_up_after_interruption_between_layers(spark, table, tmp_path):
    landing = LandingZone(spark, tmp_path)
    gold = create_scratch_table(spark, "gold")
    jobs.refresh_silver_and_gold(landing.stream, table, gold, landing.checkpoint)
    landing.arrive(*LINES[:2])
    jobs.refresh_silver_and_gold(landing.stream, table, gold, landing.checkpoint)
    landing.arrive(*LINES[2:])
    jobs.append_to_silver(landing.stream, table, landing.checkpoint)
    jobs.refresh_silver_and_gold(landing.stream, table, gold, landing.checkpoint)
    assert_rows(gold.read(), EXPECTED_GOLD_ROWS)


def test_daily_revenue_includes_late_rows_and_skips_replayed_batch(
    spark, table, tmp_path
):
    landing = LandingZone(spark, tmp_path)
    landing.arrive(
        LINES[0],
        LINES[5],
        ("1", "T9", "2038-01-19 03:14:07", "A", "mug", "1", "1", None),
    )
    jobs.maintain_daily_revenue(landing.stream, table, landing.checkpoint)
    landing.forget_batch(0)
    landing.arrive(LINES[1], LINES[5])
    jobs.maintain_daily_revenue(landing.stream, table, landing.checkpoint)
    expected = [
        (date(2019, 2, 2), "UK", 2, 7.0),
        (None, "DE", 2, None),
        (date(2038, 1, 19), None, 1, 1.0),
    ]
    assert_rows(table.read(), expected)


def test_out_of_order_delivery_does_not_overwrite_newer_rows(spark, table, tmp_path):
    landing = LandingZone(spark, tmp_path, SCHEMAS["transaction_deliveries"])
    landing.arrive(
        (2, *make_raw_line("new", "T1")),
        (1, *make_raw_line("old", "T2")),
        (1, *make_raw_line("no id", None)),
    )
    jobs.keep_latest_deliveries(landing.stream, table, landing.checkpoint)
    landing.forget_batch(0)
    landing.arrive(
        (1, *make_raw_line("old", "T1")),
        (2, *make_raw_line("rest", "T1")),
        (3, *make_raw_line("new", "T2")),
    )
    jobs.keep_latest_deliveries(landing.stream, table, landing.checkpoint)
    expected = [
        (2, "new", "T1"),
        (2, "rest", "T1"),
        (3, "new", "T2"),
        (1, "no id", None),
    ]
    assert_rows(
        table.read().select("delivery_no", "user_id", "transaction_id"), expected
    )


def test_failed_quote_check_does_not_stop_stream(spark, table, tmp_path):
    def make_quote(ticker, close):
        return ticker, "2010-01-04", "1", "1", "1", close, "1", "1"

    landing = LandingZone(spark, tmp_path, SCHEMAS["stock_prices"])
    landing.arrive(make_quote("A", "-1"), make_quote("B", "N/A"))
    jobs.maintain_quote_checks(landing.stream, table, landing.checkpoint)
    assert_rows(table.read(), [("A", 1, 0, -1.0, False), ("B", 1, 1, None, False)])
    landing.arrive(make_quote("A", "5"), make_quote("B", "0"))
    jobs.maintain_quote_checks(landing.stream, table, landing.checkpoint)
    assert_rows(table.read(), [("A", 2, 0, -1.0, False), ("B", 2, 1, 0.0, True)])
