"""Tests for reading CSV files in each split mode. All test data, valid or malformed, is synthetic."""

import csv
from itertools import product

import pytest

from tarnworks.plans.stock import read_quote_files
from tarnworks.sources.csv_files import CsvReader, SplitMode, read_csv_raw
from tarnworks.sources.raw_sql import query_spend_from_raw_files
from tests.comparing import assert_rows, get_physical_plan
from tests.extracts import LINES, write_csv

RECORD_SPLIT_READER = CsvReader(SplitMode.RECORDS)


@pytest.mark.parametrize("split", [SplitMode.FILES, SplitMode.RECORDS])
def test_preserves_special_characters_across_line_endings_and_splits(
    spark, configure, tmp_path, split
):
    edge_cases = [
        "".join(chars)
        for length in range(5)
        for chars in product(' \r\n",\\#\0a', repeat=length)
    ]
    values = [
        "\ufeff\x1a\x85\u2028\té😀",
        'spans "several",\r\n\nsplits\n' * 1000,
        *edge_cases,
    ]
    for name, line_end in {"unix.csv": "\n", "dos.export": "\r\n"}.items():
        with (tmp_path / name).open("w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("first", "last"), *zip(values, values, strict=True)]
            )
    configure("spark.sql.files.maxPartitionBytes", "8191")
    df = read_csv_raw(spark, str(tmp_path), CsvReader(split))
    assert_rows(df, [(value or None, value or None) for value in values * 2])


@pytest.mark.parametrize(
    "text",
    [
        '\ufeffa,"b c"\r\n1,"x\r\ny"\r\n\r\n  \r\nshort\r\n1,2,extra\r\na,b c\r\n"",',
        "a,b\n",
    ],
)
def test_record_split_matches_whole_file_read(spark, configure, tmp_path, text):
    (tmp_path / "large.csv").write_bytes(text.encode())
    configure("spark.sql.files.maxPartitionBytes", "7")
    assert_rows(
        read_csv_raw(spark, str(tmp_path), RECORD_SPLIT_READER),
        read_csv_raw(spark, str(tmp_path)).collect(),
    )


@pytest.mark.parametrize(
    "text",
    [
        'a,b\n1,5" nail\n2,plain\n3,7" nail\n',
        'a,b\n1,"never closed\n2,plain\n',
        "\na,b\n1,2\n",
        "b,a\n2,1\n",
    ],
)
def test_record_split_rejects_malformed_quotes_and_mismatched_headers(
    spark, tmp_path, text
):
    write_csv(tmp_path / "regular.csv", [("1", "2")] * 20, header=["a", "b"])
    (tmp_path / "irregular.csv").write_bytes(text.encode())
    with pytest.raises(ValueError, match="stray quotes or differing headers"):
        read_csv_raw(spark, str(tmp_path), RECORD_SPLIT_READER)


def test_line_ending_is_detected_from_first_line_only(spark, configure, tmp_path):
    value = "inner\n" * 50
    (tmp_path / "dos.csv").write_bytes(f'a,b\r\n"{value}",last\r\n'.encode())
    (tmp_path / "old-mac.csv").write_bytes(b"a,b\r1,2\r")
    configure("spark.sql.files.maxPartitionBytes", "16")
    assert_rows(read_csv_raw(spark, str(tmp_path)), [(value, "last"), ("1", "2")])
    assert_rows(
        read_csv_raw(spark, str(tmp_path / "dos.csv"), CsvReader(line_end="\r\n")),
        [(value, "last")],
    )


def test_file_without_multiline_values_splits_without_shuffle(
    spark, configure, tmp_path
):
    rows = [(str(i), 'a "b", c') for i in range(100)]
    configure("spark.sql.files.maxPartitionBytes", "200")
    df = read_csv_raw(
        spark,
        write_csv(tmp_path / "one.csv", rows, header=["a", "b"]),
        CsvReader(SplitMode.LINES),
    )
    assert_rows(df, rows)
    assert df.rdd.getNumPartitions() > 5 and "Exchange" not in get_physical_plan(df)


@pytest.mark.parametrize("split", SplitMode)
def test_quote_files_and_raw_sql_support_all_split_modes(spark, tmp_path, split):
    quotes_path = write_csv(
        tmp_path / "quotes" / "A B.csv", [("2010-01-04", "2")], ["Date", "Close"]
    )
    assert_rows(
        read_quote_files(spark, quotes_path, CsvReader(split)),
        [("A B", "2010-01-04", "2")],
    )
    lines_path = write_csv(tmp_path / "lines" / "all.csv", LINES[3:])
    assert_rows(
        query_spend_from_raw_files(spark, lines_path, split=split),
        [("FR", 1, 6.0, 12.0), ("DE", 2, 6.0, 12.0)],
    )
