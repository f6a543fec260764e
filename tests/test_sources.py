"""Tests for CSV files, uploads, JSON documents, external tables and databases. All test data is synthetic."""

import uuid
from datetime import date
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from tarnworks.sources import csv_files, documents, uploads
from tarnworks.sources.external import FORMAT_OPTIONS, create_external_table
from tarnworks.sources.raw_sql import query_spend_from_raw_files
from tarnworks.tables.errors import SchemaMismatch
from tarnworks.tables.registry import drop_table_or_view
from tests.comparing import assert_rows, get_physical_plan
from tests.extracts import LINES, write_csv


def test_csv_round_trip_preserves_special_characters(spark, frame, tmp_path):
    edge_cases = [
        "".join(chars)
        for length in range(5)
        for chars in product(' \r\n",\\#\0a', repeat=length)
    ]
    values = [None, "\ufeff\x1a\x85\u2028\té😀", *edge_cases]
    path = str(tmp_path / "files")
    csv_files.csv_writer(
        frame("first string, last string", *zip(values, values, strict=True))
    ).save(path)
    assert_rows(
        csv_files.read_csv_raw(spark, path),
        [(value or None, value or None) for value in values],
    )


def test_headerless_csv_round_trips_by_column_position(spark, frame, tmp_path):
    rows = [
        ("lone\rreturn", 1e-300),
        (None, None),
        ("\0nul", 0.1 + 0.2),
        ("#\r\n", -1.7976931348623157e308),
    ]
    df = frame("name string, amount double", *rows).coalesce(1)
    path = str(tmp_path / "export")
    csv_files.csv_writer(df, header=False).save(path)
    assert csv_files.read_csv_by_position(spark, path, df.schema).collect() == rows


def test_reads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        "﻿unit price,note\r\n1,N/A\r\n2.5,ok\r\n".encode()
    )
    df = csv_files.read_csv_inferred(spark, str(tmp_path))
    assert df.dtypes == [("unit_price", "double"), ("note", "string")]
    assert_rows(df, [(1.0, None), (2.5, "ok")])


def test_mismatched_csv_headers_are_rejected(spark, tmp_path):
    write_csv(tmp_path / "one.csv", [("1", "2")], header=["a", "b"])
    write_csv(tmp_path / "two.csv", [("2", "1")], header=["b", "a"])
    with pytest.raises(Py4JJavaError, match="header"):
        csv_files.read_csv_raw(spark, str(tmp_path)).collect()


def test_sql_query_scans_raw_files_once(spark, tmp_path):
    spend_df = query_spend_from_raw_files(
        spark, write_csv(tmp_path / "lines.csv", LINES)
    )
    assert_rows(
        spend_df, [("UK", 3, 5.5, 17.5), ("FR", 1, 6.0, 17.5), ("DE", 2, 6.0, 17.5)]
    )
    assert "ReusedExchange" in get_physical_plan(spend_df)


def test_uploads_are_read_with_per_file_delimiters(table, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "32")
    folder = tmp_path / "uploads"
    folder.mkdir()
    (folder / "a b+.csv").write_text(
        '\nstore name,note\n"x,""y""",NA\n  \nshort\n1,2,extra\n'
    )
    (folder / "b.tsv").write_text('store name\tnote\na,b\t"None"\n')
    (folder / "c.txt").write_text("store name|note\n NA|c\\\n")
    uploads.load_uploads(str(folder), table)
    csv_rows = [('x,"y"', None), ("short", None), ("1", "2")]
    non_csv_rows = [("b.tsv", "a,b", None), ("c.txt", " NA", "c\\")]
    assert_rows(
        table.read(), [("a b+.csv", *record) for record in csv_rows] + non_csv_rows
    )


def test_copy_csv_files_preserves_null_markers_as_strings(table, tmp_path):
    folder = write_csv(
        tmp_path / "in" / "sales.csv",
        [("NA", " NULL ")],
        header=["any name", "with.dot"],
    )
    (tmp_path / "in" / "notes.txt").write_text("not sales\n")
    uploads.copy_csv_files(folder, table)
    assert table.read().columns == ["any_name", "with.dot"]
    assert_rows(table.read(), [("NA", " NULL ")])


@pytest.mark.parametrize("header", [["net amount", "net_amount"], ["same", "same"]])
def test_colliding_upload_headers_are_rejected(table, tmp_path, header):
    for name in "ab":
        write_csv(tmp_path / "in" / f"{name}.csv", [("1", "2")], ["units", "amount"])
    with pytest.raises(ValueError, match="collide"):
        uploads.load_uploads(
            write_csv(tmp_path / "in" / "sales.csv", [("1", "2")], header), table
        )
    assert table.latest() is None


def test_read_documents_enforces_types_per_field(spark, tmp_path):
    valid_json = [
        '{"id": 1, "on": true, "size": {"kg": 2}, "tags": ["\\u00e9", 5, null]}',
        '{"id": 1.0, "on": "true", "size": {"kg": "2"}, "tags": "x"}',
        '{"id": 1e2, "ON": true, "size": [{"kg": 2}], "tags": {}}',
    ]
    invalid_json = [
        '{"id": 1} x',
        '{"id": 1},5]',
        '{"id": 1,}',
        '{"id": NaN}',
        '{"id": 01}',
        "[]",
    ]
    (tmp_path / "export.jsonl").write_text("\n".join(valid_json + invalid_json))
    document_schema = (
        "id bigint, on boolean, size struct<kg: double>, tags array<string>"
    )
    df = documents.read_documents(spark, str(tmp_path), document_schema)
    assert df.columns == ["is_valid", "id", "on", "size_kg", "tags"]
    null_fields = (None,) * 4
    assert_rows(
        df,
        [(True, 1, True, 2.0, ["é", None, None])]
        + [(True, *null_fields)] * 2
        + [(False, *null_fields)] * 6,
    )


def test_fields_are_discovered_at_any_depth(frame):
    depth = 150
    nested_json = '{"a":' * depth + "[1, 2, null]" + "}" * depth
    fields_df = documents.discover_fields(
        frame("text string", (nested_json,), (nested_json,), ("{}",)), "text"
    )
    path = ".".join("a" * depth)
    innermost_fields = [
        (path, "array", 2, 2),
        (f"{path}[]", "number", 2, 4),
        (f"{path}[]", "null", 2, 2),
    ]
    assert_rows(
        fields_df,
        [(".".join("a" * level), "object", 2, 2) for level in range(1, depth)]
        + innermost_fields,
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_dropping_external_table_preserves_data(
    spark, schema, frame, tmp_path, file_format
):
    rows = [("a\nb", 2020), (" c ", None)]
    df = frame("note string, year int", *rows)
    table_name = f"{schema}.notes"
    path = str(tmp_path / "files")
    writer = (
        csv_files.csv_writer(df)
        if file_format == "csv"
        else df.write.format(file_format)
    )
    writer.partitionBy("year").save(path)
    create_external_table(spark, table_name, path, file_format, df.schema, ["year"])
    drop_table_or_view(spark, table_name)
    create_external_table(spark, table_name, path, file_format, df.schema, ["year"])
    assert_rows(spark.table(table_name), rows)


@pytest.fixture
def in_database(spark):
    """Provide a helper that writes a DataFrame to table ``source`` in a new Derby database and returns its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )

    def write_to_database(df):
        url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
        df.write.jdbc(f"{url};create=true", "source")
        return url

    return write_to_database


def test_uploads_are_read_with_per_file_headers(spark, tmp_path):
    for name in ("a/sales.csv", "b/sales.csv"):
        write_csv(tmp_path / name, [("1", "9.5")], ["units", "net amount"])
    write_csv(
        tmp_path / "c" / "sales.csv",
        [("7.5", "2", "x")],
        ["net_amount", "units", "extra, note"],
    )
    (tmp_path / "d.tsv").write_text('\ufeff\n"net amount"\n3.5\tsurplus\n')
    df = uploads.read_uploads(spark, str(tmp_path), file_names=False)
    assert df.columns == ["net_amount", "units", "extra,_note"]
    assert_rows(df, [("9.5", "1", None)] * 2 + [("7.5", "2", "x"), ("3.5", None, None)])


def test_append_uploads_matches_columns_by_name_and_is_atomic(table, frame, tmp_path):
    table.overwrite(frame("shop string, units int, note string", ("old", 1, None)))
    (folder := tmp_path / "in").mkdir()
    (folder / "a.tsv").write_text('Units;shop\n2;"a;b"\nNA;c\n')
    uploads.append_uploads(str(folder), table, separator=";")
    for header, expected_error in {
        "shop;price": SchemaMismatch,
        "shop;Shop": ValueError,
        "shop;": ValueError,
    }.items():
        (folder / "b.csv").write_text(f"{header}\nx;y\n")
        with pytest.raises(expected_error):
            uploads.append_uploads(str(folder), table, separator=";")
    assert table.version().version_no == 1
    assert_rows(table.read(), [("old", 1, None), ("a;b", 2, None), ("c", None, None)])


def test_type_override_uses_raw_header_name_and_casts_leniently(spark, tmp_path):
    folder = write_csv(tmp_path / "a.csv", [("3.7",)], ["Adj Close"])
    assert_rows(
        csv_files.read_csv_inferred(spark, folder, {"Adj Close": "INTEGER"}), [(3,)]
    )
    with pytest.raises(ValueError, match="no column Close"):
        csv_files.read_csv_inferred(spark, folder, {"Close": "int"})
