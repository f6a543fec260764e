"""Ingest user-uploaded delimited files that have a header, one record per line and no predefined schema."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    from_csv,
    get,
    inline,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tarnworks.functions.names import column, sanitize_names
from tarnworks.functions.parsing import NULL_MARKERS
from tarnworks.functions.paths import plain_path
from tarnworks.operators.frames import union_all
from tarnworks.operators.joins import lookup_join
from tarnworks.sources.csv_files import replace_null_markers
from tarnworks.sources.dialect import DIALECT
from tarnworks.storage import materialize
from tarnworks.tables.errors import SchemaMismatch
from tarnworks.tables.version import Version
from tarnworks.tables.versioned import VersionedTable, build_lineage_inputs

# Separators by file extension, used when none is specified. Other extensions default to a comma.
SEPARATORS = {".tsv": "\t", ".txt": "|"}
DEFAULT_SEPARATOR = ","


def _file_filters_by_separator(
    file_name: Column, separator_override: str | None = None
) -> dict[str, Column]:
    """Map each separator to a filter selecting the files that use it."""
    if separator_override:
        return {separator_override: lit(True)}
    by_extension = [
        when(file_name.endswith(extension), sep)
        for extension, sep in SEPARATORS.items()
    ]
    file_separator = coalesce(*by_extension, lit(DEFAULT_SEPARATOR))
    return {
        sep: file_separator == sep for sep in (DEFAULT_SEPARATOR, *SEPARATORS.values())
    }


def _parse_by_separator(
    parse: Callable[[str], Column], file_column: str, separator: str | None = None
) -> Column:
    file_filters = _file_filters_by_separator(col(file_column), separator)
    return coalesce(
        *(when(file_filter, parse(sep)) for sep, file_filter in file_filters.items())
    )


def _has_text(line_column: str) -> Column:
    return col(line_column).rlike(r"\S")


def _parse_header_names(mark: str) -> Column:
    """Split the ``header`` column on the separator ``mark``, unquote names and replace spaces with underscores."""
    field_pattern = rf'("(?:[^"]|"")*+"|.*?){re.escape(mark)}'
    fields = regexp_extract_all(concat("header", lit(mark)), lit(field_pattern))
    unquoted = transform(
        fields,
        lambda name: regexp_replace(regexp_replace(name, '^"(.*)"$', "$1"), '""', '"'),
    )
    return transform(unquoted, lambda name: translate(name, " ", "_"))


def _extract_headers(lines_df: DataFrame, separator: str | None) -> DataFrame:
    """Return each file's ``url`` and the column ``names`` parsed from its first non-blank line."""
    return (
        lines_df.filter((col("_metadata.file_block_start") == 0) & _has_text("value"))
        .select(
            col("_metadata.file_path").alias("url"),
            "value",
            monotonically_increasing_id().alias("place"),
        )
        .groupBy("url")
        .agg(min_by("value", "place").alias("header"))
        .select(
            "url",
            _parse_by_separator(_parse_header_names, "url", separator).alias("names"),
        )
    )


def _collect_header_columns(headers_df: DataFrame) -> tuple[list[str], int]:
    """Return the distinct column names, ordered by earliest position, and the column count of the widest header."""
    lower_names = transform("names", lambda name: lower(name))
    invalid = (size(array_distinct(lower_names)) < size("names")) | array_contains(
        "names", ""
    )
    column_stats = (
        headers_df.select(
            when(invalid, col("url")).alias("faulty"),
            posexplode("names").alias("place", "name"),
        )
        .groupBy(lower("name"))
        .agg(
            F.min("place"),
            F.min("name"),
            F.max("place").alias("last"),
            F.min("faulty").alias("faulty"),
        )
        .orderBy("min(place)", "min(name)")
        .collect()
    )
    if url := next((row.faulty for row in column_stats if row.faulty), None):
        raise ValueError(
            f"Column names are empty or collide once cleaned in the header of {url}"
        )
    return [row["min(name)"] for row in column_stats], max(
        (row.last + 1 for row in column_stats), default=0
    )


def read_uploads(
    spark: SparkSession,
    path: str,
    name_pattern: str = "*",
    separator: str | None = None,
    file_names: bool = True,
) -> DataFrame:
    """Read the files under ``path`` as string columns, with a leading ``file_name`` column if ``file_names`` is set.

    Fields are mapped to columns case-insensitively using each file's header. Missing columns and missing or empty
    fields become null. Extra fields are dropped and blank lines are skipped. If ``separator`` is omitted, it is
    inferred from each file's extension. Large files are split across tasks.
    """
    list_options = {"recursiveFileLookup": "true", "pathGlobFilter": name_pattern}
    headers_df = materialize(
        _extract_headers(spark.read.options(**list_options).text(path), separator),
        "upload-headers",
    )
    names, max_fields = _collect_header_columns(headers_df)
    if not names:
        raise FileNotFoundError(f"No file with a header under {path}")
    positional_schema = StructType(
        [StructField(f"field_{index}", StringType()) for index in range(max_fields)]
    )
    records_df = union_all(
        spark.read.options(**list_options, **DIALECT)
        .csv(path, positional_schema, sep=sep, header=True)
        .filter(file_filter)
        .select(
            col("_metadata.file_path").alias("url"),
            array(*positional_schema.names).alias("fields"),
        )
        for sep, file_filter in _file_filters_by_separator(
            col("_metadata.file_name"), separator
        ).items()
    )
    lower_names = transform("names", lambda name: lower(name))
    indices = transform(
        lit(names),
        lambda name: (array_position(lower_names, lower(name)) - 1).cast("int"),
    )
    file_name = plain_path(substring_index("url", "/", -1)).alias("file_name")
    joined_df = lookup_join(
        records_df,
        headers_df.select("url", file_name, indices.alias("places")),
        ["url"],
        "inner",
    )
    metadata_columns = ["file_name"] if file_names else []
    values = [get("fields", col("places")[index]) for index in range(len(names))]
    return joined_df.select(*metadata_columns, *values).toDF(
        *sanitize_names([*metadata_columns, *names])
    )


def copy_csv_files(
    path: str, table: VersionedTable, separator: str | None = None
) -> Version:
    """Overwrite a table with the raw contents of the ``.csv`` files under ``path``, regardless of their columns."""
    df = read_uploads(table.spark, path, "*.csv", separator, file_names=False)
    return table.overwrite(df, inputs=build_lineage_inputs(table.spark, path))


def load_uploads(
    path: str,
    table: VersionedTable,
    markers: Sequence[str] = NULL_MARKERS,
    separator: str | None = None,
) -> Version:
    """Overwrite a table with all uploads under ``path``, replacing null markers with nulls."""
    df = replace_null_markers(
        read_uploads(table.spark, path, separator=separator),
        markers,
        keep=["file_name"],
    )
    return table.overwrite(df, inputs=build_lineage_inputs(table.spark, path))


def append_uploads(
    path: str,
    table: VersionedTable,
    markers: Sequence[str] = NULL_MARKERS,
    separator: str | None = None,
) -> Version:
    """Append the uploads under ``path`` to an existing table as a single version, matching columns by name.

    The whole upload is rejected if a header has an unknown column or a value cannot be cast to its column's type.
    If the table has a ``file_name`` column, it is populated with each row's source file name.
    """
    schema = table.version().schema
    table_columns = {name.lower() for name in schema.names}
    df = read_uploads(
        table.spark, path, separator=separator, file_names="file_name" in table_columns
    )
    upload_columns = {name.lower(): column(name) for name in df.columns}
    if unknown_columns := upload_columns.keys() - table_columns:
        raise SchemaMismatch(
            f"{table.path} has no column {', '.join(sorted(unknown_columns))}"
        )
    values = [
        lit(upload_columns.get(field.name.lower()))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    df = replace_null_markers(df, markers, keep=["file_name"]).select(*values)
    return table.append(df, inputs=build_lineage_inputs(table.spark, path))


def _find_header_lines(lines_df: DataFrame) -> DataFrame:
    return (
        lines_df.filter(_has_text("line_text"))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("header_no"))
    )


def parse_upload_lines(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse uploads stored as ``(file_name, line_no, line_text)`` rows, using the CSV rules of ``read_uploads``."""
    schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    ).toDDL()
    fields = _parse_by_separator(
        lambda sep: from_csv("line_text", schema, DIALECT | {"sep": sep}), "file_name"
    )
    return (
        lookup_join(
            lines_df.filter(_has_text("line_text")),
            _find_header_lines(lines_df),
            ["file_name"],
            "inner",
        )
        .filter(col("line_no") > col("header_no"))
        .select("file_name", inline(array(fields)))
    )
