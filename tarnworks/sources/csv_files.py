"""Lossless reading and writing of CSV files with headers."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    instr,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from tarnworks.functions.names import column, sanitize_names
from tarnworks.functions.parsing import NULL_MARKERS, null_if_marker
from tarnworks.operators.frames import union_all
from tarnworks.operators.inference import with_inferred_types
from tarnworks.sources.dialect import DIALECT
from tarnworks.sources.large_csv import FILE, read_split_records


class SplitMode(StrEnum):
    """How input is split across tasks. The mode does not affect the parsed values."""

    # Read each file whole. Best for many medium-sized files.
    FILES = "files"
    # Split on line boundaries. Fastest for large files, but only correct if no value contains a line break.
    LINES = "lines"
    # Split on record boundaries, at several times the cost. Best for very large files with multiline values.
    RECORDS = "records"


# Fail on mismatched headers instead of silently loading values into the wrong columns.
HEADER_CSV_OPTIONS = DIALECT | {
    "header": "true",
    "multiLine": "true",
    "enforceSchema": "false",
}


@dataclass(frozen=True)
class CsvReader:
    """Reader for CSV files with headers. Without a ``schema``, all columns are strings named after the header.

    With ``by_position``, schema names do not have to match the header. If all files share a line ending,
    set ``line_end`` to skip per-file detection.
    """

    split: SplitMode = SplitMode.FILES
    line_end: str | None = None
    schema: StructType | None = None
    by_position: bool = False

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        file_filter: Column | None = None,
    ) -> DataFrame:
        """Read files matching an optional ``file_filter`` on ``_metadata``, adding the source path as ``FILE``."""
        file_filter = lit(True) if file_filter is None else file_filter
        schema = (
            self.schema or spark.read.options(**HEADER_CSV_OPTIONS).csv(paths).schema
        )
        lines_df = spark.read.text(paths, lineSep="\n").filter(file_filter)
        if self.split == SplitMode.RECORDS:
            return read_split_records(lines_df, schema, self.by_position)

        def scan_files(condition: Column, **options: str | bool) -> DataFrame:
            df = spark.read.options(**HEADER_CSV_OPTIONS).csv(
                paths, schema, enforceSchema=self.by_position, **options
            )
            return df.filter(file_filter & condition).withColumn(
                FILE, col("_metadata.file_path")
            )

        if self.split == SplitMode.LINES:
            return scan_files(lit(True), multiLine=False)
        # Without an explicit lineSep, the parser normalizes CRLF inside values to LF.
        line_end_filters = (
            {self.line_end: lit(True)}
            if self.line_end
            else _file_filters_by_line_ending(lines_df)
        )
        return union_all(
            scan_files(condition, lineSep=line_end)
            for line_end, condition in line_end_filters.items()
        )


def _file_filters_by_line_ending(lines_df: DataFrame) -> dict[str, Column]:
    """Map each line ending to a ``_metadata`` filter selecting the files whose first line uses it."""
    url = col("_metadata.file_path")
    line = col("value")
    ending = (
        when(~line.contains("\r"), 0)
        .when(instr(line, "\r") == length(line), 1)
        .otherwise(2)
    )
    first_block_df = lines_df.filter(col("_metadata.file_block_start") == 0)
    df = first_block_df.select(
        url.alias("url"),
        ending.alias("ending"),
        monotonically_increasing_id().alias("place"),
    )
    files_df = df.groupBy("url").agg(
        lit(["\n", "\r\n", "\r"])[min_by("ending", "place")].alias("line_end")
    )
    counts = Counter(dict(files_df.groupBy("line_end").count().collect()))
    default, *other_endings = [line_end for line_end, _ in counts.most_common()] or [
        "\n"
    ]
    overrides = {
        end: [row.url for row in files_df.filter(col("line_end") == end).collect()]
        for end in other_endings
    }
    return {
        default: ~url.isin(sum(overrides.values(), [])),
        **{end: url.isin(urls) for end, urls in overrides.items()},
    }


def read_csv_raw(
    spark: SparkSession, path: str, reader: CsvReader = CsvReader()
) -> DataFrame:
    """Read CSV files as string columns named after the header. Empty values become null."""
    return reader.read(spark, path).drop(FILE)


def read_csv_by_position(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a headerless CSV export with an explicit schema."""
    # Without an explicit lineSep, the parser uses the first line ending it finds, even inside a value.
    return spark.read.options(**DIALECT).csv(path, schema, multiLine=True, lineSep="\n")


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores."""
    return df.toDF(*sanitize_names(df.columns))


def replace_null_markers(
    df: DataFrame, markers: Sequence[str] = NULL_MARKERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Replace null markers with nulls in all string columns except those in ``keep``."""
    return df.withColumns(
        {
            name: null_if_marker(column(name), markers)
            for name in df.columns
            if name not in keep
        }
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    overrides: Mapping[str, str] | None = None,
    reader: CsvReader = CsvReader(),
) -> DataFrame:
    """Read CSV files, replace null markers with nulls and infer each column's type from all its values.

    ``overrides`` maps original or sanitized column names to explicit types.
    """
    cleaned_df = replace_null_markers(
        sanitize_column_names(read_csv_raw(spark, path, reader))
    )
    overrides = overrides or {}
    return with_inferred_types(
        cleaned_df,
        dict(zip(sanitize_names(overrides), overrides.values(), strict=True)),
    )


def csv_writer(df: DataFrame, header: bool = True) -> DataFrameWriter:
    """Return a writer whose output round-trips through ``read_csv_raw``. The caller sets the save mode and path."""
    return df.write.format("csv").options(**DIALECT, header=header, lineSep="\n")
