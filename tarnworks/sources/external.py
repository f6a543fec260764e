"""External tables and temporary views over files managed by other systems."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tarnworks.functions.names import (
    quote_qualified_name,
    quote_identifier,
    quote_literal,
)
from tarnworks.sources.csv_files import (
    HEADER_CSV_OPTIONS,
    CsvReader,
    SplitMode,
    read_csv_raw,
)

# Default read options for each supported file format.
FORMAT_OPTIONS = {
    "json": {},
    "csv": HEADER_CSV_OPTIONS,
    "orc": {},
    "parquet": {},
}


def _merge_format_options(
    file_format: str, options: Mapping[str, str] | None
) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format] | dict(options or {})


def create_file_view(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str = "csv",
    options: Mapping[str, str] | None = None,
    split: SplitMode = SplitMode.FILES,
) -> None:
    """Create or replace a session-scoped temporary view over raw files. CSV columns are read as strings."""
    if file_format == "csv" and not options:
        df = read_csv_raw(spark, path, CsvReader(SplitMode(split)))
    elif split == SplitMode.FILES:
        df = spark.read.load(
            path, file_format, **_merge_format_options(file_format, options)
        )
    else:
        raise ValueError(
            "A split can be chosen only for CSV files without further options"
        )
    df.createOrReplaceTempView(name)


def create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Create an external table over existing files and recover its partitions. Dropping it keeps the files.

    Only Spark can read the table. CRLF inside CSV values is preserved only if ``options`` sets ``lineSep``.
    """
    clauses = [
        f"CREATE TABLE {quote_qualified_name(name)} ({schema.toDDL()}) USING {file_format}"
    ]
    if table_options := _merge_format_options(file_format, options):
        pairs = (
            f"{quote_literal(key)} = {quote_literal(value)}"
            for key, value in table_options.items()
        )
        clauses.append(f"OPTIONS ({', '.join(pairs)})")
    if partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
        )
    spark.sql(f"{' '.join(clauses)} LOCATION {quote_literal(path)}")
    if partition_by:
        spark.catalog.recoverPartitions(quote_qualified_name(name))
