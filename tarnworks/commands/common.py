"""Job registration, shared CLI options and output helpers."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarnworks.sources.csv_files import CsvReader, SplitMode
from tarnworks.tables import registry
from tarnworks.tables.statements import DEFAULT_ROW_LIMIT
from tarnworks.tables.versioned import VersionedTable

Job = Callable[[SparkSession, Namespace], None]
Option = Callable[[ArgumentParser], object]


class ChecksFailed(Exception):
    """Raised when a job completes but its data quality checks fail."""


class JobRegistry(list[tuple[str, Job, Sequence[Option]]]):
    """Registry of related jobs, each with its command name and CLI options."""

    def add(self, name: str, *options: Option) -> Callable[[Job], Job]:
        """Return a decorator that registers a job. The job's docstring is used as its help text."""

        def decorator(job: Job) -> Job:
            self.append((name, job, options))
            return job

        return decorator


def option(flag: str, help_text: str, **kwargs: object) -> Option:
    """Define a CLI argument. ``kwargs`` are passed to ``add_argument``."""
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def required_option(flag: str, help_text: str, **kwargs: object) -> Option:
    """Define a required CLI option."""
    return option(flag, help_text, required=True, **kwargs)


INPUT_PATH_OPTION = required_option("--input-path", "the files or table to read")
OUTPUT_PATH_OPTION = required_option("--output-path", "where to write")
TABLE_PATH_OPTION = required_option("--table-path", "the table's folder")
LAKE_ROOT_OPTION = required_option("--lake-root", "the folder that holds the tables")
RESULT_PATH_OPTION = option(
    "--output-path",
    "store the whole result as a table here, instead of showing its first rows",
)
REGISTER_OPTION = option(
    "--register",
    "name a stored table first",
    action="append",
    default=[],
    metavar="SCHEMA.TABLE=PATH",
)
_LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n"}
CSV_OPTIONS = (
    option(
        "--split",
        "give tasks whole CSV files; or lines, if no value holds a line break; or records, which takes more work",
        type=SplitMode,
        choices=list(SplitMode),
        default=SplitMode.FILES,
    ),
    option(
        "--line-end",
        "how the lines of all files end, which saves finding it out",
        choices=_LINE_ENDINGS,
    ),
)


def build_csv_reader(args: Namespace) -> CsvReader:
    """Build a CSV reader from the parsed ``CSV_OPTIONS``."""
    return CsvReader(args.split, _LINE_ENDINGS.get(args.line_end))


def register(spark: SparkSession, args: Namespace) -> None:
    """Register the tables passed via ``REGISTER_OPTION``, creating their schemas as needed."""
    for table_spec in args.register:
        table_name, path = table_spec.split("=", 1)
        table = VersionedTable(spark, path)
        registry.create_schema(
            spark, table_name.split(".")[0], table.path.rsplit("/", 1)[0]
        )
        registry.register_table(table, table_name, exist_ok=True)


def show(df: DataFrame, limit: int = DEFAULT_ROW_LIMIT) -> None:
    """Print the first ``limit`` rows without truncating values."""
    df.show(limit, truncate=False)


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Overwrite the output table with the result if ``RESULT_PATH_OPTION`` is set; otherwise print the first rows."""
    if args.output_path:
        VersionedTable(df.sparkSession, args.output_path).overwrite(df)
    else:
        show(df)
