"""Jobs that ingest files and databases into tables and build downstream tables."""

from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from tarnworks.commands.common import (
    CSV_OPTIONS,
    INPUT_PATH_OPTION,
    LAKE_ROOT_OPTION,
    OUTPUT_PATH_OPTION,
    REGISTER_OPTION,
    RESULT_PATH_OPTION,
    ChecksFailed,
    JobRegistry,
    build_csv_reader,
    write_or_show,
    option,
    register,
    required_option,
    show,
)
from tarnworks.datasets import SCHEMAS
from tarnworks.plans import medallion, stock
from tarnworks.plans.account_history import AccountHistory
from tarnworks.plans.models import BuildReport, ModelSchema
from tarnworks.plans.sql_models import build_project
from tarnworks.plans.transaction_models import build_transaction_models
from tarnworks.records.transactions import EXCLUDED_USERS
from tarnworks.sources import database, documents, uploads
from tarnworks.sources.extract import Extract
from tarnworks.tables import registry
from tarnworks.tables.versioned import VersionedTable, build_lineage_inputs

jobs = JobRegistry()

SEPARATOR_OPTION = option(
    "--separator", "what separates the fields of all files, whatever their extension"
)
BY_MONTH_OPTION = option(
    "--by-month",
    "partition silver by month from now on, as suits a large table",
    action="store_true",
)
SCHEMA = required_option("--schema", "the SQL schema of the models")
NAME = required_option("--name", "the table's name, as schema.table")
LOCATION = required_option("--location", "the schema's folder")


def _read_extract(spark: SparkSession, args: Namespace) -> Extract:
    return Extract.from_csv(spark, args.input_path, build_csv_reader(args))


def _report_build(spark: SparkSession, report: BuildReport) -> None:
    show(report.to_frame(spark))
    if not report.succeeded:
        raise ChecksFailed(
            "A model failed a test, and the models that need it were skipped"
        )


@jobs.add("bronze", INPUT_PATH_OPTION, OUTPUT_PATH_OPTION, *CSV_OPTIONS)
def bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files with headers into the bronze table as strings."""
    medallion.load_bronze(
        _read_extract(spark, args), VersionedTable(spark, args.output_path)
    )


@jobs.add("silver", INPUT_PATH_OPTION, OUTPUT_PATH_OPTION, BY_MONTH_OPTION)
def silver(spark: SparkSession, args: Namespace) -> None:
    """Clean and cast bronze data and load it into the silver table."""
    source = VersionedTable(spark, args.input_path)
    target = VersionedTable(spark, args.output_path)
    medallion.load_silver(source, target, by_month=args.by_month)


@jobs.add(
    "gold",
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    option("--incremental", "recompute changed buyers only", action="store_true"),
)
def gold(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the silver table by customer into the gold table."""
    load_fn = medallion.refresh_gold if args.incremental else medallion.load_gold
    load_fn(
        VersionedTable(spark, args.input_path), VersionedTable(spark, args.output_path)
    )


@jobs.add(
    "medallion", INPUT_PATH_OPTION, LAKE_ROOT_OPTION, *CSV_OPTIONS, BY_MONTH_OPTION
)
def refresh_all_layers(spark: SparkSession, args: Namespace) -> None:
    """Refresh the bronze, silver and gold layers from CSV files. Rerun to resume after a failure."""
    layers = medallion.Medallion.under(spark, args.lake_root)
    layers.run(_read_extract(spark, args), args.by_month)
    show(layers.report())


@jobs.add("merge", INPUT_PATH_OPTION, LAKE_ROOT_OPTION, *CSV_OPTIONS)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a directory's new files into silver, replacing the line items of re-sent transactions, and refresh gold."""
    medallion.Medallion.under(spark, args.lake_root).merge(
        args.input_path, build_csv_reader(args)
    )


@jobs.add(
    "account-history",
    required_option("--accounts-path", "the table of accounts to start from"),
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
)
def account_history(spark: SparkSession, args: Namespace) -> None:
    """Load account changes, including late-arriving ones, from Parquet files into the account history table."""
    history = AccountHistory(spark, args.output_path)
    if history.table.latest() is None:
        history.start(VersionedTable(spark, args.accounts_path).read())
    history.load(spark.read.schema(SCHEMAS["account_changes"]).parquet(args.input_path))


@jobs.add(
    "models",
    INPUT_PATH_OPTION,
    SCHEMA,
    LOCATION,
    *CSV_OPTIONS,
    option(
        "--exclude-users",
        "leave these out of silver",
        nargs="*",
        default=EXCLUDED_USERS,
        metavar="USER_ID",
    ),
)
def models(spark: SparkSession, args: Namespace) -> None:
    """Incrementally build the transaction models from a directory of all CSV files to date, testing each layer."""
    schema = ModelSchema(spark, args.schema, args.location)
    _report_build(
        spark,
        build_transaction_models(
            schema, _read_extract(spark, args).rows, args.exclude_users
        ),
    )


@jobs.add(
    "sql-models",
    required_option("--project", "a TOML file of models", type=Path),
    SCHEMA,
    LOCATION,
    REGISTER_OPTION,
)
def sql_models(spark: SparkSession, args: Namespace) -> None:
    """Build and test user-defined SQL models."""
    register(spark, args)
    schema = ModelSchema(spark, args.schema, args.location)
    _report_build(spark, build_project(schema, args.project.read_text("utf-8")))


@jobs.add("dictionary", SCHEMA, LOCATION, REGISTER_OPTION, RESULT_PATH_OPTION)
def dictionary(spark: SparkSession, args: Namespace) -> None:
    """List every column of a schema's registered models, with types, descriptions, sources and row counts."""
    register(spark, args)
    write_or_show(ModelSchema(spark, args.schema, args.location).dictionary(), args)


@jobs.add("stock", INPUT_PATH_OPTION, NAME, LOCATION, *CSV_OPTIONS)
def load_stock_quotes(spark: SparkSession, args: Namespace) -> None:
    """Load stock quote files into a typed, partitioned table and register it."""
    stock.load_stock_table(
        spark, args.input_path, args.name, args.location, build_csv_reader(args)
    )


@jobs.add(
    "register-and-copy",
    INPUT_PATH_OPTION,
    NAME,
    LOCATION,
    *CSV_OPTIONS,
    required_option("--copy-name", "the copy, as schema.table"),
)
def register_and_copy(spark: SparkSession, args: Namespace) -> None:
    """Reload a named table from CSV files with inferred types, then rebuild a full SQL copy of it."""
    stock.register_and_copy(
        spark,
        args.input_path,
        args.name,
        args.location,
        args.copy_name,
        build_csv_reader(args),
    )
    show(registry.list_columns(spark, args.name.split(".")[0]))


@jobs.add("copy-csv", INPUT_PATH_OPTION, OUTPUT_PATH_OPTION, SEPARATOR_OPTION)
def copy_csv(spark: SparkSession, args: Namespace) -> None:
    """Copy CSV files of any schema into a table. The files must have headers."""
    uploads.copy_csv_files(
        args.input_path, VersionedTable(spark, args.output_path), args.separator
    )


@jobs.add(
    "uploads",
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    SEPARATOR_OPTION,
    option("--append", "add to an existing table", action="store_true"),
)
def load_uploads(spark: SparkSession, args: Namespace) -> None:
    """Load CSV, TSV and TXT uploads into a table, matching columns by name and converting null markers to nulls."""
    load_fn = uploads.append_uploads if args.append else uploads.load_uploads
    load_fn(
        args.input_path,
        VersionedTable(spark, args.output_path),
        separator=args.separator,
    )


@jobs.add(
    "documents",
    INPUT_PATH_OPTION,
    OUTPUT_PATH_OPTION,
    option("--fields", "their schema, as DDL", default=documents.ITEM_SCHEMA),
)
def load_documents(spark: SparkSession, args: Namespace) -> None:
    """Flatten JSON Lines documents and load them into a table."""
    documents_df = documents.read_documents(spark, args.input_path, args.fields)
    VersionedTable(spark, args.output_path).overwrite(
        documents_df, inputs=build_lineage_inputs(spark, args.input_path)
    )


@jobs.add(
    "import-database",
    required_option("--url", "the JDBC URL"),
    required_option("--table", "the table, as the database spells it"),
    required_option("--slice-by", "a number, date or time column"),
    option(
        "--slices",
        "how many connections read at once",
        type=int,
        default=database.DatabaseTable.slices,
    ),
    option("--then-by", "a second column, to cut crowded slices by"),
    OUTPUT_PATH_OPTION,
)
def import_database(spark: SparkSession, args: Namespace) -> None:
    """Import a database table into the lake over JDBC, reading partitions in parallel."""
    source = database.DatabaseTable(
        args.url, args.table, args.slice_by, args.slices, args.then_by
    )
    database.import_table(source, VersionedTable(spark, args.output_path))
