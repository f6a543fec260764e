"""Persisted check suites, checkpoints that bind them to registered tables, and a results table for all runs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from itertools import groupby, islice
from typing import get_args
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, every, lit

from tarnworks.functions.names import quote_qualified_name
from tarnworks.operators.frames import union_all
from tarnworks.operators.sizing import bounded_tasks
from tarnworks.quality.suites import Check, validate
from tarnworks.quality.table_checks import TableCheck
from tarnworks.session import create_small_dataframe
from tarnworks.storage import JsonLog
from tarnworks.tables.version import exclude_folders
from tarnworks.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

RULE_RESULT_SCHEMA = "rule_id bigint, suite_name string, success boolean, failing_rows bigint, observed_value double"
CHECK_RESULT_SCHEMA = (
    "table_name string, check_no int, check_type string, column_name string, success boolean, failing_rows bigint, "
    "observed_value double, source_total double, target_total double, row_count bigint"
)

# Each rule adds expressions to the query plan, which must stay small enough for Spark to compile.
RULES_PER_SCAN = 500

_TABLE_CHECKS = {
    check_class.check_type: check_class for check_class in get_args(TableCheck)
}


def _append_and_read_new_rows(
    results_table: VersionedTable, df: DataFrame
) -> DataFrame:
    previous = results_table.latest()
    current = results_table.append(df)
    return results_table.scan(
        current, exclude_folders(current.folders, previous.folders if previous else ())
    )


def parse_check(entry: Mapping[str, object]) -> Check | TableCheck:
    """Deserialize a check from a JSON object containing ``check_type`` and that type's fields."""
    check_class = _TABLE_CHECKS.get(entry["check_type"])
    return (
        check_class(
            **{name: value for name, value in entry.items() if name != "check_type"}
        )
        if check_class
        else Check(**entry)
    )


def run_suite(
    spark: SparkSession, suite: Sequence[Check | TableCheck], table: str
) -> DataFrame:
    """Run a suite on a registered table and return one result row per check.

    Column checks share a scan. A table check can override the target with its own ``table``. If it references
    a missing table or column, it is reported as failed instead of raising.
    """

    def to_check_results(
        result_df: DataFrame, table_name: str, check_no: Column
    ) -> DataFrame:
        result_df = result_df.withColumns(
            {"table_name": lit(table_name), "check_no": check_no}
        )
        return create_small_dataframe(spark, [], CHECK_RESULT_SCHEMA).unionByName(
            result_df, allowMissingColumns=True
        )

    def run_table_check(index: int, check: TableCheck) -> DataFrame:
        try:
            result_df = check.verdict(
                spark.table(quote_qualified_name(check.table or table))
            )
        except AnalysisException as exc:
            log.warning("%s cannot run: %s", check, exc)
            result_df = create_small_dataframe(spark, [(False,)], "success boolean")
        metadata_cols = {
            "check_type": lit(check.check_type),
            "column_name": lit(getattr(check, "column_name", None)),
        }
        return to_check_results(
            result_df.withColumns(metadata_cols), check.table or table, lit(index)
        )

    column_checks = {
        index: check for index, check in enumerate(suite) if isinstance(check, Check)
    }
    results = [
        run_table_check(index, check)
        for index, check in enumerate(suite)
        if index not in column_checks
    ]
    if column_checks or not suite:
        column_results_df = validate(
            spark.table(quote_qualified_name(table)), list(column_checks.values())
        )
        results.append(
            to_check_results(
                column_results_df, table, lit(list(column_checks))[col("check_no")]
            )
        )
    return union_all(results)


class CheckStore:
    """File-based store for suites and checkpoints. Each save adds a revision, and loads return the latest one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.results = VersionedTable(spark, f"{path}/results")

    def _revisions(self, kind: str, name: str) -> JsonLog:
        return JsonLog(self.spark, f"{self.path}/{kind}s/{quote(name, safe='')}")

    def _save(self, kind: str, name: str, entries: list) -> None:
        revisions = self._revisions(kind, name)
        revisions.write(len(revisions), {"entries": entries})

    def _load(self, kind: str, name: str) -> list:
        revisions = self._revisions(kind, name)
        if not (count := len(revisions)):
            raise LookupError(f"There is no {kind} {name!r} in {self.path}")
        return revisions.read(count - 1)["entries"]

    def save_suite(self, name: str, checks: Sequence[Check | TableCheck]) -> None:
        """Save a list of checks as a named suite."""
        self._save("suite", name, [asdict(check) for check in checks])

    def load_suite(self, name: str) -> list[Check | TableCheck]:
        """Load the latest revision of the named suite."""
        return list(map(parse_check, self._load("suite", name)))

    def save_checkpoint(self, name: str, bindings: Sequence[tuple[str, str]]) -> None:
        """Save which suites to run on which tables, as pairs of suite name and ``schema.table``."""
        self._save(
            "checkpoint",
            name,
            [{"suite": suite, "table": table} for suite, table in bindings],
        )

    def run_checkpoint(self, name: str) -> DataFrame:
        """Run a checkpoint on the current table data, append its results to ``results`` and return them.

        Runs are numbered from 1. A failed check sets ``run_success`` to false instead of raising.
        """
        previous_version = self.results.latest()
        run_no = previous_version.version_no + 2 if previous_version else 1
        results_df = union_all(
            run_suite(
                self.spark, self.load_suite(binding["suite"]), binding["table"]
            ).select(
                lit(run_no).alias("run_no"),
                lit(name).alias("checkpoint_name"),
                lit(binding["suite"]).alias("suite_name"),
                "*",
            )
            for binding in self._load("checkpoint", name)
        )
        run_success = every("success").over(Window.partitionBy("run_no"))
        with bounded_tasks(results_df):
            return _append_and_read_new_rows(
                self.results, results_df.withColumn("run_success", run_success)
            )


def run_rules(
    rules_df: DataFrame,
    datasets: Mapping[str, DataFrame],
    results_table: VersionedTable,
) -> DataFrame:
    """Evaluate saved rules, append one result per rule to ``results_table`` and return the new rows.

    Rules are batched per dataset, regardless of suite, with up to ``RULES_PER_SCAN`` rules sharing a scan.
    Rules that reference an unknown dataset are reported as failed.
    """
    is_known_dataset = col("dataset_name").isin(list(datasets))
    failed_df = rules_df.filter(~is_known_dataset.eqNullSafe(True)).select(
        "rule_id", "suite_name", lit(False).alias("success")
    )
    results = [
        create_small_dataframe(
            rules_df.sparkSession, [], RULE_RESULT_SCHEMA
        ).unionByName(failed_df, allowMissingColumns=True)
    ]
    sorted_rules = (
        rules_df.filter(is_known_dataset).orderBy("dataset_name").toLocalIterator()
    )
    for dataset_name, dataset_rules in groupby(
        sorted_rules, lambda rule: rule.dataset_name
    ):
        while batch := list(islice(dataset_rules, RULES_PER_SCAN)):
            results.append(_evaluate_rules(batch, datasets[dataset_name]))
    return _append_and_read_new_rows(results_table, union_all(results))


def _evaluate_rules(rules: Sequence[Row], df: DataFrame) -> DataFrame:
    checks = [
        Check(
            rule.check_type,
            rule.field_name,
            rule.min_value,
            rule.max_value,
            rule.value_set,
        )
        for rule in rules
    ]
    return validate(df, checks).select(
        lit([rule.rule_id for rule in rules])[col("check_no")].alias("rule_id"),
        lit([rule.suite_name for rule in rules])[col("check_no")].alias("suite_name"),
        "success",
        "failing_rows",
        "observed_value",
    )
