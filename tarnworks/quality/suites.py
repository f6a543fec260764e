"""Suites of declarative data quality checks, evaluated together.

A suite scans the table once regardless of how many checks it has, plus once per uniqueness check.
A check that cannot run, for example because its column is missing, fails without affecting the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from tarnworks.functions.names import ascii_lower, column
from tarnworks.operators.frames import union_all
from tarnworks.operators.joins import semi_join
from tarnworks.quality.checks import repeated_values

# Maps each check type to the column data types it supports.
SUPPORTED_TYPES_BY_CHECK = {
    "column_exists": DataType,
    "not_null": DataType,
    "unique": DataType,
    "min_between": NumericType,
    "in_set": (StringType, IntegralType),
}

_RESULT_TYPE = "struct<success: boolean, failing_rows: bigint, observed_value: double>"


@dataclass(frozen=True)
class Check:
    """A column-level expectation. Column name matching is ASCII case-insensitive.

    ``min_between`` passes if the column's minimum is between ``min_value`` and ``max_value``, both of which
    are optional. ``in_set`` passes if every non-null value, cast to string, is in ``value_set``.
    """

    check_type: str
    column_name: str
    min_value: float | None = None
    max_value: float | None = None
    value_set: Sequence[str | int | None] | None = None


def _resolve_column(check: Check, schema: StructType) -> str | None:
    """Return the name of the column to check, or None if the check cannot run on this schema."""
    supported_types = SUPPORTED_TYPES_BY_CHECK.get(check.check_type, ())
    target_name = ascii_lower(check.column_name)
    matches = (
        field.name
        for field in schema
        if ascii_lower(field.name) == target_name
        and isinstance(field.dataType, supported_types)
    )
    return next(matches, None)


def _is_violation(check: Check, value: Column) -> Column:
    """Build a predicate matching the rows that fail a ``not_null`` or ``in_set`` check."""
    if check.check_type == "not_null":
        return value.isNull()
    allowed_values = [
        str(entry) for entry in check.value_set or () if entry is not None
    ]
    return value.isNotNull() & ~value.cast("string").isin(allowed_values)


def _result_from_failure_count(failure_count: Column) -> Column:
    return struct(failure_count == 0, failure_count, lit(None)).cast(_RESULT_TYPE)


def _check_result_expr(check: Check, column_name: str | None) -> Column:
    """Build the aggregate expression for the result of any check except ``unique``."""
    if column_name is None or check.check_type == "column_exists":
        return expr(
            f"CAST(struct({column_name is not None}, NULL, NULL) AS {_RESULT_TYPE})"
        )
    if check.check_type != "min_between":
        return _result_from_failure_count(
            count_if(_is_violation(check, column(column_name)))
        )
    observed_min = F.min(column(column_name))
    in_range = observed_min.isNotNull()
    if check.min_value is not None:
        in_range &= observed_min >= check.min_value
    if check.max_value is not None:
        in_range &= observed_min <= check.max_value
    return struct(in_range, lit(None), observed_min).cast(_RESULT_TYPE)


def _run_unique_check(df: DataFrame, check_no: int, column_name: str) -> DataFrame:
    failure_count = expr(
        "coalesce(sum(count) FILTER (WHERE value IS NOT NULL AND count > 1), 0)"
    )
    counts_df = df.groupBy(column(column_name).alias("value")).count()
    return counts_df.agg(
        lit(check_no),
        _result_from_failure_count(failure_count),
        expr("coalesce(sum(count), 0)"),
    )


def validate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one result row per check, numbered from 0 in ``check_no``.

    Each row has the check type, column name, ``success`` and the table's ``row_count``, plus ``failing_rows``
    or ``observed_value`` where applicable.
    """
    if not checks:
        raise ValueError("A suite needs at least one check")
    results, agg_exprs = [], {}
    for index, check in enumerate(checks):
        column_name = _resolve_column(check, df.schema)
        if check.check_type == "unique" and column_name is not None:
            results.append(_run_unique_check(df, index, column_name))
        else:
            agg_exprs[index] = _check_result_expr(check, column_name)
    if agg_exprs:
        results_by_index = map_from_arrays(
            lit(list(agg_exprs)), array(*agg_exprs.values())
        )
        aggregated_df = df.agg(
            results_by_index.alias("verdicts"), count("*").alias("row_count")
        )
        results.append(aggregated_df.select(explode("verdicts"), "row_count"))
    check_no = col("check_no")
    return union_all(
        result_df.toDF("check_no", "verdict", "row_count") for result_df in results
    ).select(
        check_no,
        lit([check.check_type for check in checks])[check_no].alias("check_type"),
        lit([check.column_name for check in checks])[check_no].alias("column_name"),
        "verdict.*",
        "row_count",
    )


def _row_level_column(
    check: Check, schema: StructType, check_types: Sequence[str]
) -> str:
    column_name = _resolve_column(check, schema)
    if column_name is None or check.check_type not in check_types:
        raise ValueError(f"{check} does not judge single rows of this table")
    return column_name


def failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """Return the rows that fail a ``not_null``, ``in_set`` or ``unique`` check."""
    column_name = _row_level_column(check, df.schema, ("not_null", "in_set", "unique"))
    if check.check_type == "unique":
        return semi_join(df, repeated_values(df, column_name), [column_name])
    return df.filter(_is_violation(check, column(column_name)))


def with_failed_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed ``not_null`` or ``in_set`` check, named in ``failed_check``. Uses one scan."""
    labels = []
    for check in checks:
        column_name = _row_level_column(check, df.schema, ("not_null", "in_set"))
        labels.append(
            when(
                _is_violation(check, column(column_name)),
                f"{check.check_type}({column_name})",
            )
        )
    labelled_df = df.select(explode(array(*labels)).alias("failed_check"), "*")
    return labelled_df.filter(col("failed_check").isNotNull())


def require_columns(df: DataFrame, *column_names: str) -> None:
    """Raise ``ValueError`` if any of the columns is missing. Only the schema is inspected."""
    missing = [
        name
        for name in column_names
        if _resolve_column(Check("column_exists", name), df.schema) is None
    ]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
