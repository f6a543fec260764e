"""Table-level checks that run alongside a suite's column checks: referential integrity, totals and custom SQL."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from tarnworks.functions.names import quote_qualified_name
from tarnworks.quality.checks import orphan_keys
from tarnworks.quality.reconcile import compare_totals, money_total, raw_money_total
from tarnworks.records.transactions import COST, with_standard_names


@dataclass(frozen=True)
class Relationship:
    """Referential integrity check: every non-null key must exist in the ``parent`` table, given as ``schema.table``."""

    column_name: str
    parent: str
    parent_column: str
    table: str | None = None
    check_type: str = field(default="relationship", init=False)

    def verdict(self, df: DataFrame) -> DataFrame:
        """Return one row with ``success`` and the ``failing_rows`` count."""
        parent_df = df.sparkSession.table(quote_qualified_name(self.parent))
        orphans_df = orphan_keys(df, self.column_name, parent_df, self.parent_column)
        return orphans_df.selectExpr(
            "count(*) = 0 AS success", "coalesce(sum(failing_rows), 0) AS failing_rows"
        )


@dataclass(frozen=True)
class TotalsMatch:
    """Check that a table's total matches that of its ``source`` table.

    Sums the SQL expression ``amount`` if given, and otherwise the spend of raw or typed line items.
    """

    source: str
    amount: str | None = None
    table: str | None = None
    check_type: str = field(default="totals_match", init=False)

    def verdict(self, df: DataFrame) -> DataFrame:
        """Return one row with ``success``, ``source_total`` and ``target_total``."""
        source_df = df.sparkSession.table(quote_qualified_name(self.source))
        return compare_totals(self._total(source_df), {"table": self._total(df)}).drop(
            "target_name"
        )

    def _total(self, df: DataFrame) -> DataFrame:
        if self.amount:
            return df.agg(F.sum(expr(self.amount)).cast("double"))
        is_raw = isinstance(
            with_standard_names(df).select(COST).schema[0].dataType, StringType
        )
        return raw_money_total(df) if is_raw else money_total(df)


@dataclass(frozen=True)
class SqlCheck:
    """Custom SQL check over registered tables. Every row the query returns counts as a failure."""

    sql: str
    table: str | None = None
    check_type: str = field(default="custom_sql", init=False)

    def verdict(self, df: DataFrame) -> DataFrame:
        """Return one row with ``success`` and the ``failing_rows`` count."""
        # Wrap the SQL in a subquery so that DDL and DML statements fail to parse.
        return df.sparkSession.sql(
            f"SELECT count(*) = 0 AS success, count(*) AS failing_rows FROM ({self.sql}\n)"
        )


TableCheck = Relationship | TotalsMatch | SqlCheck
