"""SCD Type 2 account history, loaded from a change feed that may contain late-arriving changes.

Events are stored alongside the history. Each delivery appends its events, then validity periods are rebuilt from
the full event log for the affected users only, so late-arriving changes correct the stored history.
"""

from pyspark.sql import DataFrame, SparkSession

from tarnworks.operators.joins import distinct_keys, lookup_join, anti_join_large_target
from tarnworks.records.accounts import (
    account_events,
    change_events,
    build_validity_periods,
)
from tarnworks.storage import materialize_temporarily
from tarnworks.tables.changes import replace_groups
from tarnworks.tables.version import Version
from tarnworks.tables.versioned import VersionedTable


class AccountHistory:
    """An account history table at ``path``, with its event log in the nested ``events`` table."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)
        self.events = VersionedTable(spark, f"{path}/events")

    def start(self, accounts_df: DataFrame) -> Version:
        """Initialize the events and history from an account snapshot, overwriting existing data."""
        self.events.overwrite(account_events(accounts_df))
        return self.table.overwrite(build_validity_periods(self.events.read()))

    def load(self, changes: DataFrame) -> Version:
        """Apply a delivery as one version. Stored events are not duplicated, so an interrupted load can be retried."""
        incoming_df = change_events(changes)
        self.events.append(
            anti_join_large_target(incoming_df, self.events.read(), "change_seq")
        )
        with materialize_temporarily(
            distinct_keys(incoming_df, ["user_id"]), "changed-accounts"
        ) as affected_users_df:
            user_events_df = lookup_join(
                self.events.read(), affected_users_df, ["user_id"], "left_semi"
            )
            return replace_groups(
                self.table, affected_users_df, build_validity_periods(user_events_df)
            )
