"""Transformations for user accounts, their change data capture (CDC) feed and SCD Type 2 profile history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from tarnworks.operators.ordered import (
    BLOCK,
    assign_range_blocks,
    with_lag,
    with_running_sums,
)

PROFILE_COLUMNS = (
    "display_name",
    "account_tier",
    "home_country",
    "credit_limit",
    "newsletter",
)

# Change types that upsert an account's profile or close the account. All other types are ignored.
UPSERT_CHANGE_TYPES = ("insert", "update")
CLOSING_CHANGE_TYPES = ("close", "delete")

# Snapshot events sort before all CDC events.
_CREATION, _CLOSURE, _CHANGE = range(3)


def filter_valid_changes(changes_df: DataFrame) -> DataFrame:
    """Return the changes that have a non-null user ID and a supported change type."""
    return changes_df.filter(
        col("user_id").isNotNull()
        & col("change_type").isin(*UPSERT_CHANGE_TYPES, *CLOSING_CHANGE_TYPES)
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest valid change for each user, by ``change_seq``."""
    latest_change = max_by(
        struct("change_type", "changed_at", *PROFILE_COLUMNS), "change_seq"
    ).alias("last")
    return (
        filter_valid_changes(changes_df)
        .groupBy("user_id")
        .agg(latest_change)
        .select("user_id", "last.*")
    )


def _to_events(
    df: DataFrame,
    phase: int,
    change_seq: Column,
    timestamp_col: str,
    sets_profile: Column,
) -> DataFrame:
    return df.select(
        "user_id",
        lit(phase).alias("phase"),
        change_seq.cast("bigint").alias("change_seq"),
        col(timestamp_col).alias("happened_at"),
        when(sets_profile, struct(*PROFILE_COLUMNS)).alias("profile"),
    )


def account_events(accounts_df: DataFrame) -> DataFrame:
    """Convert an accounts snapshot to creation and closure events. A null ``profile`` marks a closure."""
    closed_df = accounts_df.filter(col("closed_at").isNotNull())
    creation_events_df = _to_events(
        accounts_df, _CREATION, lit(None), "created_at", lit(True)
    )
    return creation_events_df.unionByName(
        _to_events(closed_df, _CLOSURE, lit(None), "closed_at", lit(False))
    )


def change_events(changes_df: DataFrame) -> DataFrame:
    """Convert valid CDC records to events."""
    sets_profile = col("change_type").isin(*UPSERT_CHANGE_TYPES)
    return _to_events(
        filter_valid_changes(changes_df),
        _CHANGE,
        col("change_seq"),
        "changed_at",
        sets_profile,
    )


def build_validity_periods(events_df: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 periods, numbered from 1, with the profile, ``valid_from`` and ``valid_to``.

    ``valid_to`` is null for an open period. Events are ordered by sequence rather than timestamp, and no-op
    events are skipped. To handle skew, a user with very many events is split across tasks.
    """
    blocks_df = assign_range_blocks(
        events_df.withColumn("place", struct("phase", "change_seq")),
        ["user_id"],
        ["place"],
    )
    blocks_df = blocks_df.withColumn("block", col(BLOCK))
    lagged_df = with_lag(blocks_df, ["user_id"], "place", struct("profile"), "before")
    changed_df = lagged_df.filter("NOT profile <=> before.profile").withColumnRenamed(
        "block", BLOCK
    )
    flagged_df = changed_df.withColumn("opens", col("profile").isNotNull().cast("int"))
    numbered_df = with_running_sums(
        flagged_df, ["user_id"], ["place"], {"opened": "opens"}
    )

    start_expr = "if(opens = 1, struct(opened AS period_no, true AS starts), NULL)"
    end_expr = "if(before.profile IS NOT NULL, struct(opened - opens AS period_no, false AS starts), NULL)"
    is_start = col("starts")
    return (
        numbered_df.selectExpr(
            "user_id",
            "profile",
            "happened_at",
            f"inline(array_compact(array({start_expr}, {end_expr})))",
        )
        .groupBy("user_id", col("period_no").cast("int").alias("period_no"))
        .agg(
            *(
                F.max(when(is_start, col("profile")[name])).alias(name)
                for name in PROFILE_COLUMNS
            ),
            F.max(when(is_start, col("happened_at"))).alias("valid_from"),
            F.max(when(~is_start, col("happened_at"))).alias("valid_to"),
        )
    )
