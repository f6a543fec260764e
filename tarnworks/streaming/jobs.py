"""Streaming jobs that process all available data and stop. Rerun with the same checkpoint to process new data.

All state is stored in the tables. There is no watermark, so late data is never dropped, and results do not
depend on batch boundaries or arrival order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tarnworks.functions.periods import period_start
from tarnworks.plans.medallion import refresh_gold, rows_for_silver
from tarnworks.records.quotes import cast_quotes
from tarnworks.records.transactions import KEY, clean_silver, line_total
from tarnworks.streaming.arrivals import Arrivals, process_available_batches
from tarnworks.tables.changes import keep_latest
from tarnworks.tables.versioned import VersionedTable


def append_to_silver(lines: Arrivals, silver: VersionedTable, checkpoint: str) -> None:
    """Clean a stream of raw purchase lines and append them to silver."""
    process_available_batches(
        lines.map(lambda raw_df: rows_for_silver(raw_df, silver)),
        checkpoint,
        silver,
        silver.append,
    )


def refresh_silver_and_gold(
    lines: Arrivals, silver: VersionedTable, gold: VersionedTable, checkpoint: str
) -> None:
    """Append new purchase lines to silver, then recompute the affected buyers in gold.

    Gold is refreshed from silver's history, not the stream, so it catches up if a run stops between the two steps.
    """
    append_to_silver(lines, silver, checkpoint)
    if silver.latest():
        refresh_gold(silver, gold)


def keep_latest_deliveries(
    deliveries: Arrivals, table: VersionedTable, checkpoint: str
) -> None:
    """Merge a stream of raw delivery lines into a table that holds each transaction's latest delivery."""

    def merge_batch(batch_df: DataFrame, position: Mapping[str, str]) -> None:
        keep_latest(table, clean_silver(batch_df), KEY, "delivery_no", position)

    process_available_batches(deliveries, checkpoint, table, merge_batch)


def maintain_summary(
    input_stream: Arrivals,
    summary: VersionedTable,
    checkpoint: str,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    derived_columns: Mapping[str, Column] | None = None,
) -> None:
    """Incrementally aggregate a stream into a summary table with one row per key.

    ``aggregations`` maps each measure to a function, such as sum or min, that can re-aggregate its own
    partial results. ``derived_columns`` are computed from the aggregated measures.
    """

    def aggregate_batch(batch_df: DataFrame, position: Mapping[str, str]) -> None:
        if summary.latest():
            batch_df = batch_df.unionByName(summary.read().select(*batch_df.columns))
        aggregated_df = batch_df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )
        summary.overwrite(
            aggregated_df.withColumns(dict(derived_columns or {})), inputs=position
        )

    process_available_batches(
        input_stream.map(lambda df: df.select(*keys, *aggregations)),
        checkpoint,
        summary,
        aggregate_batch,
    )


def maintain_daily_revenue(
    lines: Arrivals, summary: VersionedTable, checkpoint: str
) -> None:
    """Update line counts and total spend by day and country from a stream of raw purchase lines."""
    day = period_start(col("transaction_time"), "day")
    line_columns = {"day_start": day, "line_count": lit(1), "total_spend": line_total()}
    input_stream = lines.map(
        lambda raw_df: clean_silver(raw_df).withColumns(line_columns)
    )
    aggregations = {"line_count": F.sum, "total_spend": F.sum}
    maintain_summary(
        input_stream, summary, checkpoint, ["day_start", "country"], aggregations
    )


def maintain_quote_checks(
    quotes: Arrivals, results: VersionedTable, checkpoint: str
) -> None:
    """Incrementally check that each ticker in a raw quote stream has at least one close price and none is negative."""
    close = col("close_price")
    quote_columns = {
        "row_count": lit(1),
        "null_closes": close.isNull().cast("int"),
        "min_close": close,
    }
    input_stream = quotes.map(
        lambda raw_df: cast_quotes(raw_df).withColumns(quote_columns)
    )
    aggregations = {"row_count": F.sum, "null_closes": F.sum, "min_close": F.min}
    success = coalesce(col("min_close") >= 0, lit(False))
    maintain_summary(
        input_stream,
        results,
        checkpoint,
        ["ticker"],
        aggregations,
        {"success": success},
    )
