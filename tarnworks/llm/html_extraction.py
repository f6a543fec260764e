"""Extract the main text of web pages by detecting boilerplate shared across pages of the same host.

Each host is split into shards that fit in one task. A shard concatenates its pages' token streams and builds a suffix
array. The entries of these arrays are aggregated so that a token run is counted across all of the host's pages,
regardless of shard. A second aggregation finds the layout slots that mostly contain boilerplate. All passes reuse the
same shuffle of the pages.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from tarnworks.llm.boilerplate import RepeatSettings, Shard
from tarnworks.llm.host_totals import COUNTS_SCHEMA, ShardCounts, aggregate_shard_counts
from tarnworks.llm.html_blocks import pack_page
from tarnworks.llm.tasks import Columns, annotate, sanitize_text
from tarnworks.operators.joins import lookup_join
from tarnworks.storage import materialize

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_SCHEMA = "page_id bigint, url string, text string, n_chars bigint, n_blocks bigint, n_repeated_blocks bigint"


def extract_main_text(
    pages: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Extract the article from each row of ``page_id``, ``url`` and ``html``; other columns are ignored.

    Returns one row per input row with ``page_id``, ``url``, ``text`` (one block per line), ``n_chars``,
    ``n_blocks`` (all blocks on the page) and ``n_repeated_blocks`` (blocks shared with other pages).

    Null or empty HTML produces empty text. A page whose URL is null or has no host is processed in isolation.
    Duplicate pages keep their text, since repeated content only counts as boilerplate if it appears on more pages
    than the article. Ties for the lead block go to the first candidate. An empty input produces an empty result.
    """

    def to_counts_table(counts: ShardCounts, rows: pa.Table) -> pa.Table:
        return counts.to_table(rows["host"][0].as_py(), rows["shard"][0].as_py())

    def count_runs(rows: pa.Table) -> pa.Table:
        return to_counts_table(Shard(rows, settings).runs, rows)

    def count_slots(rows: pa.Table, shard_run_totals: pa.Table) -> pa.Table:
        shard = Shard(rows, settings)
        return to_counts_table(shard.slot_uses(shard.judge(shard_run_totals)), rows)

    def extract_shard_texts(rows: pa.Table, shard_totals: pa.Table) -> pa.Table:
        shard = Shard(rows, settings)
        block_labels = shard.judge(shard_totals.filter(pc.field("of_runs")))
        texts = shard.main_texts(
            block_labels, shard_totals.filter(~pc.field("of_runs"))
        )
        return pa.table(
            {
                "page_id": rows["page_id"],
                "url": rows["url"],
                "text": texts,
                "n_chars": list(map(len, texts)),
                "n_blocks": shard.pages.lengths,
                "n_repeated_blocks": shard.pages.sums(block_labels.repeated),
            }
        )

    shards = _packed_shards(pages, settings).groupBy("shard")
    run_totals = aggregate_shard_counts(shards.applyInArrow(count_runs, COUNTS_SCHEMA))
    slot_totals = aggregate_shard_counts(
        shards.cogroup(run_totals.groupBy("shard")).applyInArrow(
            count_slots, COUNTS_SCHEMA
        )
    )
    totals = run_totals.withColumn("of_runs", lit(True)).union(
        slot_totals.withColumn("of_runs", lit(False))
    )
    return shards.cogroup(totals.groupBy("shard")).applyInArrow(
        extract_shard_texts, _SCHEMA
    )


def _packed_shards(pages: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Parse pages and partition them by ``shard``, assigned by content hash so that task retries are deterministic."""

    def pack_pages(html_pages: pa.Array) -> Columns:
        return {"page": list(map(pack_page, html_pages.to_pylist()))}

    hostname = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias(
        "name"
    )
    pages_with_host = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sanitize_text("html"),
        hostname,
    )
    required_shards = greatest(
        count("*") / settings.shard_pages,
        F.sum(octet_length("html")) / settings.shard_bytes,
    )
    host_sizes = pages_with_host.groupBy("name").agg(
        count("*").alias("host_pages"), ceil(required_shards).alias("shards")
    )
    pages_with_host = lookup_join(
        pages_with_host,
        materialize(host_sizes.filter("shards > 1").hint("rebalance"), "large-hosts"),
        ["name"],
    )

    row_hash = xxhash64("page_id", "url", "html")
    host_key = when(col("name").isNull(), row_hash).otherwise(xxhash64("name"))
    sharded_pages = pages_with_host.withColumn("host", host_key).withColumn(
        "shard", xxhash64("host", pmod(row_hash, "shards"))
    )
    return (
        annotate(sharded_pages, pack_pages, "page binary", col("html"))
        .drop("html", "name")
        .repartition("shard")
    )
