"""Upsert several pending batches with a single rewrite, committing one version per batch.

Corrections tend to affect most of a table's folders, so sequential upserts would rewrite it once per batch.
However, each row's validity interval is known up front: from its own batch until the next batch with the same
key. One job writes rows to folders by validity interval, and each version references the folders valid for it.
"""

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, expr, lit

from tarnworks.functions.names import column
from tarnworks.operators.joins import Lookup, split_by_keys
from tarnworks.operators.sizing import fits_broadcast
from tarnworks.storage import materialize_temporarily
from tarnworks.tables.changes import find_affected
from tarnworks.tables.layout import parse_folder_tags
from tarnworks.tables.version import Folders, Version, sum_folder_stats, exclude_folders
from tarnworks.tables.versioned import (
    VersionedTable,
    rebalance_by_partition,
    conform_to_schema,
)

# The number of validity intervals is quadratic in the batch count, so longer backlogs are processed in chunks.
BATCHES_PER_REWRITE = 8


def upsert_batches(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    batch: str,
    source: str | None = None,
) -> Iterator[Version]:
    """Apply the equivalent of ``changes.upsert`` for each value of the non-null ``batch`` column, in ascending order.

    This generator commits each version lazily, so the caller can run other work between commits.
    If ``source`` is set, each version records its batch ID under that key in its ``inputs``.
    """
    batch_ids = sorted(
        batch_id for (batch_id,) in rows.select(batch).distinct().collect()
    )
    for start in range(0, len(batch_ids), BATCHES_PER_REWRITE):
        chunk = batch_ids[start : start + BATCHES_PER_REWRITE]
        version = table.version()
        incoming = rows.filter(column(batch).isin(chunk))
        incoming = incoming.withColumn(
            "_since", array_position(lit(chunk), column(batch))
        ).drop(batch)
        snapshots = _write_batch_snapshots(table, version, incoming, keys, len(chunk))
        for index, batch_id in enumerate(chunk, start=1):
            version = table.commit(
                version,
                "MERGE",
                folders=snapshots[index],
                rows_inserted=sum_folder_stats(
                    exclude_folders(snapshots[index], snapshots[index - 1])
                ).row_count,
                rows_deleted=sum_folder_stats(
                    exclude_folders(snapshots[index - 1], snapshots[index])
                ).row_count,
                base_folders=snapshots[0] if index == 1 else None,
                parameters={"keys": json.dumps(list(keys))},
                inputs=version.inputs | ({source: str(batch_id)} if source else {}),
            )
            yield version


def _write_batch_snapshots(
    table: VersionedTable,
    base: Version,
    incoming: DataFrame,
    keys: Sequence[str],
    num_batches: int,
) -> list[Folders]:
    """Write the rows of all batches and return the table's folders at each batch index.

    ``_since`` holds each incoming row's 1-based batch index. Existing rows have index 0.
    """
    conform_to_schema(incoming.drop("_since"), base)
    # _sent is a bitmask: bit n is set if batch n contains the key.
    batch_masks_df = incoming.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1, _since)) AS _sent")
    )
    expiry_exprs = (
        f"if(_since < {index} AND getbit(_sent, {index}) = 1, {index}, NULL)"
        for index in range(1, num_batches + 1)
    )
    valid_until = coalesce(*map(expr, expiry_exprs), lit(num_batches + 1))
    with materialize_temporarily(batch_masks_df, "sent-keys") as source_keys_df:

        def split_candidates(target_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            """Split rows into join candidates and rows that skip the shuffle because no batch contains their key."""
            return (
                (target_df, target_df.limit(0))
                if fits_broadcast(source_keys_df)
                else split_by_keys(target_df, source_keys_df, keys)
            )

        lookup = Lookup(
            source_keys_df,
            keys,
            split_candidates(table.scan(base).select(*keys))[0].union(
                incoming.select(*keys)
            ),
        )
        affected_folders, _ = find_affected(
            table,
            base,
            lambda rows: lookup.join(split_candidates(rows)[0], "left_semi"),
        )
        candidates_df, unchanged_df = split_candidates(
            table.scan(base, affected_folders).withColumn("_since", lit(0))
        )
        output_df = (
            lookup.join(candidates_df.unionByName(incoming))
            .withColumn("_until", valid_until)
            .drop("_sent")
        )
        output_df = output_df.unionByName(
            unchanged_df.withColumn("_until", lit(num_batches + 1))
        )
        new_folders = table.write_files(
            rebalance_by_partition(output_df, base.partition_by),
            base.partition_by,
            ["_since", "_until"],
        )
    unchanged_folders = exclude_folders(base.folders, affected_folders)
    return [
        unchanged_folders
        | {
            name: stats
            for name, stats in new_folders.items()
            if index in range(*parse_folder_tags(name))
        }
        for index in range(num_batches + 1)
    ]
