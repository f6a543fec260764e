"""Verify near-duplicate edges within candidate clusters using exact Jaccard similarity on full shingle sets.

Shingle sets are shuffled by cluster rather than once per pair, and each task returns one edge per document. Pairs
already known to be connected are not compared.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tarnworks.llm.arrays import RaggedArray, split_into_runs
from tarnworks.llm.prefix_filter import meeting_groups, compute_prefixes
from tarnworks.llm.tasks import Columns, map_groups
from tarnworks.operators.joins import Lookup, lookup_join, semi_join
from tarnworks.storage import ScratchSpace

# Clusters are split into blocks of roughly this many shingles. A task compares at most two blocks at a time.
BLOCK_SHINGLES = 1 << 18
_DOCUMENTS_PER_BLOCK = 1024


def verify_edges(
    sets_df: DataFrame, threshold: float, block_shingles: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges that connect documents in a cluster if and only if a path of similar pairs connects them.

    ``sets_df`` must be materialized and contain ``cluster``, ``doc_id``, ``n_shingles`` and ``shingles``. A large
    cluster mostly consists of near-duplicates of one text, so its most central document (the anchor) is replicated
    to every block. Documents connected to the anchor within a block are resolved in linear time. The remaining
    documents are compared only with candidates that pass a prefix filter.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    large_clusters_df = scratch.store(
        _count_blocks(sets_df, block_shingles, "blocks").where("blocks > 1"),
        "large-clusters",
    )
    sets_df = (
        lookup_join(sets_df, large_clusters_df, ["cluster"])
        .fillna({"blocks": 1})
        .withColumn("anchor", lit(False))
    )
    cells_df = _assign_cells(sets_df, _hash_block_id("blocks"))
    if large_clusters_df.isEmpty():
        return _link_cells(cells_df, ratio).select("doc_id", "linked_id")

    multi_block_df = cells_df.where("blocks > 1")
    anchors_df = scratch.store(
        lookup_join(_select_anchors(multi_block_df), large_clusters_df, ["cluster"]),
        "anchors",
    )
    anchors_df = _assign_cells(
        anchors_df.withColumn("anchor", lit(True)), _explode_block_ids("blocks")
    )
    edges_df = scratch.store(
        _link_cells(cells_df.unionByName(anchors_df, allowMissingColumns=True), ratio),
        "block-links",
    )
    unanchored_df = multi_block_df.join(
        edges_df.where("NOT anchored"), "doc_id", "left_semi"
    ).select("cluster", "doc_id")
    unanchored_df = scratch.store(unanchored_df.distinct(), "strays")
    if unanchored_df.isEmpty():
        return edges_df.select("doc_id", "linked_id")

    shingle_order_df = anchors_df.select(
        "cell", "cluster", "anchor", col("common").alias("shingles")
    )
    unresolved_df = semi_join(
        multi_block_df.unionByName(shingle_order_df, allowMissingColumns=True),
        unanchored_df,
        ["cluster"],
    )
    unresolved_df = unresolved_df.join(
        unanchored_df.select("doc_id", lit(True).alias("stray")), "doc_id", "left"
    )
    prefixes_df = scratch.store(
        _prefix_entries(unresolved_df.fillna({"stray": False}), ratio), "prefixes"
    )
    comparison_cells_df = _build_comparison_cells(
        scratch.store(meeting_groups(prefixes_df, scratch), "groups"),
        block_shingles,
        scratch,
    )
    return edges_df.union(
        _link_cells(sets_df.join(comparison_cells_df, "doc_id"), ratio)
    ).select("doc_id", "linked_id")


def _build_comparison_cells(
    groups_df: DataFrame, block_shingles: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the (``cell``, ``doc_id``) assignments for blockwise comparison.

    Each group gets one cell for every pair of a probe (``seeker``) block and an index (``host``) block.
    """
    probe_df = groups_df.where("seeker")
    index_df = groups_df.where("host")
    block_counts = _count_blocks(probe_df, block_shingles, "seeker_blocks")
    block_counts = block_counts.join(
        _count_blocks(index_df, block_shingles, "host_blocks"), "cluster"
    )
    block_counts = Lookup(
        scratch.store(block_counts, "group-blocks"), ["cluster"], groups_df
    )
    probe_df = _assign_cells(
        block_counts.join(probe_df, "inner"),
        _hash_block_id("seeker_blocks"),
        _explode_block_ids("host_blocks"),
    )
    index_df = _assign_cells(
        block_counts.join(index_df, "inner"),
        _explode_block_ids("seeker_blocks"),
        _hash_block_id("host_blocks"),
    )
    return scratch.store(
        probe_df.union(index_df).select("cell", "doc_id").distinct(), "meetings"
    )


def _count_blocks(sets_df: DataFrame, block_shingles: int, name: str) -> DataFrame:
    n_blocks = ceil(
        greatest(
            F.sum("n_shingles") / block_shingles, F.count("*") / _DOCUMENTS_PER_BLOCK
        )
    )
    return sets_df.groupBy("cluster").agg(n_blocks.alias(name))


def _hash_block_id(count: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count))


def _explode_block_ids(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _assign_cells(sets_df: DataFrame, *coordinates: Column) -> DataFrame:
    names = [f"coordinate_{index}" for index in range(len(coordinates))]
    coordinates_df = sets_df.select(
        "*",
        *(value.alias(name) for value, name in zip(coordinates, names, strict=True)),
    )
    return coordinates_df.withColumn("cell", xxhash64("cluster", *names)).drop(*names)


def _iter_cells(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, RaggedArray, np.ndarray]]:
    """Yield each cell's row slice, its dictionary-encoded shingle sets (zero-based), and the shingle dictionary."""
    for start, end in pairwise(split_into_runs(batch["cell"].to_numpy()).offsets):
        sets = RaggedArray.from_binary(batch["shingles"][start:end], np.uint64)
        codes, shingles = pd.factorize(sets.values)
        yield slice(start, end), sets.holding(codes), shingles


def _select_anchors(cells_df: DataFrame) -> DataFrame:
    """Select each cluster's anchor: the document most similar to the rest of its block.

    The ``common`` column holds the shingles that occur more than once in that block, in ascending frequency order.
    """

    def select_block_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, block, shingles in _iter_cells(batch):
            n_others = max(len(block) - 1, 1)
            counts = np.bincount(block.values)
            mean_overlap = block.sums(counts[block.values] - 1) / n_others
            centrality = mean_overlap / (
                block.lengths
                + (len(block.values) - block.lengths) / n_others
                - mean_overlap
            )
            # Break ties by doc_id rather than row order, so a retried task selects the same anchor.
            best_index = np.lexsort((batch["doc_id"][rows].to_numpy(), centrality))[-1]
            common_shingles = shingles[
                np.lexsort((shingles, counts))[(counts == 1).sum() :]
            ].tobytes()
            anchor = batch.slice(rows.start + best_index, 1).to_pydict()
            yield {
                **anchor,
                "centrality": [centrality[best_index]],
                "common": [common_shingles],
            }

    schema = "cluster bigint, centrality double, doc_id bigint, shingles binary, common binary"
    candidates_df = map_groups(
        cells_df.select("cell", "cluster", "doc_id", "shingles"),
        "cell",
        select_block_anchors,
        schema,
    )
    best_candidate = F.max(struct("centrality", "doc_id", "shingles", "common")).alias(
        "best"
    )
    return (
        candidates_df.groupBy("cluster")
        .agg(best_candidate)
        .select("cluster", "best.doc_id", "best.shingles", "best.common")
    )


def _prefix_entries(cells_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build prefix rows for ``meeting_groups``. Each cell's single anchor row holds the cluster's common shingles."""

    def explode_prefixes(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start, end in pairwise(split_into_runs(batch["cell"].to_numpy()).offsets):
            cell = batch[start:end].sort_by("anchor")
            common_shingles = np.frombuffer(cell["shingles"][-1].as_py(), np.uint64)
            prefixes, reach = compute_prefixes(
                RaggedArray.from_binary(cell["shingles"][:-1], np.uint64),
                common_shingles,
                threshold,
            )
            doc_rows = cell.drop_columns("shingles").take(prefixes.owners())
            columns = dict(zip(doc_rows.column_names, doc_rows.columns, strict=True))
            yield {**columns, "shingle": prefixes.values.view(np.int64), "reach": reach}

    schema = "cluster bigint, blocks bigint, doc_id bigint, n_shingles bigint, stray boolean, shingle bigint, reach int"
    return map_groups(cells_df, "cell", explode_prefixes, schema)


def _link_cells(cells_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Link each row to the minimum ``doc_id`` of its component in the cell, flagging components with an anchor."""

    def build_edges(batch: pa.RecordBatch) -> Iterator[Columns]:
        roots = np.concatenate(
            [
                rows.start + _find_components(sets, threshold)
                for rows, sets, _ in _iter_cells(batch)
            ]
        )
        ids = batch["doc_id"].to_numpy()
        is_anchor = batch["anchor"].to_numpy(zero_copy_only=False)
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        yield {
            "doc_id": ids,
            "linked_id": min_ids[roots],
            "anchored": np.isin(roots, roots[is_anchor]),
        }

    members_df = cells_df.select("cell", "doc_id", "shingles", "anchor")
    return map_groups(
        members_df,
        "cell",
        build_edges,
        "doc_id bigint, linked_id bigint, anchored boolean",
    )


def _find_components(sets: RaggedArray, threshold: Fraction) -> np.ndarray:
    """Return the lowest index in each set's component, using a graph traversal that compares only unvisited sets."""
    numerator, denominator = threshold.as_integer_ratio()
    roots = np.arange(len(sets))
    in_current_set = np.zeros(len(sets.values), bool)
    unvisited = roots.copy()
    unvisited_sets = sets
    stack = []
    while len(unvisited):
        current = stack.pop() if stack else unvisited[0]
        in_current_set[sets[current]] = True
        overlap = unvisited_sets.sums(in_current_set[unvisited_sets.values])
        in_current_set[sets[current]] = False
        is_similar = denominator * overlap >= numerator * (
            sets.lengths[current] + unvisited_sets.lengths - overlap
        )
        if is_similar.any():
            roots[unvisited[is_similar]] = roots[current]
            stack.extend(unvisited[is_similar & (unvisited != current)])
            unvisited = unvisited[~is_similar]
            unvisited_sets = sets.take(unvisited)
    return roots
