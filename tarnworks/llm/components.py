"""Connected components for document id graphs of any size and topology.

Each iteration contracts edges locally within a task, then uses pointer jumping to advance every edge one hop towards
a smaller id. This is based on the small-star and large-star operations of Kiveris et al. (2014). Each iteration is
materialized to shared storage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from tarnworks.llm.tasks import Columns, map_groups
from tarnworks.operators.joins import lookup_join
from tarnworks.storage import ScratchSpace

EDGE_SCHEMA = "doc_id bigint, linked_id bigint"


def to_star_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> Columns:
    """Contract in-memory edges to one edge from each non-root id to the minimum id in its component."""
    ids, endpoints = np.unique(np.stack([src_ids, dst_ids]), return_inverse=True)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    is_non_root = ids != ids[roots]
    return {"doc_id": ids[is_non_root], "linked_id": ids[roots[is_non_root]]}


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``doc_id``, ``linked_id``) edges to one edge from each id to the minimum id in its component.

    The minimum id itself has no outgoing edge. Duplicate edges are allowed, and self-loops are ignored. An id may
    have any number of larger neighbours, but its smaller neighbours must fit in one task, which holds for edges
    from ``to_star_edges``.
    """
    endpoint_cols = ("doc_id", "linked_id")
    scratch = ScratchSpace(edges.sparkSession)
    edges = edges.select(
        greatest(*endpoint_cols).alias("doc_id"),
        least(*endpoint_cols).alias("linked_id"),
    )
    while True:
        edges = scratch.replace(
            map_groups(
                edges.filter("doc_id != linked_id"),
                "doc_id",
                _contract_edges,
                EDGE_SCHEMA,
            ),
            "links",
        )
        unconverged_df = scratch.store(_unconverged_ids(edges), "unsettled-ids")
        if unconverged_df.isEmpty():
            return edges
        next_hop = coalesce("parent", "linked_id").alias("linked_id")
        edges = lookup_join(edges, unconverged_df, ["linked_id"]).select(
            "doc_id", next_hop
        )


def _contract_edges(edges: pa.RecordBatch) -> Iterator[Columns]:
    yield to_star_edges(edges["doc_id"].to_numpy(), edges["linked_id"].to_numpy())


def _unconverged_ids(edges: DataFrame) -> DataFrame:
    """Return ids with an outgoing edge and a total degree above 1, each with its minimum target as ``parent``."""
    endpoints_df = edges.selectExpr(
        "stack(2, doc_id, linked_id, linked_id, NULL) AS (linked_id, parent)"
    )
    degrees_df = endpoints_df.groupBy("linked_id").agg(
        F.min("parent").alias("parent"), count("*").alias("degree")
    )
    return degrees_df.filter("parent IS NOT NULL AND degree > 1").drop("degree")
