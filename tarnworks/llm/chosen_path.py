"""Candidate generation using the chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

All documents start at the root of each of several independent trees. Each node uses its hash to select MinHash
signature positions and splits its documents by their tokens at those positions, so similar documents tend to follow
the same path. Small nodes are compared pairwise, and oversized nodes are split recursively as deep as needed.

A node is just a grouping key, and each level runs as a few Spark jobs, so no task ever holds an oversized node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    substring,
    when,
    xxhash64,
)

from tarnworks.llm.arrays import RaggedArray
from tarnworks.llm.components import EDGE_SCHEMA, to_star_edges
from tarnworks.llm.shingles import SIGNATURE_LENGTH
from tarnworks.llm.tasks import Columns, map_groups
from tarnworks.operators.joins import Lookup, lookup_join
from tarnworks.storage import ScratchSpace

# The tree count assumes pairs are compared at this depth. Nearly all are compared at depth 1, with far higher recall.
PLANNED_DEPTH = 6
# A node is dense if the mean pairwise similarity of its sampled members is at least this fraction of the threshold.
DENSE_FRACTION = 2 / 3
_SAMPLED_MEMBERS = 4


@dataclass(frozen=True)
class ChosenPathSettings:
    """Jaccard similarity threshold, minimum recall for pairs at that threshold, and maximum leaf size."""

    threshold: float = 0.75
    recall: float = 0.999
    leaf_size: int = 512

    def __post_init__(self):
        if not (
            0.5 <= self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size > 1
        ):
            raise ValueError(
                "Use a threshold from 0.5 to 1, a recall between 0 and 1, and leaves of 2 or more."
            )

    @property
    def second_branch(self) -> float:
        """Probability of selecting a second position, set so a pair at the threshold shares one child on average."""
        return 1 / self.threshold - 1

    @property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall."""
        survival_prob = 1.0
        for _ in range(PLANNED_DEPTH):
            branch_prob = self.threshold * survival_prob
            survival_prob = branch_prob + self.second_branch * branch_prob * (
                1 - branch_prob
            )
        return (
            1
            if survival_prob == 1
            else math.ceil(math.log(1 - self.recall) / math.log(1 - survival_prob))
        )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching tokens for a candidate pair. Uses at most 1% of the false negative budget."""
        n, p = SIGNATURE_LENGTH, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= (1 - self.recall) / 100 for cdf in accumulate(binomial_pmf))


def candidate_edges(
    sketches_df: DataFrame, settings: ChosenPathSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return edges to smaller ids that connect all candidate pairs, directly or transitively.

    ``sketches_df`` must be materialized and contain ``doc_id``, ``signature`` and two 8-byte ``root_tokens`` per
    tree. Splitting cannot shrink a dense node of near-duplicates, so it is not split further and all its members
    become candidates.
    """
    roots = explode(sequence(lit(0).cast("bigint"), lit(settings.trees - 1)))
    members_df = sketches_df.withColumn("node", roots)
    leaves = []
    edges = []
    token = _token_at(col("root_tokens"), col("node") * 2 + col("branch"), width=8)
    while True:
        members_df = _branch(members_df, settings, token)
        oversized_nodes = (
            members_df.groupBy("node").count().filter(col("count") > settings.leaf_size)
        )
        oversized_nodes = scratch.store(oversized_nodes.select("node"), "crowded-nodes")
        if oversized_nodes.isEmpty():
            leaves = reduce(DataFrame.union, leaves, members_df.drop("signature"))
            return reduce(
                DataFrame.union, edges, _compare_leaves(leaves, sketches_df, settings)
            )
        oversized_nodes = Lookup(oversized_nodes, ["node"], members_df)
        leaves.append(oversized_nodes.join(members_df.drop("signature"), "left_anti"))
        members_df = scratch.store(
            oversized_nodes.join(members_df, "left_semi"), "crowded-members"
        )
        members_df = lookup_join(
            members_df,
            scratch.store(_dense_nodes(members_df, settings), "dense-nodes"),
            ["node"],
        )
        edges.append(members_df.select("doc_id", "linked_id").dropna())
        members_df = members_df.filter(col("linked_id").isNull())
        token = _token_at(col("signature"), pmod("pick", lit(SIGNATURE_LENGTH)))


def _token_at(tokens: Column, position: Column, width: int = 2) -> Column:
    return substring(tokens, position.cast("int") * width + 1, width)


def _branch(
    members_df: DataFrame, settings: ChosenPathSettings, token: Column
) -> DataFrame:
    """Assign each member to one child node per ``pick``, keyed by the selected token."""
    pick_hashes = [xxhash64("node", lit(salt)) for salt in (1, 2)]
    has_second_branch = xxhash64("node") / 2.0**64 + 0.5 < settings.second_branch
    branches = posexplode(
        when(has_second_branch, array(*pick_hashes)).otherwise(array(pick_hashes[0]))
    ).alias("branch", "pick")
    return members_df.select("*", branches).select(
        xxhash64("pick", token).alias("node"), "doc_id", "signature"
    )


def _dense_nodes(members_df: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Return the dense nodes, each with its minimum ``doc_id`` as ``linked_id``."""
    samples = [
        min_by("signature", xxhash64(lit(seed), "node", "doc_id"))
        for seed in range(_SAMPLED_MEMBERS)
    ]
    positions = sequence(lit(0), lit(SIGNATURE_LENGTH - 1))

    def estimate_similarity(i: int, j: int) -> Column:
        left = col("samples")[i]
        right = col("samples")[j]
        return (
            size(
                F.filter(
                    positions, lambda pos: _token_at(left, pos) == _token_at(right, pos)
                )
            )
            / SIGNATURE_LENGTH
        )

    similarities = [
        estimate_similarity(*pair) for pair in combinations(range(_SAMPLED_MEMBERS), 2)
    ]
    nodes_df = members_df.groupBy("node").agg(
        F.min("doc_id").alias("linked_id"), array(*samples).alias("samples")
    )
    return nodes_df.filter(
        sum(similarities) / len(similarities) >= DENSE_FRACTION * settings.threshold
    ).drop("samples")


def _compare_leaves(
    leaves_df: DataFrame, sketches_df: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Compare signatures pairwise within each leaf, keeping at most one edge per member."""
    min_matches = settings.least_agreement

    def compare_signatures(batch: pa.RecordBatch) -> Iterator[Columns]:
        nodes = batch["node"].to_numpy()
        ids = batch["doc_id"].to_numpy()
        tokens = RaggedArray.from_binary(batch["signature"], "<u2").values.reshape(
            -1, SIGNATURE_LENGTH
        )
        rows, offset, pairs = np.arange(len(nodes)), 0, []
        while len(rows):
            offset += 1
            rows = rows[rows + offset < len(nodes)]
            rows = rows[nodes[rows] == nodes[rows + offset]]
            matched_rows = rows[
                (tokens[rows] == tokens[rows + offset]).sum(axis=1, dtype=np.uint8)
                >= min_matches
            ]
            pairs.append(np.stack([ids[matched_rows], ids[matched_rows + offset]]))
        yield to_star_edges(*np.concatenate(pairs, axis=1))

    # Most leaves contain a single document, so filter those out before joining the signatures.
    multi_doc_leaves_df = leaves_df.withColumn(
        "size", count("*").over(Window.partitionBy("node"))
    ).filter("size > 1")
    signatures_df = multi_doc_leaves_df.join(sketches_df, "doc_id").select(
        "node", "doc_id", "signature"
    )
    return map_groups(signatures_df, "node", compare_signatures, EDGE_SCHEMA)
