"""Exact prefix and positional filtering of candidate pairs in large clusters (Xiao, Wang, Lin and Yu, 2008).

Under any fixed ordering of a cluster's shingles, two sets can overlap only from their first shared shingle onward.
Each position in a set therefore has a ``reach``: the maximum size of a set that first matches there and can still meet
the similarity threshold. With rare shingles first, a heavily edited copy has no feasible matches left at the shingles
shared by the whole cluster. The ordering affects only how many pairs are pruned and never causes false negatives.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, when, xxhash64

from tarnworks.llm.arrays import RaggedArray
from tarnworks.operators.joins import lookup_join
from tarnworks.storage import ScratchSpace


def compute_prefixes(
    sets: RaggedArray, common_shingles: np.ndarray, threshold: Fraction
) -> tuple[RaggedArray, np.ndarray]:
    """Return each sorted set's prefix (the shingles where a similar set can first match) and each shingle's reach.

    ``common_shingles`` sort last, in the order given.
    """
    order = np.lexsort(
        (pd.Index(common_shingles).get_indexer(sets.values), sets.owners())
    )
    sizes = np.repeat(sets.lengths, sets.lengths)
    remaining = sizes - RaggedArray.ranges(0, sets.lengths).values
    max_match_size = (
        remaining * (threshold.numerator + threshold.denominator) // threshold.numerator
        - sizes
    )
    in_prefix = remaining * threshold.denominator >= sizes * threshold.numerator
    return sets.holding(sets.values[order]).keep(in_prefix), max_match_size[in_prefix]


def meeting_groups(postings: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Split clusters so that an unmatched document (``seeker``) shares one with any similar document (``host``).

    ``postings`` must be materialized, with one row per prefix ``shingle``: its ``reach``, the document's ``doc_id``,
    ``n_shingles`` and ``stray`` (unmatched) flag, its ``cluster``, and that cluster's number of ``blocks``.
    Documents sharing a rare shingle form their own cluster. Those sharing frequent shingles stay in the original one,
    to avoid comparing them again for each shingle. Documents with no candidate match are dropped.
    """
    is_unmatched = col("stray")
    max_match_size = col("reach")
    size = col("n_shingles")
    postings = postings.withColumn("node", xxhash64("cluster", "shingle"))
    shingle_stats = postings.groupBy("node").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("doc_id")).alias("holders_digest"),
        F.min(size).alias("least_size"),
        F.min(when(is_unmatched, size)).alias("least_stray_size"),
        F.max(when(is_unmatched, max_match_size)).alias("stray_reach"),
    )
    shingle_stats = scratch.store(
        shingle_stats.where("holders > 1 AND stray_reach >= least_size"),
        "shared-prefixes",
    )
    roles = lookup_join(postings, shingle_stats, ["node"], "inner").withColumns(
        {
            "cluster": when(
                col("holders") <= col("blocks"), col("holders_digest")
            ).otherwise(col("cluster")),
            "seeker": is_unmatched & (max_match_size >= col("least_size")),
            "host": (size <= col("stray_reach"))
            & (max_match_size >= col("least_stray_size")),
        }
    )
    by_member = roles.where("seeker OR host").groupBy("cluster", "doc_id")
    return by_member.agg(
        *(F.max(name).alias(name) for name in ("n_shingles", "seeker", "host"))
    )
