"""Near-duplicate detection: MinHash signatures, Chosen Path search, exact verification, and connected components."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from tarnworks.llm.chosen_path import ChosenPathSettings, candidate_edges
from tarnworks.llm.components import connected_components
from tarnworks.llm.exact_links import BLOCK_SHINGLES, verify_edges
from tarnworks.llm.shingles import (
    set_digests,
    shingle_sets,
    minhash_signatures,
    minhash_tokens_64,
)
from tarnworks.llm.tasks import Columns, annotate
from tarnworks.operators.joins import lookup_join, split_by_bitmap
from tarnworks.storage import ScratchSpace, materialize

SHINGLE_WORDS = 5


def find_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSettings = ChosenPathSettings(),
    shingle_words: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicate documents into the connected components of their similarity graph.

    A document's shingles are its distinct ASCII-lowercased n-grams of ``shingle_words`` words; a shorter text is a
    single shingle. Two documents are linked if the Jaccard similarity of their full shingle sets meets the threshold.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component), and
    ``kept``, which is true for that id. Null texts and texts without words are never linked. Rows with a null id are
    never linked and always kept. Duplicate rows get identical results, and an id shared by different texts can
    merge their components. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(_compute_sketches(texts, search, shingle_words), "sketches")
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    # Deduplicate identical shingle sets so that only the document with the minimum id enters the search.
    duplicate_sets = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    duplicate_sets = materialize(
        duplicate_sets.filter("copies > 1").drop("copies"), "copied-sets"
    )
    sketches = lookup_join(sketches, duplicate_sets, ["digest"])
    first_id = when(col("doc_id").isNotNull(), coalesce("first_id", "doc_id"))

    with ScratchSpace(docs.sparkSession) as scratch:
        representatives = sketches.filter(
            (col("doc_id") == first_id) & (col("n_shingles") > 0)
        )
        representatives = scratch.store(
            representatives.select("doc_id", "signature", "root_tokens"), "originals"
        )
        clusters = connected_components(
            candidate_edges(representatives, search, scratch)
        )
        candidate_sets = scratch.store(
            _candidate_shingle_sets(texts, clusters, shingle_words), "candidate-sets"
        )
        components = connected_components(
            verify_edges(candidate_sets, search.threshold, block_shingles, scratch)
        )

    assignments = sketches.select("doc_id", "n_shingles", first_id.alias("first_id"))
    assignments = lookup_join(
        assignments, components.withColumnRenamed("doc_id", "first_id"), ["first_id"]
    )
    component_id = coalesce("linked_id", "first_id")
    is_canonical = col("doc_id").eqNullSafe(component_id)
    return assignments.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _compute_sketches(
    texts: DataFrame, search: ChosenPathSettings, shingle_words: int
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        sets = shingle_sets(batch, shingle_words)
        minhashes = {
            "signature": minhash_signatures(sets),
            "root_tokens": minhash_tokens_64(sets, 2 * search.trees),
        }
        return {"n_shingles": sets.lengths, "digest": set_digests(sets), **minhashes}

    schema = "n_shingles bigint, digest binary, signature binary, root_tokens binary"
    return annotate(texts, sketch_batch, schema).drop("text")


def _candidate_shingle_sets(
    texts: DataFrame, clusters: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the full shingle sets of clustered documents. Most other texts are filtered out before the shuffle."""

    def shingle_batch(batch: pa.Array) -> Columns:
        sets = shingle_sets(batch, shingle_words)
        return {"n_shingles": sets.lengths, "shingles": sets.to_binary()}

    members = clusters.selectExpr(
        "explode(array(doc_id, linked_id)) AS doc_id", "linked_id AS cluster"
    )
    sets = annotate(
        split_by_bitmap(texts, members, "doc_id")[0],
        shingle_batch,
        "n_shingles bigint, shingles binary",
    )
    return (
        sets.drop("text")
        .filter("n_shingles > 0")
        .join(members.dropDuplicates(["doc_id"]), "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Return the rows ``find_near_duplicates`` keeps, unchanged. For duplicate ids, keep the text that sorts first."""
    by_id = find_near_duplicates(docs, search).dropna(subset="doc_id").groupBy("doc_id")
    id_stats = by_id.agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    duplicate_ids = materialize(id_stats.filter("NOT kept OR rows > 1"), "duplicates")
    rows = docs.dropna(subset="doc_id").select("doc_id", struct("*").alias("row"))
    candidates, unique_rows = split_by_bitmap(rows, duplicate_ids, "doc_id")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    ranked = candidates.join(
        duplicate_ids.filter("NOT kept"), "doc_id", "left_anti"
    ).withColumn("place", row_number)
    deduplicated = unique_rows.union(ranked.filter("place = 1").drop("place"))
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))
