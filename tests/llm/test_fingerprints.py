"""Tests for Merkle tree fingerprints: equality, similarity and edit locations."""

from hashlib import sha256

from pyspark.sql.functions import col, lit

from tarnworks.llm.fingerprints import (
    fingerprint,
    first_edit_offset,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tarnworks.llm.id_blocks import with_next_value
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS, generate_prose

LINES = [generate_prose(seed, 30) + "\n" for seed in range(60)]


def test_root_hashes_match_iff_texts_are_equal(texts):
    values = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT[:-1],
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "\n\r\na",
        "a. b",
        "a.  b",
    ]
    result_df = fingerprint(texts(*values).withColumn("tree", lit("clash")))
    rows = result_df.select("text", "fingerprint", "tree.n_chars").collect()
    assert len({(row.text or "", row.fingerprint) for row in rows}) == len(
        {row.fingerprint for row in rows}
    )
    assert len({row.fingerprint for row in rows}) == len(
        {text or "" for text in values}
    )
    assert [row.n_chars for row in rows] == [len(text or "") for text in values]
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert fingerprint(texts()).count() == 0


def test_root_hash_is_computed_from_child_hashes(texts):
    def digest(*parts):
        return sha256(":".join(parts).encode()).hexdigest()

    first_hash = digest(
        "paragraph", digest("sentence", "One. "), digest("sentence", "Two\n\n")
    )
    second_hash = digest("paragraph", digest("sentence", "Three"))
    expected = digest(
        "document", digest("section", first_hash), digest("section", second_hash)
    )
    assert fingerprint(texts("One. Two\n\nThree")).first().fingerprint == expected


def test_insertion_changes_only_one_section_hash(texts):
    digests_df = fingerprint(
        texts("".join(LINES), "".join([LINES[0], "new\n", *LINES[1:]]))
    ).select("tree.sections.digest")
    before, after = (set(row.digest) for row in digests_df.collect())
    assert len(before) > 4 and len(before - after) == 1


def test_similarity_and_first_edit_offset_reflect_shared_nodes(frame):
    full_text = "".join(LINES)
    first_half = "".join(LINES[:30])
    variants = [
        full_text,
        first_half + "changed\n" + "".join(LINES[31:]),
        first_half,
        generate_prose(99, 50),
        None,
    ]
    pairs_df = frame(
        "a string, b string",
        *((full_text, variant) for variant in variants),
        (None, ""),
        (first_half, full_text)
    )
    trees_df = pairs_df.select(
        merkle_tree(col("a")).alias("a"), merkle_tree(col("b")).alias("b")
    )
    similarities, offsets = zip(
        *trees_df.select(
            tree_similarity(trees_df.a, trees_df.b),
            first_edit_offset(trees_df.a, trees_df.b),
        ).collect(),
        strict=True
    )
    assert (
        1
        == similarities[0]
        > similarities[1]
        > 0.9
        > similarities[2]
        > 0.4
        > similarities[3]
        == similarities[4]
        == 0
    )
    assert (similarities[5], similarities[6]) == (1, similarities[2])
    assert offsets == (
        None,
        len(first_half),
        len(first_half),
        0,
        0,
        None,
        len(first_half),
    )


def test_locates_edits_from_trees_without_text(frame):
    def build_fingerprints(*rows):
        return fingerprint(frame("doc_id int, text string", *rows)).drop("text")

    edited_lines = [*LINES[:10], "new\n", *LINES[10:40], *LINES[41:]]
    old_df = build_fingerprints(
        (1, "".join(LINES)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (4, "x\nx\n"),
        (None, "a"),
    )
    new_df = build_fingerprints(
        (1, "".join(edited_lines)),
        (2, "same"),
        (4, "x\nx\nx\n"),
        (5, None),
        (None, "b"),
    )
    expected = [
        (1, "added", len("".join(LINES[:10])), 4),
        (1, "removed", len("".join(LINES[:40])), len(LINES[40])),
        (3, "removed", 0, 4),
        (4, "added", 4, 2),
    ]
    assert_rows(locate_edits(old_df, new_df), expected)


def test_pairs_each_document_with_the_next_across_id_blocks(frame):
    for ids in ([], [5], [-(2**63), -3, 0, *range(10, 400, 7), 2**63 - 2, 2**63 - 1]):
        docs_df = frame("doc_id bigint", *zip([*ids[::-1], None]))
        assert_rows(
            with_next_value(docs_df, col("doc_id")),
            zip(ids, ids, ids[1:] + ids[:1], strict=True),
        )
