"""Document fingerprints as Merkle trees: equal roots mean equal texts, and differing branches locate edits.

The root's children are sections, and each section's children are paragraphs. A paragraph is a line plus its trailing
line breaks. It is hashed from its sentences, so a small edit leaves most leaves of a long paragraph unchanged.
A section ends at a blank line, before a Markdown heading, or at a content-defined boundary (about one paragraph in
eight, selected by digest), so inserting a paragraph does not affect other sections. Every character belongs to
exactly one leaf.

Only built-in Spark expressions are used. Each digest is a SHA-256 of the content prefixed with its node type.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_position,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    get,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tarnworks.llm.tasks import sanitize_text, with_struct_fields

PARAGRAPH_PATTERN = r"[^\n]++[\r\n]*+|[\r\n]++"
SENTENCE_PATTERN = r"[^.!?。]++[.!?。]*+\s*+|[.!?。]++\s*+"
HEADING_PATTERN = r"^#{1,6} "


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, even if ``body`` references it multiple times."""
    return transform(array(value), lambda bound: body(bound))[0]


def _digest(node_type: str, content: Column) -> Column:
    return sha2(concat_ws(":", lit(node_type), content), 256)


def _total_chars(nodes: Column) -> Column:
    return aggregate(nodes["n_chars"], lit(0), lambda acc, n_chars: acc + n_chars)


def _parent_node_builder(
    node_type: str, children_field: str
) -> Callable[[Column], Column]:
    return lambda children: struct(
        _digest(node_type, children["digest"]).alias("digest"),
        _total_chars(children).alias("n_chars"),
        children.alias(children_field),
    )


def _build_paragraph_node(text: Column) -> Column:
    leaves = transform(
        regexp_extract_all(text, lit(SENTENCE_PATTERN), 0),
        lambda sentence: _digest("sentence", sentence),
    )
    return _let(
        leaves,
        lambda sentence_digests: struct(
            _digest("paragraph", sentence_digests).alias("digest"),
            length(text).alias("n_chars"),
            sentence_digests.alias("sentences"),
        ),
    )


def _build_section_nodes(texts: Column, paragraphs: Column) -> Column:
    def get_section_end(text: Column, index: Column) -> Column:
        before_blank_line = text.endswith("\n\n") | text.endswith("\n\r\n")
        before_heading_or_end = coalesce(
            get(texts, index + 1).substr(1, 7).rlike(HEADING_PATTERN), lit(True)
        )
        is_hash_boundary = paragraphs[index]["digest"] < "2"
        return when(
            before_blank_line | is_hash_boundary | before_heading_or_end, index + 1
        )

    def split_sections(ends: Column) -> Column:
        starts = F.slice(array_prepend(ends, 0), 1, size(ends))
        return zip_with(
            starts, ends, lambda start, end: F.slice(paragraphs, start + 1, end - start)
        )

    return transform(
        _let(array_compact(transform(texts, get_section_end)), split_sections),
        _parent_node_builder("section", "paragraphs"),
    )


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a struct of ``digest``, ``n_chars`` and ``sections``.

    Each section has its own ``digest``, ``n_chars`` and ``paragraphs``.
    """
    sections = _let(
        regexp_extract_all(coalesce(text, lit("")), lit(PARAGRAPH_PATTERN), 0),
        lambda texts: _let(
            transform(texts, _build_paragraph_node),
            lambda paragraphs: _build_section_nodes(texts, paragraphs),
        ),
    )
    return _let(sections, _parent_node_builder("document", "sections"))


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and ``fingerprint`` (the root digest), replacing any columns with these names.

    Null text is treated as empty and produces a tree with no sections. All rows are kept, including duplicates.
    """
    tree = merkle_tree(sanitize_text())
    fields = _let(
        tree,
        lambda root: struct(root["digest"].alias("fingerprint"), root.alias("tree")),
    )
    return with_struct_fields(docs, fields, ["fingerprint", "tree"])


def _node_digests(tree: Column) -> Column:
    paragraphs = flatten(tree["sections"]["paragraphs"])
    section_and_root_digests = array_append(tree["sections"]["digest"], tree["digest"])
    return concat(
        section_and_root_digests, paragraphs["digest"], flatten(paragraphs["sentences"])
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two trees' node digests. It is 1 only for identical texts."""
    left_digests = _node_digests(tree)
    right_digests = _node_digests(other)
    return size(array_intersect(left_digests, right_digests)) / size(
        array_union(left_digests, right_digests)
    )


def first_edit_offset(tree: Column, other: Column) -> Column:
    """Return the code point offset of the first paragraph that differs, or null if the texts are identical."""

    def common_prefix_length(left_nodes: Column, right_nodes: Column) -> Column:
        matches = zip_with(
            left_nodes["digest"],
            right_nodes["digest"],
            lambda left, right: left.eqNullSafe(right),
        )
        return (array_position(array_append(matches, False), False) - 1).cast("int")

    def get_edit_offset(section_index: Column) -> Column:
        left, right = (
            get(root["sections"], section_index)["paragraphs"] for root in (tree, other)
        )
        offset_in_section = coalesce(
            _total_chars(F.slice(left, 1, common_prefix_length(left, right))), lit(0)
        )
        return (
            _total_chars(F.slice(tree["sections"], 1, section_index))
            + offset_in_section
        )

    return when(
        tree["digest"] != other["digest"],
        _let(
            common_prefix_length(tree["sections"], other["sections"]), get_edit_offset
        ),
    )


def locate_edits(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Find the paragraphs added or removed between two versions of each document, using only the stored trees.

    Both inputs need ``doc_id`` and ``tree``. Documents and sections with matching digests are skipped. The result
    has ``doc_id``, ``change`` (``removed`` or ``added``), and the paragraph's zero-based ``start`` and ``n_chars``
    in the version that contains it.

    Moved paragraphs are not reported. For repeated paragraphs, the last occurrences are the ones left unmatched.
    A document present in only one input is reported as entirely removed or added. Rows with a null id are ignored,
    and duplicate ids are deduplicated by keeping the tree with the smallest digest.
    """
    old_trees, new_trees = (
        df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(min_by("tree", "tree.digest").alias(change))
        for df, change in ((old_docs, "removed"), (new_docs, "added"))
    )
    changed = old_trees.join(new_trees, "doc_id", "full").filter(
        ~col("removed.digest").eqNullSafe(col("added.digest"))
    )
    roots = changed.unpivot(
        "doc_id", ["removed", "added"], "change", "node"
    ).withColumn("start", lit(0))
    paragraphs = _unmatched_children(
        _unmatched_children(roots, "sections"), "paragraphs"
    )
    return paragraphs.select("doc_id", "change", "start", "node.n_chars")


def _unmatched_children(nodes: DataFrame, children_field: str) -> DataFrame:
    children = posexplode(col("node")[children_field]).alias("place", "node")
    sibling_window = Window.partitionBy("doc_id", "change", "start").orderBy("place")
    digest_window = Window.partitionBy("doc_id", "digest")
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "digest", "change").orderBy("start")
    )
    n_matched = least(
        *(
            count_if(col("change") == change).over(digest_window)
            for change in ("removed", "added")
        )
    )
    return (
        nodes.select("doc_id", "change", "start", children)
        .withColumn(
            "start",
            col("start")
            + F.sum("node.n_chars").over(sibling_window)
            - col("node.n_chars"),
        )
        .withColumn("digest", col("node.digest"))
        .withColumn("unmatched", occurrence > n_matched)
        .filter("unmatched")
    )
