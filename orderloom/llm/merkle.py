"""Merkle trees of documents: equal roots mean equal texts, and differing subtrees locate edits.

The root hashes the sections, a section its paragraphs, and a paragraph its sentences. A paragraph
is a line plus its trailing line breaks. A section ends at a blank line, or after a paragraph whose
hash is below a threshold. This is content-defined chunking, so an insertion does not shift later
boundaries. Everything here uses built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from orderloom.llm.corpus import text_or_empty
from orderloom.llm.expressions import let, exclusive_scan, total

# Each pattern's matches cover the whole string, so every character contributes to the root hash.
_PARAGRAPH = r"[^\n]+[\r\n]*|\n+"
_SENTENCE = r"[^.!?]+[.!?]*\s*|[.!?]+\s*"
# One in eight hex digests sorts below this threshold.
_SECTION_END = "2"


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and its root hash as ``fingerprint``.

    Each row is hashed independently, regardless of its id. Null and empty texts share the
    fingerprint of a tree with no sections.
    """
    with_tree = docs.withColumn("tree", merkle_tree(text_or_empty()))
    return with_tree.withColumn("fingerprint", col("tree")["root"])


def merkle_tree(text: Column) -> Column:
    """Build ``(root, sections: [(hash, paragraphs: [(hash, start, end, sentences)])])`` for a text.

    Hashes are SHA-256 hex digests, and each sentence is stored as ``<hash>:<length>``.
    """

    def build_tree(sections: Column) -> Column:
        root = _parent_hash("document", sections["hash"])
        return struct(root.alias("root"), sections.alias("sections"))

    lines = regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH), 0)
    return let(
        let(
            lines,
            lambda v: let(
                _build_paragraph_nodes(v), lambda nodes: _build_section_nodes(v, nodes)
            ),
        ),
        build_tree,
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return 1 for equal roots, else the length-weighted Dice coefficient of distinct sentences."""

    def get_leaves(node: Column) -> Column:
        return array_distinct(
            flatten(flatten(node["sections"]["paragraphs"])["sentences"])
        )

    def sum_lengths(sentences: Column) -> Column:
        return total(
            transform(sentences, lambda s: substring_index(s, ":", -1).cast("long"))
        )

    def compute_dice(left: Column, right: Column) -> Column:
        return (
            2
            * sum_lengths(array_intersect(left, right))
            / (sum_lengths(left) + sum_lengths(right))
        )

    similarity = let(
        get_leaves(tree),
        lambda left: let(get_leaves(other), lambda right: compute_dice(left, right)),
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs found in only one version as ``(doc_id, change, section, start, end)``.

    Both inputs come from ``with_fingerprint``. ``change`` is ``removed`` or ``added``, and the span
    is in code points of the version containing the paragraph. Only differing roots are expanded,
    and within them only differing sections. A moved paragraph does not count as an edit. Rows that
    share an id, including a null id, are compared as one document.
    """
    versions = [
        docs.select(
            struct("doc_id").alias("id"), col("tree.root").alias("hash"), "tree"
        )
        for docs in (before, after)
    ]
    sections = [
        roots.select("id", posexplode("tree.sections").alias("section", "node")).select(
            "id", "section", "node.*"
        )
        for roots in _find_unmatched_nodes(*versions)
    ]
    removed, added = _find_unmatched_nodes(
        *(
            nodes.select("id", "section", inline("paragraphs"))
            for nodes in _find_unmatched_nodes(*sections)
        )
    )
    changes = removed.withColumn("change", lit("removed")).unionByName(
        added.withColumn("change", lit("added"))
    )
    return changes.select("id.doc_id", "change", "section", "start", "end")


def _find_unmatched_nodes(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    return [
        nodes.join(
            other_nodes.select("id", "hash").distinct(), ["id", "hash"], "left_anti"
        )
        for nodes, other_nodes in ((left, right), (right, left))
    ]


def _build_paragraph_nodes(lines: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return concat_ws(":", sha2(sentence, 256), length(sentence))

    def build_node(line: Column, start: Column) -> Column:
        return let(
            transform(regexp_extract_all(line, lit(_SENTENCE), 0), build_leaf),
            lambda sentences: struct(
                _parent_hash("paragraph", sentences).alias("hash"),
                start.alias("start"),
                (start + length(line)).alias("end"),
                sentences.alias("sentences"),
            ),
        )

    return zip_with(
        lines, exclusive_scan(transform(lines, lambda line: length(line))), build_node
    )


def _build_section_nodes(lines: Column, paragraphs: Column) -> Column:
    def find_boundary(paragraph: Column, i: Column) -> Column:
        has_trailing_blank = lines[i].endswith("\n\n") | lines[i].endswith("\n\r\n")
        is_last = i == size(lines) - 1
        return when(
            is_last | has_trailing_blank | (paragraph["hash"] < _SECTION_END), i + 1
        )

    def build_node(children: Column) -> Column:
        section_hash = _parent_hash("section", children["hash"])
        return struct(section_hash.alias("hash"), children.alias("paragraphs"))

    def split_sections(ends: Column) -> Column:
        def build_section(end: Column, i: Column) -> Column:
            start = coalesce(get(ends, i - 1), lit(0))
            return let(F.slice(paragraphs, start + 1, end - start), build_node)

        return transform(ends, build_section)

    return let(
        F.filter(transform(paragraphs, find_boundary), lambda end: end.isNotNull()),
        split_sections,
    )


def _parent_hash(level: str, children: Column) -> Column:
    return sha2(concat_ws(" ", lit(level), children), 256)
