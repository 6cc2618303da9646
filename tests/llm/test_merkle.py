"""Test Merkle trees against a pure Python reference implementation."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from orderloom.llm.merkle import (
    tree_similarity,
    locate_edits,
    merkle_tree,
    with_fingerprint,
)
from tests.llm.corpora import (
    assert_only_columns_changed,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def reference_merkle_root(text: str) -> str:
    def digest(*parts: str) -> str:
        return sha256(" ".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in re.findall(r"[^\n]+[\r\n]*|\n+", text):
        sentences = re.findall(r"[^.!?]+[.!?]*\s*|[.!?]+\s*", line, re.A)
        assert "".join(sentences) == line
        sections[-1].append(
            digest("paragraph", *(f"{digest(s)}:{len(s)}" for s in sentences))
        )
        if line.endswith(("\n\n", "\n\r\n")) or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "document", *(digest("section", *hashes) for hashes in sections if hashes)
    )


def test_root_hashes_match_if_and_only_if_texts_match(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab. \n\n\r🙂", k=rng.randrange(9))) for _ in range(600)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, generate_text(rng, 900), *edge_case_rows()])
    )
    rows = assert_only_columns_changed(
        with_fingerprint(docs), docs, "tree", "fingerprint"
    )
    assert all(row.fingerprint == reference_merkle_root(row.text or "") for row in rows)
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert with_fingerprint(documents(spark, [])).isEmpty()


def test_tree_diff_locates_edited_paragraphs(spark):
    rng = random.Random(2)
    lines = [" ".join(words(rng, 9)) + ".\n" for _ in range(80)]
    revised = [
        "A new start.\n",
        *lines[:30],
        "Reworded é.\n",
        *lines[31:60],
        *lines[61:],
    ]
    old = {1: "".join(lines), 2: "same", None: "gone", 4: None}
    new = {1: "".join(revised), 2: "same", None: "", 4: "fresh"}
    edits_df = locate_edits(
        *(with_fingerprint(documents(spark, v.items())) for v in (old, new))
    )
    actual = {
        (
            row.change,
            (new if row.change == "added" else old)[row.doc_id][row.start : row.end],
        )
        for row in edits_df.collect()
    }
    assert actual == {
        *(("added", text) for text in ("A new start.\n", "Reworded é.\n", "fresh")),
        *(("removed", text) for text in (lines[30], lines[60], "gone")),
    }


def test_similarity_is_fraction_of_text_in_shared_sentences(spark):
    cases = [("One. Two. Six. Ten. ", "One. Two. Six. Any. ", 0.75), ("a", "b", 0.0)]
    cases += [("", None, 1.0), ("", "a", 0.0), ("a\nb", "a\nb", 1.0)]
    pairs_df = spark.createDataFrame(cases, "one string, other string, wanted double")
    similarity = tree_similarity(merkle_tree(col("one")), merkle_tree(col("other")))
    for actual, expected in collect_sorted_rows(pairs_df, similarity, "wanted"):
        assert actual == pytest.approx(expected)
