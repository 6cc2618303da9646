"""Test near-duplicate clustering against brute-force pairwise weighted Jaccard similarity."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import linking, token_blocks
from orderloom.llm.arrays import mix64
from orderloom.llm.near_duplicates import (
    Settings,
    weighted_minhash,
    with_classes,
    without_near_duplicates,
)
from tests.llm.corpora import (
    assert_only_columns_changed,
    connected_components,
    documents,
    apply_random_edits,
    edge_case_rows,
    plain,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_clusters(texts: list[str]) -> dict[int, int]:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    counts = {text: count_shingles(plain(text)) for text in texts}
    doc_frequency = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )
    idf = {
        s: 1 + math.log((1 + len(counts)) / (1 + n)) for s, n in doc_frequency.items()
    }
    weights = {
        t: Counter({s: n * idf[s] for s, n in shingles.items()})
        for t, shingles in counts.items()
    }

    def is_similar(left: Counter, right: Counter) -> bool:
        intersection = (left & right).total()
        return intersection >= 0.8 * (left.total() + right.total() - intersection) > 0

    def is_linked(left: str, right: str) -> bool:
        return left == right or any(
            is_similar(vectors[left], vectors[right]) for vectors in (weights, counts)
        )

    ids = range(len(texts))
    return connected_components(
        ids, (p for p in combinations(ids, 2) if is_linked(texts[p[0]], texts[p[1]]))
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    frequent_text = generate_text(rng, 200)
    footer = generate_text(rng, 60)
    chain = [generate_text(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    corpus = [
        *chain,
        *[frequent_text] * 20,
        *(apply_random_edits(rng, frequent_text, n % 6) for n in range(90)),
    ]
    for size in (3, 30, 90, 300):
        for n_edits in range(4):
            original = generate_text(rng, size)
            corpus += [original, apply_random_edits(rng, original, n_edits).upper()]
    corpus += [f"{generate_text(rng, 40)}\n{footer}" for _ in range(30)]
    corpus += [f"{footer} " * 10, f"{footer} " * 9, f"{footer} " * 3, "!!", "??", "??"]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize("in_small_pieces", [False, True])
def test_clusters_match_connected_components_of_similar_pairs(
    spark, texts, monkeypatch, in_small_pieces
):
    if in_small_pieces:
        monkeypatch.setattr(linking, "TILE_BYTES", 30_000)
        monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 20_000)
    settings = Settings(shard_shingles=3000) if in_small_pieces else Settings()
    result_df = with_classes(documents(spark, texts), settings)
    expected = [(n, root, n != root) for n, root in reference_clusters(texts).items()]
    assert (
        collect_sorted_rows(result_df, "doc_id", "class_id", "is_duplicate") == expected
    )
    assert sum(texts[n] != texts[root] for n, root, _ in expected) > 40


def test_detects_near_duplicates_regardless_of_cluster_size(spark):
    rng = random.Random(2)
    original = generate_text(rng, 200)
    cluster = [original, *(apply_random_edits(rng, original, 4) for _ in range(300))]
    result_df = with_classes(
        documents(spark, [*cluster, apply_random_edits(rng, original, 40)])
    )
    assert collect_sorted_rows(result_df, "class_id") == [(0,)] * len(cluster) + [
        (len(cluster),)
    ]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    left_weights, right_weights = rng.gamma(2, 3, (2, 60))
    elements = mix64(np.append(np.arange(60), np.arange(10, 70)))
    signatures = weighted_minhash(
        elements, np.append(left_weights, right_weights), np.array([60, 60]), 6000
    )
    intersection = np.minimum(left_weights[10:], right_weights[:50]).sum()
    similarity = intersection / (
        left_weights.sum() + right_weights.sum() - intersection
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.02
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    rows = assert_only_columns_changed(
        with_classes(docs), docs, "class_id", "is_duplicate"
    )
    assert len(rows) == len(edge_case_rows())
    assert [(row.doc_id, row.class_id) for row in rows if row.is_duplicate] == [
        (1002, 1001)
    ]
    retained_ids = Counter(
        row.doc_id
        for row in assert_only_columns_changed(without_near_duplicates(docs), docs)
    )
    assert Counter(row[0] for row in edge_case_rows()) - retained_ids == {
        1002: 1,
        1004: 1,
    }


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_corpus_without_words(spark, texts):
    assert collect_sorted_rows(with_classes(documents(spark, texts)), "class_id") == [
        (0,)
    ] * len(texts)
