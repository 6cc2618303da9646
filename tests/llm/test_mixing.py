"""Test data mixing against iteratively redistributed targets and with a word-level round trip."""

from __future__ import annotations

import random
from collections import Counter
from statistics import pvariance

import pytest
from pyspark.sql.functions import col, lit

from orderloom.llm import mixing
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.support import collect_sorted_rows


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if weights[s] * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: weights[source] * scale for source in uncapped}
        capped |= newly_capped


def build_mix_plan(docs, **options) -> mixing.Mix:
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, (5, 2, 1)), **options)


@pytest.fixture(scope="module")
def numbered_rows() -> list[tuple]:
    """Return documents with globally unique words, from one large source and several small ones."""
    rng = random.Random(1)
    sources = (
        ["hot"] * 150 + ["Z"] * 3 + ["a"] * 60 + ["é"] * 9 + ["🙂"] * 50 + [None] * 20
    )
    return [
        (n, " \t".join(f"{n}:{i}" for i in range(rng.randrange(90))), "en", source)
        for n, source in enumerate(sources)
    ]


def test_sources_meet_targets_regardless_of_partitioning(
    spark, numbered_rows, many_partitions
):
    rows = [*numbered_rows, *edge_case_rows(3000), (2000, None, None, "silent")]
    usage_rows = collect_sorted_rows(
        mixing.summarize_usage(
            build_mix_plan(with_conflicting_columns(documents(spark, rows)))
        )
    )
    sizes, sampled_counts = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    targets = reference_targets(sizes)
    assert len(usage_rows) == len(rows)
    for _, size, source_size, target, n_sampled, source in usage_rows:
        assert source_size == sizes[source] and target == pytest.approx(targets[source])
        assert 0 <= n_sampled <= 3 * size
        sampled_counts[source] += n_sampled
    assert all(abs(sampled_counts[source] - targets[source]) <= 0.5 for source in sizes)
    assert (
        collect_sorted_rows(
            mixing.summarize_usage(build_mix_plan(documents(spark, rows[::-1], 7)))
        )
        == usage_rows
    )


def test_blocks_contain_exactly_the_sampled_words(spark, numbered_rows):
    docs = documents(spark, numbered_rows)
    mix = build_mix_plan(docs, block_words=8, shard_blocks=40)
    blocks = mixing.assemble_blocks(mixing.with_piece_text(mix, docs)).collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        dict(collect_sorted_rows(mixing.summarize_usage(mix), "doc_id", "taken"))
    )
    assert max(word_counts.values()) == 3
    assert sum(len(block.text.split()) != 8 for block in blocks) <= 3 * 6
    assert sorted(40 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )

    blocks_per_shard = Counter(block.shard for block in blocks if block.source == "a")
    source_fraction = blocks_per_shard.total() / len(blocks)
    variance = pvariance(
        [blocks_per_shard[shard] for shard in range(len(blocks) // 40)]
    )
    assert 0.5 < variance / (40 * source_fraction * (1 - source_fraction)) < 1.8


def test_permutations_are_bijective_and_differ_by_key(spark):
    indexes_df = spark.createDataFrame(
        [(1,), (2,), (97,), (256,)], "size long"
    ).selectExpr("size", "explode(sequence(0, size - 1)) AS index")
    permuted_cols = [
        mixing.permute_index(col("index"), col("size"), lit(key)) for key in (1, 2)
    ]
    rows = collect_sorted_rows(indexes_df.select("size", "index", *permuted_cols))
    assert sorted((row[0], row[2]) for row in rows) == [row[:2] for row in rows]
    assert sum(len(set(row[1:])) == 3 for row in rows) > 0.9 * len(rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    mix = build_mix_plan(docs)
    assert collect_sorted_rows(mixing.summarize_usage(mix), "target", "taken") == [
        (0.0, 0)
    ] * len(texts)
    assert mixing.with_piece_text(mix, docs).isEmpty()
