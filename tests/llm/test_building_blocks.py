"""Test tokenization, parcels, edit distance, linking and the CNN against reference implementations."""

from __future__ import annotations

import random
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from orderloom.llm import linking, parcels
from orderloom.llm.arrays import group
from orderloom.llm.convnet import ConvNet
from orderloom.llm.edit_distance import (
    levenshtein,
    longest_common_subsequence,
    within_edits,
)
from orderloom.llm.expressions import exclusive_scan
from orderloom.llm.words import plain_words, spaced_words
from orderloom.llm.workspace import store, workspace
from tests.llm.corpora import connected_components, apply_random_edits, plain, words
from tests.support import collect_sorted_rows

FAST_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@FAST_SETTINGS
@given(st.lists(st.none() | st.text("aaaabBÉé中 \n\t.,_«—。", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    def split_on_whitespace(text):
        return (text or "").encode().lower().split()

    for tokenize, reference_tokenize in (
        (plain_words, plain),
        (spaced_words, split_on_whitespace),
    ):
        actual = tokenize(pa.array(["skipped", *texts], pa.string())[1:])
        expected = [word for text in texts for word in reference_tokenize(text)]
        hashes = actual.hashes().tolist()
        assert actual.counts.tolist() == [
            len(reference_tokenize(text)) for text in texts
        ]
        assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@FAST_SETTINGS
@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_distances_match_dynamic_programming_reference(left, right):
    edits = list(range(len(right) + 1))
    lcs = [0] * (len(right) + 1)
    for i, a in enumerate(left, 1):
        prev_edits = edits
        prev_lcs = lcs
        edits = [i]
        lcs = [0]
        for j, b in enumerate(right):
            edits.append(
                min(prev_edits[j] + (a != b), prev_edits[j + 1] + 1, edits[j] + 1)
            )
            lcs.append(max(prev_lcs[j] + (a == b), prev_lcs[j + 1], lcs[j]))
    assert levenshtein(left, right) == edits[-1]
    assert longest_common_subsequence(left, right) == lcs[-1]
    assert within_edits(left, right, edits[-1]) and not within_edits(
        left, right, edits[-1] - 1
    )


@FAST_SETTINGS
@given(
    st.randoms(use_true_random=True),
    st.integers(1, 200),
    st.floats(0, 1),
    st.integers(0, 30),
)
def test_within_edits_matches_levenshtein_on_near_duplicates(
    rng, n_words, edit_factor, n_trimmed
):
    original = " ".join(words(rng, n_words))
    edited = apply_random_edits(rng, original, int(edit_factor**3 * n_words))[
        n_trimmed:
    ]
    distance = levenshtein(original, edited)
    assert within_edits(original, edited, distance) and not within_edits(
        original, edited, distance - 1
    )


@FAST_SETTINGS
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_grouping_distinguishes_hashes_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    distinct_indices, group_ids = group(hashes)
    assert hashes[distinct_indices].tolist() == sorted(set(values))
    assert hashes[distinct_indices][group_ids].tolist() == values


def test_parcels_round_trip():
    columns = {
        "signed": np.array([-(2**63), -1, 0, 2**63 - 1]),
        "same": np.full(3, 2**64 - 5, np.uint64),
        "real": np.array([-0.5, np.inf], np.float32),
        "flag": np.array([True, False]),
        "none": np.zeros(0, np.int32),
        "bytes": np.array([b"", b"a\n\0"], object),
    }
    restored = parcels.unpack(parcels.pack(columns))
    assert {k: (v.dtype, v.tolist()) for k, v in restored.items()} == {
        k: (v.dtype, v.tolist()) for k, v in columns.items()
    }


@pytest.mark.parametrize("spread", [1, -(2**55) - 1])
def test_multi_stage_shuffle_preserves_records(spark, monkeypatch, spread):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    router = parcels.Router(50)

    def send(batches):
        for batch in batches:
            yield router.send(
                batch["id"].to_numpy() % 50 * spread, value=batch["id"].to_numpy()
            )

    def sum_values(address, records):
        return pa.record_batch(
            {"address": [address], "total": [int(records["value"].sum())]}
        )

    sent = spark.range(0, 2000, 1, 5).mapInArrow(send, parcels.PARCEL_SCHEMA)
    received = collect_sorted_rows(
        router.receive(sent, sum_values, "address long, total long")
    )
    assert received == sorted((n * spread, sum(range(n, 2000, 50))) for n in range(50))


def test_tiling_skewed_group_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_BYTES", 25)
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 200)
    rng = random.Random(2)
    node_positions = [rng.randrange(1500) if node % 3 else 700 for node in range(400)]
    memberships = [(0, node) for node in range(250)] + [
        (1 + n // 20, n) for n in range(400)
    ]

    def make_matcher(table):
        positions = table["place"].to_numpy()
        assert np.unique(table["cell"], return_counts=True)[1].max() < 90
        return lambda row, candidates: abs(positions[candidates] - positions[row]) <= 4

    members = spark.createDataFrame(memberships, "group long, node long")
    components = linking.find_verified_components(
        members.withColumns({"size": lit(1), "oddness": col("node")}),
        spark.createDataFrame(list(enumerate(node_positions)), "node long, place long"),
        make_matcher,
    )
    edges = [
        (a, b)
        for (group_a, a), (group_b, b) in combinations(memberships, 2)
        if group_a == group_b and abs(node_positions[a] - node_positions[b]) <= 4
    ]
    assert collect_sorted_rows(components) == [
        (n, r) for n, r in connected_components(range(400), edges).items() if n != r
    ]


def test_prefix_sums_carry_across_chunks(spark):
    arrays = [[], [5], list(range(700))]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<long>")
    actual = [row[0] for row in df.select(exclusive_scan(col("values"))).collect()]
    assert actual == [[0, *accumulate(values)][:-1] for values in arrays]


def test_workspace_keeps_results_in_checkpoint_dir_and_deletes_intermediates(spark):
    with workspace(spark) as save_result:
        intermediate = store(spark.range(3))
        result = save_result(intermediate)
    assert result.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in result.inputFiles()
    )
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        intermediate.count()


@pytest.fixture
def network() -> ConvNet:
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(500, 3)) * (np.arange(500) > 0)[:, None]
    return ConvNet.untrained(embeddings, (1, 3), 4, 3, rng)


def test_batched_and_unbatched_predictions_match(network):
    lengths = np.array([0, 1, 4090, 0, 9000, 2])
    symbols = np.random.default_rng(2).integers(1, 500, (lengths.sum(), 2))
    sequences = np.split(symbols, np.cumsum(lengths)[:-1])
    unbatched = [
        network.probabilities(seq, np.array([len(seq)]))[0] for seq in sequences
    ]
    assert network.probabilities(symbols, lengths) == pytest.approx(
        np.array(unbatched), abs=1e-6
    )


def test_gradients_match_finite_differences(network):
    lengths = np.array([7, 5])
    labels = np.array([0, 2])
    symbols = np.arange(1, 13)[:, None]
    dense_grads, embedding_indices, position_grads = network.gradients(
        symbols, lengths, labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, embedding_indices[:, 0], position_grads)

    def loss() -> float:
        return -np.log(network.probabilities(symbols, lengths)[[0, 1], labels]).mean()

    layers = network.filters, network.filter_bias, network.output, network.output_bias
    for layer, gradient in zip(
        (*layers, network.embeddings), (*dense_grads, embedding_grads)
    ):
        initial_loss = loss()
        layer += 1e-3 * gradient
        assert (loss() - initial_loss) / 1e-3 == pytest.approx(
            (gradient**2).sum(), rel=0.05
        )
        layer -= 1e-3 * gradient


def test_unlinked_pairs_in_tiled_group_are_compared_about_once(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_BYTES", 50)
    comparisons = spark.sparkContext.accumulator(0)

    def is_linked(row, candidates):
        comparisons.add(len(candidates))
        return np.zeros(len(candidates), bool)

    members = spark.range(200).selectExpr(
        "0L AS group", "id AS node", "1 AS size", "id AS oddness"
    )
    assert linking.find_verified_components(
        members, members.select("node"), lambda _: is_linked
    ).isEmpty()
    assert 200 * 199 / 2 <= comparisons.value < 1.1 * 200 * 199 / 2
