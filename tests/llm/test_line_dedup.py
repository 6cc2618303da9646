"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import edit_distance, line_dedup, line_sketches, linking
from orderloom.llm.arrays import mix64
from orderloom.llm.edit_distance import batch_within_edits, levenshtein
from orderloom.llm.simhash import compute_simhashes
from orderloom.llm.words import plain_words
from tests.llm.corpora import (
    assert_only_columns_changed,
    connected_components,
    documents,
    apply_random_edits,
    edge_case_rows,
    plain,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def reference_simhash(line: str) -> int:
    tokens = plain_words(pa.array([line]))
    weights = np.minimum(tokens.ends - tokens.starts, 15).tolist()
    features = sorted(
        {
            token_hash >> 20 << 4 | w
            for token_hash, w in zip(tokens.hashes().tolist(), weights)
        }
    )
    feature_hashes = mix64(np.array(features, np.uint64) << 16)
    fingerprint = 0
    for bit in range(64):
        seeds = feature_hashes >> bit // 16 * 16 & 0xFFF
        weighted_sum = sum(
            (feature & 15) ** 2
            * (2**20 // (draw % 1024 + 1) ** 2)
            * (1 if draw >> 63 else -1)
            for feature, draw in zip(
                features, mix64(16 * seeds + bit % 16 + 1).tolist()
            )
        )
        fingerprint |= (weighted_sum > 0) << bit
    return fingerprint


def compute_fingerprints(lines: list[str]) -> np.ndarray:
    tokens = plain_words(pa.array(lines))
    return compute_simhashes(
        tokens.hashes(), tokens.ends - tokens.starts, tokens.counts
    )


def reference_dedup_lines(texts: list[str]) -> list[str]:
    normalized = {
        line: " ".join(plain(line)) for text in texts for line in text.split("\n")
    }
    distinct_lines = [line for line in dict.fromkeys(normalized.values()) if line]
    edges = (
        (left, right)
        for left, right in combinations(distinct_lines, 2)
        if 5 * abs(len(left) - len(right)) <= max(len(left), len(right))
        and 5 * levenshtein(left, right) <= max(len(left), len(right))
    )
    components = connected_components(distinct_lines, edges)
    seen = set()
    deduplicated = []
    assert len(set(components.values())) < len(components) - 50
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not normalized[line] or components[normalized[line]] not in seen:
                retained_lines.append(line)
                seen.add(components.get(normalized[line]))
        deduplicated.append("\n".join(retained_lines))
    return deduplicated


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    boilerplate = " ".join(words(rng, 70, "fr"))
    lines = [
        *["Accept all cookies"] * 150,
        "ACCEPT — all  cookies!\r",
        "",
        "",
        "* * *",
        "* * *",
    ]
    lines += [apply_random_edits(rng, boilerplate, n % 4) for n in range(160)]
    lines += [" ".join(rng.sample(boilerplate.split(), 70)) for _ in range(4)]
    for size in range(1, 100):
        original = " ".join(words(rng, size))
        lines += [original, apply_random_edits(rng, original, 1)]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


@pytest.mark.parametrize("in_small_pieces", [False, True])
def test_keeps_one_line_per_connected_component(
    spark, texts, monkeypatch, in_small_pieces
):
    if in_small_pieces:
        monkeypatch.setattr(linking, "TILE_BYTES", 10_000)
        limits = {"_CROWDED_BUCKET": 5, "_SHARD_RECORDS": 900, "_PLANNED_BUCKET": 0.01}
        for name, value in limits.items():
            monkeypatch.setattr(line_dedup, name, value)
        monkeypatch.setattr(line_sketches, "_PASS_RECORDS", 6000)
        monkeypatch.setattr(line_sketches, "_SHARD_RECORDS", 900)
    result_df = line_dedup.remove_repeated_lines(documents(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate(reference_dedup_lines(texts))
    )


def test_removes_near_duplicates_regardless_of_simhash_distance(spark):
    rng = random.Random(4)
    short = [" ".join(words(rng, size)) for size in (6, 8, 10, 12) for _ in range(25)]
    long = [
        " ".join(words(rng, 30, lang)) for lang in ("de", "fr", "ru") for _ in range(5)
    ]
    # The word edits and typos are synthetic.
    variants = [apply_random_edits(rng, line, 1) for line in short]
    variants += [
        "".join("x" if n % 20 == 9 else c for n, c in enumerate(line)) for line in long
    ]
    expected = [
        (
            n,
            (
                [1]
                if 5 * levenshtein(line, variant) <= max(len(line), len(variant))
                else []
            ),
        )
        for n, (line, variant) in enumerate(zip(short + long, variants))
    ]
    is_distant = (
        np.bitwise_count(
            compute_fingerprints(short + long) ^ compute_fingerprints(variants)
        )
        > 5
    )
    assert sum(is_distant[n] for n, removed in expected if removed) > 40
    docs = documents(spark, map("\n".join, zip(short + long, variants)))
    assert (
        collect_sorted_rows(
            line_dedup.remove_repeated_lines(docs), "doc_id", "removed_lines"
        )
        == expected
    )


def test_duplicate_lines_are_sketched_once_per_batch(monkeypatch):
    sketched = []
    original_minima = line_sketches._minima
    monkeypatch.setattr(
        line_sketches,
        "_minima",
        lambda t, n: sketched.extend(t) or original_minima(t, n),
    )
    texts = [
        "Accept all cookies\n\n* * *",
        "ACCEPT — all  cookies!\n Grüße,\tan dich. ",
    ] * 50
    batch = pa.record_batch({"doc": range(100), "variant": range(100), "text": texts})
    (lines,) = line_dedup._fingerprint_lines([batch], 0.8)
    assert sorted(sketched) == ["accept all cookies", "grüße an dich"]
    assert len(lines) == 150 and len(lines["sketches"].drop_null()) == 1


def test_arrow_batch_size_is_bounded_for_long_documents(spark, monkeypatch):
    original_fingerprint_lines = line_dedup._fingerprint_lines

    def fingerprint_with_size_check(batches, min_similarity):
        for batch in batches:
            assert batch.nbytes < 5 << 20
            yield from original_fingerprint_lines([batch], min_similarity)

    monkeypatch.setattr(line_dedup, "_fingerprint_lines", fingerprint_with_size_check)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 40, 1, 1).selectExpr(
        "id AS doc_id", "rpad('word', 300000 + id) AS text"
    )
    actual = collect_sorted_rows(
        line_dedup.remove_repeated_lines(docs), "doc_id", "removed_lines"
    )
    assert actual == [(n, [0] if n else []) for n in range(40)]
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


@pytest.mark.parametrize("many_pairs", [1, 2000, 10**9])
def test_bucket_links_match_brute_force_for_any_bucket_size(monkeypatch, many_pairs):
    monkeypatch.setattr(line_sketches, "_MANY_PAIRS", many_pairs)
    rng = np.random.default_rng(7)
    buckets = rng.permutation(np.repeat(np.arange(6), [1, 2, 3, 20, 70, 300]))
    bins = rng.integers(0, 4, (40, 128))[rng.integers(0, 40, len(buckets))]
    bins = np.where(rng.random(bins.shape) < 0.47, rng.integers(0, 4, bins.shape), bins)
    lengths = rng.integers(70, 101, len(bins))
    records = np.zeros(len(bins), line_sketches._RECORD_DTYPE)
    records["bucket"], records["length"], records["node"] = (
        buckets,
        lengths,
        range(len(bins)),
    )
    records["planes"] = np.packbits(np.hstack((bins & 1, bins & 2)), axis=1).view(
        np.uint64
    )
    pairs = [
        (left, right)
        for left, right in combinations(range(len(bins)), 2)
        if buckets[left] == buckets[right]
        and (bins[left] != bins[right]).sum() <= 64
        and 5 * lengths[[left, right]].min() >= 4 * lengths[[left, right]].max()
    ]
    expected = pa.table(linking.contract_to_stars(*np.array(pairs).T))
    assert (
        len(expected) > 50
        and pa.table(line_sketches._bucket_links(records, 0.8)) == expected
    )


def test_batch_within_edits_matches_levenshtein():
    rng = random.Random(5)
    lines = ["".join(rng.choices("ab я", k=size)) for size in range(0, 140, 3)]
    for line in lines:
        distances = np.array([levenshtein(line, other) for other in lines])
        assert batch_within_edits(line, lines, distances).all()
        assert not batch_within_edits(line, lines, distances - 1).any()


def test_half_line_prefilter_prunes_pairs_without_false_negatives(monkeypatch):
    rng = random.Random(6)
    line = " ".join(words(rng, 80))
    variants = [
        line[30:],
        line[:-30],
        "x" * 40 + line,
        line + "x" * 40,
        line[25:] + line[:25],
    ]
    variants += [apply_random_edits(rng, line, n) for n in range(0, 40, 4)]
    distances = np.array([levenshtein(line, variant) for variant in variants])
    assert batch_within_edits(line, variants, distances).all()
    assert not batch_within_edits(line, variants, distances - 1).any()

    probes, original_lanes = [], edit_distance._Lanes
    monkeypatch.setattr(
        edit_distance, "_Lanes", lambda t, p: probes.append(p) or original_lanes(t, p)
    )
    shuffled_lines = ["".join(rng.sample(line, len(line))) for _ in range(10)]
    assert not batch_within_edits(
        line, shuffled_lines, np.full(10, len(line) // 5)
    ).any()
    assert probes and line not in probes


@pytest.mark.parametrize("alphabet", ["ab", "abcdefg \0ÿ", "aя語😀"])
def test_text_batch_pairwise_comparison_matches_levenshtein(alphabet):
    rng, lines = random.Random(8), []
    # The lines and their shifted, corrupted variants are synthetic.
    for size in [*range(40), 70, 250, 600] * 12 + [4500]:
        line = "".join(rng.choices(alphabet, k=size))
        variant = "".join(
            c if rng.random() < 0.9 else rng.choice(["", "a", c + "b"]) for c in line
        )
        prefix = "".join(rng.choices(alphabet, k=rng.randint(0, size // 3)))
        lines += [line, prefix + variant[: len(variant) - rng.randint(0, size // 3)]]
    distances = np.repeat(list(map(levenshtein, lines[::2], lines[1::2])), 2)
    batch = edit_distance.TextBatch(lines)
    indices = np.arange(len(lines))
    for slack in (-5, -1, 0, 1, 30):
        assert (
            batch.within_edits(indices, indices ^ 1, distances + slack) == (slack >= 0)
        ).all()


@pytest.mark.parametrize("columns_at_once", [1, 7, 256])
def test_banded_edit_distance_is_exact_within_max_edits(monkeypatch, columns_at_once):
    monkeypatch.setattr(edit_distance, "_COLUMNS_AT_ONCE", columns_at_once)
    rng = random.Random(11)
    # The lines and their shifted, corrupted variants are synthetic.
    for size in [*range(30), 100, 300, 700] * 6:
        line = "".join(rng.choices(rng.choice(["ab", "abcd я語"]), k=size))
        variant = "".join(
            c if rng.random() < 0.9 else rng.choice(["", "a", c + "b"]) for c in line
        )
        variant = (
            variant[rng.randint(0, size // 3) :] + line[: rng.randint(0, size // 3)]
        )
        distance = levenshtein(line, variant)
        for max_edits in (
            distance // 2,
            max(distance - 1, 0),
            distance,
            distance + 1,
            2 * distance,
        ):
            actual = edit_distance._banded_edit_distance(line, variant, max_edits)
            assert actual == distance if distance <= max_edits else actual >= distance
            assert edit_distance.within_edits(line, variant, max_edits) == (
                distance <= max_edits
            )


def test_long_repetitive_near_duplicates_are_compared_in_small_chunks(monkeypatch):
    rng = random.Random(12)
    chunk_lengths = []
    original_places = edit_distance._places
    monkeypatch.setattr(
        edit_distance,
        "_places",
        lambda t: chunk_lengths.append(len(t)) or original_places(t),
    )
    sentence = " ".join(words(rng, 12)) + " "
    left, right = (
        f"{marker} {sentence * n}{marker}"
        for marker, n in (("first", 400), ("second", 430))
    )
    assert edit_distance.within_edits(left, right, len(right) // 5)
    assert edit_distance.within_edits(right, left, len(right) // 5)
    assert sum(chunk_lengths) < len(left) // 10


def test_pair_comparisons_are_batched_across_groups(monkeypatch):
    rng = random.Random(9)
    scalar_calls = []
    original_within_edits = edit_distance.within_edits
    monkeypatch.setattr(
        edit_distance,
        "within_edits",
        lambda *args: scalar_calls.append(args) or original_within_edits(*args),
    )
    lines = [" ".join(words(rng, 30)) for _ in range(500)]
    lines += [apply_random_edits(rng, line, 1) for line in lines]
    table = pa.table({"cell": [*range(500)] * 2, "node": range(1000), "text": lines})
    edges = linking.contract_to_stars(
        *linking._links_in_waves(
            table, line_dedup._build_similarity_matcher(table, 0.8)
        )
    )
    assert list(zip(edges["root"], edges["node"])) == [(n, n + 500) for n in range(500)]
    assert len(scalar_calls) < 25


@pytest.mark.parametrize("pairs_at_once", [50, 10**6])
@pytest.mark.parametrize("with_guests", [False, True])
def test_batched_linking_connects_all_eligible_matching_pairs(
    monkeypatch, pairs_at_once, with_guests
):
    monkeypatch.setattr(linking, "_PAIRS_AT_ONCE", pairs_at_once)
    rng = np.random.default_rng(10)
    cells = np.repeat(np.arange(5), [1, 2, 7, 40, 250])
    nodes, adjacency = rng.permutation(300), rng.random((300, 300)) < 0.003
    adjacency |= adjacency.T
    columns = {"cell": cells, "node": nodes}
    is_eligible = cells[:, None] == cells
    if with_guests:
        is_stray = rng.random(300) < 0.8
        is_guest = is_stray & (rng.random(300) < 0.5)
        columns |= {"root": nodes, "is_stray": is_stray, "is_guest": is_guest}
        is_eligible &= (
            is_guest[:, None] & ~is_guest & (~is_stray | (nodes[:, None] < nodes))
        )
    expected = pa.table(
        linking.contract_to_stars(*nodes[np.argwhere(adjacency & is_eligible).T])
    )
    edges = linking._links_in_waves(
        pa.table(columns), lambda left, right: adjacency[left, right]
    )
    assert (
        len(expected) > 20 and pa.table(linking.contract_to_stars(*edges)) == expected
    )


def test_batched_linking_connects_a_cluster_with_linear_comparison_count():
    batch_sizes = []

    def are_linked(left, right):
        batch_sizes.append(len(left))
        return np.minimum(left, right) > 2

    table = pa.table({"cell": [0] * 5000, "node": range(5000)})
    assert (
        linking.contract_to_stars(*linking._links_in_waves(table, are_linked))[
            "root"
        ].tolist()
        == [3] * 4996
    )
    assert sum(batch_sizes) < 10 * len(table)


def test_compares_only_lines_of_similar_length_within_a_bucket(monkeypatch):
    match_masks = []
    original_look_alike = line_sketches._look_alike

    def record_comparisons(left, right):
        match_masks.append(original_look_alike(left, right))
        return match_masks[-1]

    monkeypatch.setattr(line_sketches, "_look_alike", record_comparisons)
    records = np.zeros(600, line_sketches._RECORD_DTYPE)
    records["node"], records["length"] = (
        range(600),
        [100, 130, 170, 220, 290, 380] * 100,
    )
    records["planes"] = mix64(np.arange(2400)).reshape(-1, 4)
    assert not len(line_sketches._bucket_links(records, 0.8)["node"])
    assert sum(mask.size for mask in match_masks) <= 600 + 6 * (100 * 99 // 2)


def test_simhash_matches_reference_for_short_and_very_long_lines():
    rng = random.Random(2)
    lines = [" ".join(words(rng, size, "de")) for size in (1, 2, 30_000, 2, 40)]
    assert compute_fingerprints(lines).tolist() == [
        reference_simhash(line) for line in lines
    ]


@pytest.mark.parametrize(("n_words", "share"), [(12, 0.5), (20, 0.8), (40, 0.95)])
def test_hamming_distance_is_small_for_one_edit_and_large_for_unrelated_lines(
    n_words, share
):
    rng = random.Random(3)
    lines = [" ".join(words(rng, n_words)) for _ in range(1000)]
    hashes = compute_fingerprints(lines)
    edited_hashes = compute_fingerprints(
        [apply_random_edits(rng, line, 1) for line in lines]
    )
    assert (np.bitwise_count(hashes ^ edited_hashes) <= 5).mean() >= share
    assert np.bitwise_count(hashes[1:] ^ hashes[:-1]).min() > 12


@pytest.mark.parametrize("n_fingerprints", [10, 10**7, 10**11])
def test_block_masks_tolerate_any_three_bit_flips(n_fingerprints):
    flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)], "u8"
    )
    assert (
        (flips[:, None] & line_dedup.block_masks(n_fingerprints, 3) == 0)
        .any(axis=1)
        .all()
    )


def test_handles_edge_case_rows(spark):
    duplicate_rows = [(2000, "Word!\n\nnew one\nword")] * 2
    docs = with_conflicting_columns(documents(spark, edge_case_rows() + duplicate_rows))
    rows = assert_only_columns_changed(
        line_dedup.remove_repeated_lines(docs), docs, "removed_lines"
    )
    actual = [
        (row.doc_id, row.text, row.removed_lines) for row in rows if row.doc_id != 1006
    ]
    expected = [(n, text, []) for n, text, *_ in edge_case_rows() if n != 1006]
    assert sorted(actual, key=str) == sorted(
        expected + [(2000, "\nnew one", [0, 3])] * 2, key=str
    )
    assert line_dedup.remove_repeated_lines(documents(spark, [])).isEmpty()
