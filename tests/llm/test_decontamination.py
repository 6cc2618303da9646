"""Test detection of exact and edited benchmark items, and compare the SVD with an exact one."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import latent, queries
from orderloom.llm.corpus import document_key, read_table
from orderloom.llm.decontamination import Settings, with_leaks, without_leaks
from orderloom.llm.words import plain_words
from tests.llm.corpora import (
    assert_only_columns_changed,
    documents,
    edge_case_rows,
    plain,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def test_flags_exactly_the_documents_with_benchmark_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set:
        tokens = plain(text)
        return set(zip(*(tokens[shift:] for shift in range(10))))

    docs, items = (
        read_table(spark, sample_dir, t).collect() for t in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    expected = sorted(
        (doc.doc_id,) for doc in docs if extract_ngrams(doc.text) & benchmark_ngrams
    )
    contaminated_df = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert expected and collect_sorted_rows(contaminated_df, "doc_id") == expected


def test_detects_exact_edited_and_partial_items_but_not_shuffled_ones(spark):
    rng = random.Random(1)
    items = [words(rng, size) for size in [*range(12, 72), 150, 400]]

    def inject_item(item: list[str], edit_interval: int) -> str:
        edited = (
            words(rng, 1)[0] if n % edit_interval == 0 else w
            for n, w in enumerate(item, 1)
        )
        prefix, suffix = (generate_text(rng, rng.choice([0, 5, 333])) for _ in range(2))
        return f"{prefix} {' '.join(edited).upper()} {suffix}"

    texts = [
        inject_item(item, edit_interval)
        for edit_interval in (1000, 6)
        for item in items
    ]
    texts += [inject_item(item[len(item) // 3 :][:14], 1000) for item in items[10:]]
    texts += [inject_item(rng.sample(item, len(item)), 1000) for item in items[10:]]
    texts += [generate_text(rng, 400) for _ in range(150)]
    benchmark = spark.createDataFrame(
        [(n, " ".join(w)) for n, w in enumerate(items)], BENCHMARK_SCHEMA
    )
    leaks_df = with_leaks(
        documents(spark, texts), benchmark, Settings(block_bytes=12_000)
    )
    leaked_ids = [
        ids for _, ids in collect_sorted_rows(leaks_df, "doc_id", "leaks.item_id")
    ]
    n_items = len(items)
    assert leaked_ids[:n_items] == [[n] for n in range(n_items)]
    assert (
        sum(ids == [n] for n, ids in enumerate(leaked_ids[n_items : 2 * n_items]))
        >= 0.9 * n_items
    )
    assert sum(
        ids == [n] for n, ids in enumerate(leaked_ids[2 * n_items :], 10)
    ) >= 0.9 * (n_items - 10)
    assert not any(leaked_ids[3 * n_items - 10 :])


def test_half_overlap_is_a_leak_only_when_answer_is_present(spark):
    rng = random.Random(2)
    question = words(rng, 20, "de")
    swapped = " ".join(question[10:] + question[:10])
    texts = [
        swapped,
        f"{swapped}? Forty-two!",
        *(generate_text(rng, 200, "de") for _ in range(40)),
    ]
    benchmark = spark.createDataFrame(
        [(7, " ".join(question), "forty two")], f"{BENCHMARK_SCHEMA}, answer string"
    )
    leaks_df = with_leaks(documents(spark, texts), benchmark).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert collect_sorted_rows(leaks_df.drop("cosine")) == [(1, 7, 0.5, True)]


def test_short_item_leak_requires_exact_match_and_answer(spark):
    rng = random.Random(4)
    # The questions and answers are synthetic.
    items = [(n, " ".join(words(rng, n, "fr")), f"answer {n}") for n in range(1, 8)]
    texts = [
        f"{generate_text(rng, 50)} {text}? {generate_text(rng, gap)} {answer}. {generate_text(rng, 50)}"
        for gap in (0, 60)
        for _, text, answer in items
    ]
    _, text, answer = items[-1]
    head, tail = text.split(" ", 1)
    texts += [f"{text} unanswered", f"{head} gap {tail} {answer}"]
    texts += [f"{answer} {head}", f"{tail} {answer}"]
    benchmark = spark.createDataFrame(
        [*items, (8, text, None)], f"{BENCHMARK_SCHEMA}, answer string"
    )
    leaks_df = with_leaks(documents(spark, texts), benchmark).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert collect_sorted_rows(leaks_df.drop("cosine")) == [
        (n, n % 7 + 1, 1.0, True) for n in range(14)
    ]


def test_singular_values_match_exact_svd(spark, monkeypatch):
    monkeypatch.setattr(latent, "_FAN_IN", 2)
    rng = random.Random(3)
    texts = rng.choices(
        [generate_text(rng, latent.PASSAGE_WORDS) for _ in range(12)], k=90
    )
    features = latent.hashes_to_features(plain_words(pa.array(texts)).hashes()).reshape(
        len(texts), -1
    )
    counts = (features[:, :, None] == np.unique(features)).sum(axis=1)
    idf = 1 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0)))
    space = latent.fit(
        documents(spark, texts).select(*document_key(), "text"), dimensions=8
    )
    expected = np.linalg.svd(counts * idf, compute_uv=False)[:8]
    assert space.singular_values == pytest.approx(expected, rel=1e-3)


def test_handles_edge_case_rows_and_benchmark_items(spark):
    rows = edge_case_rows()
    suffix = rows[-2][1][-200:]
    duplicate_text = rows[5][1]
    items = [
        (1, suffix),
        (1, suffix),
        (None, duplicate_text),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "Word"),
    ]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    docs = with_conflicting_columns(documents(spark, rows))
    result_rows = assert_only_columns_changed(
        with_leaks(docs, benchmark), docs, "leaks"
    )
    leaks = sorted(
        (row.doc_id, [leak.item_id for leak in row.leaks])
        for row in result_rows
        if row.leaks
    )
    assert leaks == [(-(2**63), [5]), (1004, [None]), (1004, [None]), (1006, [1])]
    assert (
        len(assert_only_columns_changed(without_leaks(docs, benchmark), docs))
        == len(rows) - 4
    )


@pytest.mark.parametrize("texts, items", [([], [(1, "an item")]), (["a text"], [])])
def test_handles_empty_tables(spark, texts, items):
    clean_df = without_leaks(
        documents(spark, texts), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert clean_df.count() == len(texts)
