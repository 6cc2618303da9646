"""Test the sampler against the Chinese restaurant process, and the model against direct counts."""

from __future__ import annotations

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom.llm import queries, seating, token_blocks
from orderloom.llm.pitman_yor import Settings, score_texts
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_matches_definition, database, collect_sorted_rows


def table_count_probabilities(
    customers: int, rate: float, discount: float
) -> np.ndarray:
    """Compute the exact table count distribution by dynamic programming over customers."""
    weights = np.zeros(customers + 1)
    table_counts = np.arange(customers + 1)
    weights[0] = 1
    for n_seated in range(customers):
        weights = (
            weights * (n_seated - discount * table_counts) + np.roll(weights, 1) * rate
        )
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize("customers", [1, 2, 5, 64, 65, 400])
@pytest.mark.parametrize("rate", [0.05, 3.0, 80.0])
def test_sampled_table_counts_follow_conditional_distribution(customers, rate):
    rng, n_samples = np.random.default_rng(1), 20_000
    probabilities = table_count_probabilities(customers, rate, 0.7)
    samples = seating.draw_tables(
        np.full(n_samples, customers), np.full(n_samples, rate), 0.7, rng
    )
    total = seating.draw_total_tables(
        *np.array([[customers], [n_samples]]), rate, 0.7, rng
    )
    expected_mean = probabilities @ np.arange(customers + 1)
    assert [samples.mean(), total / n_samples] == pytest.approx(
        [expected_mean] * 2, rel=0.05
    )
    if customers <= seating.MAX_EXACT_CUSTOMERS:
        frequencies = np.bincount(samples, minlength=len(probabilities)) / n_samples
        assert frequencies == pytest.approx(probabilities, abs=0.015)


def test_recovers_prior_from_simulated_chinese_restaurant_process():
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    totals = []
    table_sizes = []
    for _ in range(1500):
        tables = []
        for _ in range(30):
            weights = [*(n - 0.6 for n in tables), 2 + 0.6 * len(tables)]
            (index,) = rng.choices(range(len(weights)), weights)
            tables[index : index + 1] = [sum(tables[index : index + 1]) + 1]
        table_sizes += tables
        totals.append((30, len(tables)))
    dish_counts = np.array([table_sizes, [1] * len(table_sizes)])
    assert seating.draw_prior(dish_counts, np.array(totals).T, np_rng) == seating.Prior(
        0.6, 2.0
    )


def test_counts_are_exact_and_model_outperforms_baseline_on_held_out_texts(
    spark, sample_dir
):
    scores_df = queries.language_model_scores(spark, sample_dir)
    ids = [row[0] for row in collect_sorted_rows(scores_df, "doc_id")]
    folds = pa.table(
        {"doc_id": ids, "held_out": [crc32(b"%d" % n) % 7 == 2 for n in ids]}
    )
    database(sample_dir).register("folds", folds)
    assert_matches_definition(
        scores_df.drop("score", "perplexity"), sample_dir, "add_one_scores"
    )
    held_out_rows = scores_df.filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.8 * len(
        held_out_rows
    )


@pytest.mark.parametrize("shard_tokens", [1 << 19, 2500])
def test_model_learns_second_order_markov_chain(spark, monkeypatch, shard_tokens):
    """The previous two tokens determine the next 90% of the time. A third of all tokens are "0"."""
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 10_000)
    rng = random.Random(2)
    texts = []
    true_scores = Counter()
    for doc_id in range(500):
        tokens = [0, 0]
        for _ in range(80):
            likely_token = max((3 * tokens[-2] + 5 * tokens[-1] + 7) % 16 - 4, 0)
            tokens.append(likely_token if rng.random() < 0.9 else rng.randrange(12))
            true_scores[doc_id] += math.log10(
                (0.9 * (tokens[-1] == likely_token) + 0.1 / 12) * 80 / 81
            )
        true_scores[doc_id] += math.log10(1 / 81)
        texts.append(" ".join(map(str, tokens[2:])))

    def compute_scores(rows: list) -> list:
        settings = Settings(shard_tokens=shard_tokens)
        scores_df = score_texts(documents(spark, rows), col("doc_id") >= 50, settings)
        return [score for _, score in collect_sorted_rows(scores_df, "doc_id", "score")]

    actual = compute_scores(texts)
    assert 1 < sum(actual[:50]) / sum(true_scores[n] for n in range(50)) < 1.1
    assert compute_scores(list(enumerate(texts))[::-1]) == actual


def test_probabilities_of_all_texts_sum_to_one(spark):
    rng = random.Random(3)
    train_texts = [
        " ".join(rng.choices("ab", k=rng.choice([0, 1, 1, 2]))) for _ in range(600)
    ]
    all_texts, longest_texts = [""], [""]
    for _ in range(6):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unknown")
        ]
        all_texts += longest_texts
    scores_df = score_texts(
        documents(spark, train_texts + all_texts), col("doc_id") < len(train_texts)
    )
    total = scores_df.filter("NOT trained").agg(F.sum(F.pow(10, "score"))).first()[0]
    assert total == pytest.approx(1, abs=0.005)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    rows = score_texts(docs, col("doc_id") > 1002).collect()
    expected = [(n, len((text or "").split()) + 1) for n, text, *_ in edge_case_rows()]
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == Counter(expected)
    assert {row.train_tokens for row in rows} == {
        sum(k for n, k in expected if (n or 0) > 1002)
    }
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in rows)


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_scores_are_zero_without_training_data(spark, texts):
    scores_df = score_texts(documents(spark, texts), lit(False))
    assert collect_sorted_rows(scores_df, "n_known", "base_score", "score") == [
        (0, 0.0, 0.0)
    ] * len(texts)
