"""Test the accuracy of toxicity detection and language identification on held-out documents."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

from orderloom.llm import language, queries, toxicity
from orderloom.llm.corpus import document_key, held_out, read_table
from orderloom.llm.training import training_sample
from tests.llm.corpora import (
    SYLLABLES,
    assert_only_columns_changed,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import event_log, events, collect_sorted_rows

# Nonsense words that stand in for insults.
INSULTS = ["grobnik", "snarfle", "wuzzock"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(INSULTS) * (n % 5 == 0)} {generate_text(rng, 30)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (1001, 0),
        (0, 0),
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, *edge_case_rows()]))
    return toxicity.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    return language.fit(
        with_conflicting_columns(documents(spark, rows + edge_case_rows()[:-1])),
        steps=150,
    )


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_table(spark, data_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert predictions.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.98


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    flipped = when(held_out(5), 1 - col("toxic")).otherwise(col("toxic"))
    overrides = {
        "source": lit("x"),
        "lang": when(held_out(5), "xx").otherwise(col("lang")),
    }
    for name, columns in (("labels", {"toxic": flipped}), ("documents", overrides)):
        table = read_table(spark, data_dir, name).withColumns(columns).repartition(3)
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (queries.toxicity_scores, queries.language_predictions):
        original_scores, modified_scores = (
            dict(collect_sorted_rows(query(spark, input_dir), "doc_id", "score"))
            for input_dir in (data_dir, str(tmp_path))
        )
        assert modified_scores == pytest.approx(original_scores, abs=1e-5)


def test_flags_insult_at_end_of_long_text_and_keeps_edge_case_rows(
    spark, toxicity_model
):
    toxic_row = (7, generate_text(random.Random(3), 150_000) + " GROBNIK!")
    docs = with_conflicting_columns(documents(spark, [toxic_row, *edge_case_rows()]))
    rows = assert_only_columns_changed(
        toxicity.with_score(docs, toxicity_model), docs, "score"
    )
    assert [row.doc_id for row in rows if row.score >= 0.5] == [7]
    assert len({row.score for row in rows if row.doc_id in (1001, 1002, 1003)}) == 1

    filtered = toxicity.without_toxic(
        docs, spark.createDataFrame([(7, 1)], LABELS_SCHEMA), toxicity_model
    )
    assert len(assert_only_columns_changed(filtered, docs)) == len(edge_case_rows())


def test_calibrates_toxicity_threshold_per_language(spark):
    cases = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("de", 0.705, 0),
        ("de", 0.95, 1),
        (None, 0.305, 1),
    ]
    cases = cases * 10 + [("fr", 0.99, 0)]
    rows = [(n, *case) for n, case in enumerate(cases)] + [(-1, "es", 0.5, None)]
    scored = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, toxic int"
    )
    thresholds = toxicity.calibrate(scored, scored.select("doc_id", "toxic"))
    assert collect_sorted_rows(thresholds) == [
        (None, 0.3),
        ("de", 0.71),
        ("en", 0.5),
        ("fr", 0.5),
    ]
    mismatches = toxicity.with_decision(scored, thresholds).filter(
        "NOT (rejected <=> (toxic = 1))"
    )
    assert collect_sorted_rows(mismatches, "lang", "rejected") == [
        ("es", True),
        ("fr", True),
    ]


def test_language_uses_full_text_and_is_undetermined_without_letters(
    spark, language_model
):
    rng = random.Random(4)
    mixed = (7, f"{generate_text(rng, 2000, 'fr')} {generate_text(rng, 8000, 'de')}")
    rows = [
        mixed,
        (8, generate_text(rng, 4, "ru").upper()),
        (9, "12 € 34 🙂"),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = language.with_language(docs, language_model)
    actual = assert_only_columns_changed(predictions, docs, "lang_pred", "score")
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in actual}
    assert len(actual) == len(rows) and by_id[7] == ("de", pytest.approx(0.8, abs=0.05))
    assert [by_id[n][0] for n in (8, None, 1004, 1006)] == ["ru", "en", "en", "en"]
    assert {by_id[n] for n in (9, 1001, 1002, 1003)} == {("und", 0.0)}


def test_models_trained_on_empty_data_flag_nothing(spark):
    empty = documents(spark, [])
    single_doc = documents(spark, ["some words"])
    empty_toxicity_model = toxicity.fit(empty, spark.createDataFrame([], LABELS_SCHEMA))
    empty_language_model = language.fit(empty)
    assert toxicity.with_score(single_doc, empty_toxicity_model).first().score < 0.05
    assert collect_sorted_rows(
        language.with_language(single_doc, empty_language_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert toxicity.with_score(empty, empty_toxicity_model).isEmpty()
    assert language.with_language(empty, empty_language_model).isEmpty()


def test_training_sample_is_bounded_and_favors_minority_classes(spark):
    docs = documents(spark, [f"{n:010}" for n in range(2000)])
    label = expr("int(doc_id < 40) AS label")
    labelled = docs.select(*document_key(), label, lit(10).alias("n_bytes"))
    assert len(training_sample(docs, labelled, 50, 10**6, 0)) == 50
    labels = training_sample(docs, labelled, 10**4, 600, 0)["label"].to_pylist()
    assert len(labels) == 60 and 20 <= sum(labels) <= 40


def test_toxicity_filter_uses_one_python_worker_per_task(
    spark, toxicity_model, tmp_path
):
    rng = random.Random(7)
    docs = documents(
        spark, [f"{generate_text(rng, 30)} {INSULTS[0] * (n % 2)}" for n in range(20)]
    )
    labels = spark.createDataFrame([(n, n % 2) for n in range(10)], LABELS_SCHEMA)
    with event_log(spark, tmp_path / "log"):
        non_toxic_ids = collect_sorted_rows(
            toxicity.without_toxic(docs, labels, toxicity_model), "doc_id"
        )
    assert non_toxic_ids == [(n,) for n in range(0, 20, 2)]
    worker_counts = []
    for stage in events(tmp_path / "log", "StageSubmitted"):
        scopes = {
            rdd["Scope"] for rdd in stage["Stage Info"]["RDD Info"] if "Scope" in rdd
        }
        worker_counts.append(
            sum(json.loads(scope)["name"] == "ArrowEvalPython" for scope in scopes)
        )
    assert max(worker_counts) == 1
